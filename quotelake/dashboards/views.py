"""Dashboard views, one function per chart. Each takes the output of :func:`~quotelake.gold.snapshots.build_snapshots`.

Assets are grouped by ``id``, so a renamed asset keeps a single history. Views of each asset's latest snapshot
deduplicate their input, so they also accept the output of the cheaper
:func:`~quotelake.gold.snapshots.get_latest_per_member`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import named
from quotelake.operators.ordering import OrderedGroups, row_number
from quotelake.schemas import MEASURES

KPI_MEASURES = ["market_cap", "total_volume", "price_change_percentage_24h"]
SCATTER_MEASURES = ["total_volume", "current_price", "market_cap"]
# Treat means within this tolerance as zero, so floating-point error does not colour a neutral heatmap cell.
ZERO_CHANGE_TOLERANCE = 1e-9


def get_latest_snapshots(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` of each asset's latest snapshot, regardless of age. Nulls are not forward-filled."""
    return keep_last(snapshots, ["id"], ["timestamp", "row_id"], columns)


def kpi_aggregates() -> list[Column]:
    """Return the aggregate expressions for the KPI cards. They expect one row per asset."""
    return [
        F.count("id").alias("asset_count"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume"),
        F.avg("price_change_percentage_24h").alias("mean_change_pct"),
    ]


def market_kpis(snapshots: DataFrame) -> DataFrame:
    """Compute asset count, total market cap, total volume and mean 24-hour change over the latest snapshots."""
    return get_latest_snapshots(snapshots, KPI_MEASURES).agg(*kpi_aggregates())


def top_by_volume(snapshots: DataFrame, count: int = 10) -> DataFrame:
    """Return the top assets by latest volume. Volumes are not summed, since each already covers 24 hours."""
    sort_order = [F.desc("total_volume"), F.asc("id")]
    return (
        get_latest_snapshots(snapshots, ["symbol", "name", "timestamp", "total_volume"])
        .where(F.col("total_volume").isNotNull())
        .orderBy(*sort_order)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*")
    )


def volume_price_scatter(snapshots: DataFrame) -> DataFrame:
    """Return one point per asset whose latest snapshot has a non-null volume and price."""
    latest = get_latest_snapshots(snapshots, ["symbol", "name", *SCATTER_MEASURES])
    return latest.dropna(subset=["total_volume", "current_price"])


def price_evolution(snapshots: DataFrame) -> DataFrame:
    """Compute the last, lowest, highest and mean price per asset and day."""
    return (
        snapshots.where(F.col("current_price").isNotNull())
        .groupBy("id", "date")
        .agg(
            F.max_by("current_price", "timestamp").alias("last_price"),
            F.min("current_price").alias("low_price"),
            F.max("current_price").alias("high_price"),
            F.avg("current_price").alias("mean_price"),
            F.count("*").alias("snapshots"),
        )
    )


def performance_heatmap(snapshots: DataFrame) -> DataFrame:
    """Compute the mean 24-hour percentage change per asset and day."""
    mean = F.avg("price_change_percentage_24h")
    return snapshots.groupBy("id", "date").agg(
        F.when(F.abs(mean) <= ZERO_CHANGE_TOLERANCE, 0.0)
        .otherwise(mean)
        .alias("mean_change_pct"),
        F.count("price_change_percentage_24h").alias("value_count"),
    )


def performance_grid(snapshots: DataFrame) -> DataFrame:
    """Pivot the heatmap to one row per asset and ``month``, with columns ``day_01`` to ``day_31`` (null if no data)."""
    day_columns = {
        f"day_{day:02}": F.max(
            F.when(F.dayofmonth("date") == day, F.col("mean_change_pct"))
        )
        for day in range(1, 32)
    }
    return (
        performance_heatmap(snapshots)
        .groupBy("id", F.trunc("date", "month").alias("month"))
        .agg(*named(day_columns))
    )


def calendar_rollup(snapshots: DataFrame) -> DataFrame:
    """Roll up snapshot count, distinct assets, mean volume and mean change by day, month, quarter, year and overall."""
    hierarchy = {
        "year": F.year("date"),
        "quarter": F.quarter("date"),
        "month": F.month("date"),
    }
    # Order matters: each entry's index is the number of columns rolled up at that level.
    periods = {
        "date": F.col("date").cast("string"),
        "month": F.format_string("%04d-%02d", "year", "month"),
        "quarter": F.format_string("%04d-Q%d", "year", "quarter"),
        "year": F.format_string("%04d", "year"),
        "all": F.lit("all"),
    }
    metrics = {
        "snapshots": F.count("*"),
        "asset_count": F.count_distinct("id"),
        "mean_volume": F.avg("total_volume"),
        "mean_change_pct": F.avg("price_change_percentage_24h"),
    }
    return (
        snapshots.withColumns(hierarchy)
        .rollup(*hierarchy, "date")
        .agg(F.bit_count(F.grouping_id()).alias("summed_over"), *named(metrics))
        .select(
            F.get(F.lit(list(periods)), "summed_over").alias("level"),
            F.get(F.array(*periods.values()), "summed_over").alias("period"),
            *metrics,
        )
    )


def price_history(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's price, high and low, numbered in timestamp order per asset."""
    price_columns = ["current_price", "high_24h", "low_24h"]
    histories = OrderedGroups.of(
        snapshots.select("id", "timestamp", *price_columns), ["id"], ["timestamp"]
    )
    return (
        histories.add(position=row_number())
        .to_frame()
        .select("id", "timestamp", "position", *price_columns)
    )


def volume_history(snapshots: DataFrame) -> DataFrame:
    """Return the latest non-null volume per asset and day."""
    return _get_latest_per_day(snapshots, "total_volume", ["timestamp", "total_volume"])


def market_cap_history(snapshots: DataFrame) -> DataFrame:
    """Return the latest non-null market cap per asset and day, with the rank from the same snapshot."""
    return _get_latest_per_day(
        snapshots, "market_cap", ["market_cap", "market_cap_rank"]
    )


def change_24h(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot's absolute and percentage 24-hour change, as reported by the source."""
    return snapshots.select(
        "id", "timestamp", "price_change_24h", "price_change_percentage_24h"
    )


def asset_profile(snapshots: DataFrame) -> DataFrame:
    """Return each asset's latest symbol, name and measures, with its first and last timestamps and snapshot count."""
    return keep_last(
        snapshots,
        keys=["id"],
        order=["timestamp"],
        columns=["symbol", "name", *MEASURES],
        first_seen=F.min("timestamp"),
        last_seen=F.max("timestamp"),
        snapshots=F.count("*"),
    )


def _get_latest_per_day(
    snapshots: DataFrame, required_column: str, columns: Sequence[str]
) -> DataFrame:
    return keep_last(
        snapshots.where(F.col(required_column).isNotNull()),
        ["id", "date"],
        ["timestamp"],
        columns,
    )


VIEWS = {
    view.__name__: view
    for view in (
        market_kpis,
        top_by_volume,
        volume_price_scatter,
        price_evolution,
        performance_heatmap,
        performance_grid,
        calendar_rollup,
        price_history,
        volume_history,
        market_cap_history,
        change_24h,
        asset_profile,
    )
}
VIEWS_WITH_NAMES = {
    view.__name__ for view in (top_by_volume, volume_price_scatter, asset_profile)
}
