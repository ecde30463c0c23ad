"""Dashboard views computed from the latest complete gold run in a dataset directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.dashboards import filters, views
from quotelake.dashboards.extracts import write_extracts
from quotelake.gold.runs import GoldRuns
from quotelake.gold.snapshots import get_latest_per_member, build_snapshots
from quotelake.operators.frames import count_rows_per_table
from quotelake.operators.scratch import scratch_path
from quotelake.sources.dataset import DEFAULT_RUN_DATE, read_table


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market KPIs: asset count, total market cap, total volume and mean 24-hour change."""
    return views.market_kpis(
        _read_latest_per_member(spark, data_dir, views.KPI_MEASURES)
    )


def top_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten assets by volume in their latest snapshot."""
    return views.top_by_volume(
        _read_latest_per_member(spark, data_dir, ["total_volume"])
    )


def volume_price_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for volume against price, one point per asset."""
    return views.volume_price_scatter(
        _read_latest_per_member(spark, data_dir, views.SCATTER_MEASURES)
    )


def price_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last, minimum, maximum and mean price per asset and day."""
    return views.price_evolution(_read_snapshots(spark, data_dir))


def performance_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean 24-hour change per asset and day."""
    return views.performance_heatmap(_read_snapshots(spark, data_dir))


def performance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the heatmap to one row per asset and month, and one column per day of the month."""
    return views.performance_grid(_read_snapshots(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market metrics by day, month, quarter and year, with a grand total."""
    return views.calendar_rollup(_read_snapshots(spark, data_dir))


def global_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market KPIs for each saved filter."""
    return filters.kpis_per_filter(
        _read_snapshots(spark, data_dir),
        read_table(spark, data_dir, "dashboard_filters"),
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's full price history, with its 24-hour high and low."""
    return views.price_history(_read_snapshots(spark, data_dir))


def volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's daily trading volume."""
    return views.volume_history(_read_snapshots(spark, data_dir))


def market_cap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's end-of-day market cap and rank."""
    return views.market_cap_history(_read_snapshots(spark, data_dir))


def change_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's 24-hour change over time."""
    return views.change_24h(_read_snapshots(spark, data_dir))


def asset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest metrics and the time range of its history."""
    return views.asset_profile(_read_snapshots(spark, data_dir, with_names=True))


def drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of the assets selected on the main dashboard."""
    selections = read_table(spark, data_dir, "asset_selections")
    snapshots = build_snapshots(
        filters.select_assets(GoldRuns.of_dataset(spark, data_dir).latest(), selections)
    )
    measures = [
        "current_price",
        "total_volume",
        "market_cap",
        "price_change_percentage_24h",
    ]
    return snapshots.select("id", "timestamp", "symbol", "name", *measures)


def dashboard_extracts(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write all views to a new scratch location in one pass over the star schema, and return their row counts."""
    extracts = write_extracts(
        _read_snapshots(spark, data_dir, with_names=True),
        scratch_path(spark, "extracts"),
        run_date,
    )
    return count_rows_per_table(extracts, "view")


def _read_latest_per_member(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    return get_latest_per_member(
        GoldRuns.of_dataset(spark, data_dir).latest(), measures
    )


def _read_snapshots(
    spark: SparkSession, data_dir: str, with_names: bool = False
) -> DataFrame:
    return build_snapshots(GoldRuns.of_dataset(spark, data_dir).latest(), with_names)
