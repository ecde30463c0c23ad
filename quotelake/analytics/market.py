"""Daily market-wide analytics: concentration, top movers, top-N membership, index, trend and correlation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.closes import (
    QUOTE_ORDER,
    asset_date_window,
    daily_closes,
    daily_return,
    previous_day_value,
)
from quotelake.functions.instants import utc_date
from quotelake.functions.statistics import pearson, slope
from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import named
from quotelake.operators.lookup import prefilter_if_broadcastable
from quotelake.operators.ordering import (
    OrderedGroups,
    group_sum,
    row_number,
    running_sum,
)
from quotelake.operators.scratch import checkpoint, scratch_table
from quotelake.silver.keys import filter_priced_quotes, quotes

# The daily job tracks one page of market API results by default.
TRACKED_ASSETS = 250


def dominance(silver: DataFrame) -> DataFrame:
    """Compute each asset's daily rank, share and cumulative share by market cap."""
    market_caps = daily_closes(
        quotes(silver).where(F.col("market_cap") > 0), ["market_cap"]
    )
    ranked = OrderedGroups.of(
        market_caps.withColumn("largest_first", -F.col("market_cap")),
        ["date"],
        ["largest_first", "id"],
    )
    totals = ranked.add(
        position=row_number(),
        so_far=running_sum("market_cap"),
        total=group_sum("market_cap"),
    )
    return totals.to_frame().select(
        "date",
        "id",
        "market_cap",
        "position",
        (F.col("market_cap") / F.col("total")).alias("share"),
        (F.col("so_far") / F.col("total")).alias("cumulative_share"),
    )


def top_movers(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` gainers and losers by their last reported 24-hour change."""
    changes = (
        quotes(silver)
        .withColumnRenamed("price_change_percentage_24h", "change_pct")
        .dropna(subset="change_pct")
    )
    daily_changes = daily_closes(changes, ["change_pct"]).where(
        F.col("change_pct") != 0
    )
    # Spark pushes the row number filter down as a per-group limit in each task, before the shuffle.
    position = F.row_number().over(
        Window.partitionBy("date", "side").orderBy(F.abs("change_pct").desc(), "id")
    )
    return (
        daily_changes.withColumn(
            "side", F.when(F.col("change_pct") > 0, "gainer").otherwise("loser")
        )
        .select("date", "side", position.alias("position"), "id", "change_pct")
        .where(F.col("position") <= count)
    )


def membership_changes(silver: DataFrame, size: int = TRACKED_ASSETS) -> DataFrame:
    """Find assets that enter or leave the top ``size`` by reported rank between consecutive dates with data."""

    def is_member(rank_column: str) -> Column:
        return F.coalesce(F.col(rank_column).between(1, size), F.lit(False))

    ranked_quotes = (
        quotes(silver)
        .withColumnRenamed("market_cap_rank", "rank")
        .dropna(subset="rank")
    )
    member_ids = scratch_table(
        ranked_quotes.where(F.col("rank").between(1, size)).select("id").distinct(),
        "members",
    )

    # Every change is a transition into or out of a day of membership, so only those days need checking.
    entry_fields = {
        "date": "date",
        "movement": F.lit("entered"),
        "previous_rank": "rank_before",
        "current_rank": "rank",
    }
    exit_fields = {
        "date": "date_after",
        "movement": F.lit("left"),
        "previous_rank": "rank",
        "current_rank": "rank_after",
    }
    transitions = F.array(
        F.when(F.col("date_before").isNotNull(), F.struct(*named(entry_fields))),
        F.struct(*named(exit_fields)),
    )
    return (
        _build_adjacent_ranks(
            prefilter_if_broadcastable(ranked_quotes, member_ids),
            _build_adjacent_dates(ranked_quotes),
        )
        .where(is_member("rank"))
        .select("id", F.inline(transitions))
        .where(
            F.col("date").isNotNull()
            & (is_member("previous_rank") != is_member("current_rank"))
        )
        .select("date", "id", "movement", "previous_rank", "current_rank")
    )


def _build_adjacent_dates(ranked_quotes: DataFrame) -> DataFrame:
    """Return each distinct date with the previous and next dates that have data.

    With one row per date, the unpartitioned window and the later broadcast stay small.
    """
    date_window = Window.orderBy("date")
    dates = ranked_quotes.select(utc_date("last_updated").alias("date")).distinct()
    return dates.withColumns(
        {
            "date_before": F.lag("date").over(date_window),
            "date_after": F.lead("date").over(date_window),
        }
    )


def _build_adjacent_ranks(
    ranked_quotes: DataFrame, adjacent_dates: DataFrame
) -> DataFrame:
    """Return each asset's daily ``rank`` with its ranks on the previous and next dates in ``adjacent_dates``."""
    previous_close, next_close = (
        offset_fn(F.struct("date", "rank")).over(asset_date_window())
        for offset_fn in (F.lag, F.lead)
    )
    return (
        daily_closes(ranked_quotes, ["rank"])
        .join(F.broadcast(adjacent_dates), "date")
        .withColumn(
            "rank_before",
            F.when(
                previous_close["date"] == F.col("date_before"), previous_close["rank"]
            ),
        )
        .withColumn(
            "rank_after",
            F.when(next_close["date"] == F.col("date_after"), next_close["rank"]),
        )
    )


def capitalisation_index(silver: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compute a daily price index. Returns are weighted by prior-day market cap, so new listings do not move it."""
    # The unpartitioned window is safe because the input has only one row per day.
    cumulative_growth = F.product(1 + F.col("index_return")).over(
        Window.orderBy("date")
    )
    return _index_returns(_weighted_returns(silver)).withColumn(
        "index_level", base_level * cumulative_growth
    )


def betas(silver: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute the ``beta`` and ``correlation`` of each asset's daily returns against the market index.

    Unlike the correlation matrix, this covers every asset with at least ``min_days`` returns and scales linearly
    with the number of assets.
    """
    returns = checkpoint(_weighted_returns(silver).dropna(subset="return"))
    # The index has one row per day, so it is small enough to broadcast.
    with_index_returns = returns.join(F.broadcast(_index_returns(returns)), "date")
    return (
        with_index_returns.groupBy("id")
        .agg(
            F.count("*").alias("days"),
            slope("index_return", "return").alias("beta"),
            pearson("index_return", "return").alias("correlation"),
        )
        .where(F.col("days") >= min_days)
    )


def _weighted_returns(silver: DataFrame) -> DataFrame:
    closes = daily_closes(filter_priced_quotes(silver), ["current_price", "market_cap"])
    return closes.select(
        "id",
        "date",
        daily_return().alias("return"),
        previous_day_value("market_cap").alias("weight"),
    )


def _index_returns(returns: DataFrame) -> DataFrame:
    return (
        returns.where(F.col("weight") > 0)
        .groupBy("date")
        .agg(
            F.count("*").alias("asset_count"),
            (F.sum(F.col("return") * F.col("weight")) / F.sum("weight")).alias(
                "index_return"
            ),
        )
    )


def volume_price_trend(silver: DataFrame) -> DataFrame:
    """Fit a daily least-squares regression of log10 price on log10 volume, with one point per asset."""
    closes = daily_closes(
        filter_priced_quotes(silver).where(F.col("total_volume") > 0),
        ["current_price", "total_volume"],
    )
    points = closes.select(
        "date", F.log10("total_volume").alias("x"), F.log10("current_price").alias("y")
    )
    return points.groupBy("date").agg(
        F.count("*").alias("points"),
        slope("x", "y").alias("slope"),
        (F.avg("y") - slope("x", "y") * F.avg("x")).alias("intercept"),
        F.pow(pearson("x", "y"), 2).alias("r_squared"),
    )


def return_correlations(
    silver: DataFrame, assets: int = TRACKED_ASSETS, min_days: int = 20
) -> DataFrame:
    """Compute the daily return correlation matrix for the top ``assets`` by market cap, as one row per pair.

    ``assets`` limits the matrix size regardless of the input size. It also bounds the number of broadcast ids and
    the rows per date in the self-join.
    """
    priced_quotes = filter_priced_quotes(silver)
    latest_market_caps = keep_last(
        priced_quotes, ["id"], QUOTE_ORDER, ["market_cap"]
    ).dropna(subset="market_cap")
    top_ids = (
        latest_market_caps.orderBy(F.desc("market_cap"), "id")
        .limit(assets)
        .select("id")
    )
    closes = daily_closes(
        priced_quotes.join(F.broadcast(top_ids), "id", "left_semi"), ["current_price"]
    )
    returns = checkpoint(
        closes.select("date", "id", daily_return().alias("return")).dropna()
    )

    left_returns = returns.toDF("date", "id_a", "a").repartition(
        silver.sparkSession.sparkContext.defaultParallelism, "id_a"
    )
    return (
        left_returns.join(returns.toDF("date", "id_b", "b"), "date")
        .where(F.col("id_a") < F.col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(F.count("*").alias("days"), pearson("a", "b").alias("correlation"))
        .where(F.col("days") >= min_days)
    )
