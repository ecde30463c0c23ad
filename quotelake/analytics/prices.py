"""Per-asset price analytics: returns, rolling statistics, drawdown, weekly performance and point-in-time lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.closes import (
    QUOTE_ORDER,
    asset_date_window,
    daily_closes,
    daily_return,
)
from quotelake.functions.instants import iso_year, utc_date
from quotelake.functions.text import normalize_key
from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import union_all
from quotelake.operators.lookup import prefilter_if_broadcastable
from quotelake.operators.ordering import OrderedGroups, row_number, running_max
from quotelake.silver.keys import SNAPSHOT_KEY, filter_priced_quotes


def gap_free_returns(silver: DataFrame) -> DataFrame:
    """Compute daily returns from each asset's first close to its last, forward-filling prices on missing days."""
    closes = daily_closes(filter_priced_quotes(silver), ["current_price"]).select(
        "id",
        F.col("date").alias("close_date"),
        F.col("current_price").alias("close_price"),
        F.lag("current_price").over(asset_date_window()).alias("previous_price"),
        F.coalesce(
            F.date_sub(F.lead("date").over(asset_date_window()), 1), "date"
        ).alias("valid_until"),
    )
    is_forward_filled = F.col("date") > F.col("close_date")
    return closes.withColumn(
        "date", F.explode(F.sequence("close_date", "valid_until"))
    ).select(
        "id",
        "date",
        "close_price",
        is_forward_filled.alias("carried"),
        F.when(is_forward_filled, 0.0)
        .otherwise(F.col("close_price") / F.col("previous_price") - 1)
        .alias("daily_return"),
    )


def rolling_statistics(silver: DataFrame) -> DataFrame:
    """Compute 7- and 30-calendar-day moving averages of closing prices, and the 30-day volatility of daily returns."""
    window_7d, window_30d = (
        asset_date_window().rangeBetween(1 - days, 0) for days in (7, 30)
    )
    closes = daily_closes(filter_priced_quotes(silver), ["current_price"]).withColumn(
        "daily_return", daily_return()
    )
    return closes.select(
        "id",
        "date",
        F.col("current_price").alias("close_price"),
        F.avg("current_price").over(window_7d).alias("mean_7d"),
        F.avg("current_price").over(window_30d).alias("mean_30d"),
        F.stddev_samp("daily_return").over(window_30d).alias("volatility_30d"),
    )


def worst_drawdowns(silver: DataFrame) -> DataFrame:
    """Compute each asset's maximum drawdown, breaking ties by the earliest peak and trough."""
    prices = keep_last(
        filter_priced_quotes(silver), SNAPSHOT_KEY, ["row_id"], ["current_price"]
    )
    tiebreaker = (-F.unix_micros("last_updated")).alias("earliest_first")
    peak_candidate = F.struct("current_price", tiebreaker, "last_updated")
    with_peaks = (
        OrderedGroups.of(prices, ["id"], ["last_updated"])
        .add(peak=running_max(peak_candidate))
        .to_frame()
    )
    drawdowns = with_peaks.select(
        "id",
        (1 - F.col("current_price") / F.col("peak.current_price")).alias(
            "max_drawdown"
        ),
        F.col("peak.last_updated").alias("peak_at"),
        F.col("peak.current_price").alias("peak_price"),
        F.col("last_updated").alias("trough_at"),
        F.col("current_price").alias("trough_price"),
        tiebreaker,
    )
    return keep_last(drawdowns, ["id"], ["max_drawdown", "earliest_first"]).drop(
        "earliest_first"
    )


def weekly_returns(silver: DataFrame) -> DataFrame:
    """Compute the number of quoted days, closing price, week-on-week return and return rank per asset and ISO week."""
    date = utc_date("last_updated")
    distinct_day_count = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.weekday(date)))
    )
    quotes = filter_priced_quotes(silver).withColumn("monday", F.trunc(date, "week"))
    weekly_closes = keep_last(
        quotes,
        ["id", "monday"],
        QUOTE_ORDER,
        ["current_price"],
        days=distinct_day_count,
    )

    week_window = Window.partitionBy("id").orderBy("monday")
    has_previous_week = F.lag("monday").over(week_window) == F.date_sub("monday", 7)
    weekly_return = F.when(
        has_previous_week,
        F.col("current_price") / F.lag("current_price").over(week_window) - 1,
    )
    weekly_closes = weekly_closes.withColumn(
        "weekly_return", weekly_return
    ).withColumns(
        {
            "ranked": F.col("weekly_return").isNotNull(),
            "best_first": -F.col("weekly_return"),
        }
    )

    # Match SQL RANK(): tied assets share the lowest row number among them.
    by_week = OrderedGroups.of(
        weekly_closes, ["monday", "ranked"], ["best_first", "id"]
    ).add(position=row_number())
    with_positions = by_week.split_groups().add(position_in_tie=row_number()).to_frame()
    return with_positions.select(
        "id",
        iso_year("monday").alias("iso_year"),
        F.weekofyear("monday").alias("week"),
        "days",
        F.col("current_price").alias("close_price"),
        "weekly_return",
        F.when(F.col("ranked"), F.col("position") - F.col("position_in_tie") + 1).alias(
            "return_rank"
        ),
    )


def join_quotes_asof(selections: DataFrame, silver: DataFrame) -> DataFrame:
    """As-of join each selection to its asset's latest quote at or before ``selected_at``.

    There is no lookback limit, and unmatched selections get nulls. Quotes and selections are unioned into one
    timeline per asset to avoid joining each selection to every earlier quote.
    """
    selections = selections.withColumn("id", normalize_key("id"))
    quote_events = prefilter_if_broadcastable(
        filter_priced_quotes(silver), selections.select("id")
    ).select(
        "id",
        F.col("last_updated").alias("at"),
        F.lit(False).alias("is_selection"),
        F.col("row_id").alias("event_id"),
        "current_price",
    )
    selection_events = selections.distinct().select(
        "id",
        F.col("selected_at").alias("at"),
        F.lit(True).alias("is_selection"),
        F.col("selection_id").alias("event_id"),
    )
    events = union_all([quote_events, selection_events])
    timelines = OrderedGroups.of(events, ["id"], ["at", "is_selection", "event_id"])
    quote = F.when(~F.col("is_selection"), F.struct("at", "event_id", "current_price"))
    return (
        timelines.add(quote=running_max(quote))
        .to_frame()
        .where("is_selection")
        .select(
            F.col("event_id").alias("selection_id"),
            "id",
            F.col("at").alias("selected_at"),
            F.col("quote.at").alias("quoted_at"),
            "quote.current_price",
        )
    )
