"""Daily mean and standard deviation of 24-hour price changes, with outliers removed by sigma clipping."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from quotelake.functions.instants import utc_date
from quotelake.functions.statistics import has_multiple_values
from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import small_frame
from quotelake.operators.scratch import checkpoint
from quotelake.schemas import build_schema
from quotelake.silver.keys import SNAPSHOT_KEY, quotes

# Prevents rounding error from clipping a value exactly on a bound, e.g. one outlier alongside nine equal values.
_BOUNDS_TOLERANCE_FACTOR = 1 + 1e-12
_BOUNDS_SCHEMA = build_schema(
    "date",
    value_count=LongType(),
    rounds=IntegerType(),
    low=DoubleType(),
    high=DoubleType(),
)


def clipped_daily_changes(silver: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute the daily mean and standard deviation of 24-hour changes after iterative sigma clipping.

    Clipping repeats until all remaining values are within ``sigmas`` standard deviations of their mean. A day's
    retained values always form an interval, so each iteration only broadcasts two bounds and collects one summary
    row per day. The values are shuffled once, and days that have converged are skipped.
    """
    changes = (
        quotes(silver)
        .withColumnRenamed("price_change_percentage_24h", "change")
        .dropna(subset="change")
    )
    deduplicated = keep_last(changes, SNAPSHOT_KEY, ["row_id"], ["change"])
    dated_changes = checkpoint(
        deduplicated.select(utc_date("last_updated").alias("date"), "change")
    )

    daily_stats = _compute_daily_stats(dated_changes).collect()
    bounds_by_date = {
        row.date: {
            "date": row.date,
            "value_count": row.kept_count,
            "rounds": 0,
            "low": -math.inf,
            "high": math.inf,
        }
        for row in daily_stats
    }
    while updated_bounds := {
        row.date: bounds
        for row in daily_stats
        if (bounds := _tighten_bounds(bounds_by_date[row.date], row, sigmas))
    }:
        bounds_by_date |= updated_bounds
        daily_stats = _compute_daily_stats(
            _filter_within_bounds(dated_changes, updated_bounds)
        ).collect()

    return _compute_daily_stats(
        _filter_within_bounds(dated_changes, bounds_by_date), "value_count", "rounds"
    ).select(
        "date",
        "value_count",
        "kept_count",
        "rounds",
        "mean_change_pct",
        "stddev_change_pct",
    )


def _compute_daily_stats(changes: DataFrame, *extra_group_columns: str) -> DataFrame:
    return changes.groupBy("date", *extra_group_columns).agg(
        F.count("*").alias("kept_count"),
        F.avg("change").alias("mean_change_pct"),
        F.when(has_multiple_values("change"), F.stddev_pop("change"))
        .otherwise(0.0)
        .alias("stddev_change_pct"),
        F.min("change").alias("lowest"),
        F.max("change").alias("highest"),
    )


def _tighten_bounds(bounds: dict, stats: Row, sigmas: float) -> dict | None:
    """Return a day's clipping bounds for the next iteration, or None if no more values would be removed."""
    max_deviation = sigmas * stats.stddev_change_pct * _BOUNDS_TOLERANCE_FACTOR
    low = stats.mean_change_pct - max_deviation
    high = stats.mean_change_pct + max_deviation
    if max_deviation > 0 and (stats.lowest < low or stats.highest > high):
        new_bounds = {"low": max(low, bounds["low"]), "high": min(high, bounds["high"])}
        return bounds | new_bounds | {"rounds": bounds["rounds"] + 1}
    return None


def _filter_within_bounds(changes: DataFrame, bounds_by_date: dict) -> DataFrame:
    daily_bounds = small_frame(
        changes.sparkSession, bounds_by_date.values(), _BOUNDS_SCHEMA
    )
    return changes.join(F.broadcast(daily_bounds), "date").where(
        F.col("change").between(F.col("low"), F.col("high"))
    )
