"""Deduplication and data quality checks across silver runs, where later runs may repeat or correct earlier rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.instants import utc_date
from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import aggregate_each
from quotelake.silver.cleaning import all_not_null
from quotelake.silver.keys import SNAPSHOT_KEY, quotes

# Each run ingests the previous day, so a snapshot is late if it first arrives at least this many days after its date.
LATE_AFTER_DAYS = 2


def get_latest_snapshots(silver: DataFrame) -> DataFrame:
    """Return the latest full row for each snapshot key, with the row count before deduplication as ``copies``."""
    latest = keep_last(
        quotes(silver), SNAPSHOT_KEY, ["run_date", "row_id"], copies=F.count("*")
    )
    return latest.select(*silver.columns, "copies")


def run_overlap(silver: DataFrame) -> DataFrame:
    """Count each run's rows and snapshots, and how many snapshots are new, seen in earlier runs, or late-arriving."""
    # This aggregation deduplicates to at most one row per snapshot and run.
    run_snapshots = quotes(silver).groupBy(*SNAPSHOT_KEY, "run_date").count()
    is_new = F.col("run_date") == F.min("run_date").over(
        Window.partitionBy(*SNAPSHOT_KEY)
    )
    is_past_cutoff = (
        F.date_diff("run_date", utc_date("last_updated")) >= LATE_AFTER_DAYS
    )
    return (
        run_snapshots.withColumn("is_new", is_new)
        .groupBy("run_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("snapshots"),
            F.count_if("is_new").alias("new_snapshots"),
            F.count_if(~F.col("is_new")).alias("carried_snapshots"),
            F.count_if(F.col("is_new") & is_past_cutoff).alias("late_snapshots"),
        )
    )


def consistency_checks(silver: DataFrame) -> DataFrame:
    """Count ``checked`` and ``failed`` rows per run and ``rule``, skipping rows with a null in the rule's columns."""
    price = F.col("current_price")
    low = F.col("low_24h")
    high = F.col("high_24h")
    # Each predicate evaluates to null if any of its input columns is null.
    violations = {
        "price_positive": price <= 0,
        "volume_not_negative": F.col("total_volume") < 0,
        "low_within_high": low > high,
        "price_within_range": F.when(
            all_not_null(["low_24h", "high_24h"]), (price < low) | (price > high)
        ),
        "price_within_ath": price > F.col("ath"),
        "supply_within_max": F.col("circulating_supply") > F.col("max_supply"),
        "quote_not_future": F.col("last_updated") > F.col("collection_date"),
    }
    counts = {
        rule: {"checked": F.count(expr), "failed": F.count_if(expr)}
        for rule, expr in violations.items()
    }
    return aggregate_each(silver, "rule", counts, by=["run_date"])
