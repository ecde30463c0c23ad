"""Incremental warehouse loads. The warehouse must use ``INCREMENTAL_LAYOUT``.

The fact table and time dimension are partitioned by date, and a load reads only the dates present in its input.
Every step compares against stored data, so a load is idempotent and can be retried after a failure at any point.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.instants import calendar_columns, utc_date
from quotelake.gold.stable_keys import (
    build_new_members,
    next_surrogate_key,
    deduplicate_members,
)
from quotelake.gold.star import (
    Star,
    asset_members,
    fail_on_orphans,
    timestamp_members,
    join_dimensions,
    with_crypto_key,
    with_date_key,
)
from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import empty_frame, union_all
from quotelake.operators.guards import require_star_integrity
from quotelake.operators.lookup import KeySample
from quotelake.operators.parallel import run_concurrently
from quotelake.operators.scratch import scratch_table
from quotelake.operators.writing import writer
from quotelake.schemas import FACT_KEYS, IDENTITY_COLUMNS, RECORD_FIELDS
from quotelake.silver.keys import SNAPSHOT_KEY, get_normalized_quotes
from quotelake.sources import filesystem
from quotelake.warehouse.tables import (
    DELIVERY_ORDER_COLUMNS,
    DIM_CRYPTO,
    DIM_DATE,
    FACTS,
    KEY_MARKS,
    Warehouse,
)

logger = logging.getLogger(__name__)


def initial_load(star: Star, warehouse: Warehouse) -> None:
    """Create the tables and load them from a gold run, excluding orphaned facts."""
    warehouse.create_tables()
    warehouse.overwrite(KEY_MARKS, _get_max_date_key(star.dim_date))
    facts = join_dimensions(star).withColumn("quote_date", utc_date("timestamp"))
    dim_date = star.dim_date.withColumn("date", utc_date("timestamp"))
    warehouse.refresh(
        Star(star.dim_crypto, dim_date, _align_to_fact_schema(facts, warehouse))
    )


def append_snapshots(
    silver: DataFrame, warehouse: Warehouse, load_date: date
) -> dict[str, int]:
    """Append new silver snapshots, dimensions first, and return the number of rows added per table.

    Existing rows and keys are never modified.
    """
    dates = _collect_distinct_dates(silver)
    incoming_df = keep_last(
        get_normalized_quotes(silver),
        SNAPSHOT_KEY,
        ["row_id"],
        [*RECORD_FIELDS, "row_id"],
    )
    existing_keys = (
        _denormalize_snapshots(read_star_for_dates(warehouse, dates))
        .select(SNAPSHOT_KEY)
        .distinct()
    )
    new_df = scratch_table(
        incoming_df.join(existing_keys, SNAPSHOT_KEY, "left_anti"), "missing-snapshots"
    )

    appended_counts = _append_dimension_rows(new_df, warehouse, dates)
    appended_counts[FACTS] = warehouse.append(
        FACTS, _build_keyed_facts(new_df, warehouse, dates, load_date)
    )
    logger.info("Appended %s", appended_counts)
    return appended_counts


def merge_deliveries(
    records: DataFrame, warehouse: Warehouse, load_date: date, journal_dir: str
) -> None:
    """Upsert each snapshot's latest delivery by document name, ingestion time and position, not by arrival order.

    Only date partitions containing a corrected fact are rewritten. The rewrite is not atomic, so the replacement facts
    are first staged in ``journal_dir``, which lets the next call complete an interrupted rewrite.
    """
    _complete_pending_rewrite(warehouse, journal_dir)
    dates = _collect_distinct_dates(records)
    incoming_df = keep_last(
        get_normalized_quotes(records),
        SNAPSHOT_KEY,
        DELIVERY_ORDER_COLUMNS,
        [*RECORD_FIELDS, "row_id", *DELIVERY_ORDER_COLUMNS],
    )
    existing_fact = F.struct(
        F.struct(*DELIVERY_ORDER_COLUMNS).alias("delivery"), *FACT_KEYS
    ).alias("known")
    joined_df = incoming_df.join(
        _denormalize_snapshots(read_star_for_dates(warehouse, dates)).select(
            *SNAPSHOT_KEY, existing_fact
        ),
        SNAPSHOT_KEY,
        "left",
    )
    should_upsert = F.col("known").isNull() | (
        F.struct(*DELIVERY_ORDER_COLUMNS) > F.col("known.delivery")
    )
    changes = scratch_table(joined_df.where(should_upsert), "changed-snapshots")

    _append_dimension_rows(changes, warehouse, dates)
    # row_id only orders records within a single call, so it is not persisted.
    facts = _build_keyed_facts(changes, warehouse, dates, load_date).withColumn(
        "row_id", F.lit(None).cast("long")
    )
    corrections = changes.where(F.col("known").isNotNull())
    if corrected_dates := _collect_distinct_dates(corrections):
        needs_rewrite = (
            F.col("quote_date").isin(corrected_dates)
            if warehouse.partition_column(FACTS)
            else F.lit(True)
        )
        unchanged_facts = (
            warehouse.star()
            .facts.where(needs_rewrite)
            .join(corrections.select("known.*"), FACT_KEYS, "left_anti")
        )
        writer(unchanged_facts.unionByName(facts.where(needs_rewrite))).parquet(
            f"{journal_dir}/facts", mode="overwrite"
        )
        filesystem.set_flag(warehouse.spark, f"{journal_dir}/unfinished", True)
        _complete_pending_rewrite(warehouse, journal_dir)
        facts = facts.where(~needs_rewrite)
    warehouse.append(FACTS, facts)


def read_star_for_dates(warehouse: Warehouse, dates: list[date]) -> Star:
    """Read the star schema with the time dimension and facts filtered to ``dates``."""
    dim_crypto, dim_date, facts = warehouse.star()
    return Star(
        dim_crypto,
        dim_date.where(F.col("date").isin(dates)),
        facts.where(F.col("quote_date").isin(dates)),
    )


def validate(warehouse: Warehouse) -> None:
    """Raise on duplicate dimension keys or orphaned facts. This scans the key columns of the full history."""
    star = warehouse.star()
    require_star_integrity(
        star.facts, {"crypto_key": star.dim_crypto, "date_key": star.dim_date}
    )


def _complete_pending_rewrite(warehouse: Warehouse, journal_dir: str) -> None:
    spark = warehouse.spark
    if filesystem.is_flag_set(spark, f"{journal_dir}/unfinished"):
        warehouse.replace_partitions(
            FACTS,
            spark.read.schema(warehouse.layout[FACTS]).parquet(f"{journal_dir}/facts"),
        )
        filesystem.set_flag(spark, f"{journal_dir}/unfinished", False)


def _collect_distinct_dates(df: DataFrame) -> list[date]:
    return [
        day
        for (day,) in df.select(utc_date("last_updated")).dropna().distinct().collect()
    ]


def _denormalize_snapshots(star: Star) -> DataFrame:
    return join_dimensions(star, ["timestamp"]).withColumnRenamed(
        "timestamp", "last_updated"
    )


def _get_max_date_key(dim_date: DataFrame) -> DataFrame:
    return dim_date.agg(F.max("date_key").alias("date_key"))


def _align_to_fact_schema(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Select the fact table's columns, filling any missing from ``df`` with nulls."""
    schema = warehouse.layout[FACTS]
    return union_all([df, empty_frame(df.sparkSession, schema)]).select(schema.names)


def _append_dimension_rows(
    snapshots: DataFrame, warehouse: Warehouse, dates: list[date]
) -> dict[str, int]:
    star = read_star_for_dates(warehouse, dates)

    def append_assets() -> int:
        first_key = next_surrogate_key(star.dim_crypto, "crypto_key")
        new_assets = build_new_members(
            asset_members(snapshots),
            star.dim_crypto,
            IDENTITY_COLUMNS,
            "crypto_key",
            first_key,
        )
        return warehouse.append(DIM_CRYPTO, new_assets)

    def append_timestamps() -> int:
        first_key = next_surrogate_key(warehouse.table(KEY_MARKS), "DATE_KEY")
        new_timestamps = build_new_members(
            timestamp_members(snapshots),
            star.dim_date,
            ["timestamp"],
            "date_key",
            first_key,
        )
        # Reserve the keys first, so a failure between the two writes leaves a gap rather than duplicate keys.
        warehouse.append(KEY_MARKS, _get_max_date_key(new_timestamps))
        return warehouse.append(
            DIM_DATE, new_timestamps.withColumns(calendar_columns("timestamp"))
        )

    return dict(
        zip(
            (DIM_CRYPTO, DIM_DATE),
            run_concurrently(warehouse.spark, append_assets, append_timestamps),
            strict=True,
        )
    )


def _build_keyed_facts(
    snapshots: DataFrame, warehouse: Warehouse, dates: list[date], load_date: date
) -> DataFrame:
    star = read_star_for_dates(warehouse, dates)
    key_sample = KeySample(snapshots, IDENTITY_COLUMNS, ["last_updated"])
    facts = with_crypto_key(
        snapshots,
        deduplicate_members(star.dim_crypto, IDENTITY_COLUMNS, "crypto_key"),
        key_source=key_sample,
    )
    facts = with_date_key(
        facts,
        deduplicate_members(star.dim_date, ["timestamp"], "date_key"),
        key_source=key_sample,
    )
    date_columns = {
        "appended_on": F.lit(load_date),
        "quote_date": utc_date("last_updated"),
    }
    return _align_to_fact_schema(
        fail_on_orphans(facts).withColumns(date_columns), warehouse
    )
