"""Silver jobs and reports over a dataset directory. Jobs write to a new scratch path and return the written rows."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.operators.dedupe import drop_duplicate_rows
from quotelake.operators.frames import small_frame
from quotelake.operators.quantiles import exact_medians
from quotelake.operators.scratch import scratch_path
from quotelake.schemas import MEASURES, RECORD_FIELDS, SILVER_COLUMNS
from quotelake.silver import (
    cleaning,
    history,
    lake,
    profiling,
    quarantine,
    replay,
    stage,
    upsert,
)
from quotelake.silver.keys import quotes
from quotelake.sources.dataset import DEFAULT_RUN_TIME, read_table
from quotelake.sources.run_table import RunTable

MONTH_ENDS = (date(2024, 11, 30), date(2024, 12, 31), date(2025, 1, 31))


def silver_stage(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build and write a silver run from the full bronze history."""
    table = _create_scratch_silver_table(spark)
    stage.run_silver_stage(_documents(spark, data_dir), table, run_time)
    return table.read().select("src_file", "src_pos", *SILVER_COLUMNS)


def silver_run_report(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build and write a silver run, and return its data quality report as one row.

    The full report is logged, including null counts per column and the dates, hours and minutes covered.
    """
    report = stage.run_silver_stage(
        _documents(spark, data_dir), _create_scratch_silver_table(spark), run_time
    )
    metrics = {
        "documents long": report.documents,
        "unreadable_documents long": report.unreadable_documents,
        "rows_before long": report.records,
        "min_timestamp timestamp": report.times.first_quote,
        "max_timestamp timestamp": report.times.last_quote,
        "distinct_timestamps long": report.times.distinct_quotes,
        "fill_value double": report.fill_value,
        "skewness double": report.max_supply_skewness,
        "rows_dropped long": report.rows_dropped,
        "rows_remaining long": report.records - report.rows_dropped,
        "distinct_dates long": len(report.times.dates),
        "distinct_hours long": len(report.times.hours),
        "distinct_minutes long": len(report.times.minutes),
        "time_slots long": report.times.slots,
    }
    schema = StructType.fromDDL(", ".join(metrics))
    return small_frame(
        spark, [dict(zip(schema.names, metrics.values(), strict=True))], schema
    )


def silver_snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Transform the raw records into silver rows without writing them."""
    cleaned = cleaning.clean_records(
        _read_raw_records(spark, data_dir).drop("ingestion_time")
    )
    return cleaning.to_silver(cleaned, run_time)


def silver_backfill(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Backfill past runs using the data available as of each run date."""
    table = _create_scratch_silver_table(spark)
    replay.backfill(_read_typed_records(spark, data_dir), table, run_dates)
    return table.read().select("run_date", "record_id", *RECORD_FIELDS)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver snapshots into a table, upsert the cleaned raw records, and return each row with its ``action``."""
    table = upsert.snapshot_table(spark, scratch_path(spark, "snapshots"))
    upsert.load_snapshots(_read_silver(spark, data_dir), table)
    upsert.upsert_records(
        cleaning.clean_records(_read_raw_records(spark, data_dir)), table
    )
    measures = ["current_price", "market_cap", "total_volume", "max_supply"]
    return table.read().select("id", "last_updated", *measures, "action")


def silver_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Quarantine the records rejected by cleaning and report their null and malformed fields."""
    rejected = quarantine.quarantine_rejects(
        _read_raw_records(spark, data_dir), scratch_path(spark, "quarantine"), run_time
    )
    return rejected.select(
        "record_id", "id", "null_fields", "malformed_fields", "fault_count"
    )


def union_silver_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each run without its all-null measures, then read the partitions back with a unified schema."""
    root = scratch_path(spark, "archive")
    lake.write_archive(_read_silver(spark, data_dir), root)
    return lake.read_archive(spark, root)


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw records using a single-pass approximate median, and flag the imputed rows."""
    typed = _read_typed_records(spark, data_dir)
    flagged = typed.withColumn("filled", F.col("max_supply").isNull())
    cleaned = cleaning.clean(
        flagged, cleaning.median_fill_value(typed, approximate=True)
    )
    return cleaned.select(
        "record_id", "id", "last_updated", "current_price", "filled", "max_supply"
    )


def timestamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range and distinct count of quote timestamps before cleaning."""
    return profiling.quote_time_range(_read_typed_records(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column after casting and before imputation."""
    return profiling.missing_values(_read_typed_records(spark, data_dir))


def imputation_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's skewness and recommend median or mean imputation."""
    return profiling.skewness_by_measure(_read_typed_records(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped, retained and imputed by cleaning."""
    typed = _read_typed_records(spark, data_dir)
    return profiling.summarize_cleaning(typed, cleaning.median_fill_value(typed))


def median_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift in the median fill value and the number of older records each run re-imputes."""
    return replay.fill_value_drift(_read_raw_records(spark, data_dir))


def exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of every measure across all silver runs."""
    return exact_medians(_read_silver(spark, data_dir), MEASURES)


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles of every measure across all silver runs."""
    return profiling.measure_percentiles(_read_silver(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-run and cumulative distinct counts of assets and timestamps to track dimension growth."""
    return profiling.dimension_growth(quotes(_read_silver(spark, data_dir)))


def calendar_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct dates, hours and minutes in each run."""
    return profiling.calendar_coverage(_read_silver(spark, data_dir))


def sorted_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates, hours and minutes in silver, each numbered in ascending order."""
    return profiling.calendar_values(_read_silver(spark, data_dir))


def distinct_time_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct one-minute slots that contain snapshots, numbered by time of day."""
    return profiling.time_slots(_read_silver(spark, data_dir))


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from silver. Copies in different runs are kept because their run timestamps differ."""
    return drop_duplicate_rows(_read_silver(spark, data_dir), "row_id")


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots across runs, keeping the latest record for each asset and timestamp."""
    return history.get_latest_snapshots(_read_silver(spark, data_dir))


def silver_run_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the snapshots in each run that are new, late-arriving or repeated from earlier runs."""
    return history.run_overlap(_read_silver(spark, data_dir))


def quote_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quotes in each run that violate each consistency rule."""
    return history.consistency_checks(_read_silver(spark, data_dir))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_documents", spread=True)


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_records")


def _read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_records(_read_raw_records(spark, data_dir))


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_snapshots")


def _create_scratch_silver_table(spark: SparkSession) -> RunTable:
    return lake.silver_table(spark, scratch_path(spark, "silver"))
