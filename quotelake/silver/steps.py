"""Individual silver stage steps run on a dataset directory, for tracing where a record is modified or dropped."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.bronze.documents import extract_raw_records, assign_record_ids
from quotelake.functions.instants import iso_year
from quotelake.operators.scratch import scratch_path
from quotelake.schemas import (
    CALENDAR_COLUMNS,
    IDENTITY_COLUMNS,
    MEASURES,
    RECORD_FIELDS,
    SILVER_COLUMNS,
)
from quotelake.silver import cleaning, lake, profiling, stage
from quotelake.silver.queries import union_silver_runs
from quotelake.sources.dataset import DEFAULT_RUN_TIME, read_table


def union_bronze_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of all bronze documents, without imputing values or dropping rows."""
    records = extract_raw_records(
        read_table(spark, data_dir, "bronze_documents", spread=True)
    )
    return cleaning.truncate_rank(cleaning.cast_records(records))


def source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number bronze records by document and position. This order determines their surrogate keys downstream."""
    return assign_record_ids(read_table(spark, data_dir, "bronze_documents"))


def cast_identity_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ``id``, ``symbol`` and ``name`` to strings. Nulls are preserved so that cleaning drops those records."""
    return _read_typed_records(spark, data_dir).select("record_id", *IDENTITY_COLUMNS)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the 11 measures to numbers. Values that are not finite decimal numbers become null."""
    return _read_typed_records(spark, data_dir).select("record_id", *MEASURES)


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``last_updated`` as a timestamp. Values that are not ISO-8601 date-times become null."""
    return _read_typed_records(spark, data_dir).select("record_id", "last_updated")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the UTC calendar columns from each quote timestamp."""
    return cleaning.with_calendar(_read_typed_records(spark, data_dir)).select(
        "record_id", "timestamp", *CALENDAR_COLUMNS
    )


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote's ISO week with its calendar year and ISO year, which can differ around New Year."""
    calendar_df = cleaning.with_calendar(_read_typed_records(spark, data_dir))
    return calendar_df.select(
        "record_id", "date", "year", iso_year("date").alias("iso_year"), "week"
    )


def sample_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias-corrected skewness of ``max_supply`` before imputation."""
    return profiling.skewness_by_measure(
        _read_typed_records(spark, data_dir), [cleaning.IMPUTED_FIELD]
    ).drop("advice")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ``max_supply``, imputing nulls with the exact median."""
    typed_df = _read_typed_records(spark, data_dir)
    return cleaning.fill_max_supply(
        typed_df, cleaning.median_fill_value(typed_df)
    ).select("record_id", "max_supply")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records whose 15 fields are all non-null after imputation."""
    return cleaning.clean_records(read_table(spark, data_dir, "market_records")).select(
        "record_id", *RECORD_FIELDS
    )


def stamp_collection_date(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each record's ingestion time, with the run time added as ``collection_date``."""
    records = read_table(spark, data_dir, "market_records").select(
        "record_id", "ingestion_time"
    )
    return cleaning.with_collection_date(records, run_time)


def silver_parquet_sink(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build silver rows from the raw records, write them to their run date partition, and read them back."""
    table = lake.silver_table(spark, scratch_path(spark, "silver"))
    stage.run_silver_stage_on_records(
        read_table(spark, data_dir, "market_records"), table, run_time
    )
    return table.read().select("run_date", "record_id", *SILVER_COLUMNS)


def silver_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the date-partitioned silver Parquet table and return each run's row count and quote timestamp range."""
    return (
        union_silver_runs(spark, data_dir)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("last_updated").alias("first_quote"),
            F.max("last_updated").alias("last_quote"),
        )
    )


def _read_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_records(read_table(spark, data_dir, "market_records"))
