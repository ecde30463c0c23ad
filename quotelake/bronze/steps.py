"""Individual ingestion and unnesting steps on a dataset directory, for tracing where a record is changed or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.bronze import documents, responses
from quotelake.bronze.lake import build_envelope
from quotelake.bronze.stage import land_in_scratch
from quotelake.functions.instants import day_path, folder_date, utc_date
from quotelake.sources.dataset import read_table


def bronze_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze documents for the latest usable USD pages without writing them."""
    pages = responses.get_latest_usable_pages(
        _read_responses(spark, data_dir).where(F.col("vs_currency") == "usd")
    )
    return pages.select(
        day_path("request_date").alias("day_path"),
        "page",
        build_envelope().alias("content"),
    )


def bronze_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded pages and report document and byte counts per date partition."""
    return (
        land_in_scratch(_read_responses(spark, data_dir))
        .read()
        .groupBy(day_path(folder_date("object_name")).alias("day_path"))
        .agg(
            F.count("*").alias("documents"),
            F.sum(F.octet_length("content")).alias("bytes"),
        )
    )


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded pages, scan the lake recursively, and return each record's identifying columns."""
    records = documents.extract_raw_records(
        land_in_scratch(_read_responses(spark, data_dir)).read()
    )
    return records.select("src_file", "src_pos", "ingestion_time", "id", "last_updated")


def partition_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's partition date with its last-modified date to detect late rewrites."""
    modified_date = utc_date("last_modified")
    return read_table(spark, data_dir, "bronze_documents").select(
        "object_name",
        folder_date("object_name").alias("folder_date"),
        day_path(modified_date).alias("modified_path"),
        F.date_diff(modified_date, folder_date("object_name")).alias("days_late"),
    )


def bronze_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record, with its source file, position and raw field names."""
    records = documents.unnest_records(_read_bronze_documents(spark, data_dir))
    return records.select(
        "src_file",
        "src_pos",
        F.array_join(F.map_keys("record"), ",").alias("field_names"),
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's field names in lower case, with spaces replaced by underscores."""
    records = documents.unnest_records(_read_bronze_documents(spark, data_dir))
    field_names = F.array_join(documents.normalized_field_names(), ",")
    return records.select("src_file", "src_pos", field_names.alias("field_names"))


def project_market_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each record onto the 15 retained fields, leaving the values as strings."""
    return documents.extract_raw_records(_read_bronze_documents(spark, data_dir))


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses", spread=True)


def _read_bronze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_documents", spread=True)
