"""Bronze jobs and reports for a dataset directory. Jobs write to a new scratch location and return what they wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.bronze import documents, responses
from quotelake.bronze.lake import extract_page_number
from quotelake.bronze.stage import land_in_scratch
from quotelake.functions.instants import day_path, folder_date, parse_timestamp
from quotelake.functions.json_text import parse_document
from quotelake.sources.dataset import read_table
from quotelake.sources.market_service import (
    MarketService,
    Transport,
    get_configured_url,
    fetch_pages,
    http_get,
)


def live_market_fetch(
    spark: SparkSession, data_dir: str, transport: Transport = http_get
) -> DataFrame:
    """Refetch every logged USD page and return one row per API call, with its outcome and body.

    Requests go to the public market API unless the session's ``spark.quotelake.marketUrl`` overrides it.
    """
    pages = read_table(spark, data_dir, "api_responses").where(
        F.col("vs_currency") == "usd"
    )
    return responses.classify_responses(
        fetch_pages(
            pages, MarketService(get_configured_url(spark), transport=transport)
        )
    )


def paged_market_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets listed in the recorded API responses for every day, currency and page."""
    return responses.explode_page_listings(_read_responses(spark, data_dir))


def api_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, empty, failed and retried API calls per day."""
    return responses.summarize_daily_outcomes(_read_responses(spark, data_dir))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the recorded pages into a bronze lake, then read back and summarise each document."""
    bronze_docs = land_in_scratch(_read_responses(spark, data_dir)).read()
    return bronze_docs.withColumn(
        "document", parse_document("content", "struct<id: string>")
    ).select(
        day_path(folder_date("object_name")).alias("day_path"),
        extract_page_number().alias("page"),
        parse_timestamp("document.ingestion_time").alias("ingestion_time"),
        F.array_size("document.data").cast("long").alias("record_count"),
        F.element_at("document.data", 1)["id"].alias("first_id"),
        F.element_at("document.data", -1)["id"].alias("last_id"),
    )


def bronze_latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified document and its record count."""
    latest_doc = documents.get_latest_document(
        read_table(spark, data_dir, "bronze_documents")
    )
    return documents.audit_documents(latest_doc).select(
        "object_name", "last_modified", "record_count"
    )


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's parse status, its record count, and whether it is in the correct date partition."""
    return documents.audit_documents(_read_bronze_documents(spark, data_dir)).drop(
        "last_modified"
    )


def bronze_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field name in bronze and whether silver retains it, to detect API schema drift."""
    return documents.field_census(_read_bronze_documents(spark, data_dir))


def json_payload_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record as single-line JSON, preserving source order and all fields."""
    return documents.extract_record_payloads(
        read_table(spark, data_dir, "bronze_documents")
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses", spread=True)


def _read_bronze_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_documents", spread=True)
