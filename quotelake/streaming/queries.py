"""Streaming jobs over a dataset directory. Each starts in a new scratch location and processes all available data."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelake.gold.stable_keys import get_latest_build
from quotelake.gold.star import join_dimensions
from quotelake.operators.scratch import scratch_path
from quotelake.schemas import IDENTITY_COLUMNS, MEASURES
from quotelake.sources.dataset import DEFAULT_RUN_DATE, read_table, stream_table
from quotelake.streaming import landing, loading, snapshots
from quotelake.warehouse.tables import INCREMENTAL_LAYOUT, create_scratch_warehouse


def incremental_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each bronze document exactly once and return the typed records."""
    documents = stream_table(spark, data_dir, "bronze_documents", spread=True)
    return landing.append_typed_records(documents, *_new_scratch_paths(spark))


def stream_warehouse_load(
    spark: SparkSession, data_dir: str, load_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Incrementally load new bronze documents directly into the warehouse and return the stored facts."""
    warehouse = create_scratch_warehouse(spark, INCREMENTAL_LAYOUT)
    documents = stream_table(spark, data_dir, "bronze_documents")
    loading.load_new_documents(
        documents, warehouse, scratch_path(spark, "stream-progress"), load_date
    )
    return join_dimensions(warehouse.star()).select(
        *IDENTITY_COLUMNS, "timestamp", *MEASURES
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of landing records with missing values, and of late or future-dated quotes."""
    stream_factory = partial(stream_table, data_dir=data_dir, name="market_records")
    return landing.monitor_quality(spark, stream_factory, *_new_scratch_paths(spark))


def stream_dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver quotes, dropping redeliveries but keeping corrections."""
    return snapshots.append_distinct_quotes(
        stream_table(spark, data_dir, "silver_snapshots"), *_new_scratch_paths(spark)
    )


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each asset."""
    return snapshots.maintain_current_quotes(
        stream_table(spark, data_dir, "silver_snapshots"), *_new_scratch_paths(spark)
    )


def stream_daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OHLC candles for each asset, accounting for late rows and corrections."""
    return snapshots.maintain_daily_candles(
        stream_table(spark, data_dir, "silver_snapshots"), *_new_scratch_paths(spark)
    )


def stream_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each silver row's surrogate key in the latest asset dimension, marking unmatched rows as orphans."""
    silver = stream_table(spark, data_dir, "silver_snapshots")
    dim_crypto = get_latest_build(read_table(spark, data_dir, "gold_dim_crypto"))
    routed_df = snapshots.route_by_asset_key(
        silver, dim_crypto, *_new_scratch_paths(spark)
    )
    return routed_df.select(
        "row_id", "id", "last_updated", "current_price", "crypto_key", "status"
    )


def _new_scratch_paths(spark: SparkSession) -> tuple[str, str]:
    return scratch_path(spark, "stream-table"), scratch_path(spark, "stream-progress")
