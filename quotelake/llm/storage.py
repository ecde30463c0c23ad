"""Intermediate tables of jobs with several large steps, on the storage that ``spark.checkpoint.dir`` names."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from quotelake.operators.scratch import scratch_path
from quotelake.operators.writing import writer
from quotelake.session import temporary_settings

# Shuffle files are not read again once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# A row can be several megabytes, so check page sizes as often as every row and keep row groups small for readers.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 100,
}
MAX_BUCKETS = 100_000
MAX_BROADCAST_ROWS = 500_000


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    return writer(df).format("parquet").options(compression="zstd", **_WIDE_ROW_OPTIONS)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to shared storage and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        _parquet_writer(df).save(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a materialized table of short join keys if it has few rows; otherwise leave it to a shuffle join."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def partition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition ``df`` by ``shard`` to match the bucketing of :func:`materialize_shards`."""
    return df.repartition(min(n_shards, MAX_BUCKETS), "shard")


def materialize_shards(df: DataFrame, label: str, n_shards: int) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``shard`` so that later stages can group by it without a shuffle."""
    spark = df.sparkSession
    name = f"{label}_{uuid.uuid4().hex}"
    with temporary_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        _parquet_writer(df).bucketBy(min(n_shards, MAX_BUCKETS), "shard").saveAsTable(
            name, path=scratch_path(spark, label)
        )
    bucketed = spark.table(name)
    # Safe to drop: the DataFrame retains the bucketing metadata, and an external table's files are not deleted.
    spark.sql(f"DROP TABLE {name}")
    return bucketed
