"""Streaming jobs on raw data: parse newly landed documents into typed records, and monitor data quality."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.bronze.documents import extract_raw_records
from quotelake.functions.instants import SECONDS_PER_DAY, utc_date
from quotelake.session import build_isolated_session
from quotelake.silver.cleaning import (
    IMPUTED_FIELD,
    REQUIRED_FIELDS,
    truncate_rank,
    all_not_null,
    cast_records,
)
from quotelake.sources.partitioned_table import PartitionedTable
from quotelake.streaming.runner import start_available_now

LATE_AFTER_MICROS = SECONDS_PER_DAY * 1_000_000
STATE_PARTITIONS = 4


def append_typed_records(
    documents: DataFrame, table_path: str, checkpoint_path: str
) -> DataFrame:
    """Append the typed records from new bronze documents exactly once, and return the table.

    Nothing is imputed or dropped here, because the median used for cleaning changes as new data arrives.
    """
    records = truncate_rank(cast_records(extract_raw_records(documents)))
    writer = records.writeStream.format("parquet").option("path", table_path)
    start_available_now(writer, checkpoint_path).awaitTermination()
    return documents.sparkSession.read.schema(records.schema).parquet(table_path)


def monitor_quality(
    spark: SparkSession,
    read_stream: Callable[[SparkSession], DataFrame],
    table_path: str,
    checkpoint_path: str,
) -> DataFrame:
    """Maintain hourly counts of total, incomplete, late and future-dated records, and return the table.

    The state and the table have one row per hour, so they stay small without a watermark and are rewritten in full.
    A query keeps one state store per shuffle partition, so a cluster's thousands would be mostly empty.
    ``read_stream`` is therefore called with an isolated session that has only a few shuffle partitions.
    """
    raw_df = read_stream(
        build_isolated_session(
            spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
        )
    )
    ingestion_lag_micros = F.unix_micros("ingestion_time") - F.unix_micros(
        "last_updated"
    )
    hourly_counts = (
        cast_records(raw_df)
        .groupBy(F.window("ingestion_time", "1 hour")["start"].alias("window_start"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(~all_not_null(REQUIRED_FIELDS)).alias("incomplete"),
            F.count_if(F.col(IMPUTED_FIELD).isNull()).alias("missing_max_supply"),
            F.count_if(ingestion_lag_micros > LATE_AFTER_MICROS).alias("late"),
            F.count_if(ingestion_lag_micros < 0).alias("future"),
        )
    )
    counts_with_year = hourly_counts.withColumn(
        "year", F.year(utc_date("window_start"))
    )
    table = PartitionedTable(spark, table_path, counts_with_year.schema, ["year"])
    writer = counts_with_year.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace_partitions(batch_df)
    )
    start_available_now(writer, checkpoint_path).awaitTermination()
    return table.read().drop("year")
