"""Readers for a dataset: a directory with an extract of each layer as ``<table>.parquet`` (a file or a directory).

The functions in each package's ``queries`` module take a dataset directory and run one report or job on it.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas

TABLES = {
    "api_responses": schemas.API_RESPONSES,
    "bronze_documents": schemas.BRONZE_DOCUMENTS,
    "market_records": schemas.MARKET_RECORDS,
    "silver_snapshots": schemas.SILVER_SNAPSHOTS,
    "gold_dim_crypto": schemas.GOLD_DIM_CRYPTO,
    "gold_dim_date": schemas.GOLD_DIM_DATE,
    "gold_facts": schemas.GOLD_FACTS,
    "asset_selections": schemas.ASSET_SELECTIONS,
    "dashboard_filters": schemas.DASHBOARD_FILTERS,
}

# Dataset jobs default to a fixed run time so that their results are reproducible.
DEFAULT_RUN_TIME = datetime(2025, 2, 14, tzinfo=UTC)
DEFAULT_RUN_DATE = DEFAULT_RUN_TIME.date()

# Cap the micro-batch size so that a stream interrupted while processing a backlog loses little work.
MAX_BATCH_BYTES = 2**40


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a dataset table with its declared schema.

    A few megabytes of Parquet can hold JSON that takes minutes to parse. With ``spread``, a table with fewer input
    splits than the cluster has cores is repartitioned across all cores; larger tables are left unchanged.
    """
    df = spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    return _repartition_if_needed(df, df) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a dataset table as a file stream. See :func:`read_table`."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    # Braces make the path a glob, which the file source accepts for both a single file and a directory.
    stream_df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        _repartition_if_needed(stream_df, read_table(spark, data_dir, name))
        if spread
        else stream_df
    )


def _repartition_if_needed(df: DataFrame, scan_df: DataFrame) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if scan_df.rdd.getNumPartitions() < parallelism
        else df
    )
