"""Incremental dimension loads that keep surrogate keys stable across runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.gold.star import asset_members, assign_surrogate_keys
from quotelake.operators.guards import require_unique
from quotelake.operators.writing import writer
from quotelake.schemas import IDENTITY_COLUMNS, build_schema

_STORED_ASSETS_SCHEMA = build_schema("crypto_key", *IDENTITY_COLUMNS)


def get_latest_build(dimension_runs: DataFrame) -> DataFrame:
    """Return the dimension rows for the latest run date, whether or not that run has facts."""
    latest_run_date = dimension_runs.agg(F.max("run_date")).first()[0]
    return dimension_runs.where(F.col("run_date") == F.lit(latest_run_date)).drop(
        "run_date"
    )


def deduplicate_members(
    dimension: DataFrame, natural_key: Sequence[str], key: str
) -> DataFrame:
    """Keep the lowest surrogate key per natural key, since duplicates in an external dimension would fan out joins."""
    return dimension.groupBy(*natural_key).agg(F.min(key).alias(key))


def next_surrogate_key(dimension: DataFrame, key: str) -> int:
    """Return the maximum surrogate key plus one, or 1 if the dimension is empty."""
    return (dimension.agg(F.max(key)).first()[0] or 0) + 1


def build_new_members(
    members: DataFrame,
    dimension: DataFrame,
    natural_key: Sequence[str],
    key: str,
    start: int,
) -> DataFrame:
    """Return the members missing from the dimension, with keys from ``start`` in order of first appearance."""
    return assign_surrogate_keys(
        members.join(dimension.select(*natural_key), list(natural_key), "left_anti"),
        key,
        start,
    )


def initialize_assets(dim_crypto: DataFrame, path: str) -> None:
    """Write the initial asset dimension. Fails if one already exists, since its keys may be in use."""
    writer(dim_crypto.select(_STORED_ASSETS_SCHEMA.names)).parquet(path)


def read_assets(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored asset dimension."""
    return spark.read.schema(_STORED_ASSETS_SCHEMA).parquet(path)


def merge_assets(silver: DataFrame, path: str) -> DataFrame:
    """Append new assets from silver to the stored dimension and return all rows, flagging inserts with ``is_new``."""
    existing = read_assets(silver.sparkSession, path)
    first_new_key = next_surrogate_key(existing, "crypto_key")
    new_assets = build_new_members(
        asset_members(silver), existing, IDENTITY_COLUMNS, "crypto_key", first_new_key
    )
    writer(new_assets.select(_STORED_ASSETS_SCHEMA.names)).parquet(path, mode="append")

    merged = read_assets(silver.sparkSession, path)
    require_unique(merged, "crypto_key")
    return merged.withColumn("is_new", F.col("crypto_key") >= first_new_key)
