"""Run individual gold stage steps on a dataset folder, to trace where a row is changed or dropped."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.text import strip
from quotelake.gold import star
from quotelake.gold.runs import GoldLake
from quotelake.gold.stage import run_gold_stage
from quotelake.operators.frames import union_all
from quotelake.operators.scratch import scratch_path
from quotelake.schemas import FACT_COLUMNS, FACT_KEYS, IDENTITY_COLUMNS
from quotelake.silver import keys
from quotelake.sources.dataset import DEFAULT_RUN_DATE, read_table


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop silver rows with a null id, symbol, name or quote timestamp."""
    return keys.fully_keyed(_read_silver(spark, data_dir))


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and lowercase each row's id and symbol."""
    return keys.normalize_codes(_read_silver(spark, data_dir)).select(
        "row_id", "id", "symbol"
    )


def strip_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each name and flag those that change as ``padded``. The default build drops padded rows from the facts."""
    name = strip("name")
    return _read_silver(spark, data_dir).select(
        "row_id", name.alias("name"), (name != F.col("name")).alias("padded")
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct members of both dimensions, each with the row ID of its first appearance."""
    return union_all(_members(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to each dimension's members, starting at 1 in order of first appearance."""
    return union_all(
        star.assign_surrogate_keys(members, "member_key")
        for members in _members(spark, data_dir)
    )


def lookup_crypto_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``crypto_key`` for each fact candidate. Unmatched rows get null."""
    silver = _read_silver(spark, data_dir)
    dim_crypto = star.build_dim_crypto(silver)
    resolved = star.with_crypto_key(
        star.build_fact_candidates(silver),
        dim_crypto,
        keys.get_normalized_quotes(silver),
    )
    return resolved.select("row_id", *IDENTITY_COLUMNS, "crypto_key")


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up ``date_key`` for each fact candidate."""
    silver = _read_silver(spark, data_dir)
    resolved = star.with_date_key(
        star.build_fact_candidates(silver), star.build_dim_date(silver), silver
    )
    return resolved.select("row_id", "last_updated", "date_key")


def drop_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop fact candidates with an unresolved dimension key."""
    silver = _read_silver(spark, data_dir)
    resolved = star.resolve_keys(silver, *star.build_dimensions(silver))
    return star.drop_orphans(resolved).select(
        "row_id", "run_date", *IDENTITY_COLUMNS, "last_updated", *FACT_KEYS
    )


def project_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts in their stored schema: keys, measures and the source silver ``row_id``."""
    return star.build_star(_read_silver(spark, data_dir)).facts


def fact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13-column fact table from the default build without writing it."""
    return star.build_star(_read_silver(spark, data_dir)).facts.select(FACT_COLUMNS)


def gold_parquet_sink(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Write the star schema under ``run_date``, then list the runs and row counts in the gold folder."""
    lake = GoldLake(spark, scratch_path(spark, "gold"))
    run_gold_stage(_read_silver(spark, data_dir), lake, run_date)
    return lake.runs().inventory()


def _members(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    silver = _read_silver(spark, data_dir)
    members = {
        "dim_crypto": star.asset_members(silver),
        "dim_date": star.timestamp_members(silver),
    }
    return [
        df.select(F.lit(name).alias("dimension"), "*") for name, df in members.items()
    ]


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_snapshots")
