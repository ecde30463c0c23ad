"""Gold jobs and reports for a dataset directory. Jobs write to a new scratch location and return the written data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.gold import audit, natural_star, stable_keys, star
from quotelake.gold.runs import GoldLake, GoldRuns
from quotelake.gold.stage import run_gold_stage
from quotelake.gold.trace import trace_records
from quotelake.operators.scratch import scratch_path
from quotelake.schemas import FACT_COLUMNS, IDENTITY_COLUMNS
from quotelake.sources.dataset import DEFAULT_RUN_DATE, read_table


def gold_star(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build and write the star schema from all silver runs, and return the stored facts joined to their dimensions."""
    lake = GoldLake(spark, scratch_path(spark, "gold"))
    run_gold_stage(_read_silver(spark, data_dir), lake, run_date)
    return star.join_dimensions(lake.runs().run(run_date)).select(
        *FACT_COLUMNS, *IDENTITY_COLUMNS, "timestamp"
    )


def dim_crypto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the asset dimension with consecutive, deterministic surrogate keys."""
    return star.build_dim_crypto(_read_silver(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension: one row per timestamp, with calendar columns and consecutive surrogate keys."""
    return star.build_dim_date(_read_silver(spark, data_dir))


def fact_snapshot_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build exactly one fact per asset and timestamp. An unresolved key raises an error instead of dropping the row."""
    return star.build_star(_read_silver(spark, data_dir), lossless=True).facts.select(
        FACT_COLUMNS
    )


def documented_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the natural-key star schema, and return the stored facts joined to their dimensions."""
    tables = natural_star.build_natural_star(_read_silver(spark, data_dir))
    return natural_star.join_natural_star(
        natural_star.write_natural_star(tables, scratch_path(spark, "natural-star"))
    )


def dim_crypto_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest asset dimension and merge in new assets from silver, preserving existing surrogate keys."""
    path = scratch_path(spark, "assets")
    stable_keys.initialize_assets(
        stable_keys.get_latest_build(read_table(spark, data_dir, "gold_dim_crypto")),
        path,
    )
    return stable_keys.merge_assets(_read_silver(spark, data_dir), path)


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per silver run that the gold build drops because of an unresolved key."""
    return audit.count_orphans_by_run(_read_silver(spark, data_dir))


def stage_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for each stage, from the raw records to the gold tables."""
    return audit.compute_stage_shapes(read_table(spark, data_dir, "market_records"))


def bronze_to_gold_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each bronze record's lineage: the keys of the resulting fact, or the reason it was dropped."""
    return trace_records(read_table(spark, data_dir, "bronze_documents"))


def gold_latest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gold runs and flag the latest complete one."""
    return GoldRuns.of_dataset(spark, data_dir).inventory()


def gold_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity and grain of every gold run."""
    return audit.check_integrity_by_run(GoldRuns.of_dataset(spark, data_dir).tables)


def gold_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report surrogate key changes between the last two builds of the asset dimension."""
    return audit.detect_key_drift(read_table(spark, data_dir, "gold_dim_crypto"))


def gold_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshot changes per asset between the last two complete gold runs."""
    runs = GoldRuns.of_dataset(spark, data_dir)
    new_date, old_date = [*runs.complete_dates(most=2), None, None][:2]
    return audit.diff_runs(runs.run(old_date), runs.run(new_date))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of both the time dimension and the fact table from the latest complete run."""
    return audit.preview(GoldRuns.of_dataset(spark, data_dir).latest())


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_snapshots")
