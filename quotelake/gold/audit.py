"""Data quality checks and comparisons for gold runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.functions.statistics import sum_or_zero
from quotelake.functions.text import normalize_key, strip
from quotelake.gold.snapshots import build_snapshots
from quotelake.gold.star import (
    Star,
    asset_members,
    timestamp_members,
    resolution_counts,
    resolve_keys,
)
from quotelake.operators.frames import aggregate_each, union_all
from quotelake.operators.guards import count_rows_per_key
from quotelake.schemas import FACT_KEYS, IDENTITY_COLUMNS, MEASURES, RECORD_FIELDS
from quotelake.silver.cleaning import (
    IMPUTED_FIELD,
    complete_records,
    median_fill_value,
    cast_records,
)

PREVIEW_ROWS = 5


def count_orphans_by_run(silver: DataFrame) -> DataFrame:
    """Count the rows per silver run that a gold build would drop because a dimension lookup fails."""
    # Only the existence of a match matters, so there is no need to generate real surrogate keys.
    assets = asset_members(silver).withColumnRenamed("first_row", "crypto_key")
    timestamps = timestamp_members(silver).withColumnRenamed("first_row", "date_key")
    return (
        resolve_keys(silver, assets, timestamps)
        .groupBy("run_date")
        .agg(*resolution_counts())
    )


def compute_stage_shapes(raw: DataFrame) -> DataFrame:
    """Compute each stage's row and column counts from the raw records, without building or writing the tables."""

    def build_shape(row_count: Column, columns: list[str]) -> dict[str, Column]:
        return {"row_count": row_count, "column_count": F.lit(len(columns))}

    typed = cast_records(raw)
    record_counts = (
        complete_records(typed, median_fill_value(typed))
        .groupBy(*RECORD_FIELDS)
        .count()
    )
    asset_count = F.count_distinct(
        normalize_key("id"), normalize_key("symbol"), strip("name")
    )
    downstream_shapes = {
        "silver": build_shape(sum_or_zero("count"), schemas.SILVER_COLUMNS),
        "gold_input": build_shape(F.count("*"), schemas.SILVER_COLUMNS),
        "dim_crypto": build_shape(asset_count, schemas.DIM_CRYPTO_COLUMNS),
        "dim_date": build_shape(
            F.count_distinct("last_updated"), schemas.DIM_DATE_COLUMNS
        ),
        "fact_crypto_snapshot": build_shape(
            F.count_if(F.col("name") == strip("name")), schemas.FACT_COLUMNS
        ),
    }
    raw_shape = aggregate_each(
        raw, "stage", {"raw": build_shape(F.count("*"), RECORD_FIELDS)}
    )
    return raw_shape.union(aggregate_each(record_counts, "stage", downstream_shapes))


def check_integrity_by_run(tables: Star) -> DataFrame:
    """Count orphaned facts, facts with duplicate key pairs, and unreferenced dimension rows per run."""

    def check_foreign_key(
        dimension: DataFrame, key: str, unused_alias: str
    ) -> DataFrame:
        return count_rows_per_key(tables.facts, dimension, ["run_date", key]).select(
            "run_date",
            F.when(F.col("members") == 0, F.col("facts")).alias(f"unknown_{key}"),
            F.when(F.col("facts") == 0, F.col("members")).alias(unused_alias),
        )

    key_counts = tables.facts.groupBy("run_date", *FACT_KEYS).count()
    check_results = union_all(
        [
            key_counts.select(
                "run_date",
                F.col("count").alias("fact_rows"),
                (F.col("count") - 1).alias("repeated_facts"),
            ),
            check_foreign_key(tables.dim_crypto, "crypto_key", "unused_assets"),
            check_foreign_key(tables.dim_date, "date_key", "unused_instants"),
        ]
    )
    metric_names = [
        "fact_rows",
        "unknown_crypto_key",
        "unknown_date_key",
        "repeated_facts",
    ]
    metric_names += ["unused_assets", "unused_instants"]
    return check_results.groupBy("run_date").agg(
        *[sum_or_zero(name).alias(name) for name in metric_names]
    )


def detect_key_drift(dim_crypto_runs: DataFrame) -> DataFrame:
    """Compare each asset's surrogate key across the last two dimension builds: added, removed, stable or moved."""
    latest_runs = (
        dim_crypto_runs.select("run_date")
        .distinct()
        .orderBy(F.desc("run_date"))
        .take(2)
    )
    new_run, old_run = (
        [F.lit(run.run_date) for run in latest_runs] + [F.lit(None)] * 2
    )[:2]
    old_key = F.col("old_key")
    new_key = F.col("new_key")
    status = (
        F.when(old_key.isNull(), "added")
        .when(new_key.isNull(), "removed")
        .when(old_key == new_key, "stable")
    )
    return (
        dim_crypto_runs.where(F.col("run_date").isin(old_run, new_run))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.min(F.when(F.col("run_date") == old_run, F.col("crypto_key"))).alias(
                "old_key"
            ),
            F.min(F.when(F.col("run_date") == new_run, F.col("crypto_key"))).alias(
                "new_key"
            ),
        )
        .withColumn("status", status.otherwise("moved"))
    )


def diff_runs(old: Star, new: Star) -> DataFrame:
    """Count each asset's added, removed, revised, refilled and unchanged snapshots between ``old`` and ``new``.

    Snapshots are joined on id and timestamp, since surrogate keys differ between runs. Refilled snapshots differ only
    in the imputed ``max_supply`` column.
    """
    reported_measures = [name for name in MEASURES if name != IMPUTED_FIELD]

    def select_measures(star: Star, alias: str) -> DataFrame:
        values = F.struct(
            F.struct(*reported_measures).alias("quoted"),
            F.col(IMPUTED_FIELD).alias("filled"),
        )
        return build_snapshots(star, with_names=False).select(
            "id", "timestamp", values.alias(alias)
        )

    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old.quoted") != F.col("new.quoted"), "revised")
        .when(~F.col("old.filled").eqNullSafe(F.col("new.filled")), "refilled")
        .otherwise("unchanged")
    )
    change_types = ("added", "removed", "revised", "refilled", "unchanged")
    return (
        select_measures(old, "old")
        .join(select_measures(new, "new"), ["id", "timestamp"], "full")
        .select("id", change.alias("change"))
        .groupBy("id")
        .agg(
            *[
                F.count_if(F.col("change") == change_type).alias(change_type)
                for change_type in change_types
            ]
        )
    )


def preview(star: Star, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` rows of both the time dimension and the fact table in one DataFrame."""

    def head(
        table: DataFrame, table_name: str, order_by: str, columns: list[str]
    ) -> DataFrame:
        position = F.row_number().over(Window.orderBy(order_by))
        first_rows = table.orderBy(order_by).limit(num_rows)
        return first_rows.select(
            F.lit(table_name).alias("table_name"), position.alias("position"), *columns
        )

    fact_columns = [*FACT_KEYS, "current_price", "market_cap", "total_volume"]
    dim_date_preview = head(
        star.dim_date, "dim_date", "date_key", ["date_key", "timestamp", "date"]
    )
    return union_all(
        [
            dim_date_preview,
            head(star.facts, "fact_crypto_snapshot", "row_id", fact_columns),
        ]
    )
