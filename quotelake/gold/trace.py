"""Record-level lineage from bronze to gold, to explain why a quote is or is not on a dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import ValidationError
from quotelake.functions.text import strip
from quotelake.gold.star import build_star, with_crypto_key, with_date_key
from quotelake.operators.dedupe import drop_duplicate_rows
from quotelake.operators.frames import union_all
from quotelake.operators.guards import require_non_empty
from quotelake.operators.scratch import scratch_table
from quotelake.schemas import FACT_KEYS, RECORD_FIELDS
from quotelake.silver import cleaning
from quotelake.silver.keys import normalize_identity
from quotelake.silver.stage import parse_records_with_ids


def trace_records(documents: DataFrame) -> DataFrame:
    """Return each bronze record's source file and position, its outcome (``fate``) and its dimension keys.

    The outcome is the first that applies: ``incomplete`` (keys are null), ``repeat`` (duplicate of an earlier record),
    ``orphan`` (its untrimmed name matches no asset) or ``fact``. Fails if there are no documents, or if the records
    labelled ``fact`` do not reconcile exactly with the facts of a gold build.
    """
    parsed = parse_records_with_ids(
        require_non_empty(documents, "bronze documents")
    ).withColumnRenamed("record_id", "row_id")
    fill_value = cleaning.median_fill_value(parsed)
    complete = scratch_table(
        cleaning.complete_records(parsed, fill_value), "complete-records"
    )
    silver = complete.select("row_id", *RECORD_FIELDS)
    star = build_star(silver)

    deduplicated_ids = drop_duplicate_rows(silver, "row_id").select(
        "row_id", F.lit(True).alias("original")
    )
    outcome = (
        F.when(F.col("original").isNull(), "repeat")
        .when(F.col("name") != strip("name"), "orphan")
        .otherwise("fact")
    )
    classified = normalize_identity(
        complete.join(deduplicated_ids, "row_id", "left").withColumn("fate", outcome)
    )
    key_source = normalize_identity(silver)
    resolved = with_date_key(
        with_crypto_key(classified, star.dim_crypto, key_source),
        star.dim_date,
        key_source,
    )
    traced = scratch_table(
        resolved.select("src_file", "src_pos", "fate", *FACT_KEYS), "trace"
    )
    _require_same_keys(traced.where(F.col("fate") == "fact"), star.facts)

    incomplete = parsed.where(~cleaning.is_complete_after_fill(fill_value))
    return union_all(
        [
            traced,
            incomplete.select("src_file", "src_pos", F.lit("incomplete").alias("fate")),
        ]
    )


def _require_same_keys(traced: DataFrame, facts: DataFrame) -> None:
    count_deltas = traced.select(*FACT_KEYS, F.lit(1).alias("surplus")).union(
        facts.select(*FACT_KEYS, F.lit(-1))
    )
    mismatch = (
        count_deltas.groupBy(FACT_KEYS)
        .agg(F.sum("surplus").alias("surplus"))
        .where("surplus != 0")
        .first()
    )
    if mismatch:
        raise ValidationError(f"The trace and the gold facts disagree: {mismatch}")
