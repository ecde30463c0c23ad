"""Build the star schema from silver rows."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.instants import calendar_columns
from quotelake.operators.dedupe import drop_duplicate_rows, keep_last
from quotelake.operators.lookup import KeySample, KeySource, lookup_join
from quotelake.operators.ordering import number_rows
from quotelake.operators.parallel import run_concurrently
from quotelake.schemas import (
    DIM_CRYPTO_COLUMNS,
    DIM_DATE_COLUMNS,
    FACT_COLUMNS,
    FACT_KEYS,
    IDENTITY_COLUMNS,
    MEASURES,
)
from quotelake.silver.cleaning import all_not_null
from quotelake.silver.keys import (
    SNAPSHOT_KEY,
    fully_keyed,
    get_normalized_quotes,
    normalize_codes,
)


class Star(NamedTuple):
    """The star schema tables, in write order. Surrogate keys are only valid within a single run."""

    dim_crypto: DataFrame
    dim_date: DataFrame
    facts: DataFrame


TABLE_NAMES = ("dim_crypto", "dim_date", "fact_crypto_snapshot")


def asset_members(silver: DataFrame) -> DataFrame:
    """Return each distinct normalised (id, symbol, name) with its ``first_row``. A renamed asset has several rows."""
    return (
        get_normalized_quotes(silver)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.min("row_id").alias("first_row"))
    )


def timestamp_members(silver: DataFrame) -> DataFrame:
    """Return each distinct quote ``timestamp`` with its ``first_row``."""
    return (
        fully_keyed(silver)
        .groupBy(F.col("last_updated").alias("timestamp"))
        .agg(F.min("row_id").alias("first_row"))
    )


def assign_surrogate_keys(members: DataFrame, key: str, start: int = 1) -> DataFrame:
    """Assign consecutive surrogate keys in order of first appearance, so they do not depend on partitioning."""
    return number_rows(members, ["first_row"], key, start).drop("first_row")


def build_dim_crypto(silver: DataFrame) -> DataFrame:
    """Build the asset dimension."""
    return assign_surrogate_keys(asset_members(silver), "crypto_key").select(
        DIM_CRYPTO_COLUMNS
    )


def build_dim_date(silver: DataFrame) -> DataFrame:
    """Build the time dimension. Its grain is the timestamp, not the day, so it can approach the fact row count."""
    timestamps = assign_surrogate_keys(timestamp_members(silver), "date_key")
    return timestamps.withColumns(calendar_columns("timestamp")).select(
        DIM_DATE_COLUMNS
    )


def build_dimensions(silver: DataFrame) -> list[DataFrame]:
    """Build the asset and time dimensions concurrently."""
    return run_concurrently(
        silver.sparkSession,
        lambda: build_dim_crypto(silver),
        lambda: build_dim_date(silver),
    )


def build_fact_candidates(silver: DataFrame, lossless: bool = False) -> DataFrame:
    """Deduplicate and normalise silver rows for the surrogate key lookups.

    By default only exact duplicates are removed and names are not trimmed. A snapshot present in several runs then
    produces several facts, and a name with leading or trailing whitespace matches no asset. With ``lossless``, every
    snapshot produces exactly one fact, from its latest record.
    """
    if lossless:
        value_columns = ["symbol", "name", *MEASURES, "run_date", "row_id"]
        return keep_last(
            get_normalized_quotes(silver),
            SNAPSHOT_KEY,
            ["run_date", "row_id"],
            value_columns,
        )
    return normalize_codes(drop_duplicate_rows(fully_keyed(silver), "row_id"))


def with_crypto_key(
    rows: DataFrame, dim_crypto: DataFrame, key_source: KeySource | None = None
) -> DataFrame:
    """Add ``crypto_key`` by joining on id, symbol and name. Unmatched rows get null."""
    lookup = dim_crypto.select(*IDENTITY_COLUMNS, "crypto_key")
    return lookup_join(
        rows, lookup, IDENTITY_COLUMNS, spread_by=["row_id"], key_source=key_source
    )


def with_date_key(
    rows: DataFrame, dim_date: DataFrame, key_source: KeySource | None = None
) -> DataFrame:
    """Add ``date_key`` by joining on the exact quote timestamp. Unmatched rows get null."""
    lookup = dim_date.select(F.col("timestamp").alias("last_updated"), "date_key")
    return lookup_join(
        rows, lookup, ["last_updated"], spread_by=["row_id"], key_source=key_source
    )


def resolve_keys(
    silver: DataFrame,
    dim_crypto: DataFrame,
    dim_date: DataFrame,
    lossless: bool = False,
) -> DataFrame:
    """Look up both keys for each fact candidate. An unresolved key is null, or fails the job if ``lossless`` is set."""
    key_source = get_normalized_quotes(silver)
    with_assets = with_crypto_key(
        build_fact_candidates(silver, lossless), dim_crypto, key_source
    )
    resolved = with_date_key(with_assets, dim_date, key_source)
    return fail_on_orphans(resolved) if lossless else resolved


def fail_on_orphans(resolved: DataFrame) -> DataFrame:
    """Add a lazily evaluated check that fails the job on any unresolved key."""
    errors = {
        key: F.raise_error(F.format_string(f"Row %d finds no {key}", "row_id"))
        for key in FACT_KEYS
    }
    return resolved.withColumns(
        {key: F.coalesce(key, error) for key, error in errors.items()}
    )


def resolution_counts() -> list[Column]:
    """Return aggregates that count total rows, nulls per key and fact rows in the output of :func:`resolve_keys`."""
    return [
        F.count("*").alias("checked_rows"),
        *[F.count_if(F.col(key).isNull()).alias(f"null_{key}") for key in FACT_KEYS],
        F.count_if(all_not_null(FACT_KEYS)).alias("fact_rows"),
    ]


def drop_orphans(resolved: DataFrame) -> DataFrame:
    """Drop rows with an unresolved dimension key."""
    return resolved.where(all_not_null(FACT_KEYS))


def to_facts(resolved: DataFrame) -> DataFrame:
    """Drop orphans and select both keys, the 11 measures and the ``row_id`` used to order corrections."""
    return drop_orphans(resolved).select(*FACT_COLUMNS, "row_id")


def build_star(silver: DataFrame, lossless: bool = False) -> Star:
    """Build both dimensions and the fact table. See :func:`build_fact_candidates` for ``lossless``."""
    dim_crypto, dim_date = build_dimensions(silver)
    return Star(
        dim_crypto,
        dim_date,
        to_facts(resolve_keys(silver, dim_crypto, dim_date, lossless)),
    )


def prune_facts_by_time(star: Star) -> Star:
    """Restrict the facts to the time dimension's ``date_key`` range. Use this after filtering the dimension.

    Keys are assigned by first appearance and so are roughly chronological, which lets the scan skip most other facts.
    """
    min_key, max_key = star.dim_date.agg(F.min("date_key"), F.max("date_key")).first()
    return star._replace(
        facts=star.facts.where(F.col("date_key").between(min_key, max_key))
    )


def join_dimensions(
    star: Star, time_columns: Sequence[str] = ("timestamp", "date")
) -> DataFrame:
    """Join the facts to both dimensions, adding id, symbol, name and ``time_columns``. Orphans are dropped."""
    assets = star.dim_crypto.select("crypto_key", *IDENTITY_COLUMNS)
    sample = KeySample(star.facts, ["date_key"], ["crypto_key"])
    return _join_dimension(
        join_time(star, time_columns, sample), assets, "crypto_key", star.facts, sample
    )


def join_time(
    star: Star, time_columns: Sequence[str], key_source: KeySource | None = None
) -> DataFrame:
    """Join ``time_columns`` onto the facts, dropping rows with an unmatched ``date_key``."""
    dim_date = star.dim_date.select("date_key", *time_columns)
    return _join_dimension(star.facts, dim_date, "date_key", star.facts, key_source)


def _join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    key: str,
    facts: DataFrame,
    key_source: KeySource | None,
) -> DataFrame:
    salt_columns = ["row_id"] if "row_id" in facts.columns else facts.columns
    return lookup_join(
        rows,
        dimension,
        [key],
        spread_by=salt_columns,
        keep_unmatched=False,
        key_source=key_source,
    )
