"""Deduplication by key. It runs as an aggregation, so duplicates are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.frames import named
from quotelake.operators.lookup import SPLITS_PER_PARTITION, SAMPLE_FRACTION

# A key with at most this many rows cannot overload a task, so it never counts as skewed, whatever the partition size.
DUPLICATE_SKEW_THRESHOLD = 10_000


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    in_key_order: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Return the ``columns`` (default: all) of the last row per key by ``order``, preserving null values.

    ``order`` must be unique within a key, except for exact duplicates. ``aggregates`` are computed over all rows of
    the key and appended after the columns. With ``in_key_order``, any sort uses ``keys`` in the given order, so that
    a downstream sort on the same keys can reuse it.
    """
    columns = [
        name
        for name in (df.columns if columns is None else columns)
        if name not in keys
    ]
    dtypes = dict(df.dtypes)
    if len(order) == 1 and all(dtypes[name] != "string" for name in columns):
        # On fixed-width types, per-column max_by runs as a hash aggregate, and unused columns are pruned.
        return df.groupBy(*keys).agg(
            *named({name: F.max_by(name, order[0]) for name in columns} | aggregates)
        )

    # This runs as a sort aggregate, which is fastest when the leading key has high cardinality.
    grouped = df.groupBy(
        *(
            keys
            if in_key_order
            else sorted(keys, key=lambda name: dtypes[name] != "timestamp")
        )
    )
    last_row = F.max_by(F.struct(*columns), F.struct(*order))
    return grouped.agg(*named({"_last": last_row} | aggregates)).select(
        *keys, "_last.*", *aggregates
    )


def has_few_copies(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a sample shows no hot key and at most two rows per key on average.

    If so, shuffling the rows once moves no more data than deduplicating first and shuffling the result twice.
    """
    # Key-level sampling estimates the average, and row-level sampling detects hot keys. One scan takes both samples.
    hashes = df.select(
        F.xxhash64(*keys).alias("hash"), (F.rand(0) < SAMPLE_FRACTION).alias("drawn")
    )
    key_sampled = F.pmod("hash", F.lit(round(1 / SAMPLE_FRACTION))) == 0
    sample = hashes.where(key_sampled | F.col("drawn"))
    counts = sample.groupBy("hash").agg(
        F.sum(F.when(key_sampled, 1)).alias("copies"),
        F.count_if("drawn").alias("drawn"),
    )
    summary = counts.agg(F.avg("copies"), F.max("drawn"), F.sum("drawn")).first()
    avg_per_key, max_per_key, sample_size = (value or 0 for value in summary)
    num_splits = SPLITS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return avg_per_key <= 2 and max_per_key <= max(
        sample_size / num_splits, DUPLICATE_SKEW_THRESHOLD * SAMPLE_FRACTION
    )


def drop_duplicate_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping its lowest value. Comparisons are null-safe."""
    keys = [name for name in df.columns if name != order_col]
    return df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(df.columns)
