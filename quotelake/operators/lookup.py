"""Many-to-one lookup joins that handle data skew by salting hot keys."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.types import StructType

from quotelake.operators.frames import small_frame

# Hot keys are detected by sampling. The sample only affects partitioning, never the join result.
SAMPLE_FRACTION = 0.01
# Split each hot key into salt buckets much smaller than a partition, so hash partitioning distributes them evenly.
SPLITS_PER_PARTITION = 16

_HOT_KEYS_SCHEMA = StructType().add("_hash", "long").add("_salts", "integer")


class KeySample:
    """A lazily computed sample of ``rows``, shared by chained lookups that each join on one of ``key_sets``."""

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]) -> None:
        self._rows = rows
        self._key_sets = [list(keys) for keys in key_sets]

    def salts(self, join_keys: Sequence[str]) -> list[dict]:
        """Return the hash and number of salt buckets for each hot value of ``join_keys``."""
        return self._salts[self._key_sets.index(list(join_keys))]

    @cached_property
    def _salts(self) -> list[list[dict]]:
        return _compute_hot_key_salts(self._rows, self._key_sets)


KeySource = DataFrame | KeySample


def lookup_join(
    rows: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    keep_unmatched: bool = True,
    key_source: KeySource | None = None,
) -> DataFrame:
    """Join ``rows`` to ``dimension`` on ``join_keys``.

    If the dimension is within the session's broadcast threshold, Spark is left to broadcast it. Otherwise, each hot
    key is salted in proportion to its row count, and its dimension rows are replicated for every salt value.

    Args:
        spread_by: Columns that vary among rows with the same key. The salt is derived from their hash, so
            partitioning is deterministic across task retries.
        keep_unmatched: Whether to keep unmatched rows with nulls (left join) or drop them (inner join).
        key_source: A cheaper DataFrame with the same key distribution to sample instead of ``rows``, or a
            :class:`KeySample` shared with other lookups.
    """
    join_keys = list(join_keys)
    join_type = "left" if keep_unmatched else "inner"
    if _fits_broadcast(dimension):
        return rows.join(dimension, join_keys, join_type)

    if not isinstance(key_source, KeySample):
        key_source = KeySample(rows if key_source is None else key_source, join_keys)
    salts = key_source.salts(join_keys)
    if not salts:
        return rows.join(dimension, join_keys, join_type)

    hot_keys = F.broadcast(small_frame(rows.sparkSession, salts, _HOT_KEYS_SCHEMA))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        tagged = (
            df.withColumn("_hash", F.xxhash64(*join_keys))
            .join(hot_keys, "_hash", "left")
            .fillna({"_salts": 1})
        )
        return tagged.select(*df.columns, salt.alias("_salt"))

    salted = add_salt(rows, F.pmod(F.hash(*spread_by), "_salts"))
    replicated = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted.join(replicated, [*join_keys, "_salt"], join_type).drop("_salt")


def prefilter_if_broadcastable(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df`` if it is small enough to broadcast; otherwise return ``rows`` unchanged.

    This keeps rows that cannot affect the result out of downstream shuffles, and never adds a shuffle itself.
    """
    return (
        rows.join(keys_df, keys_df.columns, "left_semi")
        if _fits_broadcast(keys_df)
        else rows
    )


def _fits_broadcast(dimension: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within ``spark.sql.autoBroadcastJoinThreshold``.

    A remote session gives no estimate, and so takes the way of large tables.
    """
    if not isinstance(dimension, ClassicDataFrame):
        return False
    threshold = (
        dimension.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(dimension._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _compute_hot_key_salts(
    rows: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[list[dict]]:
    """For each key set, return the hash and number of salt buckets of every key too large for one bucket.

    Hot keys cannot outnumber the buckets, so the number of shuffle partitions bounds the size of each list.
    A key sampled only once may be unique and is never treated as hot.
    """
    num_buckets = SPLITS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    columns = list(dict.fromkeys(key for keys in key_sets for key in keys))
    hashes = F.posexplode(F.array(*[F.xxhash64(*keys) for keys in key_sets])).alias(
        "key_set", "hash"
    )
    sample = (
        rows.select(columns).sample(fraction=SAMPLE_FRACTION, seed=0).select(hashes)
    )
    # The second grouping set adds a row with a null hash that holds the total sample size.
    key_counts = sample.groupingSets(
        [["key_set", "hash"], ["key_set"]], "key_set", "hash"
    ).count()
    top_counts = key_counts.orderBy(F.desc("count")).take(
        len(key_sets) * (num_buckets + 1)
    )

    def compute_salts(key_set_index: int) -> list[dict]:
        counts = {
            row["hash"]: row["count"]
            for row in top_counts
            if row["key_set"] == key_set_index
        }
        bucket_size = counts.pop(None, 0) / num_buckets
        hot_key_counts = {
            key: count for key, count in counts.items() if count > max(bucket_size, 1)
        }
        return [
            {"_hash": key, "_salts": math.ceil(count / bucket_size)}
            for key, count in hot_key_counts.items()
        ]

    return [compute_salts(key_set_index) for key_set_index in range(len(key_sets))]
