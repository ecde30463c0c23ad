"""Data quality checks that fail a job before it writes or publishes invalid data."""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.errors import EmptyInputError, ValidationError
from quotelake.operators.frames import union_all


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise :class:`EmptyInputError` if it is empty."""
    if df.isEmpty():
        raise EmptyInputError(f"Found no {description}")
    return df


def count_rows_per_key(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the fact rows (``facts``) and dimension rows (``members``) for each key in either table.

    Uses an aggregation instead of a join, so partial aggregation reduces a hot key to one row per task before the
    shuffle.
    """
    tagged = facts.select(*keys, F.lit(True).alias("is_fact")).union(
        dimension.select(*keys, F.lit(False))
    )
    return tagged.groupBy(*keys).agg(
        F.count_if("is_fact").alias("facts"),
        F.count_if(~F.col("is_fact")).alias("members"),
    )


def require_unique(df: DataFrame, key: str) -> None:
    """Raise :class:`ValidationError` if the ``key`` column contains duplicates."""
    duplicate = df.groupBy(key).count().where(F.col("count") > 1).first()
    if duplicate:
        raise ValidationError(
            f"{key} {duplicate[key]} occurs {duplicate['count']} times"
        )


def require_star_integrity(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise :class:`ValidationError` if a dimension has duplicate keys or a fact has an orphaned foreign key.

    ``dimensions`` maps each key column name to its dimension table.
    """
    # Keys of the same type can be unpivoted into one column and validated in a single pass over the facts.
    for _, keys in groupby(dimensions, key=dict(facts.dtypes).get):
        _require_one_member_per_key(facts, dimensions, list(keys))


def _require_one_member_per_key(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], keys: Sequence[str]
) -> None:
    fact_keys = facts.select(F.posexplode(F.array(*keys)).alias("dimension", "value"))
    dimension_keys = union_all(
        dimensions[key].select(
            F.lit(index).alias("dimension"), F.col(key).alias("value")
        )
        for index, key in enumerate(keys)
    )
    # The fact count is only needed to report a violation, so prune it from the aggregation.
    key_counts = count_rows_per_key(
        fact_keys, dimension_keys, ["dimension", "value"]
    ).drop("facts")
    violation = key_counts.where(F.col("members") != 1).first()
    if violation:
        key = keys[violation.dimension]
        num_facts = facts.where(F.col(key).eqNullSafe(violation.value)).count()
        raise ValidationError(
            f"{key} {violation.value} has {violation.members} dimension rows and {num_facts} facts"
        )
