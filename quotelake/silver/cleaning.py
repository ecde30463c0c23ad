"""Transform raw string records into silver rows.

The steps are lenient casting, median imputation, dropping incomplete records, and adding calendar columns and the run
timestamp. Each step passes through extra columns, such as ``record_id`` or ``src_file``.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.instants import as_utc, calendar_columns, parse_timestamp
from quotelake.functions.numbers import parse_number
from quotelake.operators.frames import with_pushdown_barrier
from quotelake.operators.quantiles import approximate_quantiles, exact_medians
from quotelake.schemas import IDENTITY_COLUMNS, MEASURES, RECORD_FIELDS

# Many assets have no supply limit, so a null in this field is imputed instead of causing the record to be dropped.
IMPUTED_FIELD = "max_supply"
REQUIRED_FIELDS = [name for name in RECORD_FIELDS if name != IMPUTED_FIELD]


def cast_field(name: str) -> Column:
    """Cast one of the 15 raw fields to its target type, returning null for malformed values.

    The rank remains a double until :func:`truncate_rank` is applied.
    """
    if name in MEASURES:
        return parse_number(name)
    return (
        F.col(name).cast("string")
        if name in IDENTITY_COLUMNS
        else parse_timestamp(name)
    )


def cast_records(
    raw: DataFrame, fields: Sequence[str] = tuple(RECORD_FIELDS)
) -> DataFrame:
    """Cast the given fields (all by default) without imputing or dropping rows. Malformed values never fail the job."""
    return raw.withColumns({name: cast_field(name) for name in fields})


def truncate_rank(typed: DataFrame) -> DataFrame:
    """Truncate ``market_cap_rank`` to an integer.

    Apply this after the completeness filter, so a rank that overflows 32 bits becomes null without dropping its row.
    """
    return typed.withColumn("market_cap_rank", F.col("market_cap_rank").try_cast("int"))


def median_fill_value(typed: DataFrame, approximate: bool = False) -> float | None:
    """Return the median ``max_supply``, including duplicate and incomplete records, or None if there are no values.

    The approximate median takes a single pass and has a rank error of at most 0.1%.
    """
    if not approximate:
        return exact_medians(typed, [IMPUTED_FIELD]).first().median
    quantiles = approximate_quantiles(typed, [IMPUTED_FIELD], [0.5]).first().quantiles
    return quantiles[0] if quantiles else None


def fill_max_supply(typed: DataFrame, fill_value: float | None) -> DataFrame:
    """Replace null ``max_supply`` values with ``fill_value``."""
    return typed.withColumn(
        IMPUTED_FIELD, F.coalesce(IMPUTED_FIELD, F.lit(fill_value).cast("double"))
    )


def all_not_null(fields: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given fields are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in fields))


def is_complete_after_fill(fill_value: float | None) -> Column:
    """Return a predicate for typed records that are complete after imputing ``max_supply`` with ``fill_value``."""
    return all_not_null(RECORD_FIELDS if fill_value is None else REQUIRED_FIELDS)


def complete_records(typed: DataFrame, fill_value: float | None) -> DataFrame:
    """Impute ``max_supply`` and drop records that remain incomplete, without deduplicating or normalising strings."""
    return fill_max_supply(
        with_pushdown_barrier(typed).where(is_complete_after_fill(fill_value)),
        fill_value,
    )


def clean(typed: DataFrame, fill_value: float | None) -> DataFrame:
    """Impute ``max_supply``, drop incomplete records and truncate ranks to integers."""
    return truncate_rank(complete_records(typed, fill_value))


def clean_records(raw: DataFrame) -> DataFrame:
    """Cast and clean raw records, imputing ``max_supply`` with its exact median over the input."""
    typed = cast_records(raw)
    return clean(typed, median_fill_value(typed))


def with_calendar(typed: DataFrame) -> DataFrame:
    """Add ``timestamp`` (a copy of ``last_updated``) and the UTC calendar columns derived from it."""
    return typed.withColumns(
        {"timestamp": F.col("last_updated"), **calendar_columns("last_updated")}
    )


def with_collection_date(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``collection_date``. Using ``run_time``, not the current time, makes reruns and retries deterministic."""
    return df.withColumn("collection_date", F.lit(as_utc(run_time)))


def to_silver(cleaned: DataFrame, run_time: datetime) -> DataFrame:
    """Add the calendar columns and ``collection_date`` to cleaned records to produce the 25 silver columns."""
    return with_collection_date(with_calendar(cleaned), run_time)


def to_stored_run(
    typed: DataFrame, fill_value: float | None, run_time: datetime
) -> DataFrame:
    """Build the rows to write for a silver run, preserving the untruncated rank as ``exact_rank``."""
    return to_silver(
        clean(typed.withColumn("exact_rank", F.col("market_cap_rank")), fill_value),
        run_time,
    )
