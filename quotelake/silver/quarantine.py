"""Quarantine records rejected by cleaning, preserving their raw values for inspection and replay."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.instants import as_utc
from quotelake.operators.frames import with_pushdown_barrier
from quotelake.schemas import RECORD_FIELDS
from quotelake.silver.cleaning import IMPUTED_FIELD, REQUIRED_FIELDS, cast_field
from quotelake.sources.run_table import RunTable


def rejected_records(raw: DataFrame) -> DataFrame:
    """Return the raw records that cleaning drops, with ``null_fields``, ``malformed_fields`` and ``fault_count``.

    A missing ``max_supply`` is an error only if no record has a valid one, since there is then no median to impute.
    """
    can_impute = not raw.where(cast_field(IMPUTED_FIELD).isNotNull()).isEmpty()
    fields = REQUIRED_FIELDS if can_impute else RECORD_FIELDS
    flagged = with_pushdown_barrier(
        raw.withColumns(
            {f"_missing_{name}": cast_field(name).isNull() for name in fields}
        )
    )

    missing_flags = {name: F.col(f"_missing_{name}") for name in fields}
    null_fields = [F.when(F.col(name).isNull(), name) for name in fields]
    malformed_fields = [
        F.when(missing_flags[name] & F.col(name).isNotNull(), name) for name in fields
    ]
    return flagged.select(
        *raw.columns,
        F.concat_ws(",", *null_fields).alias("null_fields"),
        F.concat_ws(",", *malformed_fields).alias("malformed_fields"),
        sum(flag.cast("int") for flag in missing_flags.values()).alias("fault_count"),
    ).where(F.col("fault_count") > 0)


def quarantine_rejects(raw: DataFrame, root: str, run_time: datetime) -> DataFrame:
    """Write rejected records to the quarantine table under their run date, and return the written rows."""
    rejected = rejected_records(raw)
    return RunTable.for_rows(rejected, root).write(rejected, as_utc(run_time).date())
