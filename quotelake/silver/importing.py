"""Import silver runs written by a single-machine job as one Parquet file per ``YYYY/MM/DD`` directory.

These files, typically from pandas, have inconsistent schemas and cannot be read as one table: a measure may be an
integer in some and a float in others, and timestamps are in nanoseconds, with or without a time zone. Each file is
therefore converted once to the silver run schema.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.errors import EmptyInputError, ValidationError
from quotelake.operators.frames import named
from quotelake.operators.parallel import run_concurrently
from quotelake.schemas import RECORD_FIELDS, SILVER_RUN
from quotelake.silver.cleaning import with_calendar
from quotelake.sources import filesystem
from quotelake.sources.run_table import RunTable

_DATED_FILES_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]/*.parquet"
_TIMESTAMP_COLUMNS = ("last_updated", "collection_date")


def import_dated_files(source_root: str, table: RunTable) -> list[date]:
    """Import each dated file under ``source_root`` as the run for that date, and return the imported run dates."""
    paths = filesystem.glob(table.spark, f"{source_root}/{_DATED_FILES_GLOB}")
    path_by_date = {date(*map(int, path.split("/")[-4:-1])): path for path in paths}
    if not path_by_date:
        raise EmptyInputError(f"Found no dated silver file under {source_root}")
    if len(path_by_date) < len(paths):
        raise ValidationError(
            f"A dated folder under {source_root} holds more than one file"
        )

    # Use a separate session to isolate these settings from the caller. The second reads naive timestamps as UTC.
    session = table.spark.newSession()
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    session.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "false")

    def import_run(run_date: date) -> None:
        table.write(
            _conform_schema(session.read.parquet(path_by_date[run_date])), run_date
        )

    run_concurrently(
        session, *[partial(import_run, run_date) for run_date in path_by_date]
    )
    return list(path_by_date)


def _conform_schema(df: DataFrame) -> DataFrame:
    source_types = dict(df.dtypes)

    def conform_column(name: str) -> Column:
        if name in _TIMESTAMP_COLUMNS and source_types.get(name) == "bigint":
            return F.timestamp_micros(F.expr(f"{name} DIV 1000"))
        return (F.col(name) if name in source_types else F.lit(None)).try_cast(
            SILVER_RUN[name].dataType
        )

    columns = {
        name: conform_column(name) for name in (*RECORD_FIELDS, "collection_date")
    }
    return with_calendar(
        df.select(*named({"record_id": "_metadata.row_index", **columns}))
    )
