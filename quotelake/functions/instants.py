"""ISO-8601 timestamp parsing and UTC calendar fields, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_COMMON_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?<year>\d{4})-?(?<month>\d\d)-?(?<day>\d\d)"
    r"T(?<hour>\d\d):?(?<minute>\d\d)(?::?(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?"
    r"(?:Z|(?<offset>[+-]\d\d(?::?\d\d)?))?\z"
)
_TIMESTAMP_REPLACEMENT = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0UTC${offset}"
)


def parse_timestamp(column: ColumnOrName) -> Column:
    """Parse an ISO-8601 date-time, returning null if invalid. Apply its offset if present, otherwise assume UTC."""
    text = as_column(column)
    normalized = F.replace(
        F.regexp_replace(text, _ISO_TIMESTAMP_PATTERN, _TIMESTAMP_REPLACEMENT),
        F.lit(":."),
        F.lit(":00."),
    )
    return (
        F.when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_TIMESTAMP_PATTERN), normalized)
        .try_cast("timestamp")
    )


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC, as in the source data."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def utc_minute(timestamp: ColumnOrName) -> Column:
    """Return the UTC minute of a timestamp, 0 to 59."""
    return (F.pmod(F.unix_seconds(timestamp), SECONDS_PER_HOUR) / 60).cast("int")


def calendar_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the eight UTC calendar columns of a timestamp, keyed by name.

    ``week`` is the ISO week but ``year`` is the calendar year, so 2024-12-30 has year 2024 and week 1. To group by
    week, pair ``week`` with :func:`iso_year` instead.
    """
    date = utc_date(timestamp)
    return {
        "date": date,
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": utc_hour(timestamp),
        "minute": utc_minute(timestamp),
        "week": F.weekofyear(date),
        "quarter": F.quarter(date),
    }


def iso_year(date: ColumnOrName) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def day_path(date: ColumnOrName) -> Column:
    """Format a date as the partition path ``YYYY/MM/DD``."""
    return F.replace(as_column(date).cast("string"), F.lit("-"), F.lit("/"))


def folder_date(path: ColumnOrName) -> Column:
    """Parse the date from a path's ``YYYY/MM/DD/`` prefix, returning null if it is missing or invalid."""
    date_prefix = F.regexp_extract(path, r"\A(\d{4}/\d\d/\d\d)/", 1)
    return F.replace(date_prefix, F.lit("/"), F.lit("-")).try_cast("date")
