"""DuckDB expressions shared by the ``sql`` modules.

Those modules provide a single-node SQL reference implementation of each query and are not designed to scale. The tests
run them on a dataset's tables and compare the results with Spark's.
"""

from collections.abc import Iterable

_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
_NUMBER = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_LOCAL_TIME = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` for each column, replacing ``#`` with the column name, and join the results."""
    return separator.join(template.replace("#", column) for column in columns)


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"


def key(text: str) -> str:
    """Return SQL that normalises an id or symbol by trimming and lowercasing it."""
    return f"lower({strip(text)})"


def number(text: str) -> str:
    """Return SQL that parses a finite decimal number, yielding null if invalid."""
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{_NUMBER}') AND isfinite({value}) THEN {value} END"


def instant(text: str) -> str:
    """Return SQL that parses an extended-format ISO-8601 timestamp with seconds, yielding null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '{_LOCAL_TIME}(Z|[+-]\d\d:\d\d)') THEN try_cast({text} AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '{_LOCAL_TIME}') THEN try_cast({text} || 'Z' AS TIMESTAMPTZ) END"""


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC."""
    return f"timezone('UTC', {timestamp})"


def calendar(timestamp: str) -> str:
    """Return SQL that selects the eight UTC calendar columns of a timestamp."""
    date_parts = render_per_column(
        f"#({utc(timestamp)})::INT AS #",
        ["year", "month", "day", "hour", "minute", "week", "quarter"],
    )
    return f"{utc(timestamp)}::DATE AS date, {date_parts}"
