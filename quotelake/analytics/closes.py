"""Daily closes and related window expressions, used by most analytics.

Aggregating to closes leaves one row per asset and day, regardless of the number of quotes. A per-asset window
partition is therefore bounded by the number of days, even when the input is heavily skewed towards one asset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions import ColumnOrName
from quotelake.functions.instants import utc_date
from quotelake.operators.dedupe import keep_last

QUOTE_ORDER = ["last_updated", "row_id"]


def daily_closes(quotes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``id``, ``date`` and the given columns from the latest quote per asset and UTC day."""
    return keep_last(
        quotes.withColumn("date", utc_date("last_updated")),
        ["id", "date"],
        QUOTE_ORDER,
        columns,
    )


def asset_date_window() -> WindowSpec:
    """Return a window partitioned by asset and ordered by date. Range frames are measured in calendar days."""
    return Window.partitionBy("id").orderBy(F.unix_date("date"))


def previous_day_value(column: ColumnOrName) -> Column:
    """Return the column's value on the previous calendar day, or null if the asset has no close on that day."""
    return F.when(
        F.lag("date").over(asset_date_window()) == F.date_sub("date", 1),
        F.lag(column).over(asset_date_window()),
    )


def daily_return() -> Column:
    """Compute the simple return relative to the previous calendar day's close."""
    return F.col("current_price") / previous_day_value("current_price") - 1
