"""Normalisation of identifiers and field names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions import ColumnOrName, as_column

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(column: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    text = as_column(column)
    # Trimming by a character set scans the whole string, so skip it when both ends are visible ASCII characters.
    starts_visible = F.ascii(text).between(ord("!"), ord("~"))
    ends_visible = F.substring(text.cast("binary"), -1, 1).between(
        F.lit(b"!"), F.lit(b"~")
    )
    return F.when(starts_visible & ends_visible, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def normalize_key(column: ColumnOrName) -> Column:
    """Trim and lowercase an id or symbol for comparison."""
    return F.lower(strip(column))


def normalize_field_name(column: ColumnOrName) -> Column:
    """A JSON field name in lower case with underscores for spaces: ``Current Price`` becomes ``current_price``."""
    return F.replace(F.lower(column), F.lit(" "), F.lit("_"))
