"""Lenient numeric parsing: non-numeric strings become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast validates the syntax, but would also accept NaN, Infinity, hexadecimal and type suffixes as in "1d".
_DECIMAL_CHARACTERS = r"\A[0-9eE+\-. ]++\z"


def parse_number(column: str) -> Column:
    """Parse a column as a finite double, or null if invalid. Surrounding spaces, a sign and an exponent are allowed."""
    text = f"string(`{column}`)"
    number = (
        f"try_cast(if({text} RLIKE r'{_DECIMAL_CHARACTERS}', {text}, NULL) AS double)"
    )
    # Modulo infinity leaves finite numbers unchanged and turns an overflow into NaN. A comparison would duplicate the
    # parse expression, which across 11 measures makes the generated method too large for the JVM to compile.
    return F.expr(f"nanvl({number} % double('infinity'), NULL)")
