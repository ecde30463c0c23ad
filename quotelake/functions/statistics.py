"""Aggregate expressions that safely handle empty, single-row and constant groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions import ColumnOrName


def has_multiple_values(column: ColumnOrName) -> Column:
    """Check whether a group has at least two distinct values, without the rounding error of a variance check."""
    return F.min(column) < F.max(column)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation of two non-null columns.

    Returns null if either column is constant, whereas ``corr`` fails in ANSI mode.
    """
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def slope(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the least-squares slope of ``y`` on ``x``, assuming non-null inputs.

    Returns null if ``x`` is constant, and exactly 0 if only ``y`` is constant.
    """
    return F.when(
        has_multiple_values(x),
        F.when(
            has_multiple_values(y), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
        ).otherwise(0.0),
    )


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column of counts, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))
