"""Approximate quantiles and exact medians, computed without shuffling a whole column to one task.

Spark's built-in ``median`` sends every distinct value to a single task. This module first brackets the median using
mergeable KLL sketches (Karnin, Lang and Liberty, 2016), then sorts only the few values within that bracket.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from quotelake.operators.frames import aggregate_each
from quotelake.operators.ordering import number_rows

# A sketch of this size uses under 400 KB and has a maximum rank error of about 0.02%.
SKETCH_SIZE = 16_384
# Per-task sketches are merged in this many groups before the final merge, so no task receives all of them.
MERGE_GROUPS = 512
# A bracket extends one to two quantile grid steps on each side of the median, over five times the sketch's rank error.
GRID_STEPS = 1_000
BRACKET_SHARE = 4 / GRID_STEPS
MAX_SORTED_VALUES = 1_000_000


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    """Return one row per column with ``measure``, ``value_count`` and an array of approximate ``quantiles``.

    The array is null if the column has no non-null values. Each quantile is an actual value from the column, with a
    rank error well below 0.1%.
    """
    return _sketch_quantiles(
        _with_null_row(df, columns), dict.fromkeys(columns, _Bracket()), fractions
    ).drop("surplus")


def exact_medians(
    df: DataFrame, columns: Sequence[str], max_sorted: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Return one row per column with ``measure``, ``value_count`` and the interpolated ``median``, ignoring nulls.

    Values must be finite. All columns share each pass over ``df``, and at most ``max_sorted`` values per column are
    shuffled. Two passes handle up to 250 million values, and each additional pass multiplies that limit by 250.
    """
    df = _with_null_row(df, columns)
    brackets = dict.fromkeys(columns, _Bracket())
    fractions = [step / GRID_STEPS for step in range(GRID_STEPS + 1)]
    columns_to_refine = list(columns)
    while columns_to_refine:
        grids = _sketch_quantiles(
            df, {name: brackets[name] for name in columns_to_refine}, fractions
        ).collect()
        brackets |= {
            grid.measure: brackets[grid.measure].narrowed(grid)
            for grid in grids
            if grid.value_count
        }
        columns_to_refine = [
            grid.measure
            for grid in grids
            if grid.value_count * BRACKET_SHARE > max_sorted
        ]

    clamped = df.selectExpr(
        f"posexplode(array({', '.join(brackets[name].clamp(name) for name in columns)}))"
    )
    histogram = (
        clamped.toDF("column", "value")
        .groupBy("column", "value")
        .agg(F.count("value").alias("count"))
    )

    window = Window.partitionBy("column")
    ranked = histogram.withColumns(
        {
            "through": F.sum("count").over(window.orderBy("value")),
            "total": F.sum("count").over(window),
        }
    )
    middle_value = F.when(_contains_median_rank(), F.col("value"))
    median = _midpoint(F.min(middle_value), F.max(middle_value))
    # The counts are exact, so a bracket that misses the median is always detected.
    bracket_error = F.raise_error(
        "The median lies outside its sketched bracket; run the job again"
    )
    medians = ranked.groupBy("column").agg(
        F.get(F.lit(list(columns)), "column").alias("measure"),
        F.sum("count").alias("value_count"),
        F.when(F.abs(median) >= math.inf, bracket_error)
        .otherwise(median)
        .alias("median"),
    )
    return medians.drop("column")


def cumulative_medians(
    counts: DataFrame, value_col: str, period_col: str, last_period: int
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` over an expanding window, up to and including each period.

    ``counts`` has one row per value and period, with its ``count``. Periods are consecutive integers, such as day
    numbers. Periods before the first value produce no rows.

    The n sorted values are split into blocks of about sqrt(n) rows. Block totals identify the block containing each
    period's median, and only that block is searched, which avoids sorting the full history for every period.
    """
    histogram = counts.where(F.col(value_col).isNotNull()).select(
        value_col, F.col(period_col).alias("since"), "count"
    )
    histogram = number_rows(histogram, [value_col, "since"], "position")
    histogram = histogram.withColumn(
        "block", F.floor(F.col("position") / (math.isqrt(histogram.count()) + 1))
    )

    history_window = Window.partitionBy("block").orderBy("since")
    valid_until = F.lead(F.col("since") - 1, default=last_period).over(history_window)
    block_counts = (
        histogram.groupBy("block", "since")
        .agg(F.sum("count").alias("added"))
        .withColumns(
            {"count": F.sum("added").over(history_window), "until": valid_until}
        )
        .select(
            "block", "count", F.explode(F.sequence("since", "until")).alias(period_col)
        )
    )
    period_window = Window.partitionBy(period_col)
    median_blocks = (
        block_counts.withColumn(
            "through", F.sum("count").over(period_window.orderBy("block"))
        )
        .withColumn("total", F.sum("count").over(period_window))
        .where(_contains_median_rank())
        .selectExpr("block", period_col, "total", "through - count AS before_block")
    )

    # At most two blocks per period are broadcast.
    candidates = histogram.join(F.broadcast(median_blocks), "block").where(
        F.col("since") <= F.col(period_col)
    )
    block_window = Window.partitionBy(period_col, "block").orderBy("position")
    return (
        candidates.withColumn(
            "through", F.col("before_block") + F.sum("count").over(block_window)
        )
        .where(_contains_median_rank())
        .groupBy(period_col)
        .agg(_midpoint(F.min(value_col), F.max(value_col)).alias("median"))
    )


@dataclass(frozen=True)
class _Bracket:
    """Lower and upper bounds on a column's middle values. Methods that take a column name return SQL expressions."""

    low: float = -math.inf
    high: float = math.inf

    def inside(self, name: str) -> str:
        """Select values strictly between the bounds. Exclusive bounds let the bracket shrink past a frequent value."""
        if self == _Bracket():
            return f"double(`{name}`)"
        return f"if(`{name}` > double('{self.low}') AND `{name}` < double('{self.high}'), double(`{name}`), NULL)"

    def surplus(self, name: str) -> str:
        """Count the values at or above the upper bound, minus those at or below the lower bound."""
        if self == _Bracket():
            return "0"
        return f"sum(int(`{name}` >= double('{self.high}')) - int(`{name}` <= double('{self.low}')))"

    def clamp(self, name: str) -> str:
        """Replace values below the lower bound with ``-inf`` and values above the upper bound with ``inf``."""
        return f"""CASE WHEN `{name}` < double('{self.low}') THEN double('-inf')
            WHEN `{name}` > double('{self.high}') THEN double('inf') ELSE `{name}` END"""

    def narrowed(self, grid: Row) -> _Bracket:
        """Return a tighter bracket, using the approximate quantiles of the values inside this one."""
        median_fraction = (grid.value_count + grid.surplus) / (2 * grid.value_count)
        step = min(max(median_fraction, 0.0), 1.0) * GRID_STEPS
        # The upper middle value is one rank higher, which can span several grid steps when there are few values.
        low_index = math.floor(step) - 1
        high_index = math.ceil(step + GRID_STEPS / grid.value_count) + 1
        low = grid.quantiles[low_index] if low_index >= 0 else self.low
        return _Bracket(
            low, grid.quantiles[high_index] if high_index <= GRID_STEPS else self.high
        )


def _sketch_quantiles(
    df: DataFrame, brackets: Mapping[str, _Bracket], fractions: Sequence[float]
) -> DataFrame:
    """Compute each column's ``value_count`` and ``quantiles`` within its bracket, plus the bracket's ``surplus``."""
    partial_aggs = {
        name: {
            "sketch": F.kll_sketch_agg_double(
                F.expr(bracket.inside(name)), SKETCH_SIZE
            ),
            "surplus": F.expr(f"bigint({bracket.surplus(name)})"),
        }
        for name, bracket in brackets.items()
    }
    grouped = df.withColumn("_merge_group", F.spark_partition_id() % MERGE_GROUPS)
    fractions_sql = ", ".join(f"{fraction}D" for fraction in fractions)
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.expr(f"array({fractions_sql})")
    )
    return (
        aggregate_each(grouped, "measure", partial_aggs, by=["_merge_group"])
        .groupBy("measure")
        .agg(
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
            F.sum("surplus").alias("surplus"),
        )
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .withColumn("quantiles", F.when(F.col("value_count") > 0, quantiles))
        .drop("sketch")
    )


def _with_null_row(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and append an all-null row, so grouped aggregations cover every column even on empty input."""
    null_row = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        *[f"NULL AS `{name}`" for name in columns]
    )
    return df.select(*columns).union(null_row)


def _contains_median_rank() -> Column:
    """Return whether the ``count`` sorted values ending at rank ``through`` include a median rank out of ``total``."""
    return F.expr("through >= (total + 1) DIV 2 AND through - count <= total DIV 2")


def _midpoint(lower: Column, upper: Column) -> Column:
    return F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
