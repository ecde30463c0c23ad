"""Distributed row numbers, running aggregates and lag/lead for groups too large for one task.

A standard window sorts each group in a single task. This module first range-partitions the rows by the group and sort
columns into *slices* of roughly equal size. The window runs within each slice, and results for the few groups that
span slices are adjusted using a small table of per-slice aggregates.

Spark resamples the range boundaries for every plan, so the sliced rows are materialized before they are reused.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.functions import ColumnOrName
from quotelake.operators.scratch import checkpoint

_SLICE = "_slice"


def number_rows(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as column ``name``. ``order_by`` must uniquely identify each row."""
    return number_sorted_rows(df.orderBy(*order_by), name, start)


def number_sorted_rows(
    df: DataFrame,
    name: str,
    start: int = 1,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Like :func:`number_rows`, for a DataFrame already sorted with ``orderBy`` and not shuffled since."""
    sliced = materialize(
        df.withColumns(
            {_SLICE: F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    # IDs are consecutive within a partition, so one offset per partition is enough to remove the gaps.
    summaries = sliced.groupBy(_SLICE).agg(F.min(name), F.count("*")).collect()
    offsets = [0] * (1 + max((summary[_SLICE] for summary in summaries), default=0))
    for slice_id, first_id, row_count in sorted(summaries):
        offsets[slice_id] = start - first_id
        start += row_count
    offset = F.expr(f"array({', '.join(map(str, offsets))})[{_SLICE}]")
    return sliced.withColumn(name, F.col(name) + offset).drop(_SLICE)


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into four steps so it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Compute a row's local result over the window of its own slice."""
    summary: Callable[[Column], Column]
    """Compute the partial aggregate for one slice, given the sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute the carry-over from other slices, given the summary and a window over the group's slices."""
    combine: Callable[[Column, Column], Column]
    """Merge ``within`` and ``carry`` into the final value. ``carry`` is null if there is no carry-over."""


def _window_up_to(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def running_sum(column: ColumnOrName) -> WindowFunction:
    """Return the cumulative sum of a non-null column, including the current row."""
    return WindowFunction(
        within=lambda window: F.sum(column).over(_window_up_to(window, 0)),
        summary=lambda _: F.sum(column),
        carry=lambda summary, window: F.sum(summary).over(_window_up_to(window, -1)),
        combine=lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group, as a 64-bit integer."""
    return running_sum(F.lit(1))


def running_max(column: ColumnOrName) -> WindowFunction:
    """Return the cumulative maximum, including the current row and ignoring nulls."""
    return WindowFunction(
        within=lambda window: F.max(column).over(_window_up_to(window, 0)),
        summary=lambda _: F.max(column),
        carry=lambda summary, window: F.max(summary).over(_window_up_to(window, -1)),
        combine=F.greatest,
    )


def group_sum(column: ColumnOrName) -> WindowFunction:
    """Return the sum over the row's entire group."""
    return WindowFunction(
        within=lambda window: F.sum(column).over(
            _window_up_to(window, Window.unboundedFollowing)
        ),
        summary=lambda _: F.sum(column),
        carry=lambda summary, window: F.sum(summary).over(
            _window_up_to(window, Window.unboundedFollowing)
        ),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def lag_value(column: ColumnOrName) -> WindowFunction:
    """Return the previous row's value of a non-null column, or null for the first row in a group."""
    return WindowFunction(
        within=lambda window: F.lag(column).over(window),
        summary=lambda sort_key: F.max_by(column, sort_key),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def lead_value(column: ColumnOrName) -> WindowFunction:
    """Return the next row's value of a non-null column, or null for the last row in a group."""
    return WindowFunction(
        within=lambda window: F.lead(column).over(window),
        summary=lambda sort_key: F.min_by(column, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=F.coalesce,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame range-partitioned into slices for distributed window functions.

    Example::

        OrderedGroups.of(quotes, ["id"], ["last_updated"]).add(peak=running_max("current_price")).to_frame()
    """

    sliced: DataFrame
    slices: int
    groups: Sequence[str]
    order: Sequence[str]
    partitioned_by_slice: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition ``df`` into balanced slices. ``order_by`` is ascending and must be unique within a group."""
        # Checkpointing the rows in sorted order makes the sort before each downstream window cheap.
        sliced = checkpoint(
            df.orderBy(*group_by, *order_by).withColumn(_SLICE, F.spark_partition_id())
        )
        return cls(sliced, max(sliced.rdd.getNumPartitions(), 1), group_by, order_by)

    @classmethod
    def sliced_by(
        cls, df: DataFrame, slice_id: Column, num_slices: int, order_by: Sequence[str]
    ) -> OrderedGroups:
        """Treat all rows as one group, partitioned by ``slice_id``.

        ``slice_id`` must be between 0 and ``num_slices - 1``, and non-decreasing when sorted by ``order_by``.
        """
        return cls(df.withColumn(_SLICE, slice_id), num_slices, [], order_by)

    def add(self, **functions: WindowFunction) -> OrderedGroups:
        """Add one column per window function."""
        window = Window.partitionBy(_SLICE, *self.groups).orderBy(*self.order)
        df = (
            self.sliced
            if self.partitioned_by_slice
            else self.sliced.repartitionById(self.slices, _SLICE)
        )
        df = df.withColumns(
            {name: function.within(window) for name, function in functions.items()}
        )
        if self.slices > 1:
            carries = self._carries(functions)
            join_condition = [
                F.col(key).eqNullSafe(F.col(f"_of_{key}"))
                for key in (_SLICE, *self.groups)
            ]
            combined = {
                name: functions[name].combine(F.col(name), F.col(f"_carry_{name}"))
                for name in functions
            }
            df = (
                df.join(F.broadcast(carries), join_condition, "left")
                .withColumns(combined)
                .drop(*carries.columns)
            )
        return replace(self, sliced=df, partitioned_by_slice=True)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows for subsequent functions, checkpointing the result to avoid recomputing earlier windows."""
        return replace(
            self,
            sliced=checkpoint(self.sliced.where(condition)),
            partitioned_by_slice=False,
        )

    def split_groups(self) -> OrderedGroups:
        """Promote the first sort column to a grouping column. The existing slices remain valid."""
        return replace(self, groups=[*self.groups, self.order[0]], order=self.order[1:])

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.sliced.drop(_SLICE)

    def _carries(self, functions: dict[str, WindowFunction]) -> DataFrame:
        """Compute carry-over values for groups that span multiple slices.

        Returns at most two rows per slice, since only its first and last groups can cross a slice boundary.
        """
        sort_key = F.struct(*self.order)
        summaries = self.sliced.groupBy(_SLICE, *self.groups).agg(
            *[
                function.summary(sort_key).alias(name)
                for name, function in functions.items()
            ]
        )
        window = Window.partitionBy(*self.groups).orderBy(_SLICE)
        carries = summaries.select(
            *[F.col(key).alias(f"_of_{key}") for key in (_SLICE, *self.groups)],
            *[
                function.carry(F.col(name), window).alias(f"_carry_{name}")
                for name, function in functions.items()
            ],
            F.count("*")
            .over(_window_up_to(window, Window.unboundedFollowing))
            .alias("_slices"),
        )
        return carries.where(F.col("_slices") > 1)
