"""Refresh all dashboard views as Parquet extracts for reporting tools."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from quotelake.dashboards.views import VIEWS
from quotelake.operators.parallel import run_concurrently
from quotelake.operators.scratch import scratch_table
from quotelake.sources.run_table import RunTable


def write_extracts(
    snapshots: DataFrame, root: str, run_date: date
) -> dict[str, DataFrame]:
    """Write each view to ``root/<view>/run_date=...`` and return the written DataFrames, keyed by view name.

    The snapshots are materialised once because their joins and deduplication cost more than any single view.
    """
    staged = scratch_table(snapshots, "snapshots")

    def write(name: str) -> DataFrame:
        view = VIEWS[name](staged)
        return RunTable.for_rows(view, f"{root}/{name}").write(view, run_date)

    return dict(
        zip(
            VIEWS,
            run_concurrently(
                staged.sparkSession, *[partial(write, name) for name in VIEWS]
            ),
            strict=True,
        )
    )
