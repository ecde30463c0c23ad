"""Access the silver table, and read and write archives of silver history."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.errors import EmptyInputError
from quotelake.schemas import MEASURES, SILVER_RUN, SILVER_SNAPSHOTS
from quotelake.sources import filesystem
from quotelake.sources.partitioned_table import PartitionedTable
from quotelake.sources.run_table import RunTable


def silver_table(spark: SparkSession, root: str) -> RunTable:
    """Return the table of silver runs stored under ``root``."""
    return RunTable(spark, root, SILVER_RUN)


def read_snapshots(
    table: RunTable, run_dates: Sequence[date] | None = None
) -> DataFrame:
    """Read the given runs (all by default) for gold and analytics, with a ``row_id`` ordered by run, then record."""
    run_dates = table.run_dates() if run_dates is None else run_dates
    if not run_dates:
        raise EmptyInputError(f"Found no silver run under {table.root}")
    df = table.read(run_dates)
    row_id = F.col("record_id")
    if len(run_dates) > 1:
        # Record IDs restart in every run, so offset each run's IDs to follow those of the previous run.
        offset_entries, next_row_id = [], 0
        for run_date, min_id, max_id in sorted(
            df.groupBy("run_date").agg(F.min(row_id), F.max(row_id)).collect()
        ):
            offset_entries += [
                F.lit(run_date),
                F.lit(next_row_id - min_id).cast("long"),
            ]
            next_row_id += max_id - min_id + 1
        row_id += F.create_map(*offset_entries).cast("map<date, long>")[
            F.col("run_date")
        ]
    return df.withColumn("row_id", row_id).select(*SILVER_SNAPSHOTS.names, "exact_rank")


def write_archive(snapshots: DataFrame, root: str) -> None:
    """Write silver history partitioned by ``run_date``, omitting each run's all-null measure columns."""
    run_dates_by_null_measures = defaultdict(list)
    for row in (
        snapshots.groupBy("run_date")
        .agg(*[F.count(name).alias(name) for name in MEASURES])
        .collect()
    ):
        run_dates_by_null_measures[
            tuple(name for name in MEASURES if not row[name])
        ].append(row.run_date)

    # Write once per distinct schema rather than once per run.
    for null_measures, run_dates in run_dates_by_null_measures.items():
        runs = snapshots.where(F.col("run_date").isin(run_dates)).drop(*null_measures)
        PartitionedTable(
            snapshots.sparkSession, root, runs.schema, ["run_date"]
        ).replace_partitions(runs)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read all run partitions as one DataFrame, matching columns by name and filling missing columns with null."""
    if not filesystem.glob(spark, f"{root}/run_date=*"):
        raise EmptyInputError(f"Found no silver run under {root}")
    return PartitionedTable(spark, root, SILVER_SNAPSHOTS, ["run_date"]).read()
