"""Queries that run the daily pipeline on a dataset directory. Each run uses a new scratch lake and warehouse."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.bronze.responses import classify_responses
from quotelake.errors import StageFailedError
from quotelake.gold.stage import write_dimensions
from quotelake.gold.star import TABLE_NAMES, join_dimensions
from quotelake.operators.frames import count_rows_per_table, union_all
from quotelake.operators.guards import require_non_empty
from quotelake.operators.scratch import scratch_path
from quotelake.plans.daily_run import DailyRun, Lake
from quotelake.plans.progress import RetryPolicy, run_stages
from quotelake.schemas import IDENTITY_COLUMNS, MEASURES
from quotelake.sources.dataset import DEFAULT_RUN_TIME, read_table
from quotelake.warehouse.tables import create_scratch_warehouse


def medallion_daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Run all four stages on the recorded responses, and return the warehouse's facts joined to their dimensions."""
    job = _scratch_run(spark, run_time)
    job.run(
        job.stages(lambda: read_table(spark, data_dir, "api_responses", spread=True))
    )
    time_columns = ["date", "hour", "minute"]
    return join_dimensions(job.warehouse.star(), time_columns).select(
        *IDENTITY_COLUMNS, *time_columns, *MEASURES
    )


def medallion_resume(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Test recovery by injecting a failure between the gold dimension and fact writes, then resuming the run.

    Returns each stage's attempt count and the row count of every table it wrote.
    """
    job = _scratch_run(spark, run_time)
    stages = job.stages_from_records(read_table(spark, data_dir, "market_records"))

    def fail_after_dimensions() -> None:
        write_dimensions(job.silver_rows(), job.lake.gold, job.run_date)
        raise InterruptedError("stopped on purpose by the recovery drill")

    with suppress(StageFailedError):
        run_stages(
            {**stages, "gold": fail_after_dimensions},
            job.ledger,
            RetryPolicy(retries=0),
        )
    job.run(stages)

    tables_by_stage = {
        "silver": {"snapshots": job.silver_rows()},
        "gold": dict(
            zip(TABLE_NAMES, job.lake.gold.runs().run(job.run_date), strict=True)
        ),
        "warehouse": dict(zip(TABLE_NAMES, job.warehouse.star(), strict=True)),
    }
    counts = (
        count_rows_per_table(tables, "table_name").select(
            F.lit(stage).alias("stage"),
            "table_name",
            F.lit(job.ledger.attempts(stage)).alias("attempts"),
            "row_count",
        )
        for stage, tables in tables_by_stage.items()
    )
    return union_all(counts)


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pre-flight check that returns each stage's input row count, or fails if any input is empty."""
    responses = classify_responses(
        read_table(spark, data_dir, "api_responses").where(
            F.col("vs_currency") == "usd"
        )
    )
    inputs = {
        "bronze": require_non_empty(
            responses.where(F.col("outcome") == "ok"), "usable response"
        ),
        "silver": require_non_empty(
            read_table(spark, data_dir, "bronze_documents"), "bronze documents"
        ),
        "gold": require_non_empty(
            read_table(spark, data_dir, "silver_snapshots"), "silver rows"
        ),
    }
    return count_rows_per_table(inputs, "stage")


def _scratch_run(spark: SparkSession, run_time: datetime) -> DailyRun:
    lake = Lake.under(spark, scratch_path(spark, "lake"))
    return DailyRun(
        lake, create_scratch_warehouse(spark), run_time, RetryPolicy(delay_seconds=0)
    )
