"""The daily pipeline, which loads market API responses through bronze, silver and gold into the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.bronze.lake import BronzeLake
from quotelake.bronze.stage import run_bronze_stage
from quotelake.functions.instants import as_utc
from quotelake.gold.runs import GoldLake
from quotelake.gold.stage import run_gold_stage
from quotelake.plans.progress import RetryPolicy, RunLedger, Stages, run_stages
from quotelake.silver.lake import read_snapshots, silver_table
from quotelake.silver.stage import run_silver_stage, run_silver_stage_on_records
from quotelake.sources.run_table import RunTable
from quotelake.warehouse.stage import run_warehouse_stage
from quotelake.warehouse.tables import Warehouse

STAGE_NAMES = ("bronze", "silver", "gold", "warehouse")


@dataclass(frozen=True)
class Lake:
    """Storage locations for the medallion layers and run state. Each can be in a separate bucket."""

    bronze: BronzeLake
    silver: RunTable
    gold: GoldLake
    progress_root: str

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> Lake:
        """Create a lake whose locations are all subdirectories of ``root``."""
        return cls(
            BronzeLake(spark, f"{root}/bronze"),
            silver_table(spark, f"{root}/silver"),
            GoldLake(spark, f"{root}/gold"),
            f"{root}/progress",
        )


@dataclass(frozen=True)
class DailyRun:
    """A single pipeline run. Each stage reads the persisted output of the previous stage.

    Attributes:
        run_time: Identifies the run. Rerunning with the same value resumes from the first incomplete stage. A later
            time on the same date starts a new run and overwrites that date's tables.
        lossless: Build exactly one fact per snapshot; see :func:`~quotelake.gold.star.build_fact_candidates`.
        all_silver_runs: Build gold from all stored silver runs instead of only this one. Each run contains the full
            history, so without ``lossless`` a snapshot then produces one fact per run.
    """

    lake: Lake
    warehouse: Warehouse
    run_time: datetime
    retry_policy: RetryPolicy = RetryPolicy()
    lossless: bool = False
    all_silver_runs: bool = False

    @property
    def run_date(self) -> date:
        """The UTC partition date for this run's silver and gold tables."""
        return as_utc(self.run_time).date()

    @property
    def ledger(self) -> RunLedger:
        """The ledger that tracks stage status and attempts for this run."""
        return RunLedger(
            self.warehouse.spark,
            f"{self.lake.progress_root}/{as_utc(self.run_time):%Y%m%dT%H%M%S.%fZ}",
        )

    def run(self, stages: Stages) -> dict[str, object]:
        """Run the stages that have not yet succeeded and return their reports."""
        return run_stages(stages, self.ledger, self.retry_policy)

    def stages(self, fetch_responses: Callable[[], DataFrame]) -> Stages:
        """Return all four stages, keyed by name. ``fetch_responses`` is called on every bronze attempt."""
        return {
            "bronze": lambda: run_bronze_stage(fetch_responses(), self.lake.bronze),
            "silver": lambda: run_silver_stage(
                self.lake.bronze.read(), self.lake.silver, self.run_time
            ),
            **self._stages_after_silver(),
        }

    def stages_from_records(self, raw_records: DataFrame) -> Stages:
        """Return the stages from silver onward, for records already ingested and flattened upstream."""
        return {
            "silver": lambda: run_silver_stage_on_records(
                raw_records, self.lake.silver, self.run_time
            ),
            **self._stages_after_silver(),
        }

    def silver_rows(self) -> DataFrame:
        """Read the silver snapshots used to build gold."""
        return read_snapshots(
            self.lake.silver, None if self.all_silver_runs else [self.run_date]
        )

    def _stages_after_silver(self) -> Stages:
        return {
            "gold": lambda: run_gold_stage(
                self.silver_rows(), self.lake.gold, self.run_date, self.lossless
            ),
            "warehouse": lambda: run_warehouse_stage(
                self.lake.gold.runs([self.run_date]), self.warehouse
            ),
        }
