"""Access to gold runs. Surrogate keys are specific to a run, so all three tables must be read from the same run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.gold.star import TABLE_NAMES, Star
from quotelake.operators.frames import union_all
from quotelake.schemas import GOLD_DIM_CRYPTO, GOLD_DIM_DATE, GOLD_FACTS
from quotelake.sources.dataset import read_table
from quotelake.sources.run_table import RunTable

ROW_COUNTS = ("dim_crypto_rows", "dim_date_rows", "fact_rows")


@dataclass(frozen=True)
class GoldRuns:
    """The three gold tables across any number of runs, each with a ``run_date`` column."""

    tables: Star

    @classmethod
    def of_dataset(cls, spark: SparkSession, data_dir: str) -> GoldRuns:
        """Load the gold runs from a dataset directory."""
        table_names = ("gold_dim_crypto", "gold_dim_date", "gold_facts")
        return cls(Star(*(read_table(spark, data_dir, name) for name in table_names)))

    def inventory(self) -> DataFrame:
        """Return each run's table row counts and ``complete`` flag, marking the latest complete run as ``chosen``."""
        latest_complete_date = F.max(F.when(F.col("complete"), F.col("run_date"))).over(
            Window.partitionBy("complete")
        )
        return self._row_counts().withColumn(
            "chosen", F.col("run_date").eqNullSafe(latest_complete_date)
        )

    def complete_dates(self, most: int | None = None) -> list[date]:
        """Return the dates of runs with rows in all three tables, newest first, limited to ``most`` if given.

        Only the asset dimension is fully scanned. The two large tables just need an emptiness check per run.
        """

        def is_complete(run_date: date) -> bool:
            star = self.run(run_date)
            return not (star.facts.isEmpty() or star.dim_date.isEmpty())

        candidate_dates = self.tables.dim_crypto.agg(F.collect_set("run_date")).first()[
            0
        ]
        return list(
            islice(filter(is_complete, sorted(candidate_dates, reverse=True)), most)
        )

    def run(self, run_date: date | None) -> Star:
        """Return one run's tables, or empty tables for None. Filtering on a literal lets scans prune the other runs."""
        return Star(
            *(
                table.where(F.col("run_date") == F.lit(run_date)).drop("run_date")
                for table in self.tables
            )
        )

    def latest(self) -> Star:
        """Return the latest complete run, or empty tables if there is none."""
        return self.run(next(iter(self.complete_dates(most=1)), None))

    def _row_counts(self) -> DataFrame:
        tagged = union_all(
            table.select("run_date", F.lit(i).alias("table"))
            for i, table in enumerate(self.tables)
        )
        counts = [
            F.count_if(F.col("table") == i).alias(name)
            for i, name in enumerate(ROW_COUNTS)
        ]
        return (
            tagged.groupBy("run_date")
            .agg(*counts)
            .withColumn("complete", F.least(*ROW_COUNTS) > 0)
        )


class GoldLake:
    """Gold layer storage, partitioned as ``<root>/<table>/run_date=YYYY-MM-DD``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.dim_crypto, self.dim_date, self.facts = (
            RunTable(spark, f"{root}/{name}", schema)
            for name, schema in zip(
                TABLE_NAMES, (GOLD_DIM_CRYPTO, GOLD_DIM_DATE, GOLD_FACTS), strict=True
            )
        )

    def runs(self, run_dates: Sequence[date] | None = None) -> GoldRuns:
        """Read the given runs (all by default), including partially written ones."""
        return GoldRuns(
            Star(
                *(
                    table.read(run_dates)
                    for table in (self.dim_crypto, self.dim_date, self.facts)
                )
            )
        )

    def latest(self) -> Star:
        """Return the same result as ``runs().latest()``, checking partitions newest first to skip older runs."""
        for run_date in reversed(self.facts.run_dates()):
            star = self.runs([run_date]).run(run_date)
            if not any(table.isEmpty() for table in star):
                return star
        return self.runs([]).run(None)
