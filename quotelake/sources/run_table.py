"""A Parquet table with one ``run_date=YYYY-MM-DD`` partition per daily run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake.operators.frames import empty_frame
from quotelake.operators.writing import SUCCESS_MARKER, writer
from quotelake.sources import filesystem


@dataclass(frozen=True)
class RunTable:
    """A table of daily runs that exposes only committed runs to readers. ``schema`` includes ``run_date``."""

    spark: SparkSession
    root: str
    schema: StructType

    @classmethod
    def for_rows(cls, df: DataFrame, root: str) -> RunTable:
        """Return a table with the schema of ``df`` plus ``run_date``."""
        return cls(
            df.sparkSession, root, StructType(list(df.schema)).add("run_date", "date")
        )

    def write(self, df: DataFrame, run_date: date) -> DataFrame:
        """Overwrite only the ``run_date`` partition with ``df``, and read it back."""
        columns = [
            name
            for name in self.schema.names
            if name in df.columns and name != "run_date"
        ]
        writer(df.select(columns)).parquet(self._folder(run_date), mode="overwrite")
        return self.read([run_date])

    def run_dates(self) -> list[date]:
        """Return the dates of the committed runs, oldest first."""
        markers = filesystem.glob(
            self.spark, f"{self.root}/run_date=*/{SUCCESS_MARKER}"
        )
        return [
            date.fromisoformat(marker.split("/")[-2].removeprefix("run_date="))
            for marker in markers
        ]

    def read(self, run_dates: Sequence[date] | None = None) -> DataFrame:
        """Read the committed runs in ``run_dates`` (default: all). Columns match by name; missing ones are null."""
        partition_dirs = [
            self._folder(run_date)
            for run_date in self.run_dates()
            if run_dates is None or run_date in run_dates
        ]
        if not partition_dirs:
            return empty_frame(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.root)
            .parquet(*partition_dirs)
        )

    def _folder(self, run_date: date) -> str:
        return f"{self.root}/run_date={run_date.isoformat()}"
