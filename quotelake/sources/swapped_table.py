"""A double-buffered table that is fully replaced in a single write, during which readers see the previous version."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotelake.operators.frames import empty_frame
from quotelake.operators.writing import SUCCESS_MARKER, writer
from quotelake.sources import filesystem


@dataclass(frozen=True)
class SwappedTable:
    """Two alternating Parquet directories and a flag that marks the active one. Assumes a single writer."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the active version, which is empty before the first write."""
        active_dir = self._folder(self._current())
        if not filesystem.exists(self.spark, f"{active_dir}/{SUCCESS_MARKER}"):
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(active_dir)

    def publish(self, df: DataFrame) -> None:
        """Replace the table with ``df``, which may be derived from the active version.

        If interrupted, readers see either the complete old version or the complete new one.
        """
        inactive_slot = not self._current()
        writer(df.select(self.schema.names)).parquet(
            self._folder(inactive_slot), mode="overwrite"
        )
        filesystem.set_flag(
            self.spark, f"{self.path}/_second_is_current", inactive_slot
        )

    def _current(self) -> bool:
        return filesystem.is_flag_set(self.spark, f"{self.path}/_second_is_current")

    def _folder(self, use_second: bool) -> str:
        return f"{self.path}/{'second' if use_second else 'first'}"
