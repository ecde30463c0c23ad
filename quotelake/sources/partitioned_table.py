"""A file-based table updated by partition, so that write cost scales with the changes rather than the table size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.operators.frames import empty_frame
from quotelake.operators.writing import writer
from quotelake.sources import filesystem

# Readers skip directories whose name starts with an underscore.
_PENDING_ROWS_PATH = "_pending/rows"
_UNPUBLISHED_FLAG_PATH = "_pending/unpublished"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table with Hive-style partitioning, readable by any engine.

    ``schema`` includes the partition columns, which hold dates or digits and are never null. A table in the
    ``text`` format has one row per partition, which may span multiple lines.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read the table, which is empty before the first write. Files outside partition directories are ignored."""
        return self._load(self._folders())

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that match ``df`` on the leading partition columns it contains.

        Files in other partitions are not listed.
        """
        return self._load(list(self._folders_of(df).values()))

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in ``df``. The operation is idempotent.

        Rebalancing costs a shuffle, but prevents every task from writing a small file to every partition. A large
        partition is still split across several tasks.
        """
        df = df.select(self.schema.names)
        if rebalance:
            df = df.hint("rebalance", *self.partition_by)
        writer(df).option("partitionOverwriteMode", "dynamic").save(
            self.path,
            self.file_format,
            mode="overwrite",
            partitionBy=list(self.partition_by),
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(their existing rows, their changes)``.

        Changes to new partitions are written as is. Partition overwrites are not atomic, so merged rows are staged
        first; if the job is interrupted while publishing them, the next merge republishes them before reading
        anything. ``merge_fn`` must be idempotent.
        """
        self._publish_pending()
        existing_partitions = self._folders_of(changes)
        if not existing_partitions:
            self.replace_partitions(changes, rebalance)
            return
        in_existing_partition = self._partition_path(changes).isin(
            list(existing_partitions)
        )
        merged_df = merge_fn(
            self._load(list(existing_partitions.values())),
            changes.where(in_existing_partition),
        )
        writer(merged_df).parquet(f"{self.path}/{_PENDING_ROWS_PATH}", mode="overwrite")
        filesystem.set_flag(self.spark, f"{self.path}/{_UNPUBLISHED_FLAG_PATH}", True)
        self.replace_partitions(changes.where(~in_existing_partition), rebalance)
        self._publish_pending()

    def _partition_path(self, df: DataFrame) -> Column:
        partition_columns = [name for name in self.partition_by if name in df.columns]
        return F.concat(
            *(F.concat(F.lit(f"/{name}="), F.col(name)) for name in partition_columns)
        )

    def _folders_of(self, df: DataFrame) -> dict[str, str]:
        """Return the existing partition directories that match ``df``, keyed by path relative to the table root."""
        if not self._folders():
            return {}
        partition_paths = [
            path for (path,) in df.select(self._partition_path(df)).distinct().collect()
        ]
        return {
            path: self.path + path
            for path in partition_paths
            if filesystem.exists(self.spark, self.path + path)
        }

    def _folders(self) -> list[str]:
        return filesystem.glob(self.spark, f"{self.path}/{self.partition_by[0]}=*")

    def _load(self, partition_dirs: list[str]) -> DataFrame:
        if not partition_dirs:
            return empty_frame(self.spark, self.schema)
        df = self.spark.read.load(
            partition_dirs,
            self.file_format,
            self.schema,
            basePath=self.path,
            wholetext=True,
        )
        return df.select(self.schema.names)

    def _publish_pending(self) -> None:
        if filesystem.is_flag_set(self.spark, f"{self.path}/{_UNPUBLISHED_FLAG_PATH}"):
            self.replace_partitions(
                self.spark.read.schema(self.schema).parquet(
                    f"{self.path}/{_PENDING_ROWS_PATH}"
                )
            )
            filesystem.set_flag(
                self.spark, f"{self.path}/{_UNPUBLISHED_FLAG_PATH}", False
            )
