"""Upsert new records into a table with one row per snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quotelake.functions.instants import utc_date
from quotelake.operators.dedupe import keep_last
from quotelake.operators.scratch import checkpoint
from quotelake.schemas import RECORD_FIELDS, build_schema
from quotelake.silver.keys import SNAPSHOT_KEY, quotes
from quotelake.sources.partitioned_table import PartitionedTable

# record_id and action track which record last wrote a row, and how. Rows from the initial load have action 'kept'.
_SCHEMA = build_schema(*RECORD_FIELDS, "record_id", "date", action=StringType())


def snapshot_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table at ``path``, partitioned by quote date so that a merge rewrites only the affected days."""
    return PartitionedTable(spark, path, _SCHEMA, ["date"])


def load_snapshots(silver_df: DataFrame, table: PartitionedTable) -> None:
    """Load the latest silver row for each snapshot into the table."""
    initial_df = silver_df.withColumn("record_id", F.lit(None).cast("long"))
    table.replace_partitions(
        _get_latest_per_snapshot(initial_df, "row_id", action="kept")
    )


def upsert_records(cleaned_df: DataFrame, table: PartitionedTable) -> None:
    """Upsert the latest cleaned record for each snapshot. The operation is idempotent."""
    table.merge(
        checkpoint(
            _get_latest_per_snapshot(cleaned_df, "record_id", action="inserted")
        ),
        _merge_changes,
    )


def _get_latest_per_snapshot(
    df: DataFrame, order_column: str, action: str
) -> DataFrame:
    latest_df = keep_last(
        quotes(df), SNAPSHOT_KEY, [order_column], [*RECORD_FIELDS, "record_id"]
    )
    return latest_df.withColumns(
        {"date": utc_date("last_updated"), "action": F.lit(action)}
    )


def _merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    def to_keyed_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*SNAPSHOT_KEY, F.struct(*_SCHEMA.names).alias(alias))

    old, new = F.col("old"), F.col("new")
    action = F.when(old["record_id"] == new["record_id"], old["action"]).otherwise(
        "updated"
    )
    merged_row = (
        F.when(old.isNull(), new)
        .when(new.isNull(), old)
        .otherwise(new.withField("action", action))
    )
    return (
        to_keyed_struct(stored, "old")
        .join(to_keyed_struct(changes, "new"), SNAPSHOT_KEY, "full")
        .select(F.inline(F.array(merged_row)))
    )
