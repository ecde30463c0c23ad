"""Incrementally load new bronze documents directly into the warehouse, for histories too large to rebuild daily."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from quotelake.silver.cleaning import REQUIRED_FIELDS, truncate_rank, all_not_null
from quotelake.silver.stage import parse_records_with_ids
from quotelake.streaming.runner import for_each_batch
from quotelake.warehouse.incremental import merge_deliveries
from quotelake.warehouse.tables import Warehouse


def load_new_documents(
    documents: DataFrame, warehouse: Warehouse, checkpoint_path: str, load_date: date
) -> None:
    """Parse only the unprocessed documents in a stream, and merge their snapshots into an incremental warehouse.

    The latest delivery of each snapshot is kept, regardless of document order or micro-batch boundaries. Unlike in
    the full daily job, a null ``max_supply`` is not imputed, because the median would change with every micro-batch.
    """

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        records = truncate_rank(
            parse_records_with_ids(batch_df).where(all_not_null(REQUIRED_FIELDS))
        )
        batch_warehouse = replace(warehouse, spark=batch_df.sparkSession)
        journal_path = f"{checkpoint_path}/corrections"
        merge_deliveries(
            records.withColumnRenamed("record_id", "row_id"),
            batch_warehouse,
            load_date,
            journal_path,
        )

    warehouse.create_tables()
    for_each_batch(documents, load_batch, checkpoint_path)
    warehouse.forget_cached_files()
