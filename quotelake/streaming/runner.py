"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_available_now(
    writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start a query that processes all available data and then stops."""
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` on each micro-batch until all available data is processed.

    A batch may be replayed with the same id and rows, so the callback should be idempotent.
    """
    start_available_now(
        stream.writeStream.foreachBatch(process_batch), checkpoint_path
    ).awaitTermination()
