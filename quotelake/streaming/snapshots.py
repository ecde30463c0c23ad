"""Streaming jobs over silver rows: deduplication, current quotes, daily candles and surrogate key lookup.

The state these jobs need is as large as their output, so it is kept in tables rather than in a state store.
Each micro-batch reads only the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from quotelake.analytics.closes import QUOTE_ORDER
from quotelake.functions.instants import utc_date
from quotelake.gold.stable_keys import deduplicate_members
from quotelake.gold.star import with_crypto_key
from quotelake.operators.dedupe import keep_last
from quotelake.operators.parallel import run_concurrently
from quotelake.operators.scratch import scratch_table
from quotelake.schemas import IDENTITY_COLUMNS, MEASURES, RECORD_FIELDS, build_schema
from quotelake.silver.cleaning import IMPUTED_FIELD
from quotelake.silver.keys import (
    SNAPSHOT_KEY,
    get_normalized_quotes,
    filter_priced_quotes,
    quotes,
)
from quotelake.sources.partitioned_table import PartitionedTable
from quotelake.sources.swapped_table import SwappedTable
from quotelake.streaming.runner import for_each_batch

# max_supply is excluded because its imputed value differs between deliveries of the same quote.
QUOTE_CONTENT = [*SNAPSHOT_KEY, *(name for name in MEASURES if name != IMPUTED_FIELD)]

_DISTINCT_QUOTES_SCHEMA = build_schema(*QUOTE_CONTENT, "date", batch_id=LongType())
_CURRENT_QUOTES_SCHEMA = build_schema(*RECORD_FIELDS, "row_id")
_PRICES_SCHEMA = build_schema(
    *SNAPSHOT_KEY, "row_id", "current_price", "date", batch_id=LongType()
)
_CANDLES_SCHEMA = build_schema(
    "id",
    "date",
    **dict.fromkeys(
        ["open_price", "high_price", "low_price", "close_price"], DoubleType()
    ),
    snapshots=LongType(),
)
_KEYED_ROWS_SCHEMA = build_schema(
    "row_id", *RECORD_FIELDS, "crypto_key", table=StringType(), batch_id=LongType()
)


def append_distinct_quotes(
    silver: DataFrame, table_path: str, checkpoint_path: str
) -> DataFrame:
    """Append quotes, deduplicated across batches, and return the table. A correction counts as a distinct quote."""
    table = PartitionedTable(
        silver.sparkSession, table_path, _DISTINCT_QUOTES_SCHEMA, ["date", "batch_id"]
    )

    def append_new_quotes(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read_partitions_of(batch_df).where(
            F.col("batch_id") < batch_id
        )
        join_condition = [
            F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
            for name in QUOTE_CONTENT
        ]
        new_df = (
            batch_df.distinct()
            .alias("new")
            .join(existing_df.alias("old"), join_condition, "left_anti")
        )
        table.replace_partitions(new_df.withColumn("batch_id", F.lit(batch_id)))

    for_each_batch(
        _add_date_column(quotes(silver).select(QUOTE_CONTENT)),
        append_new_quotes,
        checkpoint_path,
    )
    return table.read().select(QUOTE_CONTENT)


def maintain_current_quotes(
    silver: DataFrame, table_path: str, checkpoint_path: str
) -> DataFrame:
    """Upsert the latest quote for each asset and return the table.

    Nearly every asset is quoted in every batch, so each batch rewrites the whole table in a single write.
    """
    table = SwappedTable(silver.sparkSession, table_path, _CURRENT_QUOTES_SCHEMA)

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        table.publish(
            keep_last(batch_df.unionByName(table.read()), ["id"], QUOTE_ORDER)
        )

    for_each_batch(
        quotes(silver).select(_CURRENT_QUOTES_SCHEMA.names), upsert, checkpoint_path
    )
    return table.read()


def maintain_daily_candles(
    silver: DataFrame, root: str, checkpoint_path: str
) -> DataFrame:
    """Maintain daily OHLC candles for each asset under ``root`` and return them.

    A correction can invalidate a day's high or low, so the existing aggregates are not enough to update a candle.
    The full price history is stored by date, and the dates affected by a batch are recomputed from it.
    """
    prices = PartitionedTable(
        silver.sparkSession, f"{root}/prices", _PRICES_SCHEMA, ["date", "batch_id"]
    )
    candles = PartitionedTable(
        silver.sparkSession, f"{root}/candles", _CANDLES_SCHEMA, ["date"]
    )

    def update_candles(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.withColumn("batch_id", F.lit(batch_id)).select(
            _PRICES_SCHEMA.names
        )
        existing_df = prices.read_partitions_of(batch_df).where(
            F.col("batch_id") < batch_id
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: prices.replace_partitions(incoming_df),
            lambda: candles.replace_partitions(
                _aggregate_daily_candles(incoming_df.unionByName(existing_df))
            ),
        )

    for_each_batch(
        _add_date_column(filter_priced_quotes(silver)), update_candles, checkpoint_path
    )
    return candles.read()


def route_by_asset_key(
    silver: DataFrame, dim_crypto: DataFrame, root: str, checkpoint_path: str
) -> DataFrame:
    """Append rows with a matching asset key to ``root/table=resolved`` and the rest to ``root/table=quarantine``.

    A single write populates both tables, so each row is looked up once. Returns their union with a ``status`` column.
    """
    asset_keys = scratch_table(
        deduplicate_members(dim_crypto, IDENTITY_COLUMNS, "crypto_key"), "asset-keys"
    )
    tables = PartitionedTable(
        silver.sparkSession, root, _KEYED_ROWS_SCHEMA, ["table", "batch_id"]
    )
    resolved_label = F.when(F.col("crypto_key").isNotNull(), "resolved")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_columns = {
            "table": resolved_label.otherwise("quarantine"),
            "batch_id": F.lit(batch_id),
        }
        tables.replace_partitions(
            with_crypto_key(batch_df, asset_keys).withColumns(partition_columns),
            rebalance=False,
        )

    for_each_batch(get_normalized_quotes(silver), route_batch, checkpoint_path)
    return (
        tables.read()
        .drop("table", "batch_id")
        .withColumn("status", resolved_label.otherwise("orphan"))
    )


def _add_date_column(df: DataFrame) -> DataFrame:
    return df.withColumn("date", utc_date("last_updated"))


def _aggregate_daily_candles(prices: DataFrame) -> DataFrame:
    corrected_prices = keep_last(
        prices, SNAPSHOT_KEY, ["row_id"], ["date", "current_price"]
    )
    return corrected_prices.groupBy("id", "date").agg(
        F.min_by("current_price", "last_updated").alias("open_price"),
        F.max("current_price").alias("high_price"),
        F.min("current_price").alias("low_price"),
        F.max_by("current_price", "last_updated").alias("close_price"),
        F.count("*").alias("snapshots"),
    )
