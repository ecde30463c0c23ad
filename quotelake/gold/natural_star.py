"""An alternative star schema with natural keys: one asset row per ``coin_id`` and one date row per day.

Its keys are stable across builds and its dimensions are small, which suits reporting tools. The trade-off is that only
an asset's latest name is kept (SCD Type 1).
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.instants import utc_date
from quotelake.gold.star import TABLE_NAMES, Star
from quotelake.operators.dedupe import keep_last
from quotelake.operators.guards import require_star_integrity
from quotelake.operators.lookup import lookup_join
from quotelake.operators.parallel import run_concurrently
from quotelake.operators.writing import writer
from quotelake.silver.keys import get_normalized_quotes

FACT_MEASURES = [
    "current_price",
    "high_24h",
    "low_24h",
    "total_volume",
    "market_cap",
    "price_change_24h",
    "price_change_percentage_24h",
]


def build_natural_star(silver: DataFrame) -> Star:
    """Build both dimensions and the fact table, with one fact per asset and timestamp."""
    quotes = (
        get_normalized_quotes(silver)
        .withColumnsRenamed({"id": "coin_id", "last_updated": "collected_at"})
        .withColumn("date_id", utc_date("collected_at"))
    )
    date_parts = {
        "year": F.year,
        "month": F.month,
        "week": F.weekofyear,
        "day": F.dayofmonth,
    }
    calendar_columns = {
        name: extract("date_id") for name, extract in date_parts.items()
    }
    return Star(
        dim_crypto=keep_last(
            quotes,
            ["coin_id"],
            ["collected_at", "row_id"],
            ["name", "symbol", "market_cap_rank"],
        ),
        dim_date=quotes.select("date_id").distinct().withColumns(calendar_columns),
        facts=keep_last(
            quotes, ["coin_id", "collected_at"], ["row_id"], ["date_id", *FACT_MEASURES]
        ),
    )


def write_natural_star(star: Star, root: str) -> Star:
    """Overwrite the three tables under ``root``, then read them back, validate their keys and return them."""

    def write_and_reload(table: DataFrame, path: str) -> DataFrame:
        writer(table).parquet(path, mode="overwrite")
        return table.sparkSession.read.schema(table.schema).parquet(path)

    writes = [
        partial(write_and_reload, table, f"{root}/{name}")
        for name, table in zip(TABLE_NAMES, star, strict=True)
    ]
    stored = Star(*run_concurrently(star.facts.sparkSession, *writes))
    require_star_integrity(
        stored.facts, {"coin_id": stored.dim_crypto, "date_id": stored.dim_date}
    )
    return stored


def join_natural_star(star: Star) -> DataFrame:
    """Join the fact table to both dimensions."""
    # The date dimension has only one row per day, so it is safe to broadcast.
    facts_with_dates = star.facts.join(F.broadcast(star.dim_date), "date_id")
    joined = lookup_join(
        facts_with_dates,
        star.dim_crypto,
        ["coin_id"],
        spread_by=["collected_at"],
        key_source=star.facts,
    )
    return joined.select(
        *dict.fromkeys(
            [*star.facts.columns, *star.dim_crypto.columns, *star.dim_date.columns]
        )
    )
