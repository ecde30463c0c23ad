"""Key filtering and normalisation. Silver stores strings as received, so readers normalise them before comparing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import normalize_key, strip
from quotelake.schemas import IDENTITY_COLUMNS
from quotelake.silver.cleaning import all_not_null

# A snapshot is one asset at one timestamp. It may be ingested many times, and a later version may correct it.
SNAPSHOT_KEY = ["id", "last_updated"]


def quotes(silver: DataFrame) -> DataFrame:
    """Return rows with non-null snapshot key columns, with ``id`` normalised."""
    return silver.where(all_not_null(SNAPSHOT_KEY)).withColumn(
        "id", normalize_key("id")
    )


def filter_priced_quotes(silver: DataFrame) -> DataFrame:
    """Return quotes with a positive price."""
    return quotes(silver).where(F.col("current_price") > 0)


def fully_keyed(silver: DataFrame) -> DataFrame:
    """Return rows with non-null ``id``, ``symbol``, ``name`` and ``last_updated``, without normalising them."""
    return silver.where(all_not_null([*IDENTITY_COLUMNS, "last_updated"]))


def normalize_codes(df: DataFrame) -> DataFrame:
    """Trim and lowercase ``id`` and ``symbol``."""
    return df.withColumns(
        {"id": normalize_key("id"), "symbol": normalize_key("symbol")}
    )


def normalize_identity(df: DataFrame) -> DataFrame:
    """Normalise ``id`` and ``symbol``, and trim ``name`` while preserving its case."""
    return normalize_codes(df).withColumn("name", strip("name"))


def get_normalized_quotes(silver: DataFrame) -> DataFrame:
    """Drop rows with a null identity column or quote timestamp, and normalise the identity columns."""
    return normalize_identity(fully_keyed(silver))
