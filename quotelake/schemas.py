"""Column lists and explicit schemas for every layer. Readers never rely on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

IDENTITY_COLUMNS = ["id", "symbol", "name"]
MEASURES = [
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "circulating_supply",
    "max_supply",
    "ath",
]
# Market record fields retained in silver; the API returns many more.
RECORD_FIELDS = [*IDENTITY_COLUMNS, *MEASURES, "last_updated"]
CALENDAR_COLUMNS = ["date", "year", "month", "day", "hour", "minute", "week", "quarter"]

SILVER_COLUMNS = [*RECORD_FIELDS, "timestamp", *CALENDAR_COLUMNS, "collection_date"]
DIM_CRYPTO_COLUMNS = [*IDENTITY_COLUMNS, "crypto_key"]
DIM_DATE_COLUMNS = ["timestamp", *CALENDAR_COLUMNS, "date_key"]
FACT_KEYS = ["crypto_key", "date_key"]
FACT_COLUMNS = [*FACT_KEYS, *MEASURES]

# After casting, a column has the same data type in every table.
_COLUMN_TYPES: dict[str, DataType] = {
    **dict.fromkeys(IDENTITY_COLUMNS, StringType()),
    **dict.fromkeys(MEASURES, DoubleType()),
    **dict.fromkeys(CALENDAR_COLUMNS, IntegerType()),
    **dict.fromkeys([*FACT_KEYS, "row_id", "record_id"], LongType()),
    **dict.fromkeys(
        ["last_updated", "timestamp", "collection_date", "ingestion_time"],
        TimestampType(),
    ),
    "market_cap_rank": IntegerType(),
    "exact_rank": DoubleType(),
    "date": DateType(),
    "run_date": DateType(),
    "src_file": StringType(),
    "src_pos": IntegerType(),
}


def build_schema(*columns: str, **extra_columns: DataType) -> StructType:
    """Build a schema from ``columns`` with their canonical data types, followed by ``extra_columns``."""
    types = {name: _COLUMN_TYPES[name] for name in columns} | extra_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


API_RESPONSES = build_schema(
    response_id=LongType(),
    requested_at=TimestampType(),
    vs_currency=StringType(),
    page=IntegerType(),
    attempt=IntegerType(),
    http_status=IntegerType(),
    elapsed_ms=IntegerType(),
    body=StringType(),
)
BRONZE_DOCUMENTS = build_schema(
    object_name=StringType(), last_modified=TimestampType(), content=StringType()
)
MARKET_RECORDS = build_schema(
    "record_id", "ingestion_time", **dict.fromkeys(RECORD_FIELDS, StringType())
)

# record_id and row_id capture arrival order, which determines surrogate keys and which correction takes precedence.
# exact_rank is market_cap_rank before truncation to an integer; gold uses it for deduplication.
SILVER_RUN = build_schema(
    "record_id", "src_file", "src_pos", *SILVER_COLUMNS, "exact_rank", "run_date"
)
SILVER_SNAPSHOTS = build_schema("row_id", "run_date", *RECORD_FIELDS, "collection_date")

GOLD_DIM_CRYPTO = build_schema(*DIM_CRYPTO_COLUMNS, "run_date")
GOLD_DIM_DATE = build_schema(*DIM_DATE_COLUMNS, "run_date")
GOLD_FACTS = build_schema(*FACT_COLUMNS, "row_id", "run_date")

ASSET_SELECTIONS = build_schema(
    selection_id=LongType(), selected_at=TimestampType(), id=StringType()
)
DASHBOARD_FILTERS = build_schema(
    filter_id=LongType(),
    asset_ids=ArrayType(StringType()),
    start_date=DateType(),
    end_date=DateType(),
    max_rank=IntegerType(),
)
