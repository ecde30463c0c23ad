"""Test data builders. All assets and figures in the tests are synthetic."""

import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quotelake import schemas
from quotelake.operators.frames import small_frame
from quotelake.sources.dataset import TABLES

RUN_TIME = datetime(2025, 1, 1, 6, tzinfo=UTC)
RUN_DATE = date(2025, 1, 1)

# Force large-data query plans on small inputs: multiple shuffle partitions and no automatic broadcast joins.
LARGE_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def record(asset="alpha", **fields):
    """Build a complete record as returned by the API. Unspecified measures default to 1."""
    identity = {"id": asset, "symbol": asset[:3], "name": asset.title()}
    return (
        identity
        | dict.fromkeys(schemas.MEASURES, 1)
        | {"last_updated": "2024-12-30T10:15:05.000Z"}
        | fields
    )


def response(response_id, requested_at, records, **fields):
    request = {
        "response_id": response_id,
        "requested_at": at(requested_at),
        "vs_currency": "usd",
        "page": 1,
        "attempt": 1,
    }
    return (
        request
        | {"http_status": 200, "elapsed_ms": 50, "body": json.dumps(records)}
        | fields
    )


def document(object_name, content):
    """Build a bronze document. A list of records is wrapped in a JSON envelope; a string is used as is."""
    if isinstance(content, list):
        content = json.dumps(
            {"ingestion_time": "2024-12-30T11:00:00.000001", "data": content}, indent=4
        )
    return {"object_name": object_name, "last_modified": RUN_TIME, "content": content}


def raw_row(record_id, fields, ingested_at="2024-12-30T11:00"):
    string_fields = {
        name: None if value is None else str(value) for name, value in fields.items()
    }
    return {"record_id": record_id, "ingestion_time": at(ingested_at), **string_fields}


def silver_row(row_id, asset="alpha", time="2024-12-30T10:15:05", **fields):
    metadata = {"row_id": row_id, "run_date": RUN_DATE, "collection_date": RUN_TIME}
    return record(asset, last_updated=at(time)) | metadata | fields


def responses_frame(spark, rows):
    return small_frame(spark, rows, schemas.API_RESPONSES)


def documents_frame(spark, rows):
    return small_frame(spark, rows, schemas.BRONZE_DOCUMENTS)


def raw_frame(spark, records):
    return small_frame(
        spark,
        [raw_row(i, fields) for i, fields in enumerate(records, 1)],
        schemas.MARKET_RECORDS,
    )


def silver_frame(spark, rows):
    return small_frame(spark, rows, schemas.SILVER_SNAPSHOTS)


def write_parquet(path, rows, schema):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_dataset(data_dir, **tables):
    """Write the given rows to a dataset directory and return its path. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def collect_dicts(df):
    """Collect all rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df, column):
    return [value for (value,) in collect_sorted_tuples(df, column)]


def two_days_of_records():
    """Return seven records covering a padded id and name, an invalid price, a rename, null supplies and a duplicate."""
    second_day = {"last_updated": "2024-12-31T09:00:00.000Z"}
    return (
        [
            record("alpha", symbol="ALP", current_price=100, max_supply=1),
            record(
                "beta",
                id=" Beta ",
                current_price="2.5",
                max_supply=2,
                last_updated="2024-12-30T10:15:40.000Z",
            ),
            record("gamma", name="Gamma ", current_price=7, max_supply=None),
            record(
                "delta",
                current_price="n/a",
                max_supply=10,
                last_updated="2024-12-30T10:16:00.000Z",
            ),
        ],
        [
            record(
                "alpha", name="Alpha v2", current_price=110, max_supply=3, **second_day
            ),
            record("epsilon", max_supply=None, **second_day),
            record("epsilon", max_supply=None, **second_day),
        ],
    )
