"""Tests for landing and reading bronze documents. All pages, including malformed ones, are synthetic."""

import json
import math

import pyarrow.parquet as pq
import pytest

from quotelake.bronze import documents, queries, steps
from quotelake.bronze.lake import PAGES_PER_BUNDLE, BronzeLake, extract_page_number
from quotelake.bronze.stage import BronzeReport, run_bronze_stage
from quotelake.errors import EmptyInputError
from quotelake.schemas import RECORD_FIELDS
from tests.builders import (
    collect_dicts,
    document,
    documents_frame,
    record,
    response,
    responses_frame,
    collect_sorted_tuples,
    values,
)


@pytest.fixture
def lake(spark, tmp_path):
    return BronzeLake(spark, str(tmp_path / "bronze lake+1"))


def land(lake, *responses):
    return run_bronze_stage(responses_frame(lake.spark, responses), lake)


def read_landed_ids(lake):
    return collect_sorted_tuples(
        documents.extract_raw_records(lake.read()), "src_file", "id"
    )


def test_lands_raw_page_and_reports_failures(lake):
    body = '[{"z": 1.10, "id": "é\\n",\r\n "big": 12345678901234567890, "a": {"b": [null, "1"]}}, 5]'
    report = land(
        lake,
        response(1, "2024-12-30T23:59:59.000001", [], body=body),
        response(2, "2024-12-30T23:59:59.9", [], http_status=None, elapsed_ms=10_000),
        response(3, "2024-12-30", [], http_status=None, page=2),
        response(4, "2024-12-30", [record()], http_status=500, page=2),
        response(5, "2024-12-30", [], page=2),
        response(6, "2024-12-30", [record()], vs_currency="eur", page=3),
    )
    assert report == BronzeReport(
        1, 2, {"connection_error": 1, "empty": 1, "http_error": 1, "timeout": 1}
    )
    [content] = values(lake.read(), "content")
    assert json.loads(content) == {
        "ingestion_time": "2024-12-30T23:59:59.000001Z",
        "data": json.loads(body),
    }
    assert body.replace("\r\n", "  ") in content


def test_rerun_overwrites_only_pages_with_newer_valid_response(lake):
    land(
        lake,
        *[
            response(i, f"2024-12-{day}T08:00", [record("old")], page=i)
            for day in (30, 31)
            for i in (1, 2, 3)
        ],
    )
    land(
        lake,
        response(7, "2024-12-31T09:00", [record("new")], page=1),
        response(8, "2024-12-31T09:00", [], page=2),
        response(9, "2024-12-31T07:00", [record("stale")], page=3),
    )
    assert [asset for _, asset in read_landed_ids(lake)] == [
        "old",
        "old",
        "old",
        "new",
        "old",
        "old",
    ]


def test_preserves_page_numbers_across_gaps_and_bundles(lake, tmp_path):
    pages = [-1, 0, 2, 5, PAGES_PER_BUNDLE, PAGES_PER_BUNDLE + 1, 2**31 - 1]
    for batch in (pages[::2], pages[1::2]):
        land(
            lake,
            *[
                response(page, "2024-12-30", [record(str(page))], page=page)
                for page in batch
            ],
        )
    records_df = documents.extract_raw_records(lake.read()).withColumnRenamed(
        "src_file", "object_name"
    )
    assert collect_sorted_tuples(records_df.select(extract_page_number(), "id")) == [
        (page, str(page)) for page in pages
    ]

    lines = [
        line
        for file in tmp_path.glob("*/year=*/**/part-*.txt")
        for line in file.read_text().split("\n")
        if line
    ]
    assert [list(json.loads(line)) for line in lines] == [
        ["ingestion_time", "data"]
    ] * len(pages)


def test_writes_new_day_partition_without_merge(lake, tmp_path):
    land(lake, response(1, "2024-12-30", [record("a")]))
    land(lake, response(2, "2024-12-31", [record("b")]))
    assert [asset for _, asset in read_landed_ids(lake)] == ["a", "b"]
    assert not list(tmp_path.glob("*/_pending"))


def test_reads_legacy_bundles_with_page_field(lake, tmp_path):
    bundle = tmp_path / "bronze lake+1" / "year=2024/month=12/day=30/part-0.txt"
    bundle.parent.mkdir(parents=True)
    bundle.write_text(
        '{"ingestion_time":"2024-12-30T00:00:00.000000Z","page":7,"data":[{"id":"a"}]}\n'
    )
    assert read_landed_ids(lake) == [("2024/12/30/page-0000000007", "a")]


def test_writes_nothing_without_valid_response(lake, tmp_path):
    with pytest.raises(EmptyInputError, match="'empty': 1"):
        land(lake, response(1, "2024-12-30", []))
    assert not list(tmp_path.iterdir())
    with pytest.raises(EmptyInputError):
        documents.get_latest_document(lake.read())


def test_reads_standalone_documents_in_nested_folders_alongside_bundles(lake, tmp_path):
    for name, indent in [
        ("2024/12/29/raw.json", 4),
        ("manual/ça 100%.json", None),
        ("notes.txt", None),
    ]:
        path = tmp_path / "bronze lake+1" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps({"data": [record("filed")]}, indent=indent))
    land(lake, response(1, "2025-01-05", [record("landed")], page=12))
    assert read_landed_ids(lake) == [
        ("2024/12/29/raw.json", "filed"),
        ("2025/01/05/page-0000000012", "landed"),
        ("manual/ça 100%.json", "filed"),
    ]


def test_colliding_field_names_use_last_value_even_if_null(spark):
    content = '{"data": [{"id": "a", "ID": "b", "id": "c", "ath": 1, "ATH": null, "Current Price": 2, "marketCap": 3}]}'
    documents_df = documents_frame(spark, [document("one.json", content)])
    assert collect_sorted_tuples(
        documents.extract_raw_records(documents_df),
        "id",
        "ath",
        "current_price",
        "market_cap",
    ) == [("c", None, "2", None)]


def test_duplicate_json_key_is_counted_once_with_last_value(spark):
    documents_df = documents_frame(
        spark,
        [
            document(
                "one.json", '{"data": [{"Id": 1, "Id": null}, {"Id": null, "Id": 1}]}'
            )
        ],
    )
    assert collect_sorted_tuples(documents.field_census(documents_df)) == [
        ("Id", "id", True, 2, 1, 1)
    ]


def test_numeric_identifiers_preserve_source_formatting(spark):
    content = '{"data": [{"ID": -0, "symbol" : 1.10 , "name": 12345678.5, "note": "\\"id\\": 1.10,", "ath": 1.50}]}'
    documents_df = documents_frame(spark, [document("one.json", content)])
    assert collect_sorted_tuples(
        documents.extract_raw_records(documents_df), "id", "symbol", "name", "ath"
    ) == [("-0", "1.10", "12345678.5", "1.5")]


def test_oversized_number_does_not_drop_records(spark):
    documents_df = documents_frame(
        spark,
        [
            document(
                "one.json",
                f'{{"data": [{{"id": "a", "x": {"7" * 1100}}}, {{"id": "b"}}]}}',
            )
        ],
    )
    assert values(documents.extract_raw_records(documents_df), "id") == ["a", "b"]
    assert values(documents.audit_documents(documents_df), "status") == ["ok"]
    assert values(documents.extract_record_payloads(documents_df), "field_count") == [
        1,
        2,
    ]


def test_payload_preserves_number_and_string_types(spark):
    original = '{"v":1e999,"w":[-0.0,1.10,12345678901234567890123],"s":"1e999, -1] \\" 2}","t":true}'
    invalid = [
        '{"data": [{1: 2}]}',
        '{"data": [{"v": 01}]}',
        '{"data": [{"v": 1.}]}',
        '{"data": [{"v": 1 2}]}',
    ]
    texts = enumerate([f'{{"data": [{original}]}}', *invalid])
    [payload] = values(
        documents.extract_record_payloads(
            documents_frame(spark, [document(str(i), t) for i, t in texts])
        ),
        "payload",
    )
    assert payload == original and json.loads(payload)["v"] == math.inf


def decode_reference_records(data_dir):
    """Yield each (object name, position, record) of a dataset in source order, using Python's JSON parser."""
    for row in (
        pq.read_table(f"{data_dir}/bronze_documents.parquet")
        .sort_by("object_name")
        .to_pylist()
    ):
        try:
            data = json.loads(row["content"])["data"]
        except (TypeError, ValueError, KeyError):
            continue
        for position, element in enumerate(data if isinstance(data, list) else []):
            if isinstance(element, dict):
                yield row["object_name"], position, element


def test_payloads_decode_to_original_records(spark, at_scale, any_dataset):
    payloads = collect_dicts(
        queries.json_payload_roundtrip(spark, any_dataset).orderBy("source_order")
    )
    assert not any("\n" in row["payload"] for row in payloads)
    assert [row | {"payload": json.loads(row["payload"])} for row in payloads] == [
        {
            "src_file": name,
            "src_pos": position,
            "source_order": order,
            "field_count": len(fields),
            "payload": fields,
        }
        for order, (name, position, fields) in enumerate(
            decode_reference_records(any_dataset), 1
        )
    ]


def test_projects_record_values_as_strings(spark, any_dataset):
    projected = collect_dicts(
        steps.project_market_columns(spark, any_dataset).orderBy("src_file", "src_pos")
    )
    for row, (name, position, fields) in zip(
        projected, decode_reference_records(any_dataset), strict=True
    ):
        assert (row["src_file"], row["src_pos"]) == (name, position)
        normalized = {
            field.lower().replace(" ", "_"): value for field, value in fields.items()
        }
        for field in RECORD_FIELDS:
            value = normalized.get(field)
            assert (
                float(row[field]) if isinstance(value, int | float) else row[field]
            ) == value
