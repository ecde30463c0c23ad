"""Test column expressions against plain Python equivalents. All malformed input is synthetic."""

import json
import math
import random
import re
import sys
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, TimestampType

from quotelake.functions import instants, json_text, statistics, text
from quotelake.functions.numbers import parse_number
from quotelake.operators.frames import named, small_frame
from quotelake.schemas import build_schema
from tests.builders import at, collect_dicts


def evaluate(spark, expression, inputs, data_type=None):
    """Evaluate the expression with the inputs as column ``x`` and return the results in input order."""
    rows = [{"i": i, "x": value} for i, value in enumerate(inputs)]
    df = small_frame(
        spark, rows, build_schema(i=IntegerType(), x=data_type or StringType())
    ).repartition(2)
    return [
        row["y"]
        for row in collect_dicts(df.select("i", expression.alias("y")).orderBy("i"))
    ]


def assert_maps(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases), strict=True)) == cases


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1.0,
        " +2.50 ": 2.5,
        "-.5": -0.5,
        "3.": 3.0,
        "1.0E+02": 100.0,
        "5e-324": 5e-324,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        "n/a",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "2.5f",
        "0x1p3",
        "1,234.50",
        "\t1",
        "1\n",
    ]
    assert_maps(
        spark,
        parse_number("x"),
        valid | dict.fromkeys([*invalid, "1e999", "9" * 400, "\u0661"]),
    )


def test_parse_number_matches_reference_grammar_on_random_strings(spark):
    rng = random.Random(1)
    inputs = [
        "".join(rng.choices("0011223.+-eE dx", k=rng.randint(1, 6)))
        for _ in range(4_000)
    ]

    def reference_parse(candidate):
        matches = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", candidate)
        return float(candidate) if matches and math.isfinite(float(candidate)) else None

    assert_maps(
        spark,
        parse_number("x"),
        {candidate: reference_parse(candidate) for candidate in inputs},
    )


def test_parse_timestamp_accepts_iso_datetimes_and_defaults_to_utc(spark):
    iso_variants = [
        "2024-12-30T10:15:00Z",
        "2024-12-30T10:15:00",
        "2024-12-30T10:15",
        "2024-12-30T15:45:00.000+05:30",
        "2024-12-30T15:45+0530",
        "2024-12-30T02:15:00-08",
        "20241230T101500Z",
    ]
    invalid = [
        None,
        "",
        "now",
        "2024",
        "2024-12-30",
        "1735553705",
        "2025-02-30T10:00:00Z",
        "2024-12-11T25:61:00Z",
    ]
    subsecond_cases = {
        "2024-12-30T10:15:05,5": at("2024-12-30T10:15:05.5"),
        "1969-12-31T23:59:59.1234567Z": at("1969-12-31T23:59:59.123456"),
    }
    cases = (
        dict.fromkeys(iso_variants, at("2024-12-30T10:15"))
        | subsecond_cases
        | dict.fromkeys(invalid)
    )
    assert_maps(
        spark, instants.parse_timestamp("x"), cases | {"2024-12-30T10:15:00Z\n": None}
    )


def test_calendar_columns_use_utc_and_iso_weeks(spark):
    timestamps = [
        at("2024-12-30T00:00"),
        at("2021-01-03T23:59:59.999999"),
        at("1969-12-31T23:59:59.5"),
    ]
    timestamps += [
        at("2023-12-25T00:00") + timedelta(minutes=1_777 * step) for step in range(400)
    ]
    date_parts = instants.calendar_columns("x") | {
        "iso_year": instants.iso_year(instants.utc_date("x"))
    }
    assert evaluate(
        spark, F.struct(*named(date_parts)), timestamps, TimestampType()
    ) == [
        {
            "date": ts.date(),
            **{
                name: getattr(ts, name)
                for name in ("year", "month", "day", "hour", "minute")
            },
            "week": ts.isocalendar().week,
            "quarter": (ts.month + 2) // 3,
            "iso_year": ts.isocalendar().year,
        }
        for ts in timestamps
    ]


def test_folder_date_requires_valid_date_prefix(spark):
    invalid = [
        "2025/02/30/raw.json",
        "2025/1/5/raw.json",
        "old/2025/01/05/raw.json",
        "2025/01/05.json",
    ]
    assert_maps(
        spark,
        instants.folder_date("x"),
        {"2025/01/05/raw.json": date(2025, 1, 5)} | dict.fromkeys(invalid),
    )
    assert evaluate(
        spark, instants.day_path(instants.folder_date("x")), ["2025/01/05/a"]
    ) == ["2025/01/05"]


def test_strip_removes_only_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    whitespace = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    padded = {f"{c}{c}A{c}b{c}": f"A{c}b" for c in whitespace} | {
        "a ": "a",
        "\xa0é": "é",
        " \t": "",
        None: None,
    }
    unchanged = {
        value: value
        for value in ["", "a", "🚀", "à", "\u200bzero width\ufeff", separators]
    }
    assert_maps(spark, text.strip("x"), padded | unchanged)


def test_normalize_field_name_does_not_trim_or_split_camel_case(spark):
    cases = {
        "Current Price": "current_price",
        "ATH": "ath",
        "marketCap": "marketcap",
        " id": "_id",
    }
    assert_maps(spark, text.normalize_field_name("x"), cases)


def test_parse_array_requires_single_complete_json_array(spark):
    invalid = [
        None,
        "",
        "null",
        "{}",
        '"[]"',
        "[",
        "[] []",
        "[]]",
        "[],[]",
        "[{},]",
        "[NaN]",
        "[{'id': 1}]",
        "[01]",
    ]
    framing_errors = [
        "[]}}",
        '[],"other":[]',
        '[]},"frame":{"again":[]',
        '["line\nbreak"]',
    ]
    cases = {" [ ] ": [], '[{"id": 7}]': [{"id": "7"}]} | dict.fromkeys(
        invalid + framing_errors
    )
    assert_maps(spark, json_text.parse_array("x", "struct<id: string>"), cases)


def test_parse_array_nulls_non_object_elements_and_preserves_records(spark):
    array_json = json.dumps(
        [
            {"id": "{a}"},
            5,
            '{"id": "in a string"}',
            None,
            [{"id": "nested"}],
            "",
            {"id": "b"},
        ]
    )
    expected = [{"id": "{a}"}, None, None, None, None, None, {"id": "b"}]
    cases = {array_json: expected, array_json.replace('"{\\"', '"\\u007B\\"'): expected}
    assert_maps(spark, json_text.parse_array("x", "struct<id: string>"), cases)


def test_parse_document_distinguishes_malformed_input_from_missing_data(spark):
    no_data = [
        f'{{{data} "ingestion_time": "t"}}'
        for data in ("", '"data": null,', '"data": {},', '"data": "[]",')
    ]
    malformed = [
        None,
        "",
        "null",
        '[{"data": []}]',
        '{"ingestion_time": "t", "data": [{"id"',
        '{"data": []} x',
    ]
    cases = dict.fromkeys(
        no_data, {"ingestion_time": "t", "data": None}
    ) | dict.fromkeys(malformed)
    assert_maps(spark, json_text.parse_document("x", "struct<id: string>"), cases)


def test_parse_document_matches_python_parser_on_fuzzed_json(spark):
    rng = random.Random(5)
    payload = json.dumps(
        {
            "ingestion_time": "t",
            "data": [{"id": "a", "n": -1.5e3}, [1], {"roi": {"x": None}}, "{s"],
        }
    )

    def mutate_payload():
        offset = rng.randrange(len(payload) + 1)
        return (
            payload[:offset]
            + rng.choice(["", *'{}[],:"0.e- n\t'])
            + payload[offset + rng.randrange(4) :]
        )

    def get_expected_mask(candidate):
        try:
            data = json.loads(candidate).get("data")
        except (ValueError, AttributeError):
            return None
        return (
            [isinstance(element, dict) for element in data]
            if isinstance(data, list)
            else []
        )

    parsed = json_text.parse_document("x", "map<string, string>")
    object_mask = F.when(
        parsed.isNotNull(),
        F.coalesce(F.transform(parsed["data"], F.isnotnull), F.array()),
    )
    assert_maps(
        spark,
        object_mask,
        {
            case: get_expected_mask(case)
            for case in (mutate_payload() for _ in range(6_000))
        },
    )


def test_correlation_with_constant_column_is_null(spark):
    df = spark.range(9).select(
        "id", F.lit(0.1).alias("flat"), (-F.col("id")).alias("falling")
    )
    constant_corr, negative_corr = df.agg(
        statistics.pearson("id", "flat"), statistics.pearson("id", "falling")
    ).first()
    assert (constant_corr, negative_corr) == (None, pytest.approx(-1))
