"""Tests for silver layer cleaning, storage and backfills."""

import bisect
from datetime import date, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest

from quotelake.errors import EmptyInputError, MissingFieldError
from quotelake.schemas import MEASURES, RECORD_FIELDS, SILVER_COLUMNS
from quotelake.silver import (
    cleaning,
    lake,
    profiling,
    quarantine,
    queries,
    replay,
    sql,
    upsert,
)
from quotelake.silver.importing import import_dated_files
from quotelake.silver.profiling import TimeCoverage
from quotelake.silver.stage import SilverReport, run_silver_stage
from tests.builders import (
    RUN_DATE,
    RUN_TIME,
    at,
    collect_dicts,
    document,
    documents_frame,
    raw_frame,
    record,
    silver_frame,
    silver_row,
    collect_sorted_tuples,
    two_days_of_records,
    values,
)
from tests.oracle import run_sql


@pytest.fixture
def table(spark, tmp_path):
    return lake.silver_table(spark, str(tmp_path / "silver"))


def build(table, *pages, run_time=RUN_TIME):
    documents = [document(f"{index}.json", page) for index, page in enumerate(pages)]
    return run_silver_stage(documents_frame(table.spark, documents), table, run_time)


def test_median_is_computed_before_dropping_incomplete_records(table):
    assert build(table, *two_days_of_records()) == SilverReport(
        records=7,
        missing_values={"current_price": 1, "max_supply": 3},
        max_supply_skewness=pytest.approx(1.763633),
        fill_advice="median",
        fill_value=2.5,
        rows_dropped=1,
        times=TimeCoverage(
            first_quote=at("2024-12-30T10:15:05"),
            last_quote=at("2024-12-31T09:00"),
            distinct_quotes=4,
            dates=[date(2024, 12, 30), date(2024, 12, 31)],
            hours=[9, 10],
            minutes=[0, 15],
            slots=2,
        ),
        documents=2,
    )
    assert collect_sorted_tuples(table.read(), "record_id", "id", "max_supply") == [
        (1, "alpha", 1),
        (2, " Beta ", 2),
        (3, "gamma", 2.5),
        (5, "alpha", 3),
        (6, "epsilon", 2.5),
        (7, "epsilon", 2.5),
    ]
    assert set(
        collect_sorted_tuples(
            table.read(), "year", "week", "collection_date", "run_date"
        )
    ) == {(2024, 1, RUN_TIME, RUN_DATE)}


def test_rerun_overwrites_its_partition_and_row_ids_follow_run_order(table):
    build(table, [record("first"), record("second")])
    build(table, [record("replaced")], run_time=RUN_TIME + timedelta(days=1))
    build(table, [record("third")], run_time=RUN_TIME + timedelta(days=1, hours=1))
    assert [
        asset
        for _, asset in collect_sorted_tuples(
            lake.read_snapshots(table), "row_id", "id"
        )
    ] == ["first", "second", "third"]


def test_unreadable_documents_are_counted(table):
    report = build(
        table,
        [5, record(), record()],
        [],
        '{"data": null}',
        '{"data": [{"id"',
        None,
        "[]",
    )
    assert (report.documents, report.unreadable_documents, report.records) == (6, 3, 2)


def test_stage_fails_before_writing_on_empty_input_or_missing_fields(table, tmp_path):
    with pytest.raises(EmptyInputError):
        build(table)
    renamed_record = {
        name.replace("market_cap", "marketCap"): value
        for name, value in record(ath=None).items()
    }
    with pytest.raises(
        MissingFieldError, match=r"field\(s\) market_cap, market_cap_rank$"
    ):
        build(table, [renamed_record])
    assert not list(tmp_path.iterdir())
    with pytest.raises(EmptyInputError):
        lake.read_snapshots(table)


def test_all_records_are_rejected_when_none_has_valid_max_supply(spark, table):
    records = [record(max_supply=None), record(max_supply="n/a", id=None)]
    assert build(table, records).rows_dropped == 2
    assert table.read().isEmpty()
    rejected_df = quarantine.rejected_records(raw_frame(spark, records))
    expected = [("id", "max_supply", 2), ("max_supply", "", 1)]
    assert (
        collect_sorted_tuples(
            rejected_df, "null_fields", "malformed_fields", "fault_count"
        )
        == expected
    )


def test_rank_overflowing_int32_becomes_null_without_dropping_row(spark):
    raw_df = raw_frame(
        spark,
        [
            record(market_cap_rank=rank)
            for rank in ("3.9", "-3.9", "2147483647.5", "3e9")
        ],
    )
    assert values(cleaning.clean_records(raw_df), "market_cap_rank") == [
        None,
        -3,
        3,
        2_147_483_647,
    ]


@pytest.mark.parametrize(
    "sample", [[1, 2, 3, 10], [5, None, -40, 5, 6], [0.1] * 7, [0] * 3, [1, 2], []]
)
def test_sample_skewness_matches_pandas_at_any_magnitude(spark, sample):
    scales = {"ath": 1, "market_cap": 1e300, "current_price": 1e-200}
    records = [
        record(**{name: value and value * scale for name, scale in scales.items()})
        for value in sample
    ]
    typed_df = cleaning.cast_records(raw_frame(spark, records))
    expected = pd.Series(sample, dtype=float).skew()
    skewness = values(profiling.skewness_by_measure(typed_df, list(scales)), "skewness")
    assert skewness == [None if pd.isna(expected) else pytest.approx(expected)] * 3


def test_quarantine_keeps_raw_values(spark, tmp_path):
    quarantine.quarantine_rejects(
        raw_frame(spark, [record(), record(ath=" n/a")]), str(tmp_path), RUN_TIME
    )
    [row] = pq.read_table(tmp_path / f"run_date={RUN_DATE}").to_pylist()
    assert (row["record_id"], row["ath"], row["malformed_fields"]) == (2, " n/a", "ath")


def test_backfill_uses_point_in_time_data_and_preserves_other_runs(
    spark, table, tmp_path
):
    build(table, [record("untouched")])
    undated_document = document("2024/12/31/b.json", '{"data": [{"max_supply": 100}]}')
    documents = [
        document("a.json", [record(max_supply=2), record(max_supply=None)]),
        undated_document,
    ]
    replay.backfill_from_bronze(
        documents_frame(spark, documents),
        table,
        [date(2024, 12, day) for day in (29, 30, 31)],
    )
    assert [
        (run_date.day, supply)
        for run_date, supply in collect_sorted_tuples(
            table.read(), "run_date", "max_supply"
        )
    ] == [
        (30, 2),
        (30, 2),
        (31, 2),
        (31, 51),
        (RUN_DATE.day, 1),
    ]
    assert set(SILVER_COLUMNS) <= set(
        pq.read_table(tmp_path / "silver" / "run_date=2024-12-30").column_names
    )


def test_archive_round_trips_runs_with_different_schemas(spark, tmp_path):
    with pytest.raises(EmptyInputError):
        lake.read_archive(spark, str(tmp_path))
    silver_df = silver_frame(
        spark,
        [
            silver_row(1, ath=None, high_24h=None, run_date=date(2024, 1, 1)),
            silver_row(2),
        ],
    )
    lake.write_archive(silver_df, str(tmp_path))
    assert "ath" not in pq.read_table(tmp_path / "run_date=2024-01-01").column_names
    assert collect_sorted_tuples(
        lake.read_archive(spark, str(tmp_path))
    ) == collect_sorted_tuples(silver_df)


def test_dated_files_with_different_column_types_are_imported_as_runs(table, tmp_path):
    for day, price, unit in [("30", 5, "ns"), ("31", 5.5, "us")]:
        pdf = pd.DataFrame(
            [
                record("first", current_price=price),
                record("second", market_cap_rank=price),
            ]
        )
        pdf["last_updated"] = pd.to_datetime(pdf["last_updated"]).dt.as_unit(unit)
        pdf["collection_date"] = pd.Series(
            [pd.Timestamp("2025-01-01 06:00")] * 2
        ).dt.as_unit(unit)
        (tmp_path / "dated/2024/12" / day).mkdir(parents=True)
        pdf.drop(columns="ath").to_parquet(
            tmp_path / "dated/2024/12" / day / "snapshots.parquet", index=False
        )

    assert import_dated_files(str(tmp_path / "dated"), table) == [
        date(2024, 12, 30),
        date(2024, 12, 31),
    ]
    snapshots_df = lake.read_snapshots(table)
    expected = [
        (0, "first", 5, 1),
        (1, "second", 1, 5),
        (2, "first", 5.5, 1),
        (3, "second", 1, 5),
    ]
    assert (
        collect_sorted_tuples(
            snapshots_df, "row_id", "id", "current_price", "market_cap_rank"
        )
        == expected
    )
    expected_times = {(None, at("2024-12-30T10:15:05"), RUN_TIME)}
    assert (
        set(
            collect_sorted_tuples(
                snapshots_df, "ath", "last_updated", "collection_date"
            )
        )
        == expected_times
    )


def test_upsert_is_idempotent(spark, tmp_path):
    table = upsert.snapshot_table(spark, str(tmp_path / "snapshots"))
    upsert.load_snapshots(
        silver_frame(spark, [silver_row(1, "alpha"), silver_row(2, "beta")]), table
    )
    updates_df = cleaning.clean_records(
        raw_frame(spark, [record(id=" ALPHA", ath=5), record(ath=6), record("gamma")])
    )
    upsert.upsert_records(updates_df, table)
    first_result = collect_sorted_tuples(table.read())
    expected = [("alpha", 6, "updated"), ("beta", 1, "kept"), ("gamma", 1, "inserted")]
    assert collect_sorted_tuples(table.read(), "id", "ath", "action") == expected

    upsert.upsert_records(updates_df, table)
    assert collect_sorted_tuples(table.read()) == first_result
    assert set(RECORD_FIELDS) <= set(table.read().columns)


def test_approx_percentiles_are_within_rank_error_tolerance(spark, any_dataset):
    silver = pq.read_table(f"{any_dataset}/silver_snapshots.parquet")
    sorted_values = {
        name: sorted(silver[name].drop_null().to_pylist()) for name in MEASURES
    }
    percentiles = collect_sorted_tuples(
        queries.approx_measure_quantiles(spark, any_dataset)
    )
    assert [row[:2] for row in percentiles] == [
        (name, p) for name in sorted(MEASURES) for p in (1, 25, 50, 75, 99)
    ]
    for measure, percentile, count, value in percentiles:
        assert count == len(sorted_values[measure]) and value in sorted_values[measure]
        assert (
            bisect.bisect_left(sorted_values[measure], value)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            bisect.bisect_right(sorted_values[measure], value)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_approx_distinct_counts_are_within_five_percent(spark, any_dataset):
    exact_sql = f"""WITH {sql.QUOTES_CTE}
        SELECT run, count(*) FILTER (run_date = run), count(DISTINCT id) FILTER (run_date = run),
            count(DISTINCT last_updated) FILTER (run_date = run), count(DISTINCT id), count(DISTINCT last_updated)
        FROM (SELECT DISTINCT run_date AS run FROM quotes) JOIN quotes ON run_date <= run GROUP BY run ORDER BY run"""
    expected = [
        tuple(row.values()) for row in run_sql(any_dataset, exact_sql).to_pylist()
    ]
    for approx_row, exact_row in zip(
        collect_sorted_tuples(queries.approx_distinct_profile(spark, any_dataset)),
        expected,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_median_imputation_matches_exact_except_for_fill_value(
    spark, any_dataset
):
    rows = collect_dicts(queries.approx_median_imputation(spark, any_dataset))
    exact = run_sql(any_dataset, sql.SILVER_SNAPSHOT).select(
        ["record_id", "id", "last_updated", "current_price"]
    )
    assert sorted(tuple(row.values())[:4] for row in rows) == sorted(
        tuple(row.values()) for row in exact.to_pylist()
    )

    source_supply_by_id = {
        row["record_id"]: row["max_supply"]
        for row in run_sql(any_dataset, sql.COERCE_NUMERIC).to_pylist()
    }
    assert all(
        source_supply_by_id[row["record_id"]]
        == (None if row["filled"] else row["max_supply"])
        for row in rows
    )
    [fill_value] = {row["max_supply"] for row in rows if row["filled"]}
    supplies = [supply for supply in source_supply_by_id.values() if supply is not None]
    assert (
        max(
            sum(s < fill_value for s in supplies), sum(s > fill_value for s in supplies)
        )
        <= 0.501 * len(supplies) + 1
    )
