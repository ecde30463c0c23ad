"""Each lake report must match the reference SQL of the same name, run over an extract of that lake."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from quotelake import cli
from quotelake.bronze.documents import extract_raw_records
from quotelake.bronze.stage import run_bronze_stage
from quotelake.gold.stage import run_gold_stage
from quotelake.plans.daily_run import Lake
from quotelake.plans.reports import REPORTS
from quotelake.silver.lake import read_snapshots
from quotelake.silver.stage import run_silver_stage
from tests.builders import (
    RUN_DATE,
    RUN_TIME,
    collect_dicts,
    record,
    response,
    responses_frame,
    write_dataset,
)
from tests.oracle import assert_same_table, run_sql, get_reference_sql

ASSETS = ("alpha", "beta", "gamma", "delta")
DAYS = [day for day in range(1, 27) if day != 4]
ML_REPORT_ROW_COUNTS = {
    "asset_segments": len(ASSETS),
    "quote_anomaly_scores": len(ASSETS) * len(DAYS),
}


def page(day):
    """Build a response with four assets (the first is flat, the last leaves the top 250) and one malformed record."""
    quotes = [
        record(
            asset,
            current_price=10 + index * (day * day % (5 + index)),
            total_volume=day + index,
            market_cap_rank=1 + 5 * index * day,
            last_updated=f"2024-12-{day:02}T10:00:00.000Z",
        )
        for index, asset in enumerate(ASSETS)
    ]
    return response(
        day, f"2024-12-{day:02}T11:00", [*quotes, record("faulty", ath="n/a")]
    )


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    lake_path = str(tmp_path_factory.mktemp("lake"))
    lake = Lake.under(spark, lake_path)
    run_bronze_stage(responses_frame(spark, map(page, DAYS)), lake.bronze)
    # Like imported runs, these overlap but neither contains the full history.
    for date_filter, run_time in (
        ("< '2024/12/12'", RUN_TIME - timedelta(days=1)),
        ("> '2024/12/09'", RUN_TIME),
    ):
        run_silver_stage(
            lake.bronze.read().where(f"object_name {date_filter}"),
            lake.silver,
            run_time,
        )
    run_gold_stage(read_snapshots(lake.silver), lake.gold, RUN_DATE)
    return lake_path


@pytest.fixture(scope="module")
def extract(spark, root, tmp_path_factory):
    lake = Lake.under(spark, root)
    gold_tables = lake.gold.runs().tables
    return write_dataset(
        tmp_path_factory.mktemp("extract"),
        bronze_documents=collect_dicts(lake.bronze.read()),
        market_records=collect_dicts(extract_raw_records(lake.bronze.read())),
        silver_snapshots=collect_dicts(read_snapshots(lake.silver)),
        gold_dim_crypto=collect_dicts(gold_tables.dim_crypto),
        gold_dim_date=collect_dicts(gold_tables.dim_date),
        gold_facts=collect_dicts(gold_tables.facts),
    )


@pytest.fixture(scope="module")
def results(spark, root):
    lake = Lake.under(spark, root)
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda report: report.run(lake).toArrow(), REPORTS[name])
            for name in REPORTS
        }


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in REPORTS
        if name not in {*ML_REPORT_ROW_COUNTS, "silver_quarantine"}
    ],
)
def test_report_matches_reference_sql(results, extract, name):
    expected = run_sql(extract, get_reference_sql(name))
    assert expected.num_rows
    assert_same_table(results[name].result().select(expected.column_names), expected)


@pytest.mark.parametrize(("name", "rows"), ML_REPORT_ROW_COUNTS.items())
def test_ml_report_has_expected_row_count(results, name, rows):
    assert results[name].result().num_rows == rows


def test_cli_quarantine_report_traces_rejected_records_to_source_files(root, tmp_path):
    assert (
        cli.main(
            [
                "report",
                "silver_quarantine",
                "--lake",
                root,
                "--output",
                str(tmp_path / "rejects"),
            ]
        )
        == 0
    )
    rejected_rows = pq.read_table(tmp_path / "rejects").sort_by("src_file").to_pylist()
    assert [
        (row["src_file"], row["src_pos"], row["malformed_fields"])
        for row in rejected_rows
    ] == [(f"2024/12/{day:02}/page-0000000001", len(ASSETS), "ath") for day in DAYS]


@pytest.mark.parametrize("name", ["null_profile", "daily_returns"])
def test_report_fails_on_empty_lake(spark, tmp_path, name):
    assert cli.main(["report", name, "--lake", str(tmp_path)]) == 1
