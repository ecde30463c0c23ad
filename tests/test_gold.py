"""Tests for building and writing the gold star schemas."""

from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from quotelake.errors import EmptyInputError
from quotelake.gold import audit, natural_star, stable_keys, star
from quotelake.gold.runs import GoldLake, GoldRuns
from quotelake.gold.stage import GoldReport, run_gold_stage, write_dimensions
from quotelake.silver.lake import read_snapshots, silver_table
from quotelake.silver.stage import run_silver_stage_on_records
from tests.builders import (
    RUN_DATE,
    RUN_TIME,
    raw_frame,
    silver_frame,
    silver_row,
    collect_sorted_tuples,
    two_days_of_records,
    values,
)

NEXT_DAY = RUN_DATE + timedelta(days=1)


@pytest.fixture
def lake(spark, tmp_path):
    return GoldLake(spark, str(tmp_path / "gold"))


@pytest.fixture(scope="module")
def two_silver_runs(spark, tmp_path_factory):
    table = silver_table(spark, str(tmp_path_factory.mktemp("silver")))
    raw_df = raw_frame(
        spark, [record for page in two_days_of_records() for record in page]
    )
    for run_time in (RUN_TIME, RUN_TIME + timedelta(days=1)):
        run_silver_stage_on_records(raw_df, table, run_time)
    return table


def assets(spark, *asset_ids):
    return silver_frame(
        spark,
        [silver_row(row_id, asset_id) for row_id, asset_id in enumerate(asset_ids)],
    )


def test_surrogate_keys_follow_first_seen_order_and_padded_name_is_unresolved(
    lake, two_silver_runs
):
    assert run_gold_stage(
        read_snapshots(two_silver_runs, [RUN_DATE]), lake, RUN_DATE
    ) == GoldReport(
        shapes={
            "dim_crypto": (5, 4),
            "dim_date": (3, 10),
            "fact_crypto_snapshot": (4, 13),
        },
        unresolved={"crypto_key": 1, "date_key": 0},
        dates_covered=[date(2024, 12, 30), date(2024, 12, 31)],
    )
    stored_star = lake.latest()
    expected_names = ["Alpha", "Beta", "Gamma", "Alpha v2", "Epsilon"]
    assert collect_sorted_tuples(stored_star.dim_crypto, "crypto_key", "name") == list(
        enumerate(expected_names, 1)
    )
    expected_date_rows = [(1, 30, 10, 15), (2, 30, 10, 15), (3, 31, 9, 0)]
    assert (
        collect_sorted_tuples(stored_star.dim_date, "date_key", "day", "hour", "minute")
        == expected_date_rows
    )
    assert collect_sorted_tuples(stored_star.facts, "crypto_key", "date_key") == [
        (1, 1),
        (2, 2),
        (4, 3),
        (5, 3),
    ]


def test_multiple_silver_runs_duplicate_facts_unless_build_is_lossless(two_silver_runs):
    silver_df = read_snapshots(two_silver_runs)
    assert star.build_star(silver_df).facts.count() == 8
    lossless_star = star.build_star(silver_df, lossless=True)
    assert collect_sorted_tuples(lossless_star.facts, "crypto_key", "date_key") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 3),
        (5, 3),
    ]


def test_lossless_build_raises_on_unresolved_key(spark):
    resolved_df = star.resolve_keys(
        assets(spark, "a", "b"),
        *star.build_dimensions(assets(spark, "a")),
        lossless=True,
    )
    with pytest.raises(SparkRuntimeException, match="Row 1 finds no crypto_key"):
        star.to_facts(resolved_df).collect()


def test_empty_silver_writes_nothing(spark, lake, tmp_path):
    with pytest.raises(EmptyInputError):
        run_gold_stage(assets(spark), lake, RUN_DATE)
    assert not list(tmp_path.iterdir())
    assert lake.latest().facts.isEmpty()


@pytest.mark.parametrize("flaw", [{"symbol": None}, {"name": " Padded"}])
def test_silver_without_valid_rows_produces_incomplete_run(spark, lake, tmp_path, flaw):
    silver_frame(spark, [silver_row(1, **flaw)]).write.parquet(str(tmp_path / "silver"))
    report = run_gold_stage(
        spark.read.parquet(str(tmp_path / "silver")), lake, RUN_DATE
    )
    assert report.shapes["fact_crypto_snapshot"] == (0, 13)
    assert lake.runs().complete_dates() == []


def test_rebuild_interrupted_after_writing_dimensions_is_skipped(spark, lake):
    run_gold_stage(assets(spark, "older"), lake, RUN_DATE)
    run_gold_stage(assets(spark, "a", "b"), lake, NEXT_DAY)
    write_dimensions(assets(spark, "b", "a"), lake, NEXT_DAY)
    assert (
        values(lake.latest().dim_crypto, "id")
        == values(lake.runs().latest().dim_crypto, "id")
        == ["older"]
    )

    run_gold_stage(assets(spark, "b", "a"), lake, NEXT_DAY)
    assert collect_sorted_tuples(
        star.join_dimensions(lake.latest()), "crypto_key", "id"
    ) == [(1, "b"), (2, "a")]
    assert lake.runs().complete_dates() == [NEXT_DAY, RUN_DATE]


@pytest.mark.parametrize("lacking", star.Star._fields)
def test_run_with_missing_table_is_skipped(spark, lacking):
    runs_df = spark.range(4).selectExpr(
        f"date_add(DATE '{RUN_DATE}', int(id) - 2) AS run_date"
    )
    tables = star.Star(runs_df, runs_df, runs_df)
    runs = GoldRuns(
        tables._replace(**{lacking: runs_df.where(runs_df.run_date != NEXT_DAY)})
    )
    assert runs.complete_dates(most=2) == [RUN_DATE, RUN_DATE - timedelta(days=1)]
    assert values(runs.inventory().where("chosen"), "run_date") == [RUN_DATE]


def test_first_run_is_audited_against_empty_baseline(spark, lake):
    run_gold_stage(assets(spark, "a"), lake, RUN_DATE)
    runs = lake.runs()
    assert collect_sorted_tuples(
        audit.detect_key_drift(runs.tables.dim_crypto), "old_key", "new_key", "status"
    ) == [(None, 1, "added")]
    assert collect_sorted_tuples(audit.diff_runs(runs.run(None), runs.latest())) == [
        ("a", 1, 0, 0, 0, 0)
    ]


def test_merge_assets_preserves_existing_keys_and_inserts_new_assets_once(
    spark, tmp_path
):
    path = str(tmp_path / "assets")
    stable_keys.initialize_assets(star.build_dim_crypto(assets(spark)), path)
    stable_keys.merge_assets(assets(spark, "m"), path)
    merged_df = stable_keys.merge_assets(assets(spark, "z", "m", "a", "z"), path)
    assert collect_sorted_tuples(merged_df, "crypto_key", "id", "is_new") == [
        (1, "m", False),
        (2, "z", True),
        (3, "a", True),
    ]
    assert (
        values(stable_keys.merge_assets(assets(spark, "a", "z"), path), "is_new")
        == [False] * 3
    )


def test_rerun_overwrites_natural_key_star(spark, tmp_path):
    natural_star.write_natural_star(
        natural_star.build_natural_star(assets(spark, "a", "b")), str(tmp_path)
    )
    stored_star = natural_star.write_natural_star(
        natural_star.build_natural_star(assets(spark, "c")), str(tmp_path)
    )
    assert [table.count() for table in stored_star] == [1, 1, 1]
