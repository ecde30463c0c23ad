"""Test the query plan properties that determine whether a query scales to a large cluster."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from quotelake.analytics.assets import identity_versions
from quotelake.catalog import QUERIES
from quotelake.dashboards.filters import GlobalFilter
from quotelake.gold.runs import GoldLake, GoldRuns
from quotelake.gold.stage import run_gold_stage
from quotelake.schemas import BRONZE_DOCUMENTS
from quotelake.session import temporary_settings
from quotelake.warehouse import incremental
from quotelake.warehouse.tables import INCREMENTAL_LAYOUT, create_scratch_warehouse
from tests.builders import (
    RUN_DATE,
    document,
    record,
    silver_frame,
    silver_row,
    write_parquet,
)
from tests.oracle import assert_same_table, run_sql, get_reference_sql

# The JVM does not JIT-compile methods above this size, so they run several times slower.
JIT_LIMIT_BYTES = 8_000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_view_pushes_down_run_filter_and_prunes_unused_measures(
    spark, odd_dir, explain
):
    plan = explain(QUERIES["volume_history"](spark, odd_dir))
    assert (
        len(re.findall(r"PushedFilters: .*EqualTo\(run_date,2025-02-01\)", plan)) == 3
    )
    assert (
        "struct<crypto_key:bigint,date_key:bigint,total_volume:double,row_id:bigint,run_date:date>"
        in plan
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written or checkpointed during a test."""
    plans = []
    original_write = DataFrame.write.fget
    original_checkpoint = DataFrame.checkpoint

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(DataFrame, "write", property(with_plan_capture(original_write)))
    monkeypatch.setattr(DataFrame, "checkpoint", with_plan_capture(original_checkpoint))
    return plans


@pytest.mark.parametrize(
    "name", ["silver_stage", "source_order", "bronze_to_gold_trace"]
)
def test_raw_json_is_scanned_once_without_shuffle_given_enough_files(
    spark, at_scale, tmp_path, written_plans, name
):
    for file_index in range(spark.sparkContext.defaultParallelism):
        file_path = tmp_path / "bronze_documents.parquet" / f"{file_index:04}.parquet"
        write_parquet(
            file_path, [document(file_path.stem, [record()])], BRONZE_DOCUMENTS
        )
    QUERIES[name](spark, str(tmp_path))
    [parse_plan] = [plan for plan in written_plans if "content#" in plan]
    assert "Exchange" not in parse_plan


@pytest.mark.parametrize("name", ["medallion_daily_run", "warehouse_incremental_load"])
def test_job_writes_avoid_cross_joins_and_python_udfs(
    spark, at_scale, odd_dir, written_plans, name
):
    QUERIES[name](spark, odd_dir)
    assert written_plans and not re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", "".join(written_plans)
    )


def test_current_quotes_are_written_once_per_batch(spark, odd_dir, written_plans):
    QUERIES["stream_latest_quote"](spark, odd_dir)
    assert len(written_plans) == 1


def test_incremental_load_prunes_partitions_by_date(spark, odd_dir, explain):
    warehouse = create_scratch_warehouse(spark, INCREMENTAL_LAYOUT)
    incremental.initial_load(GoldRuns.of_dataset(spark, odd_dir).latest(), warehouse)
    _, dim_date_df, facts_df = incremental.read_star_for_dates(warehouse, [RUN_DATE])
    for df in (dim_date_df, facts_df):
        assert re.search(rf"PartitionFilters: .*DATE#\d+ = {RUN_DATE}", explain(df))


def test_incremental_load_samples_and_validates_both_keys_in_one_pass(
    spark, at_scale, odd_dir, monkeypatch
):
    plans, original_collect = [], DataFrame.collect

    def collect_with_plan_capture(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(DataFrame, "collect", collect_with_plan_capture)
    QUERIES["warehouse_incremental_load"](spark, odd_dir)
    # One sample each: gold facts, existing facts for the silver dates, missing snapshots, and all facts after the load.
    assert "".join(plans).count("Sample ") == 4
    [validation_plan] = [plan for plan in plans if "members#" in plan]
    assert validation_plan.count("fact_crypto_snapshot") == 1


def test_identity_history_deduplicates_and_sorts_in_one_shuffle(
    spark, at_scale, written_plans
):
    identity_versions(
        silver_frame(spark, [silver_row(i, f"asset{i}") for i in range(2000)])
    )
    assert re.findall(r"Exchange (\w+)", written_plans[0]) == ["rangepartitioning"]
    assert written_plans[0].count("- Sort [") == 1


def test_identity_history_pre_aggregates_duplicates_before_shuffle(
    spark, at_scale, written_plans
):
    identity_versions(
        silver_frame(spark, [silver_row(i, f"asset{i % 1000}") for i in range(5000)])
    )
    assert written_plans[0].rindex("Exchange") < written_plans[0].index(
        "partial_max_by"
    )


def test_reading_latest_run_prunes_partitions_by_run_date(spark, tmp_path, explain):
    lake = GoldLake(spark, str(tmp_path))
    run_gold_stage(silver_frame(spark, [silver_row(1)]), lake, RUN_DATE)
    assert re.search(
        rf"PartitionFilters: .*run_date#\d+ = {RUN_DATE}",
        explain(lake.runs().latest().facts),
    )


def test_dashboard_date_filter_is_pushed_down_to_date_dimension_and_facts(
    spark, odd_dir, explain
):
    plan = explain(
        GlobalFilter(end_date=RUN_DATE).view(
            GoldRuns.of_dataset(spark, odd_dir).latest(), "volume_history"
        )
    )
    assert f"LessThanOrEqual(date,{RUN_DATE})" in plan
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(date_key,.*\nReadSchema: .*total_volume",
        plan,
    )
    assert "current_price" not in plan


def test_quote_filters_are_pushed_down(spark, odd_dir, explain):
    assert "GreaterThan(current_price,0.0)" in explain(
        QUERIES["daily_returns"](spark, odd_dir)
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, odd_dir, explain):
    assert re.search(
        r"row_number\(\), 10, Partial",
        explain(QUERIES["daily_top_movers"](spark, odd_dir)),
    )
    assert "TakeOrderedAndProject" in explain(QUERIES["top_by_volume"](spark, odd_dir))


def test_cleaning_parses_each_measure_once(spark, odd_dir, explain):
    assert (
        explain(QUERIES["silver_snapshot"](spark, odd_dir)).count(
            "RLIKE(current_price#"
        )
        == 1
    )


def test_well_formed_document_is_parsed_once(spark, odd_dir, explain):
    plan_nodes = explain(QUERIES["union_bronze_batches"](spark, odd_dir)).split("\n\n")
    assert len([node for node in plan_nodes if "from_json" in node]) == 1


@pytest.mark.parametrize(
    "name",
    ["silver_snapshot", "union_bronze_batches", "null_profile", "imputation_advice"],
)
def test_type_casting_codegen_stays_under_jit_limit(spark, odd_dir, explain, name):
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)",
            explain(QUERIES[name](spark, odd_dir), "codegen"),
        )
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT_BYTES


@pytest.mark.parametrize("name", ["fact_snapshot", "asset_identity_history"])
def test_recomputation_is_deterministic_after_shuffle_file_loss(
    spark, at_scale, odd_dir, name
):
    spark_env = spark.sparkContext._jsc.sc().env()
    result_df = QUERIES[name](spark, odd_dir)
    for _ in range(2):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert_same_table(
            result_df.toArrow(), run_sql(odd_dir, get_reference_sql(name))
        )
