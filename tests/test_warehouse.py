"""Tests for full and incremental warehouse loads, including failures between table writes."""

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import functions as F

from quotelake.errors import EmptyInputError, ValidationError
from quotelake.gold.runs import GoldRuns
from quotelake.gold.star import Star, build_star, join_dimensions
from quotelake.warehouse import incremental
from quotelake.warehouse.stage import WarehouseReport, run_warehouse_stage
from quotelake.warehouse.tables import (
    DIM_CRYPTO,
    DIM_DATE,
    FACTS,
    INCREMENTAL_LAYOUT,
    Warehouse,
    create_scratch_warehouse,
)
from tests.builders import (
    RUN_DATE,
    silver_frame,
    silver_row,
    collect_sorted_tuples,
    values,
    write_parquet,
)


def quotes(spark, *asset_ids):
    return silver_frame(
        spark,
        [
            silver_row(i, asset, f"2024-12-30T10:15:0{len(asset)}")
            for i, asset in enumerate(asset_ids)
        ],
    )


def gold(spark, *asset_ids):
    return GoldRuns(
        Star(
            *(
                df.withColumn("run_date", F.lit(RUN_DATE))
                for df in build_star(quotes(spark, *asset_ids))
            )
        )
    )


@contextmanager
def stopping_at_the_facts(monkeypatch, method):
    original_method = getattr(Warehouse, method)

    def fail_on_fact_write(warehouse, table_name, df):
        if table_name == FACTS and not df.isEmpty():
            raise OSError("stopped")
        return original_method(warehouse, table_name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Warehouse, method, fail_on_fact_write)
        yield


def test_full_refresh_replaces_all_rows_and_matches_columns_by_name(spark):
    warehouse = create_scratch_warehouse(spark)
    run_warehouse_stage(gold(spark, "old"), warehouse)
    report = run_warehouse_stage(gold(spark, "a", "bb"), warehouse)
    assert report == WarehouseReport(
        RUN_DATE, {DIM_CRYPTO: 2, DIM_DATE: 2, FACTS: 2}, [date(2024, 12, 30)]
    )
    assert warehouse.table(DIM_CRYPTO).columns == ["CRYPTO_KEY", "ID", "SYMBOL", "NAME"]
    assert collect_sorted_tuples(warehouse.table(DIM_CRYPTO)) == [
        (1, "a", "a", "A"),
        (2, "bb", "bb", "Bb"),
    ]
    date_attributes = (date(2024, 12, 30), 2024, 12, 30, 10, 15, 1, 4)
    assert collect_sorted_tuples(warehouse.table(DIM_DATE)) == [
        (1, *date_attributes),
        (2, *date_attributes),
    ]


def test_malformed_date_loads_as_null(spark):
    warehouse = create_scratch_warehouse(spark)
    dim_date = gold(spark, "a", "bb").latest().dim_date
    warehouse.create_tables()
    warehouse.overwrite(
        DIM_DATE,
        dim_date.withColumn("date", F.expr("if(date_key = 1, 'soon', '2024-12-30')")),
    )
    assert collect_sorted_tuples(warehouse.table(DIM_DATE), "DATE_KEY", "DATE") == [
        (1, None),
        (2, date(2024, 12, 30)),
    ]


def test_database_is_not_created_without_complete_gold_run(spark):
    warehouse = create_scratch_warehouse(spark)
    gold_tables = gold(spark, "a").tables
    with pytest.raises(EmptyInputError):
        run_warehouse_stage(
            GoldRuns(gold_tables._replace(facts=gold_tables.facts.limit(0))), warehouse
        )
    assert not spark.catalog.databaseExists(warehouse.database)


def test_failed_refresh_leaves_no_facts_with_stale_keys_and_can_be_retried(
    spark, monkeypatch
):
    warehouse = create_scratch_warehouse(spark)
    new_runs = gold(spark, "a", "b")
    run_warehouse_stage(gold(spark, "old"), warehouse)
    with stopping_at_the_facts(monkeypatch, "overwrite"):
        run_warehouse_stage(new_runs, warehouse)
    assert warehouse.table(FACTS).isEmpty()

    run_warehouse_stage(new_runs, warehouse)
    assert values(join_dimensions(warehouse.star(), ["date"]), "id") == ["a", "b"]


def test_load_fails_on_row_count_mismatch(spark, monkeypatch):
    original_overwrite = Warehouse.overwrite
    monkeypatch.setattr(
        Warehouse,
        "overwrite",
        lambda self, table_name, df: original_overwrite(self, table_name, df.limit(1)),
    )
    with pytest.raises(ValidationError, match="The warehouse holds"):
        run_warehouse_stage(gold(spark, "a", "b"), create_scratch_warehouse(spark))


def test_append_ignores_leftover_task_files_from_killed_job(spark, tmp_path):
    warehouse = Warehouse(spark, "after_a_kill", str(tmp_path))
    warehouse.create_tables()
    leftover_file = (
        tmp_path
        / "dim_crypto/_temporary/0/task_202501010000_0001_m_000000/part-0.parquet"
    )
    write_parquet(
        leftover_file, [{"crypto_key": 1, "id": "a"}], warehouse.layout[DIM_CRYPTO]
    )
    assert warehouse.append(DIM_CRYPTO, gold(spark, "a").latest().dim_crypto) == 1
    assert warehouse.table(DIM_CRYPTO).count() == 1


def test_managed_tables_use_catalog_default_format_and_location(spark):
    warehouse = Warehouse(spark, "spark_catalog.managed", provider=None)
    assert run_warehouse_stage(gold(spark, "a"), warehouse).source_rows[FACTS] == 1


def test_incremental_load_is_idempotent(spark, monkeypatch):
    warehouse = create_scratch_warehouse(spark, INCREMENTAL_LAYOUT)
    incoming_df = quotes(spark, "cc", "b", "a")
    incremental.initial_load(gold(spark, "a").latest(), warehouse)
    with stopping_at_the_facts(monkeypatch, "append"):
        incremental.append_snapshots(incoming_df, warehouse, RUN_DATE)

    assert incremental.append_snapshots(incoming_df, warehouse, RUN_DATE) == {
        DIM_CRYPTO: 0,
        DIM_DATE: 0,
        FACTS: 2,
    }
    assert incremental.append_snapshots(incoming_df, warehouse, RUN_DATE) == {
        DIM_CRYPTO: 0,
        DIM_DATE: 0,
        FACTS: 0,
    }
    assert collect_sorted_tuples(
        join_dimensions(warehouse.star()), "crypto_key", "date_key", "id", "appended_on"
    ) == [
        (1, 1, "a", None),
        (2, 2, "cc", RUN_DATE),
        (3, 1, "b", RUN_DATE),
    ]


def test_incremental_load_skips_null_keys_and_deduplicates_snapshots(spark, at_scale):
    warehouse = create_scratch_warehouse(spark, INCREMENTAL_LAYOUT)
    incremental.initial_load(gold(spark, "a").latest(), warehouse)
    null_key_rows = [
        silver_row(9, "b") | {key: None}
        for key in ("id", "symbol", "name", "last_updated")
    ]
    corrected_row = silver_row(2, " B ", current_price=None)
    incoming_df = silver_frame(
        spark,
        [
            *null_key_rows,
            silver_row(1, "b"),
            corrected_row,
            corrected_row,
            silver_row(3, ""),
        ],
    )

    assert incremental.append_snapshots(incoming_df, warehouse, RUN_DATE) == {
        DIM_CRYPTO: 2,
        DIM_DATE: 1,
        FACTS: 2,
    }
    incremental.validate(warehouse)
    assert collect_sorted_tuples(
        join_dimensions(warehouse.star()), "id", "current_price"
    ) == [("", 1), ("a", 1), ("b", None)]


def test_new_surrogate_keys_continue_from_max_key_across_all_dates(spark):
    warehouse = create_scratch_warehouse(spark, INCREMENTAL_LAYOUT)
    incremental.initial_load(gold(spark, "a", "bb").latest(), warehouse)
    incremental.append_snapshots(
        silver_frame(spark, [silver_row(1, "a", "2025-01-05")]), warehouse, RUN_DATE
    )
    assert collect_sorted_tuples(warehouse.star().dim_date, "date_key", "day") == [
        (1, 30),
        (2, 30),
        (3, 5),
    ]

    incremental.validate(warehouse)
    warehouse.append(DIM_DATE, gold(spark, "a").latest().dim_date)
    with pytest.raises(ValidationError, match="date_key 1 has 2 dimension rows"):
        incremental.validate(warehouse)
