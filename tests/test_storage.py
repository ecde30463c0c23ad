"""Tests for run tables and partitioned tables, including recovery from interrupted writes."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import small_frame
from quotelake.schemas import build_schema
from quotelake.session import temporary_settings
from quotelake.sources.partitioned_table import PartitionedTable
from quotelake.sources.run_table import RunTable
from tests.builders import collect_sorted_tuples, write_parquet

MONDAY = date(2024, 12, 30)
TUESDAY = date(2024, 12, 31)
VERSIONS_SCHEMA = build_schema("id", "row_id", "date")


def test_rerun_overwrites_only_its_partition_even_when_empty(spark, tmp_path):
    table = RunTable(spark, str(tmp_path), build_schema("row_id", "ath", "run_date"))
    assert table.read().isEmpty()
    table.write(spark.range(2).toDF("row_id"), MONDAY)
    table.write(spark.range(5).toDF("row_id"), TUESDAY)
    table.write(
        spark.range(1).select(F.lit(9.0).alias("ath"), F.col("id").alias("row_id")),
        TUESDAY,
    )
    assert collect_sorted_tuples(table.read()) == [
        (0, None, MONDAY),
        (0, 9.0, TUESDAY),
        (1, None, MONDAY),
    ]

    table.write(spark.range(0).toDF("row_id"), MONDAY)
    assert collect_sorted_tuples(table.read()) == [(0, 9.0, TUESDAY)]


def test_read_ignores_uncommitted_run(spark, tmp_path):
    table = RunTable(spark, str(tmp_path), build_schema("row_id", "run_date"))
    table.write(spark.range(1).toDF("row_id"), MONDAY)
    write_parquet(
        tmp_path / f"run_date={TUESDAY}" / "part-0.parquet",
        [{"row_id": 7}],
        build_schema("row_id"),
    )
    assert collect_sorted_tuples(table.read()) == [(0, MONDAY)]
    assert table.read([TUESDAY]).isEmpty()


def merge(table, *rows):
    updates_df = small_frame(
        table.spark,
        [dict(zip(VERSIONS_SCHEMA.names, row, strict=True)) for row in rows],
        VERSIONS_SCHEMA,
    )
    table.merge(
        updates_df,
        lambda existing_df, incoming_df: keep_last(
            existing_df.unionByName(incoming_df), ["id"], ["row_id"]
        ),
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), VERSIONS_SCHEMA, ["date"])
    merge(table, ("a", 1, MONDAY), ("b", 1, TUESDAY), ("c", 1, TUESDAY))
    monday_files = sorted(tmp_path.glob(f"table/date={MONDAY}/*"))
    merge(table, ("b", 2, TUESDAY))
    assert collect_sorted_tuples(table.read()) == [
        ("a", 1, MONDAY),
        ("b", 2, TUESDAY),
        ("c", 1, TUESDAY),
    ]
    assert sorted(tmp_path.glob(f"table/date={MONDAY}/*")) == monday_files


def test_skewed_partition_is_written_by_multiple_tasks(spark, at_scale, tmp_path):
    date_col = F.when(F.col("id") % 100 == 0, MONDAY).otherwise(TUESDAY)
    skewed_df = (
        spark.range(0, 100_000, 1, 8)
        .select(F.lit("a"), "id", date_col)
        .toDF(*VERSIONS_SCHEMA.names)
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    ):
        PartitionedTable(
            spark, str(tmp_path), VERSIONS_SCHEMA, ["date"]
        ).replace_partitions(skewed_df)
    assert len(list(tmp_path.glob(f"date={TUESDAY}/*.parquet"))) >= 4


def test_merge_recovers_from_failed_partition_swap_without_data_loss(
    spark, tmp_path, monkeypatch
):
    table = PartitionedTable(spark, str(tmp_path / "table"), VERSIONS_SCHEMA, ["date"])
    merge(table, ("a", 1, MONDAY), ("b", 1, MONDAY))

    def fail_between_delete_and_rename(*_):
        shutil.rmtree(tmp_path / "table" / f"date={MONDAY}")
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            PartitionedTable, "replace_partitions", fail_between_delete_and_rename
        )
        merge(table, ("b", 2, MONDAY))

    merge(table, ("b", 2, MONDAY))
    assert collect_sorted_tuples(table.read()) == [("a", 1, MONDAY), ("b", 2, MONDAY)]


def test_merge_does_not_publish_partially_deleted_staging_data(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), VERSIONS_SCHEMA, ["date"])
    merge(table, ("a", 1, MONDAY))
    merge(table, ("b", 1, MONDAY))

    # Simulate a crash while Spark clears the staging directory for the next merge: _SUCCESS and some rows remain.
    staging_dir = tmp_path / "_pending" / "rows"
    shutil.rmtree(staging_dir)
    write_parquet(
        staging_dir / "part-0.parquet",
        [{"id": "a", "row_id": 1, "date": MONDAY}],
        VERSIONS_SCHEMA,
    )
    (staging_dir / "_SUCCESS").touch()

    merge(table, ("c", 1, MONDAY))
    assert collect_sorted_tuples(table.read(), "id") == [("a",), ("b",), ("c",)]
