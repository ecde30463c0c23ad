"""Streaming jobs must match the batch result regardless of micro-batching, arrival order, restarts and replays."""

import json
import random
import shutil
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotelake.bronze.lake import BronzeLake
from quotelake.bronze.stage import run_bronze_stage
from quotelake.gold.stable_keys import get_latest_build
from quotelake.gold.star import join_dimensions
from quotelake.sources.dataset import TABLES, read_table, stream_table
from quotelake.streaming import landing, loading, snapshots
from quotelake.warehouse import incremental
from quotelake.warehouse.tables import INCREMENTAL_LAYOUT, Warehouse
from tests.builders import (
    RUN_DATE,
    document,
    record,
    response,
    responses_frame,
    collect_sorted_tuples,
    values,
    write_parquet,
)
from tests.oracle import assert_same_table, run_sql, get_reference_sql


def delete_last_checkpoint_commit(progress):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_commit = max(
        progress.glob("commits/[0-9]*"), key=lambda commit: int(commit.name)
    )
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


def load_warehouse(documents, location, progress):
    """Load new documents under a fresh database name, simulating a restart with the stored tables unregistered."""
    warehouse = Warehouse(
        documents.sparkSession,
        f"stream_{uuid.uuid4().hex}",
        location,
        layout=INCREMENTAL_LAYOUT,
    )
    loading.load_new_documents(documents, warehouse, progress, RUN_DATE)
    incremental.validate(warehouse)
    return join_dimensions(warehouse.star())


@pytest.fixture
def jobs(spark, odd_dir, tmp_path):
    def run_quality_monitor(_records_df, *locations):
        return landing.monitor_quality(
            spark,
            lambda session: stream_table(session, str(tmp_path), "market_records"),
            *locations,
        )

    def run_fact_lookup(silver_df, *locations):
        dim_crypto = get_latest_build(read_table(spark, odd_dir, "gold_dim_crypto"))
        return snapshots.route_by_asset_key(silver_df, dim_crypto, *locations)

    return {
        "incremental_bronze": landing.append_typed_records,
        "stream_warehouse_load": load_warehouse,
        "stream_quality_monitor": run_quality_monitor,
        "stream_dedupe_snapshots": snapshots.append_distinct_quotes,
        "stream_latest_quote": snapshots.maintain_current_quotes,
        "stream_daily_candles": snapshots.maintain_daily_candles,
        "stream_fact_lookup": run_fact_lookup,
    }


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("incremental_bronze", "bronze_documents"),
        ("stream_warehouse_load", "bronze_documents"),
        ("stream_quality_monitor", "market_records"),
        ("stream_dedupe_snapshots", "silver_snapshots"),
        ("stream_latest_quote", "silver_snapshots"),
        ("stream_daily_candles", "silver_snapshots"),
        ("stream_fact_lookup", "silver_snapshots"),
    ],
)
def test_stream_matches_reference_sql_with_out_of_order_data_and_replays(
    spark, odd_dir, tmp_path, jobs, name, source
):
    rows = pq.read_table(f"{odd_dir}/{source}.parquet").to_pylist()
    random.Random(name).shuffle(rows)
    for batch_index in range(3):
        if batch_index:
            delete_last_checkpoint_commit(tmp_path / "progress")
        write_parquet(
            tmp_path / f"{source}.parquet" / f"{batch_index}.parquet",
            rows[batch_index::3],
            TABLES[source],
        )
        stream_df = stream_table(spark, str(tmp_path), source)
        result_df = jobs[name](
            stream_df, str(tmp_path / "table"), str(tmp_path / "progress")
        )
    expected = run_sql(odd_dir, get_reference_sql(name))
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


def stream_documents_to_warehouse(spark, base_dir, **documents):
    rows = [document(name, records) for name, records in documents.items()]
    write_parquet(
        base_dir / "bronze_documents.parquet" / f"{'-'.join(documents)}.parquet",
        rows,
        TABLES["bronze_documents"],
    )
    stream_df = stream_table(spark, str(base_dir), "bronze_documents")
    return collect_sorted_tuples(
        load_warehouse(stream_df, str(base_dir / "table"), str(base_dir / "progress")),
        "id",
        "current_price",
    )


@pytest.mark.parametrize("batches", [["ab"], ["a", "b"], ["b", "a"]])
def test_correction_supersedes_original_regardless_of_batching_and_order(
    spark, tmp_path, batches
):
    pages = {"a": [record(current_price=100)], "b": [record(current_price=10)]}
    results = [
        stream_documents_to_warehouse(
            spark, tmp_path, **{name: pages[name] for name in batch}
        )
        for batch in batches
    ]
    assert results[-1] == [("alpha", 10)]


def test_correction_rewrites_only_its_partition_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    facts_dir = tmp_path / "table" / "fact_crypto_snapshot"
    stream_documents_to_warehouse(
        spark,
        tmp_path,
        a=[
            record(current_price=100),
            record("beta"),
            record("old", last_updated="2024-12-01T00:00:00Z"),
        ],
    )
    unaffected_files = sorted(
        facts_dir.glob("quote_date=2024-12-01/*", case_sensitive=False)
    )

    def fail_between_delete_and_rename(*_):
        shutil.rmtree(
            next(facts_dir.glob("quote_date=2024-12-30", case_sensitive=False))
        )
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Warehouse, "replace_partitions", fail_between_delete_and_rename)
        stream_documents_to_warehouse(spark, tmp_path, b=[record(current_price=10)])
    assert stream_documents_to_warehouse(
        spark, tmp_path, b=[record(current_price=10)]
    ) == [("alpha", 10), ("beta", 1), ("old", 1)]
    assert unaffected_files and all(path.exists() for path in unaffected_files)


def test_new_bronze_files_are_processed_exactly_once(spark, tmp_path):
    lake = BronzeLake(spark, str(tmp_path / "bronze"))

    def process_new_files():
        result_df = landing.append_typed_records(
            lake.stream(), str(tmp_path / "table"), str(tmp_path / "progress")
        )
        return values(result_df, "id")

    run_bronze_stage(
        responses_frame(spark, [response(1, "2024-12-30", [record("a")])]), lake
    )
    assert process_new_files() == ["a"]
    (tmp_path / "bronze" / "manual.json").write_text(
        json.dumps({"data": [record("b")]}, indent=4)
    )
    run_bronze_stage(
        responses_frame(spark, [response(2, "2024-12-31", [record("c")])]), lake
    )
    assert process_new_files() == process_new_files() == ["a", "b", "c"]


@pytest.mark.parametrize("stop_before_commit", [False, True])
def test_rewriting_daily_bundle_does_not_reprocess_pages(
    spark, tmp_path, stop_before_commit
):
    lake = BronzeLake(spark, str(tmp_path / "bronze"))

    def ingest_and_process(api_response):
        run_bronze_stage(responses_frame(spark, [api_response]), lake)
        result_df = landing.append_typed_records(
            lake.stream(), str(tmp_path / "table"), str(tmp_path / "progress")
        )
        if stop_before_commit:
            delete_last_checkpoint_commit(tmp_path / "progress")
        return values(result_df, "id")

    first_page = response(1, "2024-12-30T01:00", [record("a"), record("a")])
    assert (
        ingest_and_process(first_page) == ingest_and_process(first_page) == ["a", "a"]
    )
    assert ingest_and_process(
        response(2, "2024-12-30T02:00", [record("b")], page=2)
    ) == ["a", "a", "b"]
    assert ingest_and_process(response(3, "2024-12-30T03:00", [record("c")])) == [
        "a",
        "a",
        "b",
        "c",
    ]
