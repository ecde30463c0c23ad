"""Tests for stage orchestration, retries and the CLI."""

import json

import pyarrow.parquet as pq
import pytest

from quotelake import cli
from quotelake.catalog import QUERIES
from quotelake.errors import EmptyInputError, MissingFieldError, StageFailedError
from quotelake.gold import star
from quotelake.plans.daily_run import STAGE_NAMES, DailyRun, Lake
from quotelake.plans.progress import RetryPolicy, RunLedger, run_stages
from quotelake.schemas import API_RESPONSES
from quotelake.warehouse.tables import Warehouse, create_scratch_warehouse
from tests.builders import (
    RUN_TIME,
    raw_row,
    record,
    response,
    responses_frame,
    collect_sorted_tuples,
    two_days_of_records,
    write_dataset,
    write_parquet,
)

NO_DELAY = RetryPolicy(delay_seconds=0)
RESPONSES = [
    response(day, f"2024-12-{day}T11:00", page)
    for day, page in enumerate(two_days_of_records(), 30)
]


def make_flaky_stage(*errors):
    """Return a stage that raises the given errors, one per call, and then succeeds."""
    remaining = list(errors)

    def stage():
        if remaining:
            raise remaining.pop(0)
        return "done"

    return stage


def test_stage_is_retried_at_most_three_times(spark, tmp_path):
    ledger = RunLedger(spark, str(tmp_path))
    stages = {
        "flaky": make_flaky_stage(*[OSError] * 3),
        "broken": make_flaky_stage(*[OSError] * 4),
        "later": make_flaky_stage(),
    }
    for _ in range(2):
        with pytest.raises(StageFailedError, match="broken gave up after 4"):
            run_stages(stages, ledger, NO_DELAY)
    assert [ledger.status(name) for name in stages] == [
        "succeeded",
        "failed",
        "pending",
    ]
    assert [ledger.attempts(name) for name in stages] == [4, 4, 0]


def test_non_transient_error_is_not_retried(spark, tmp_path):
    ledger = RunLedger(spark, str(tmp_path))
    with pytest.raises(StageFailedError, match="gave up after 1"):
        run_stages(
            {"silver": make_flaky_stage(MissingFieldError)},
            ledger,
            RetryPolicy(delay_seconds=3600),
        )


def test_records_differing_only_in_fractional_rank_produce_separate_facts(
    spark, tmp_path
):
    records = [record(market_cap_rank=rank) for rank in (3.2, 3.7, 3.7)]
    raw_rows = [raw_row(record_id, fields) for record_id, fields in enumerate(records)]
    data_dir = write_dataset(
        tmp_path,
        api_responses=[response(1, "2024-12-30", records)],
        market_records=raw_rows,
    )
    assert collect_sorted_tuples(
        QUERIES["medallion_daily_run"](spark, data_dir), "market_cap_rank"
    ) == [(3,), (3,)]
    assert ("fact_crypto_snapshot", 2, 13) in collect_sorted_tuples(
        QUERIES["stage_shapes"](spark, data_dir)
    )


def make_daily_run(spark, root):
    return DailyRun(
        Lake.under(spark, str(root)),
        create_scratch_warehouse(spark),
        RUN_TIME,
        NO_DELAY,
    )


def test_empty_input_stops_downstream_stages(spark, tmp_path):
    job = make_daily_run(spark, tmp_path)
    with pytest.raises(StageFailedError) as exc_info:
        job.run(job.stages(lambda: responses_frame(spark, [])))
    assert isinstance(exc_info.value.__cause__, EmptyInputError)
    assert [path.name for path in tmp_path.iterdir()] == ["progress"]


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path, monkeypatch):
    def run(job):
        return job.run(job.stages(lambda: responses_frame(spark, RESPONSES)))

    def collect_outputs(job):
        return [
            collect_sorted_tuples(table)
            for table in (
                job.lake.silver.read(),
                *job.lake.gold.latest(),
                *job.warehouse.star(),
            )
        ]

    baseline_job = make_daily_run(spark, tmp_path / "smooth")
    interrupted_job = make_daily_run(spark, tmp_path / "killed")
    assert tuple(run(baseline_job)) == STAGE_NAMES
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(star, "to_facts", lambda _: make_flaky_stage(SystemExit)())
        run(interrupted_job)
    assert [interrupted_job.ledger.status(name) for name in STAGE_NAMES] == [
        "succeeded",
        "succeeded",
        "started",
        "pending",
    ]

    assert tuple(run(interrupted_job)) == ("gold", "warehouse")
    assert collect_outputs(interrupted_job) == collect_outputs(baseline_job)


def test_cli_processes_existing_bronze_folder_and_serves_dashboard(spark, tmp_path):
    existing_file = tmp_path / "lake" / "bronze" / "2024" / "12" / "29" / "raw.json"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text(
        json.dumps({"data": [record("older", total_volume=9)]}, indent=4)
    )
    write_parquet(tmp_path / "responses.parquet", RESPONSES, API_RESPONSES)
    lake_args = ["--lake", str(tmp_path / "lake")]

    facts = []
    for run_time in ("2025-01-01T06:00", "2025-01-01T07:00"):
        options = [
            "--responses",
            str(tmp_path / "responses.parquet"),
            "--run-time",
            run_time,
            "--retry-delay",
            "0",
        ]
        assert (
            cli.main(
                ["run", *lake_args, "--database", "from_the_command_line", *options]
            )
            == 0
        )
        facts.append(
            collect_sorted_tuples(
                spark.table("from_the_command_line.FACT_CRYPTO_SNAPSHOT")
            )
        )
    assert facts[0] == facts[1] and len(facts[0]) == 5

    options = ["--assets", "Older", "beta", "--output", str(tmp_path / "top")]
    assert cli.main(["dashboard", "top_by_volume", *lake_args, *options]) == 0
    assert pq.read_table(tmp_path / "top").sort_by("position")["id"].to_pylist() == [
        "older",
        "beta",
    ]

    assert cli.main(["extracts", *lake_args, "--run-date", "2025-01-01"]) == 0
    assert pq.read_table(tmp_path / "lake" / "extracts" / "market_kpis")[
        "asset_count"
    ].to_pylist() == [4]

    assert cli.main(["backfill", *lake_args, "2024-12-29"]) == 0
    assert pq.read_table(tmp_path / "lake" / "silver" / "run_date=2024-12-29")[
        "id"
    ].to_pylist() == ["older"]


def test_failed_command_returns_nonzero_exit_code(spark, tmp_path):
    assert (
        cli.main(
            ["run", "--lake", str(tmp_path), "--url", "data:,", "--retry-delay", "0"]
        )
        == 1
    )
    assert (
        cli.main(
            ["run", "--lake", str(tmp_path), "--stages", "gold", "--retry-delay", "0"]
        )
        == 1
    )


def test_named_queries_can_be_listed_and_printed(spark, odd_dir, capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert cli.main(["query", "market_kpis", "--data-dir", odd_dir]) == 0
    assert "total_market_cap" in capsys.readouterr().out


def test_catch_up_appends_new_snapshots_with_stable_surrogate_keys(spark, tmp_path):
    def run_catch_up(file_name, *records):
        (tmp_path / "bronze").mkdir(exist_ok=True)
        (tmp_path / "bronze" / file_name).write_text(json.dumps({"data": records}))
        assert (
            cli.main(["catch-up", "--lake", str(tmp_path), "--database", "caught_up"])
            == 0
        )
        return collect_sorted_tuples(
            star.join_dimensions(Warehouse(spark, "caught_up").star()),
            "crypto_key",
            "id",
            "max_supply",
        )

    assert run_catch_up(
        "b.json", record("first", max_supply=None), record("broken", ath="n/a")
    ) == [(1, "first", None)]
    assert run_catch_up("a.json", record("second"), record("first")) == [
        (1, "first", None),
        (2, "second", 1),
    ]
