"""Tests for ties, nulls and gaps in the named queries, using hand-computed results instead of the reference SQL."""

from datetime import date, timedelta

import pytest

from quotelake.catalog import QUERIES
from tests.builders import (
    RUN_DATE,
    at,
    document,
    raw_row,
    silver_row,
    collect_sorted_tuples,
    two_days_of_records,
    write_dataset,
)

pytestmark = pytest.mark.usefixtures("at_scale")


@pytest.fixture
def run(spark, tmp_path_factory):
    return lambda name, **tables: QUERIES[name](
        spark, write_dataset(tmp_path_factory.mktemp(name), **tables)
    )


def december(day):
    return date(2024, 12, 1) + timedelta(days=day - 1)


def silver(columns, *quotes):
    """Build silver rows from (asset, day of December, *column values) tuples, given in ingestion order."""
    return [
        silver_row(
            row_id,
            asset,
            str(december(day)),
            **dict(zip(columns.split(), column_values, strict=True)),
        )
        for row_id, (asset, day, *column_values) in enumerate(quotes)
    ]


def gold(columns, *facts):
    """Build the three gold tables for one run from (asset, timestamp, *column values) tuples."""
    assets, timestamps = (
        list(dict.fromkeys(fact[index] for fact in facts)) for index in (0, 1)
    )
    partition = {"run_date": RUN_DATE}
    return {
        "gold_dim_crypto": [
            partition | {"crypto_key": key, "id": a, "symbol": a, "name": a}
            for key, a in enumerate(assets)
        ],
        "gold_dim_date": [
            partition | {"date_key": key, "timestamp": at(t), "date": at(t).date()}
            for key, t in enumerate(timestamps)
        ],
        "gold_facts": [
            partition
            | {
                "row_id": row_id,
                "crypto_key": assets.index(asset),
                "date_key": timestamps.index(timestamp),
            }
            | dict(zip(columns.split(), column_values, strict=True))
            for row_id, (asset, timestamp, *column_values) in enumerate(facts)
        ],
    }


def test_daily_returns_forward_fill_gaps_and_use_corrected_close(run):
    rows = silver(
        "current_price",
        ("a", 1, 99),
        (" A", 1, 10),
        ("a", 2, 0),
        ("a", 3, None),
        ("a", 4, 15),
    )
    assert collect_sorted_tuples(run("daily_returns", silver_snapshots=rows)) == [
        ("a", december(1), 10, False, None),
        ("a", december(2), 10, True, 0),
        ("a", december(3), 10, True, 0),
        ("a", december(4), 15, False, 0.5),
    ]


def test_rolling_windows_use_calendar_days_and_returns_require_consecutive_closes(run):
    rows = silver(
        "current_price",
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 6),
        ("a", 9, 3),
        ("a", 32, 9),
    )
    expected_volatility = pytest.approx(0.5**0.5)
    assert collect_sorted_tuples(
        run("rolling_price_stats", silver_snapshots=rows),
        "date",
        "mean_7d",
        "mean_30d",
        "volatility_30d",
    ) == [
        (december(1), 1, 1, None),
        (december(2), 1.5, 1.5, None),
        (december(3), 3, 3, expected_volatility),
        (december(9), 4.5, 3, expected_volatility),
        (december(32), 9, 6, None),
    ]


def test_price_at_selection_uses_latest_quote_as_of_selection_time(run):
    rows = silver("current_price", ("a", 2, 1), ("a", 2, 2), ("a", 3, -1), ("a", 9, 3))
    selection_data = [
        (1, "a", 1),
        (2, " A ", 2),
        (2, " A ", 2),
        (3, "a", 8),
        (4, None, 9),
        (5, "b", 9),
    ]
    selections = [
        {"selection_id": i, "id": asset, "selected_at": at(str(december(day)))}
        for i, asset, day in selection_data
    ]
    result_df = run(
        "price_at_selection", silver_snapshots=rows, asset_selections=selections
    )
    assert collect_sorted_tuples(result_df, "selection_id", "current_price") == [
        (1, None),
        (2, 2),
        (3, 2),
        (4, None),
        (5, None),
    ]


def test_market_dominance_breaks_ties_by_id_and_does_not_forward_fill(run):
    rows = silver(
        "market_cap",
        ("c", 1, 1),
        ("b", 1, 1),
        ("z", 1, 2),
        ("z", 1, 0),
        ("n", 1, None),
        ("c", 2, 5),
    )
    assert collect_sorted_tuples(
        run("market_dominance", silver_snapshots=rows),
        "date",
        "position",
        "id",
        "cumulative_share",
    ) == [
        (december(1), 1, "z", 0.5),
        (december(1), 2, "b", 0.75),
        (december(1), 3, "c", 1),
        (december(2), 1, "c", 1),
    ]


def test_top_movers_break_ties_by_id_and_exclude_unchanged_prices(run):
    tied_quotes = [(asset, 1, 5) for asset in "kjihgfedcba"]
    rows = silver(
        "price_change_percentage_24h",
        *tied_quotes,
        ("flat", 1, 0),
        ("x", 1, -2),
        ("x", 1, None),
    )
    assert collect_sorted_tuples(
        run("daily_top_movers", silver_snapshots=rows), "side", "position", "id"
    ) == [
        *(
            ("gainer", position, asset)
            for position, asset in enumerate("abcdefghij", 1)
        ),
        ("loser", 1, "x"),
    ]


def test_turnover_skips_days_without_ranks(run):
    before = [("a", 1, 250), ("b", 1, 251), ("gone", 1, 1)]
    after = [("a", 4, 251), ("b", 4, 250), ("zero", 4, 0)]
    assert collect_sorted_tuples(
        run(
            "top_250_turnover",
            silver_snapshots=silver("market_cap_rank", *before, ("a", 2, None), *after),
        )
    ) == [
        (december(4), "a", "left", 250, 251),
        (december(4), "b", "entered", 251, 250),
        (december(4), "gone", "left", 1, None),
    ]


def test_regression_requires_distinct_volumes_and_goodness_of_fit_requires_distinct_prices(
    run,
):
    linear_quotes = [("a", 1, 10, 1_000), ("b", 1, 100, 100_000), ("c", 1, 0, 1)]
    constant_volume_quotes = [("a", 2, 10, 1), ("b", 2, 10, 2)]
    rows = silver(
        "total_volume current_price",
        *linear_quotes,
        *constant_volume_quotes,
        ("a", 3, 1, 10),
        ("b", 3, 10, 10),
    )
    assert collect_sorted_tuples(run("volume_price_trend", silver_snapshots=rows)) == [
        (december(1), 2, pytest.approx(2), pytest.approx(1), pytest.approx(1)),
        (december(2), 2, None, None, None),
        (december(3), 2, 0, pytest.approx(1), None),
    ]


def test_ongoing_gap_extends_to_latest_date_across_all_assets(run):
    rows = silver("", ("a", 1), ("a", 1), ("a", 4), ("late", 5), ("late", 6))
    assert collect_sorted_tuples(run("snapshot_gaps", silver_snapshots=rows)) == [
        ("a", december(2), december(3), 2, False),
        ("a", december(5), december(6), 2, True),
    ]


def test_snapshot_is_new_only_in_first_run_and_late_when_at_least_two_days_old(run):
    first_run, second_run = december(3), december(4)
    rows = silver(
        "run_date",
        ("a", 1, first_run),
        ("A", 1, first_run),
        ("a", 2, first_run),
        ("a", 1, second_run),
        ("b", 2, second_run),
    )
    assert collect_sorted_tuples(run("silver_run_overlap", silver_snapshots=rows)) == [
        (first_run, 3, 2, 2, 0, 1),
        (second_run, 2, 2, 1, 1, 1),
    ]


def test_consistency_checks_skip_nulls_and_use_inclusive_bounds(run):
    rows = silver(
        "current_price high_24h", ("a", 1, 1, 1), ("a", 1, 0, None), ("a", 40, 2, 0.5)
    )
    assert collect_sorted_tuples(
        run("quote_consistency_checks", silver_snapshots=rows),
        "rule",
        "checked",
        "failed",
    ) == [
        ("low_within_high", 2, 1),
        ("price_positive", 3, 1),
        ("price_within_ath", 3, 1),
        ("price_within_range", 2, 1),
        ("quote_not_future", 3, 1),
        ("supply_within_max", 3, 0),
        ("volume_not_negative", 3, 0),
    ]


def test_stage_row_counts_reflect_invalid_price_duplicate_and_padded_name(run):
    raw_rows = [
        raw_row(index, fields)
        for index, fields in enumerate(sum(two_days_of_records(), []))
    ]
    expected = {
        "raw": 7,
        "silver": 6,
        "gold_input": 5,
        "dim_crypto": 5,
        "dim_date": 3,
        "fact_crypto_snapshot": 4,
    }
    assert (
        dict(
            collect_sorted_tuples(
                run("stage_shapes", market_records=raw_rows), "stage", "row_count"
            )
        )
        == expected
    )


def test_lineage_trace_reports_outcome_of_every_record(run):
    first_day_records, second_day_records = two_days_of_records()
    assert collect_sorted_tuples(
        run(
            "bronze_to_gold_trace",
            bronze_documents=[
                document("b", [0, *second_day_records]),
                document("a", first_day_records),
            ],
        )
    ) == [
        ("a", 0, "fact", 1, 1),
        ("a", 1, "fact", 2, 2),
        ("a", 2, "orphan", 3, 1),
        ("a", 3, "incomplete", None, None),
        ("b", 1, "fact", 4, 3),
        ("b", 2, "fact", 5, 3),
        ("b", 3, "repeat", 5, 3),
    ]


def test_referential_integrity_is_checked_per_run(run):
    tables = gold("", ("a", "2024-12-01"), ("a", "2024-12-01"), ("b", "2024-12-02"))
    for dimension in ("gold_dim_crypto", "gold_dim_date"):
        tables[dimension][1]["run_date"] = december(1)
    assert collect_sorted_tuples(run("gold_integrity_check", **tables)) == [
        (december(1), 0, 0, 0, 0, 1, 1),
        (RUN_DATE, 3, 1, 1, 1, 0, 0),
    ]


def test_daily_price_range_excludes_superseded_price(run):
    facts = [
        ("a", "2024-12-01T09:00", 4),
        ("a", "2024-12-01T08:00", 99),
        ("a", "2024-12-01T08:00", 8),
    ]
    assert collect_sorted_tuples(
        run("price_evolution", **gold("current_price", *facts))
    ) == [("a", december(1), 4, 4, 8, 6, 2)]


def test_rollup_counts_distinct_assets_per_period_and_averages_non_null_values(run):
    tables = gold(
        "total_volume",
        ("a", "2024-11-30", 2),
        ("a", "2024-12-31", None),
        ("b", "2025-01-01", 4),
    )
    rollup_df = run("calendar_rollup", **tables).where(
        "level IN ('quarter', 'all') OR period = '2024-12'"
    )
    assert collect_sorted_tuples(
        rollup_df, "period", "snapshots", "asset_count", "mean_volume"
    ) == [
        ("2024-12", 1, 1, None),
        ("2024-Q4", 2, 1, 2),
        ("2025-Q1", 1, 1, 4),
        ("all", 3, 2, 3),
    ]


def test_performance_grid_has_fixed_schema_and_includes_every_day(run):
    def build_grid(num_days):
        facts = [("a", str(december(day)), day) for day in range(1, num_days + 1)]
        return run("performance_grid", **gold("price_change_percentage_24h", *facts))

    three_months_df = build_grid(90)
    three_years_df = build_grid(1095)
    assert three_months_df.schema == three_years_df.schema
    cells_by_date = {
        month.replace(day=day): cell
        for _, month, *row in collect_sorted_tuples(three_years_df)
        for day, cell in enumerate(row, 1)
        if cell
    }
    assert cells_by_date == {december(day): day for day in range(1, 1096)}
