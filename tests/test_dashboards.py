"""Tests for dashboard views and global filters."""

from datetime import date

import pytest

from quotelake.dashboards import queries, views
from quotelake.dashboards.filters import GlobalFilter
from quotelake.gold.runs import GoldRuns
from quotelake.gold.snapshots import get_latest_per_member, build_snapshots
from quotelake.gold.star import build_star
from quotelake.operators.scratch import checkpoint
from quotelake.sources.dataset import read_table
from tests.builders import (
    collect_dicts,
    silver_frame,
    silver_row,
    collect_sorted_tuples,
    write_dataset,
)
from tests.oracle import assert_same_table


@pytest.fixture(scope="module")
def snapshots(spark, odd_dir):
    return checkpoint(build_snapshots(GoldRuns.of_dataset(spark, odd_dir).latest()))


def test_individual_filter_kpis_match_combined_report(spark, odd_dir, snapshots):
    kpis_by_filter = {
        row.pop("filter_id"): row
        for row in collect_dicts(
            queries.global_filters(spark, odd_dir).drop("snapshots")
        )
    }
    for saved_filter in collect_dicts(read_table(spark, odd_dir, "dashboard_filters")):
        expected_kpis = kpis_by_filter[saved_filter.pop("filter_id")]
        assert collect_dicts(
            views.market_kpis(GlobalFilter(**saved_filter).apply(snapshots))
        ) == [pytest.approx(expected_kpis)]


@pytest.mark.parametrize("view", views.VIEWS.values())
def test_global_filter_applies_to_every_view(snapshots, view):
    filtered = collect_dicts(
        view(GlobalFilter(asset_ids=[" HOT", None], max_rank=250).apply(snapshots))
    )
    assert all(
        row.get("id", "hot") == "hot" and row.get("asset_count", 1) == 1
        for row in filtered
    )
    assert filtered


def test_filter_pushdown_preserves_results_for_every_saved_filter(
    spark, odd_dir, snapshots
):
    star = GoldRuns.of_dataset(spark, odd_dir).latest()
    for saved_filter in collect_dicts(
        read_table(spark, odd_dir, "dashboard_filters").drop("filter_id")
    ):
        global_filter = GlobalFilter(**saved_filter)
        assert collect_sorted_tuples(
            global_filter.view(star, "change_24h")
        ) == collect_sorted_tuples(views.change_24h(global_filter.apply(snapshots)))


@pytest.mark.parametrize("name", views.VIEWS)
def test_filter_pushdown_preserves_results_for_every_view(
    spark, odd_dir, snapshots, name
):
    global_filter = GlobalFilter(start_date=date(2024, 12, 30), max_rank=250)
    expected = views.VIEWS[name](global_filter.apply(snapshots)).toArrow()
    assert expected.num_rows
    assert_same_table(
        global_filter.view(
            GoldRuns.of_dataset(spark, odd_dir).latest(), name
        ).toArrow(),
        expected,
    )


def test_renamed_and_corrected_asset_has_single_history(spark):
    rows = [
        silver_row(
            1,
            time="2024-12-30T10:00",
            total_volume=500,
            price_change_percentage_24h=0.1,
        ),
        silver_row(2, time="2024-12-30T11:00", price_change_percentage_24h=0.2),
        silver_row(3, time="2024-12-30T12:00", total_volume=900),
        silver_row(
            4,
            time="2024-12-30T12:00",
            total_volume=7,
            price_change_percentage_24h=-0.3,
            name="Renamed",
        ),
    ]
    history_df = build_snapshots(build_star(silver_frame(spark, rows)))
    assert collect_sorted_tuples(
        views.top_by_volume(history_df), "position", "name", "total_volume"
    ) == [(1, "Renamed", 7)]
    assert collect_sorted_tuples(
        views.performance_heatmap(history_df), "mean_change_pct", "value_count"
    ) == [(0.0, 3)]


def test_keeps_latest_fact_per_name_and_prefers_renamed_correction(spark, at_scale):
    rows = [
        silver_row(hour, time=f"2024-12-30T{hour}:00", total_volume=hour)
        for hour in range(10, 20)
    ]
    rows += [silver_row(20, time="2024-12-30T19:00", total_volume=7, name="Renamed")]
    latest_df = get_latest_per_member(
        build_star(silver_frame(spark, rows)), ["total_volume"]
    )
    assert collect_sorted_tuples(latest_df, "name", "total_volume") == [
        ("Alpha", 19),
        ("Renamed", 7),
    ]
    assert collect_sorted_tuples(
        views.top_by_volume(latest_df), "name", "total_volume"
    ) == [("Renamed", 7)]


def test_kpis_are_empty_without_complete_run(spark, tmp_path):
    assert collect_sorted_tuples(
        queries.market_kpis(spark, write_dataset(tmp_path))
    ) == [(0, None, None, None)]
