"""Analytics tests with hand-computed results, for edge cases that generated data rarely covers."""

from datetime import date, timedelta

import pytest

from quotelake.analytics import assets, market, outliers, prices
from tests.builders import at, silver_frame, silver_row, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("at_scale")


def build_daily_quotes(spark, column, start_date=date(2024, 12, 1), **series):
    """Build a silver DataFrame with one quote per asset and day, skipping days whose value is None."""
    quotes = [
        (asset, start_date + timedelta(days=day), value)
        for asset, history in series.items()
        for day, value in enumerate(history)
        if value is not None
    ]
    rows = [
        silver_row(i, asset, str(day), **{column: value})
        for i, (asset, day, value) in enumerate(quotes)
    ]
    return silver_frame(spark, rows)


def test_drawdown_ties_resolve_to_earliest_peak_and_trough(spark):
    silver_df = build_daily_quotes(
        spark, "current_price", twice=[4, 8, 8, 2, 16, 4], rising=[1, 1, 2]
    )
    assert collect_sorted_tuples(prices.worst_drawdowns(silver_df)) == [
        ("rising", 0, at("2024-12-01"), 1, at("2024-12-01"), 1),
        ("twice", 0.75, at("2024-12-02"), 8, at("2024-12-04"), 2),
    ]


def test_iso_week_spans_year_boundary_and_tied_returns_share_rank(spark):
    silver_df = build_daily_quotes(
        spark,
        "current_price",
        date(2024, 12, 29),
        a=[1, 9, 9, 2],
        b=[2, 4],
        c=[4, 2],
        late=[None, 1],
    )
    first_week_df = prices.weekly_returns(silver_df).where(
        "iso_year = 2025 AND week = 1"
    )
    assert collect_sorted_tuples(
        first_week_df, "id", "days", "weekly_return", "return_rank"
    ) == [
        ("a", 3, 1.0, 1),
        ("b", 1, 1.0, 1),
        ("c", 1, -0.5, 3),
        ("late", 1, None, None),
    ]


def test_new_listing_does_not_change_index_level(spark):
    silver_df = build_daily_quotes(
        spark, "current_price", steady=[5, 5, 10], listed=[None, 900, 900]
    )
    assert collect_sorted_tuples(
        market.capitalisation_index(silver_df), "asset_count", "index_level"
    ) == [(1, 100.0), (2, 150.0)]


def test_beta_is_two_for_only_moving_asset_with_half_market_weight(spark):
    silver_df = build_daily_quotes(
        spark,
        "current_price",
        moving=[1, 2, 1, 4],
        flat=[3] * 4,
        new=[None, None, None, 7],
    )
    assert collect_sorted_tuples(market.betas(silver_df, min_days=3)) == [
        ("flat", 3, 0.0, None),
        ("moving", 3, pytest.approx(2), pytest.approx(1)),
    ]


def test_correlation_requires_min_days_and_nonzero_variance(spark):
    volatile_prices = [1, 2, 1, 4]
    silver_df = build_daily_quotes(
        spark,
        "current_price",
        a=volatile_prices,
        b=volatile_prices,
        flat=[3] * 4,
        short=volatile_prices[:3],
        too_small=volatile_prices,
    )
    assert collect_sorted_tuples(
        market.return_correlations(silver_df, assets=4, min_days=3)
    ) == [
        ("a", "b", 3, pytest.approx(1)),
        ("a", "flat", 3, None),
        ("b", "flat", 3, None),
    ]


@pytest.mark.parametrize(
    ("changes", "kept", "iterations"),
    [
        ([0.1] * 7, 7, 0),
        ([0.1] * 9 + [0.7], 10, 0),
        ([0.1] * 10 + [0.7], 10, 1),
        ([0.1] * 20 + [1e2, 1e4, -1e6], 20, 3),
    ],
)
def test_clipping_iterates_until_no_outliers_remain(spark, changes, kept, iterations):
    rows = [
        silver_row(i, f"asset-{i}", price_change_percentage_24h=change)
        for i, change in enumerate(changes)
    ]
    clipped_df = outliers.clipped_daily_changes(silver_frame(spark, rows))
    assert collect_sorted_tuples(clipped_df, "value_count", "kept_count", "rounds") == [
        (len(changes), kept, iterations)
    ]


def test_reverting_to_earlier_name_creates_new_version(spark):
    versions_df = assets.identity_versions(
        build_daily_quotes(spark, "name", alpha=["Old", " Old ", "New", "Old", "old"])
    )
    expected = [(1, "Old", 2), (2, "New", 1), (3, "Old", 1), (4, "old", 1)]
    assert (
        collect_sorted_tuples(versions_df, "version", "name", "snapshots") == expected
    )


@pytest.mark.parametrize("few_copies", [True, False])
def test_versions_use_latest_complete_record_per_timestamp(
    spark, monkeypatch, few_copies
):
    monkeypatch.setattr(assets, "has_few_copies", lambda *_: few_copies)
    records = [
        (1, 1, "Old"),
        (1, 1, "Old"),
        (5, 2, "Old"),
        (2, 2, "Typo"),
        (3, 3, "Old"),
        (4, 3, " "),
    ]
    rows = [
        silver_row(row_id, "alpha", f"2024-12-0{day}", name=name)
        for row_id, day, name in records
    ]
    null_key_rows = [
        silver_row(9, "alpha", "2024-12-01") | {key: None}
        for key in ("id", "symbol", "name", "last_updated")
    ]
    padded_row = silver_row(
        6, "alpha", "2024-12-04", id=" Alpha ", symbol="ALP", name=""
    )
    assert collect_sorted_tuples(
        assets.identity_versions(
            silver_frame(spark, [*rows, *null_key_rows, padded_row])
        )
    ) == [
        ("alpha", 1, "alp", "Old", at("2024-12-01"), at("2024-12-03"), 2),
        ("alpha", 2, "alp", "", at("2024-12-03"), None, 2),
    ]
    assert assets.identity_versions(silver_frame(spark, null_key_rows)).isEmpty()


def test_lineages_link_names_transitively_and_ignore_shared_symbols_and_blank_names(
    spark,
):
    chain = [
        ("d", "One"),
        ("b", "One"),
        ("b", "Two"),
        ("c", "Two"),
        ("c", "Three"),
        ("a", "Three"),
    ]
    names = enumerate([*chain, ("x", ""), ("y", " ")])
    silver_df = silver_frame(
        spark,
        [silver_row(i, asset, symbol="same", name=name) for i, (asset, name) in names],
    )
    assert collect_sorted_tuples(assets.lineages(silver_df)) == [
        *((asset, "a", 4) for asset in "abcd"),
        ("x", "x", 1),
        ("y", "y", 1),
    ]
