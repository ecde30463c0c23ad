"""Test the models for held-out accuracy, data leakage and behaviour with insufficient data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotelake.functions.instants import utc_date
from quotelake.functions.text import normalize_key
from quotelake.models import anomalies, max_supply, queries, segments, volume_forecast
from quotelake.silver.sql import QUALIFY_LATEST_SNAPSHOT, QUOTES_CTE
from quotelake.sources.dataset import read_table
from tests.builders import (
    collect_dicts,
    raw_frame,
    record,
    silver_frame,
    silver_row,
    collect_sorted_tuples,
    values,
)
from tests.oracle import assert_same_table, run_sql


def test_segments_are_compact_and_most_assets_match_nearest_centroid(spark, data_dir):
    result = queries.asset_segments(spark, data_dir).toArrow()
    features_sql = f"""WITH {QUOTES_CTE}
        SELECT id, avg(ln(market_cap)) AS log_cap, avg(ln(total_volume / market_cap)) AS log_turnover,
            avg(ln(1 + abs(price_change_percentage_24h))) AS log_move
        FROM (FROM quotes WHERE market_cap > 0 AND total_volume > 0 AND price_change_percentage_24h IS NOT NULL
            {QUALIFY_LATEST_SNAPSHOT})
        GROUP BY id"""
    assert_same_table(result.drop_columns("segment"), run_sql(data_dir, features_sql))

    points = np.column_stack([result[name] for name in segments.FEATURES])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = result["segment"].to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), labels].sum()
        <= 0.6 * (points**2).sum()
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)


@pytest.mark.parametrize(
    "caps", [[], [5, 5], [1, 9, 9], [1] * 30 + [1.001, 1.002, 1e12]]
)
def test_segment_count_is_capped_at_distinct_point_count(spark, caps):
    silver_df = silver_frame(
        spark,
        [silver_row(i, f"asset-{i}", market_cap=cap) for i, cap in enumerate(caps)],
    )
    assert set(values(segments.segment_assets(silver_df), "segment")) == set(
        range(len(set(caps)))
    )


def test_supply_model_outperforms_imputation_baselines(spark, data_dir):
    estimates_df, report = max_supply.estimate_max_supply(
        read_table(spark, data_dir, "market_records")
    )
    assets = estimates_df.toArrow().to_pandas()
    assert (
        assets["id"].is_unique
        and np.isfinite(np.log(assets["predicted_max_supply"])).all()
    )

    labelled = assets.dropna()
    predictions = (
        labelled["predicted_max_supply"],
        labelled["max_supply"].median(),
        labelled["circulating_supply"],
    )
    errors = [
        np.log10(prediction / labelled["max_supply"]).abs().mean()
        for prediction in predictions
    ]
    assert report == max_supply.SupplyReport(len(labelled), *map(pytest.approx, errors))
    assert report.model_error < min(
        report.median_fill_error / 2, report.circulating_supply_error
    )


def test_supply_model_has_no_target_leakage(spark, data_dir):
    raw_df = read_table(spark, data_dir, "market_records")
    before = max_supply.estimate_max_supply(raw_df)[0].dropna().orderBy("id").first()
    is_perturbed = normalize_key("id") == before.id
    perturbed_df = raw_df.withColumn(
        "max_supply", F.when(is_perturbed, "1e30").otherwise(F.col("max_supply"))
    )
    after = (
        max_supply.estimate_max_supply(perturbed_df)[0]
        .where(F.col("id") == before.id)
        .first()
    )
    assert (after.max_supply, after.predicted_max_supply) == (
        1e30,
        pytest.approx(before.predicted_max_supply),
    )


def test_supply_model_falls_back_to_circulating_supply_with_too_few_labels(spark):
    records = [
        record(f"asset-{i}", circulating_supply=7, max_supply=70 if i < 9 else 0)
        for i in range(12)
    ]
    estimates_df, report = max_supply.estimate_max_supply(raw_frame(spark, records))
    assert (values(estimates_df, "predicted_max_supply"), report.labelled_assets) == (
        [7] * 12,
        9,
    )


def test_forecast_outperforms_previous_day_baseline(spark, data_dir):
    silver_df = read_table(spark, data_dir, "silver_snapshots")
    forecasts_df, report = volume_forecast.forecast_volume(
        silver_df, queries.DEFAULT_TEST_FROM
    )
    actuals_sql = f"""WITH {QUOTES_CTE}, volumes AS (
            SELECT id, date, ln(arg_max(total_volume, (last_updated, row_id))) AS log_volume
            FROM quotes WHERE total_volume > 0 GROUP BY id, date)
        SELECT today.*, yesterday.log_volume AS previous_log_volume
        FROM volumes today JOIN volumes yesterday ON yesterday.id = today.id AND yesterday.date = today.date - 1
        WHERE today.date >= '{queries.DEFAULT_TEST_FROM}'"""
    result = forecasts_df.toArrow()
    assert_same_table(
        result.drop_columns("predicted_log_volume"), run_sql(data_dir, actuals_sql)
    )

    errors = np.subtract(result["predicted_log_volume"], result["log_volume"])
    assert report.model_error == pytest.approx(np.sqrt(np.mean(errors**2)))
    assert report.model_error <= 0.9 * report.previous_day_error


def test_forecast_does_not_leak_same_day_or_future_data(spark, data_dir):
    cutoff_date = date(2025, 2, 1)
    silver_df = read_table(spark, data_dir, "silver_snapshots")
    factor = F.when(utc_date("last_updated") >= cutoff_date, 50).otherwise(1)
    perturbed_df = silver_df.withColumns(
        {name: F.col(name) * factor for name in ("total_volume", "market_cap")}
    )

    def predict_through_cutoff(df):
        forecasts_df, _ = volume_forecast.forecast_volume(df, queries.DEFAULT_TEST_FROM)
        return values(
            forecasts_df.where(F.col("date") <= cutoff_date), "predicted_log_volume"
        )

    before = predict_through_cutoff(silver_df)
    assert before and predict_through_cutoff(perturbed_df) == pytest.approx(before)


def test_forecast_falls_back_to_previous_day_without_training_data(spark):
    silver_df = silver_frame(
        spark,
        [
            silver_row(day, time=f"2025-02-0{day}", total_volume=10**day)
            for day in (1, 2, 4)
        ],
    )
    forecasts_df, _ = volume_forecast.forecast_volume(silver_df, date(2025, 1, 1))
    assert collect_sorted_tuples(forecasts_df, "date", "predicted_log_volume") == [
        (date(2025, 2, 2), math.log(10))
    ]


def test_injected_anomalies_are_detected_and_attributed_without_false_positives(
    spark, at_scale
):
    rng, rows = random.Random(4), []
    for asset in range(20):
        price = 10.0 ** rng.uniform(-4, 4)
        for day in range(40):
            price *= rng.lognormvariate(0.01, 0.03)
            measures = {
                "current_price": price,
                "market_cap": price,
                "total_volume": rng.lognormvariate(9, 0.3),
            }
            snapshot_date = str(date(2024, 12, 1) + timedelta(days=day))
            rows.append(
                silver_row(len(rows), f"asset-{asset}", snapshot_date, **measures)
            )
    injected_anomalies = [
        (0, "current_price", 10),
        (95, "current_price", 0.1),
        (130, "total_volume", -1),
        (333, "total_volume", 500),
        (479, "circulating_supply", 1_000),
        (610, "market_cap", 0),
    ]
    for row_id, measure, factor in injected_anomalies:
        rows[row_id][measure] *= factor

    scored_df = anomalies.score_snapshots(silver_frame(spark, rows))
    assert collect_sorted_tuples(
        scored_df.where("is_anomaly"), "row_id", "suspect"
    ) == [anomaly[:2] for anomaly in injected_anomalies]


@pytest.mark.parametrize(
    "prices",
    [[100], [10, 100], [100, 10], [10, 10, 100], [10, 100, 10], [10, 10, 10, 100]],
)
def test_tenfold_price_spike_is_detected_with_short_history(spark, prices):
    rows = [
        silver_row(
            day,
            time=f"2024-12-0{day}",
            current_price=price,
            market_cap=10,
            low_24h=9,
            high_24h=11,
        )
        for day, price in enumerate(prices, 1)
    ]
    scored_df = anomalies.score_snapshots(silver_frame(spark, rows))
    assert collect_sorted_tuples(
        scored_df.where("score > 0"), "current_price", "is_anomaly", "suspect"
    ) == [(100, True, "current_price")]


def test_anomaly_score_increases_with_deviation(spark):
    prices = [1, 10, 1e3, 1e9, 1e30]
    rows = [
        silver_row(i, f"asset-{i}", current_price=price)
        for i, price in enumerate(prices)
    ]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            anomalies.score_snapshots(silver_frame(spark, rows)), "row_id", "score"
        )
    ]
    assert scores == sorted(set(scores))


def test_every_snapshot_gets_one_finite_score(spark, any_dataset):
    scored_rows = collect_dicts(queries.quote_anomaly_scores(spark, any_dataset))
    expected = run_sql(
        any_dataset,
        f"WITH {QUOTES_CTE} SELECT row_id FROM quotes {QUALIFY_LATEST_SNAPSHOT} ORDER BY row_id",
    )
    assert (
        sorted(row["row_id"] for row in scored_rows) == expected["row_id"].to_pylist()
    )
    assert all(0 <= row["score"] < math.inf for row in scored_rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.asset_segments,
        queries.max_supply_model,
        queries.next_day_volume_forecast,
    ],
)
def test_predictions_are_finite_on_edge_case_data(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    predictions = values(result_df, result_df.columns[-1])
    assert predictions and all(map(math.isfinite, predictions))
