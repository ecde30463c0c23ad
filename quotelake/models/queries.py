"""Run the models on a dataset directory. Supervised models log their held-out error alongside a simple baseline's."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.models.anomalies import score_snapshots
from quotelake.models.max_supply import estimate_max_supply
from quotelake.models.segments import segment_assets
from quotelake.models.volume_forecast import forecast_volume
from quotelake.sources.dataset import read_table

DEFAULT_TEST_FROM = date(2025, 1, 24)


def asset_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster assets into four peer segments by size, trading activity and price movement."""
    return segment_assets(read_table(spark, data_dir, "silver_snapshots"))


def max_supply_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's maximum supply out of fold, as a better imputation than the global median."""
    estimates, _ = estimate_max_supply(read_table(spark, data_dir, "market_records"))
    return estimates


def next_day_volume_forecast(
    spark: SparkSession, data_dir: str, test_from: date = DEFAULT_TEST_FROM
) -> DataFrame:
    """Return each asset's predicted and actual log volume for dates on or after ``test_from``."""
    forecasts, _ = forecast_volume(
        read_table(spark, data_dir, "silver_snapshots"), test_from
    )
    return forecasts


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each snapshot's price, volume, supply and market cap are for its asset."""
    return score_snapshots(read_table(spark, data_dir, "silver_snapshots"))
