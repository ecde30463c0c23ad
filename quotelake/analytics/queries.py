"""Query entry points that run the analytics on the silver history in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import assets, market, outliers, prices
from quotelake.sources.dataset import read_table


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily price series per asset, with day-on-day returns."""
    return prices.gap_free_returns(_read_silver(spark, data_dir))


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return moving averages and rolling volatility from each asset's closing prices."""
    return prices.rolling_statistics(_read_silver(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's largest peak-to-trough price decline."""
    return prices.worst_drawdowns(_read_silver(spark, data_dir))


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's return and rank per ISO week."""
    return prices.weekly_returns(_read_silver(spark, data_dir))


def price_at_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote as of each asset selection on the dashboard."""
    return prices.join_quotes_asof(
        read_table(spark, data_dir, "asset_selections"), _read_silver(spark, data_dir)
    )


def market_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's daily share of total market cap, with the cumulative share to measure concentration."""
    return market.dominance(_read_silver(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and top ten losers."""
    return market.top_movers(_read_silver(spark, data_dir))


def top_250_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that enter or leave the top 250 from one day to the next."""
    return market.membership_changes(_read_silver(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily market-wide price index, weighted by market cap."""
    return market.capitalisation_index(_read_silver(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the beta and correlation of each asset's daily returns against the market index."""
    return market.betas(_read_silver(spark, data_dir))


def volume_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's log-log regression of price on volume, the trend line for the scatter plot."""
    return market.volume_price_trend(_read_silver(spark, data_dir))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the 250 largest assets."""
    return market.return_correlations(_read_silver(spark, data_dir))


def change_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sigma-clipped mean and standard deviation of 24-hour changes, for the heatmap colour scale."""
    return outliers.clipped_daily_changes(_read_silver(spark, data_dir))


def asset_identity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each asset's symbol and name."""
    return assets.identity_versions(_read_silver(spark, data_dir))


def asset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same asset across renames and id changes."""
    return assets.lineages(_read_silver(spark, data_dir))


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which an asset has no snapshot, including assets that stopped updating."""
    return assets.coverage_gaps(_read_silver(spark, data_dir))


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_snapshots")
