"""Audit and analytics reports that run directly on a lake, named after the equivalent dataset queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotelake.analytics import assets, market, outliers, prices
from quotelake.bronze import documents
from quotelake.gold import audit
from quotelake.gold.runs import GoldRuns
from quotelake.models.anomalies import score_snapshots
from quotelake.models.segments import segment_assets
from quotelake.operators.guards import require_non_empty
from quotelake.plans.daily_run import Lake
from quotelake.silver import cleaning, history, profiling, quarantine
from quotelake.silver.lake import read_snapshots


@dataclass(frozen=True)
class Report[Source]:
    """A report definition that pairs a lake reader with a transformation."""

    read: Callable[[Lake], Source]
    compute: Callable[[Source], DataFrame]

    def run(self, lake: Lake) -> DataFrame:
        """Compute the report from the lake's current state without modifying it."""
        return self.compute(self.read(lake))


def _read_bronze(lake: Lake) -> DataFrame:
    return require_non_empty(lake.bronze.read(), "bronze documents")


def _read_raw_records(lake: Lake) -> DataFrame:
    return documents.extract_raw_records(_read_bronze(lake))


def _read_typed_records(lake: Lake) -> DataFrame:
    return cleaning.cast_records(_read_raw_records(lake))


def _read_silver_runs(lake: Lake) -> DataFrame:
    return read_snapshots(lake.silver)


def _read_gold_runs(lake: Lake) -> GoldRuns:
    return lake.gold.runs()


REPORTS: dict[str, Report] = {
    "bronze_file_audit": Report(_read_bronze, documents.audit_documents),
    "bronze_field_census": Report(_read_bronze, documents.field_census),
    "silver_quarantine": Report(_read_raw_records, quarantine.rejected_records),
    "null_profile": Report(_read_typed_records, profiling.missing_values),
    "timestamp_profile": Report(_read_typed_records, profiling.quote_time_range),
    "imputation_advice": Report(_read_typed_records, profiling.skewness_by_measure),
    "silver_run_overlap": Report(_read_silver_runs, history.run_overlap),
    "quote_consistency_checks": Report(_read_silver_runs, history.consistency_checks),
    "calendar_cardinality": Report(_read_silver_runs, profiling.calendar_coverage),
    "gold_latest_scan": Report(_read_gold_runs, GoldRuns.inventory),
    "gold_integrity_check": Report(
        _read_gold_runs, lambda runs: audit.check_integrity_by_run(runs.tables)
    ),
    "gold_key_drift": Report(
        _read_gold_runs, lambda runs: audit.detect_key_drift(runs.tables.dim_crypto)
    ),
    "daily_returns": Report(_read_silver_runs, prices.gap_free_returns),
    "rolling_price_stats": Report(_read_silver_runs, prices.rolling_statistics),
    "max_drawdown": Report(_read_silver_runs, prices.worst_drawdowns),
    "weekly_performance": Report(_read_silver_runs, prices.weekly_returns),
    "market_dominance": Report(_read_silver_runs, market.dominance),
    "daily_top_movers": Report(_read_silver_runs, market.top_movers),
    "top_250_turnover": Report(_read_silver_runs, market.membership_changes),
    "market_index": Report(_read_silver_runs, market.capitalisation_index),
    "market_beta": Report(_read_silver_runs, market.betas),
    "volume_price_trend": Report(_read_silver_runs, market.volume_price_trend),
    "return_correlation": Report(_read_silver_runs, market.return_correlations),
    "change_outlier_clipping": Report(
        _read_silver_runs, outliers.clipped_daily_changes
    ),
    "asset_identity_history": Report(_read_silver_runs, assets.identity_versions),
    "asset_lineage": Report(_read_silver_runs, assets.lineages),
    "snapshot_gaps": Report(_read_silver_runs, assets.coverage_gaps),
    "asset_segments": Report(_read_silver_runs, segment_assets),
    "quote_anomaly_scores": Report(_read_silver_runs, score_snapshots),
}
