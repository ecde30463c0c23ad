"""Dashboard filtering: global filters on assets, dates and rank, and asset selection for drill-through."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.dashboards.views import (
    KPI_MEASURES,
    VIEWS,
    VIEWS_WITH_NAMES,
    kpi_aggregates,
)
from quotelake.functions.statistics import sum_or_zero
from quotelake.functions.text import normalize_key
from quotelake.gold.snapshots import build_snapshots
from quotelake.gold.star import Star, prune_facts_by_time
from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import union_all
from quotelake.operators.lookup import lookup_join, prefilter_if_broadcastable
from quotelake.operators.scratch import scratch_table


@dataclass(frozen=True)
class GlobalFilter:
    """A filter applied to snapshots before any view. None means no restriction; an empty asset list matches no rows.

    Example::

        top_by_volume(GlobalFilter(end_date=date(2024, 12, 31), max_rank=100).apply(snapshots))
    """

    asset_ids: Sequence[str] | None = None
    start_date: date | None = None
    end_date: date | None = None
    max_rank: int | None = None

    def apply(self, snapshots: DataFrame) -> DataFrame:
        """Return the snapshots that match this filter."""
        if self.asset_ids is not None:
            snapshots = snapshots.where(self._is_listed())
        return snapshots.where(
            _matches_date_and_rank(
                F.lit(self.start_date), F.lit(self.end_date), F.lit(self.max_rank)
            )
        )

    def view(self, star: Star, name: str) -> DataFrame:
        """Compute the named view on the filtered star schema, reading only the facts and measures it needs.

        Asset and date filters are pushed down before the joins. Rank is filtered afterwards because a correction may
        change it.
        """
        if self.start_date or self.end_date:
            filtered_dim_date = star.dim_date.where(
                _in_date_range(F.lit(self.start_date), F.lit(self.end_date))
            )
            star = prune_facts_by_time(star._replace(dim_date=filtered_dim_date))
        if self.asset_ids is not None:
            # Materialise the filtered rows so Spark knows their size; otherwise it assumes the full dimension's size.
            star = _restrict_to_assets(
                star,
                scratch_table(
                    star.dim_crypto.where(self._is_listed()), "listed-assets"
                ),
            )
        return VIEWS[name](
            self.apply(build_snapshots(star, with_names=name in VIEWS_WITH_NAMES))
        )

    def _is_listed(self) -> Column:
        return F.col("id").isin(
            [
                normalize_key(F.lit(asset_id))
                for asset_id in self.asset_ids
                if asset_id is not None
            ]
        )


def kpis_per_filter(snapshots: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Compute the matching snapshot count and the KPIs for every saved filter in a single pass over the snapshots."""
    # Each filter gets a join key per asset, or a wildcard key if its asset list is null. Each snapshot gets both its
    # asset key and the wildcard, so an equi-join pairs it only with the filters it could match.
    wildcard_key = F.lit("*")
    asset_keys = F.array_distinct(
        F.transform(
            "asset_ids", lambda asset_id: _asset_match_key(normalize_key(asset_id))
        )
    )
    keyed_filters = saved_filters.withColumn(
        "topic", F.explode(F.coalesce(asset_keys, F.array(wildcard_key)))
    )
    keyed_snapshots = snapshots.withColumn(
        "topic", F.explode(F.array(wildcard_key, _asset_match_key(F.col("id"))))
    )
    matched = lookup_join(
        keyed_snapshots,
        keyed_filters.drop("asset_ids"),
        ["topic"],
        spread_by=["id", "timestamp"],
        keep_unmatched=False,
    ).where(
        _matches_date_and_rank(
            F.col("start_date"), F.col("end_date"), F.col("max_rank")
        )
    )

    latest_per_asset = keep_last(
        matched,
        ["filter_id", "id"],
        ["timestamp"],
        KPI_MEASURES,
        snapshots=F.count("*"),
    )
    with_all_filters = union_all([latest_per_asset, saved_filters.select("filter_id")])
    return with_all_filters.groupBy("filter_id").agg(
        sum_or_zero("snapshots").alias("snapshots"), *kpi_aggregates()
    )


def select_assets(star: Star, selections: DataFrame) -> Star:
    """Restrict the star schema's asset dimension to the selected ids, so joins drop the facts of all other assets."""
    selected_ids = selections.select(normalize_key("id").alias("id")).distinct()
    return _restrict_to_assets(
        star, star.dim_crypto.join(selected_ids, "id", "left_semi")
    )


def _restrict_to_assets(star: Star, dim_crypto: DataFrame) -> Star:
    return Star(
        dim_crypto,
        star.dim_date,
        prefilter_if_broadcastable(star.facts, dim_crypto.select("crypto_key")),
    )


def _asset_match_key(asset_id: Column) -> Column:
    return F.concat(F.lit("id:"), asset_id)


def _in_date_range(start_date: Column, end_date: Column) -> Column:
    return (start_date.isNull() | (F.col("date") >= start_date)) & (
        end_date.isNull() | (F.col("date") <= end_date)
    )


def _matches_date_and_rank(
    start_date: Column, end_date: Column, max_rank: Column
) -> Column:
    return _in_date_range(start_date, end_date) & (
        max_rank.isNull() | (F.col("market_cap_rank") <= max_rank)
    )
