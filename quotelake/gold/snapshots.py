"""A star read back as snapshots: one row per asset and instant."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quotelake.gold.star import Star, join_dimensions, join_time
from quotelake.operators.dedupe import keep_last
from quotelake.schemas import FACT_KEYS, IDENTITY_COLUMNS


def build_snapshots(star: Star, with_names: bool = True) -> DataFrame:
    """The facts with their dimensions' attributes. Of several for one id and timestamp, the last delivered counts.

    Without ``symbol`` and ``name`` this needs no sort, and reads only the measures that the caller goes on to use.
    """
    unwanted = FACT_KEYS if with_names else [*FACT_KEYS, "symbol", "name"]
    return keep_last(
        join_dimensions(star).drop(*unwanted), ["id", "timestamp"], ["row_id"]
    )


def get_latest_per_member(star: Star, measures: Sequence[str]) -> DataFrame:
    """The given measures of the latest fact of each row of the asset dimension, with its identity and ``timestamp``.

    An asset's latest snapshot is among these, one for each name that it has had. The facts shrink to them before they
    meet the asset dimension, so they are never shuffled by asset, and a hot asset needs no salt.
    """
    order = ["timestamp", "row_id"]
    latest = keep_last(
        join_time(star, ["timestamp"]), ["crypto_key"], order, [*order, *measures]
    )
    return latest.join(
        star.dim_crypto.select("crypto_key", *IDENTITY_COLUMNS), "crypto_key"
    ).drop("crypto_key")
