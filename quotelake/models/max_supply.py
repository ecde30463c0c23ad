"""A per-asset estimate of ``max_supply``.

Supplies span many orders of magnitude, so imputing the global median is inaccurate for most assets. The model instead
predicts the *headroom*, ``log10(max_supply / circulating_supply)``, which varies much less.
"""

import logging
import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import normalize_key
from quotelake.models import regression
from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import named
from quotelake.operators.quantiles import exact_medians
from quotelake.operators.scratch import checkpoint
from quotelake.schemas import MEASURES
from quotelake.silver.cleaning import cast_records

logger = logging.getLogger(__name__)

FOLDS = 5
MIN_LABELLED_ASSETS = 10
L2_PENALTY = 20.0


@dataclass(frozen=True)
class SupplyReport:
    """Mean absolute log10 errors over assets with a known maximum supply. The model error is measured out of fold."""

    labelled_assets: int
    model_error: float | None
    median_fill_error: float | None
    circulating_supply_error: float | None


def estimate_max_supply(raw: DataFrame) -> tuple[DataFrame, SupplyReport]:
    """Return an out-of-fold ``predicted_max_supply`` for every asset, along with an evaluation report.

    Falls back to the circulating supply when there are too few labelled assets to train on.
    """
    features = _features()
    records = cast_records(raw).where(
        F.col("id").isNotNull() & (F.col("circulating_supply") > 0)
    )
    latest = keep_last(
        records.withColumn("id", normalize_key("id")), ["id"], ["record_id"], MEASURES
    )
    label = F.when(F.col("max_supply") > 0, F.col("max_supply"))
    assets = checkpoint(
        latest.select(
            "id", "circulating_supply", *named({"max_supply": label, **features})
        )
    )

    num_labelled, *means = assets.agg(
        F.count("max_supply"), *map(F.avg, features)
    ).first()
    headroom = F.lit(0.0)
    if num_labelled >= MIN_LABELLED_ASSETS:
        assets = assets.fillna(
            {name: mean or 0.0 for name, mean in zip(features, means, strict=True)}
        )
        headroom = _predict_headroom_out_of_fold(assets, list(features))

    estimate = F.col("circulating_supply") * F.pow(10.0, headroom)
    clamped = F.least(
        F.greatest(estimate, F.lit(sys.float_info.min)), F.lit(sys.float_info.max)
    )
    estimates = assets.select(
        "id", "circulating_supply", "max_supply", clamped.alias("predicted_max_supply")
    )
    return estimates, _evaluate(estimates)


def _features() -> dict[str, Column]:
    return {
        "log_supply": F.log10("circulating_supply"),
        "log_cap": F.log10("market_cap"),
        "log_turnover": F.log10("total_volume") - F.log10("market_cap"),
        "log_below_ath": F.log10("ath") - F.log10("current_price"),
    }


def _predict_headroom_out_of_fold(assets: DataFrame, features: list[str]) -> Column:
    fold = F.pmod(F.hash("id"), FOLDS)
    training = assets.withColumn(
        "headroom", F.log10("max_supply") - F.col("log_supply")
    ).dropna(subset="headroom")
    models = regression.fit_out_of_fold(
        training, features, "headroom", L2_PENALTY, fold, FOLDS
    )
    return F.array(*[model.predict() for model in models])[fold]


def _evaluate(estimates: DataFrame) -> SupplyReport:
    median = exact_medians(estimates, ["max_supply"]).first().median
    predictions = (
        "predicted_max_supply",
        F.lit(median).cast("double"),
        "circulating_supply",
    )
    errors = [
        F.avg(F.abs(F.log10(prediction) - F.log10("max_supply")))
        for prediction in predictions
    ]
    report = SupplyReport(*estimates.agg(F.count("max_supply"), *errors).first())
    logger.info("%s", report)
    return report
