"""A one-day-ahead forecast of each asset's trading volume.

Volume reverts to the asset's recent mean and dips at weekends. A single linear model, shared by all assets, estimates
both effects and predicts the day-over-day change in log volume.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.analytics.closes import (
    asset_date_window,
    daily_closes,
    previous_day_value,
)
from quotelake.models import regression
from quotelake.operators.frames import named
from quotelake.operators.scratch import checkpoint
from quotelake.silver.keys import quotes

logger = logging.getLogger(__name__)

L2_PENALTY = 5.0


@dataclass(frozen=True)
class ForecastReport:
    """Root mean squared errors of log volume on the test set."""

    test_rows: int
    model_error: float | None
    previous_day_error: float | None


def forecast_volume(
    silver: DataFrame, test_from: date
) -> tuple[DataFrame, ForecastReport]:
    """Train on dates before ``test_from``, and forecast each remaining date that has a previous-day volume."""
    closes = daily_closes(
        quotes(silver).where(F.col("total_volume") > 0), ["total_volume", "market_cap"]
    )
    closes = closes.select(
        "id",
        "date",
        F.ln("total_volume").alias("log_volume"),
        F.ln("market_cap").alias("log_cap"),
    )
    history = _history_features()
    lag_features = {"previous_log_volume": previous_day_value("log_volume"), **history}
    examples = closes.select("id", "date", "log_volume", *named(lag_features))
    examples = checkpoint(examples.dropna(subset="previous_log_volume"))

    weekdays = {
        f"weekday_{day}": (F.weekday("date") == day).cast("double")
        for day in range(1, 7)
    }
    examples = examples.withColumns(
        {**weekdays, "change": F.col("log_volume") - F.col("previous_log_volume")}
    )
    model = regression.fit(
        examples.where(F.col("date") < test_from),
        [*history, *weekdays],
        "change",
        L2_PENALTY,
    )

    forecasts = examples.where(F.col("date") >= test_from).select(
        "id",
        "date",
        "log_volume",
        "previous_log_volume",
        (F.col("previous_log_volume") + model.predict()).alias("predicted_log_volume"),
    )
    return forecasts, _evaluate(forecasts)


def _history_features() -> dict[str, Column]:
    """Return trailing means minus the previous day's value. Windows exclude the forecast date to avoid leakage."""

    def compute_gap_to_mean(column: str, start_offset: int) -> Column:
        mean = F.avg(column).over(asset_date_window().rangeBetween(start_offset, -1))
        return F.coalesce(mean - F.lag(column).over(asset_date_window()), F.lit(0.0))

    return {
        "volume_2d": compute_gap_to_mean("log_volume", -2),
        "volume_28d": compute_gap_to_mean("log_volume", -28),
        "volume_ever": compute_gap_to_mean("log_volume", Window.unboundedPreceding),
        "cap_28d": compute_gap_to_mean("log_cap", -28),
    }


def _evaluate(forecasts: DataFrame) -> ForecastReport:
    prediction_columns = ("predicted_log_volume", "previous_log_volume")
    errors = [
        F.sqrt(F.avg(F.pow(F.col(name) - F.col("log_volume"), 2)))
        for name in prediction_columns
    ]
    report = ForecastReport(*forecasts.agg(F.count("*"), *errors).first())
    logger.info("%s", report)
    return report
