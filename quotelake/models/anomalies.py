"""Anomaly scoring for snapshots, to detect erroneous prices, volumes and supplies.

Each quote is compared with neighbouring days and checked for internal consistency. An asset's *baseline* for a measure
is the rolling median of its daily means, excluding the quote's own day, which tracks trends but is robust to a bad day.
Within a quote, the price should lie in its 24-hour range, and the market cap should equal price times supply; those
checks need no history. The *dispersion* of each distance is estimated from all snapshots, and a score is the distance
divided by that dispersion.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quotelake.analytics.closes import asset_date_window
from quotelake.functions.instants import utc_date
from quotelake.operators.dedupe import keep_last
from quotelake.operators.frames import named
from quotelake.operators.lookup import lookup_join
from quotelake.operators.quantiles import approximate_quantiles
from quotelake.operators.scratch import checkpoint
from quotelake.silver.keys import SNAPSHOT_KEY, quotes

LEVELS = {
    "price": "current_price",
    "volume": "total_volume",
    "supply": "circulating_supply",
    "cap": "market_cap",
}
# Dispersion floor per signal, as a log ratio. Supplies barely change, so a small revision would otherwise look extreme.
MIN_DISPERSION = {
    "price": 0.05,
    "volume": 0.3,
    "supply": 0.02,
    "cap": 0.05,
    "range": 0.02,
    "product": 0.02,
}
NEIGHBOUR_DAYS = 3
# In a normal distribution, 95% of the values lie within 1.96 standard deviations.
SCATTER_PERCENTILE, SCATTER_SIGMAS = 95, 1.96
# Pseudo-count of zero-distance quotes, so that a single outlier cannot dominate the dispersion estimate.
PRIOR_QUOTES = 100
# A zero value is treated as off by a factor of one million, and a negative value by more.
ZERO_DISTANCE = math.log(1e6)


def score_snapshots(silver: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Return each snapshot with per-signal scores, their maximum as ``score``, and the ``suspect`` column if anomalous.

    Scores are unbounded. A signal's score is null if a measure is missing, or if fewer than two other days are
    available to tell which value is the outlier. A snapshot with no signals scores 0.
    """
    measures = list(LEVELS.values())
    value_columns = ["row_id", *measures, "low_24h", "high_24h"]
    snapshots = checkpoint(
        keep_last(quotes(silver), SNAPSHOT_KEY, ["row_id"], value_columns)
    )
    distances = checkpoint(
        _with_distances(snapshots.withColumn("date", utc_date("last_updated")))
    )
    percentiles = approximate_quantiles(
        distances, list(MIN_DISPERSION), [step / 100 for step in range(100)]
    )
    dispersions = {
        row.measure: _estimate_dispersion(row) for row in percentiles.collect()
    }

    def score_signal(signal: str) -> Column:
        distance = F.col(signal)
        if signal in LEVELS:
            value = F.col(LEVELS[signal])
            distance = F.when(value <= 0, ZERO_DISTANCE + F.log1p(-value)).otherwise(
                distance
            )
        return (distance / dispersions[signal]).alias(f"{signal}_score")

    scored = distances.select(
        *SNAPSHOT_KEY, "row_id", *measures, *map(score_signal, MIN_DISPERSION)
    )
    scored = scored.withColumn(
        "score",
        F.greatest(F.lit(0.0), *[f"{signal}_score" for signal in MIN_DISPERSION]),
    )
    # Attribute a price-times-supply mismatch to the market cap only if no other signal exceeds the threshold.
    candidates = [
        (F.col(f"{signal}_score"), name)
        for signal, name in (LEVELS | {"range": "current_price"}).items()
    ]
    candidates.append((F.lit(float(threshold)), "market_cap"))
    suspect = F.greatest(
        *(
            F.struct(value.alias("score"), F.lit(name).alias("name"))
            for value, name in candidates
        )
    )
    is_anomaly = F.col("score") > threshold
    return scored.withColumns(
        {"is_anomaly": is_anomaly, "suspect": F.when(is_anomaly, suspect["name"])}
    )


def _estimate_dispersion(stats: Row) -> float:
    count = stats.value_count
    percentile = (
        SCATTER_PERCENTILE * (count + PRIOR_QUOTES) - 100 * PRIOR_QUOTES
    ) // max(count, 1)
    return max(
        stats.quantiles[percentile] / SCATTER_SIGMAS if percentile > 0 else 0,
        MIN_DISPERSION[stats.measure],
    )


def _distance_outside_bounds(value: Column, low: Column, high: Column) -> Column:
    """Return how far ``value`` lies outside ``[low, high]``, or null if any argument is null."""
    return F.when(
        (value + low + high).isNotNull(),
        F.greatest(low - value, value - high, F.lit(0.0)),
    )


def _with_distances(snapshots: DataFrame) -> DataFrame:
    """Add one column per signal with the absolute log ratio between the observed and expected values."""
    logs = {signal: F.ln(measure) for signal, measure in LEVELS.items()}
    windows = asset_date_window().rowsBetween(
        -NEIGHBOUR_DAYS, -1
    ), asset_date_window().rowsBetween(1, NEIGHBOUR_DAYS)

    def collect_neighbour_values(signal: str) -> Column:
        return F.sort_array(
            F.concat(*(F.collect_list(signal).over(window) for window in windows))
        )

    def get_median_bounds(signal: str) -> Column:
        num_days = F.size(signal)
        return F.when(
            num_days >= 2,
            F.array(
                *(F.get(signal, F.shiftright(n, 1)) for n in (num_days - 1, num_days))
            ),
        )

    baselines = (
        snapshots.groupBy("id", "date")
        .agg(*named({signal: F.avg(log) for signal, log in logs.items()}))
        .withColumns({signal: collect_neighbour_values(signal) for signal in LEVELS})
        .withColumns({signal: get_median_bounds(signal) for signal in LEVELS})
    )
    return lookup_join(
        snapshots, baselines, ["id", "date"], spread_by=["row_id"]
    ).withColumns(
        {
            **{
                signal: _distance_outside_bounds(
                    log, F.col(signal)[0], F.col(signal)[1]
                )
                for signal, log in logs.items()
            },
            "range": _distance_outside_bounds(
                logs["price"], F.ln("low_24h"), F.ln("high_24h")
            ),
            "product": F.abs(logs["cap"] - logs["price"] - logs["supply"]),
        }
    )
