"""The exact binomial distribution as a Spark expression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _log_factorial(n: Column) -> Column:
    """Compute log(n!). Above 20, where factorials overflow, use Stirling's series (accurate to about 12 digits)."""
    x = n.cast("double")
    series = (
        (x + 0.5) * F.log(x)
        - x
        + math.log(2 * math.pi) / 2
        + 1 / (12 * x)
        - 1 / (360 * x**3)
        + 1 / (1260 * x**5)
    )
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(series)


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return the probability of at most ``successes`` by summing the PMF with success probability ``p``.

    Terms that are negligible at double precision are skipped, so the cost grows with the square root of ``trials``.
    """

    def pmf(k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return F.exp(log_coefficient + k * math.log(p) + (trials - k) * math.log1p(-p))

    mode = F.floor(trials * p)
    radius = F.ceil(10 * F.sqrt(trials * p)) + 40
    k_values = F.sequence(
        F.greatest(F.least(successes, mode) - radius, F.lit(0)),
        F.least(successes, mode + radius),
    )
    return F.least(
        F.aggregate(k_values, F.lit(0.0), lambda acc, k: acc + pmf(k)), F.lit(1.0)
    )
