"""Chinese restaurant representation of the Pitman-Yor process (Teh, 2006).

In the standard terminology, a restaurant is a context, a dish is a word, and a customer is one occurrence. Predictions
depend on the seating arrangement only through the table count per dish, so the Gibbs sampler draws those counts. Given
one auxiliary gamma variable per restaurant, the dishes are independent, and the probability of ``t`` tables for ``c``
customers is proportional to ``S(c, t) * rate ** t``, where ``S`` denotes the generalised Stirling numbers.
"""

from dataclasses import dataclass

import numpy as np

from quotelake.llm.arrays import runs

# Maximum customers per chunk. A dish's customers are split into chunks that share its rate. This bounds the Stirling
# number lookup table and the work per dish, at the cost of overcounting by at most one table per chunk.
ROOM = 1024


def log_stirling(discount: float, size: int) -> np.ndarray:
    """Compute ``log S(c, t)`` up to ``size``, the log total weight of seatings of ``c`` customers at ``t`` tables."""
    log_weights = np.full((size + 1, size + 1), -np.inf)
    log_weights[0, 0] = 0
    for c in range(size):
        existing_table = log_weights[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_weights[c + 1, 1 : c + 2] = np.logaddexp(
            log_weights[c, : c + 1], np.append(existing_table, -np.inf)
        )
    return log_weights


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor parameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength must be positive"
            )

    def predict(
        self,
        dish: tuple[np.ndarray, np.ndarray],
        restaurant: tuple[np.ndarray, np.ndarray],
        parent_probs: np.ndarray,
    ) -> np.ndarray:
        """Return a dish's predictive probability from the (customers, tables) counts of the dish and its restaurant."""
        (customers, tables), (total_customers, total_tables) = dish, restaurant
        new_table_weight = (self.strength + self.discount * total_tables) * parent_probs
        return (customers - self.discount * tables + new_table_weight) / (
            self.strength + total_customers
        )

    def draw_rates(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each restaurant's auxiliary variable. A dish's rate is this value times its parent probability."""
        return self.discount * rng.gamma(self.strength / self.discount + total_tables)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample each dish's table count, given its customer count and rate."""
        stirling = log_stirling(self.discount, min(ROOM, customers.max(initial=0)))

        def table_count_pmf(dishes: np.ndarray, size: int) -> np.ndarray:
            log_rates = np.log(
                np.maximum(rates[dishes] * size / customers[dishes], 1e-300)
            )
            weights = stirling[size, 1 : size + 1] + np.outer(
                log_rates, np.arange(1, size + 1)
            )
            weights = np.exp(weights - weights.max(axis=1, keepdims=True))
            return weights / weights.sum(axis=1, keepdims=True)

        full_chunks, remainders = np.divmod(customers, ROOM)
        tables = np.minimum(remainders, 1)
        to_sample = np.flatnonzero(remainders > 1)
        to_sample = to_sample[np.argsort(remainders[to_sample], kind="stable")]
        for size, group in runs(remainders[to_sample]):
            cdf = table_count_pmf(to_sample[group], size).cumsum(axis=1)[:, :-1]
            tables[to_sample[group]] += (cdf < rng.random((len(cdf), 1))).sum(axis=1)
        if len(large := np.flatnonzero(full_chunks)):
            tables[large] += rng.multinomial(
                full_chunks[large], table_count_pmf(large, ROOM)
            ) @ np.arange(1, ROOM + 1)
        return tables
