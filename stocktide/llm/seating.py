"""Gibbs sampling for a Pitman-Yor Chinese restaurant process, with the seating stored as table counts per dish.

The likelihood of a restaurant with T tables contains the factor (a + d)(a + 2d)...(a + (T - 1)d), for concentration a
and discount d. This is the only term that couples its dishes, and it is a moment of a gamma variable. Conditioned on
that auxiliary variable (``appetite``), the dishes are independent and can be resampled in parallel tasks.
"""

from dataclasses import dataclass

import numpy as np

from stocktide.llm import hashing

# Table counts are sampled from the exact distribution up to this many customers, and a normal approximation above it.
MAX_EXACT_CUSTOMERS = 256
CELLS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class PitmanYor:
    """The Pitman-Yor prior shared by all restaurants at one level."""

    discount: float
    concentration: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.concentration > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the concentration be positive"
            )

    def own_mass(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Return the unnormalised probability that the next customer joins one of a dish's existing tables."""
        return customers - self.discount * tables

    def parent_mass(self, total_tables: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalised probability of a new table, whose dish is sampled from the parent distribution."""
        return self.concentration + self.discount * total_tables

    def appetite(
        self, total_tables: np.ndarray, keys: np.ndarray, *salt: int | str
    ) -> np.ndarray:
        """Sample each restaurant's new-table weight, an auxiliary gamma variable with mean ``parent_mass``."""
        return self.discount * hashing.sample_gamma(
            self.parent_mass(total_tables) / self.discount, keys, *salt
        )

    def draw_tables(
        self,
        customers: np.ndarray,
        rates: np.ndarray,
        keys: np.ndarray,
        *salt: int | str,
    ) -> np.ndarray:
        """Resample each dish's table count. ``rates`` is ``appetite`` times the dish's probability under the parent.

        The probability of t tables is proportional to rate ** t times the total weight of all seating arrangements
        with t tables, which is a generalised Stirling number.
        """
        tables = np.minimum(customers, 1)
        log_rates = np.log(np.maximum(rates, 1e-300))
        log_stirling = self._log_stirling_numbers()
        widths = 2 ** np.ceil(np.log2(np.maximum(customers, 1)))
        for width in 2 ** np.arange(1, MAX_EXACT_CUSTOMERS.bit_length()):
            bucket = np.flatnonzero(widths == width)
            for batch in np.array_split(
                bucket, len(bucket) * width // CELLS_PER_BATCH + 1
            ):
                candidates = np.arange(1, width + 1)[:, None]
                log_weights = (
                    log_stirling[candidates, customers[batch]]
                    + candidates * log_rates[batch]
                )
                cum_weights = np.cumsum(
                    np.exp(log_weights - log_weights.max(axis=0)), axis=0
                )
                tables[batch] = 1 + (
                    cum_weights < cum_weights[-1] * hashing.uniform(keys[batch], *salt)
                ).sum(axis=0)
        approx_indices = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
        mean, variance = self._table_moments(
            customers[approx_indices], log_rates[approx_indices]
        )
        samples = np.rint(
            mean + np.sqrt(variance) * hashing.normal(keys[approx_indices], *salt)
        )
        tables[approx_indices] = np.clip(samples, 1, customers[approx_indices])
        return tables

    def _log_stirling_numbers(self) -> np.ndarray:
        """Return the log generalised Stirling numbers, indexed by [tables, customers].

        In the recurrence, the last customer either starts a new table or joins an existing one.
        """
        log_stirling = np.full(
            (MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf
        )
        np.fill_diagonal(log_stirling, 0.0)
        for customers in range(1, MAX_EXACT_CUSTOMERS):
            tables = np.arange(1, customers + 1)
            log_join_weights = log_stirling[tables, customers] + np.log(
                self.own_mass(customers, tables)
            )
            log_stirling[tables, customers + 1] = np.logaddexp(
                log_stirling[tables - 1, customers], log_join_weights
            )
        return log_stirling

    def _table_moments(
        self, customers: np.ndarray, log_rates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Approximate the mean and variance of the table count using the saddle point z of the generating function
        for all customers but the first. The saddle point is found by bisection on log(u), where u = -log(1 - z).
        """
        low = np.full(len(customers), -40.0)
        high = np.full(len(customers), 5.0)
        one_minus_d = 1 - self.discount
        for _ in range(60):
            mid = (low + high) / 2
            u = np.exp(mid)
            first_table = one_minus_d * np.expm1(u)
            other_tables = np.exp(log_rates + one_minus_d * u) * -np.expm1(-u)
            too_high = first_table + other_tables > customers - 1
            low = np.where(too_high, low, mid)
            high = np.where(too_high, mid, high)
        extra_tables = np.exp(log_rates) / self.discount * -np.expm1(-self.discount * u)
        customer_variance = other_tables * (1 + first_table) + first_table * np.exp(u)
        return 1 + extra_tables, np.maximum(
            extra_tables - other_tables**2 / customer_variance, 0
        )
