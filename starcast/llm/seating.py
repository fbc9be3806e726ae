"""Sample per-dish table counts for the Pitman-Yor Chinese restaurant process.

Given a restaurant's auxiliary gamma variable g and its parent distribution G, its dishes are
conditionally independent, and n customers of dish w occupy t tables with probability proportional to

    S(n, t) * (discount * g * G(w)) ** t,

where S is the generalised Stirling number that sums over all such seating arrangements (Teh, 2006).
A Gibbs sweep can therefore resample all dishes of all restaurants in parallel, regardless of how
they are partitioned.
"""

import numpy as np

from starcast.llm.arrays import combine_hashes, run_starts

MAX_EXACT_CUSTOMERS = 256
_POISSON_MEAN_THRESHOLD = 100
_WEIGHTS_PER_BATCH = 2**20


def log_stirling(discount: float, max_n: int) -> np.ndarray:
    """Return a lookup table of log S(n, t) for n and t from 0 to ``max_n``."""
    table = np.full((max_n + 1, max_n + 1), -np.inf)
    table[0, 0] = table[1, 1] = 0
    for n in range(1, max_n):
        table[n + 1, 1 : n + 1] = table[n, 1 : n + 1] + np.log(
            n - discount * np.arange(1, n + 1)
        )
        table[n + 1, 1:] = np.logaddexp(table[n + 1, 1:], table[n, :-1])
    return table


def sample_table_counts(
    customers: np.ndarray, weights: np.ndarray, discount: float, seeds: np.ndarray
) -> np.ndarray:
    """Sample each dish's table count t in 1..n, with P(t) proportional to S(n, t) * weight ** t.

    Sampling is exact for up to ``MAX_EXACT_CUSTOMERS`` customers. Larger counts use a saddle-point
    approximation, because computing their Stirling numbers would take quadratic time. Each sample
    uses only its own 64-bit seed for randomness, so task retries are deterministic.
    """
    tables = np.minimum(customers, 1)
    log_weights = np.log(np.maximum(weights, 1e-300, dtype=float))
    stirling = log_stirling(
        discount, int(np.clip(customers.max(initial=1), 1, MAX_EXACT_CUSTOMERS))
    )

    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
    ]
    for group in np.split(exact_idx, run_starts(customers[exact_idx]))[1:]:
        n = customers[group[0]]
        tables[group] += _sample_index(
            stirling[n, 1 : n + 1], log_weights[group], seeds[group]
        )

    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    tables[approx_idx] += _sample_additional_tables(
        customers[approx_idx] - 1, log_weights[approx_idx], discount, seeds[approx_idx]
    )
    return tables


def _sample_additional_tables(
    extra_customers: np.ndarray,
    log_weights: np.ndarray,
    discount: float,
    seeds: np.ndarray,
) -> np.ndarray:
    """Sample the number of tables beyond the first: Poisson for small means, otherwise normal."""
    # Solve weight * z * (1 - z) ** (discount - 1) = extra_customers for logit(z) by bisection.
    low = np.full(len(extra_customers), -200.0)
    high = np.full(len(extra_customers), 200.0)
    for _ in range(40):
        mid = (low + high) / 2
        is_above = log_weights + mid - discount * np.logaddexp(0, mid) > np.log(
            extra_customers
        )
        low = np.where(is_above, low, mid)
        high = np.where(is_above, mid, high)
    mean = -np.exp(log_weights) * np.expm1(-discount * np.logaddexp(0, low)) / discount
    variance = np.maximum(
        mean - extra_customers / (1 + (1 - discount) * np.exp(low)), 0
    )

    normal = np.sqrt(-2 * np.log(_uniform(seeds))) * np.cos(
        2 * np.pi * _uniform(combine_hashes(seeds, 1))
    )
    samples = np.rint(mean + np.sqrt(variance) * normal).astype(np.int64)
    use_poisson = mean < _POISSON_MEAN_THRESHOLD
    log_factorials = np.cumsum(
        np.log(np.maximum(np.arange(2 * _POISSON_MEAN_THRESHOLD), 1))
    )
    samples[use_poisson] = _sample_index(
        -log_factorials, np.log(mean[use_poisson]), seeds[use_poisson]
    )
    return np.clip(samples, 0, extra_customers)


def _sample_index(
    log_factors: np.ndarray, log_weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """For each weight, sample k with probability proportional to factor[k] * weight ** k."""
    samples = np.empty(len(seeds), np.int64)
    batch_size = _WEIGHTS_PER_BATCH // len(log_factors)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(seeds), batch_size)
    ):
        logits = (
            log_factors[:, None]
            + np.arange(len(log_factors))[:, None] * log_weights[batch]
        )
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        samples[batch] = (cumulative < cumulative[-1] * _uniform(seeds[batch])).sum(
            axis=0
        )
    return samples


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((seeds >> 12) + 0.5) / 2**52
