"""Gibbs sampling of table counts in the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables t occupied by the c customers of each
dish. In a restaurant with discount d, strength s and T tables, the dishes are conditionally independent given an
auxiliary variable g ~ Gamma(s / d + T). A dish with probability p under the parent distribution then has

    P(t) proportional to S(c, t) * (d * g * p) ** t,

where S are the generalized Stirling numbers, which sum over all ways to seat c customers at t tables (Teh, 2006). A
single draw therefore resamples the seating of all customers of a dish, and all dishes can be sampled in parallel.
"""

import numpy as np

from starsift.llm.arrays import runs

# Sampling uses exact Stirling numbers up to this many customers, and a saddle-point approximation above it.
MAX_TABULATED_CUSTOMERS = 128
_CELLS_PER_BATCH = 1_000_000


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute a lookup table of log S(c, t) for all c and t up to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[1, 1] = 0.0
    for c in range(1, max_customers):
        existing_table_term = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        log_s[c + 1, 1 : c + 2] = np.logaddexp(
            np.append(existing_table_term, -np.inf), log_s[c, : c + 1]
        )
    return log_s


def draw_new_table_factor(
    table_counts: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the factor d * g for each restaurant, given its table count."""
    return discount * rng.standard_gamma(strength / discount + table_counts)


def draw_table_counts(
    customer_counts: np.ndarray,
    rates: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """For each dish with c customers, sample a table count t with probability proportional to S(c, t) * rate ** t."""
    table_counts = np.minimum(customer_counts, 1).astype(np.int64)
    rates = np.maximum(
        np.broadcast_to(rates, customer_counts.shape), 1e-300, dtype=np.float64
    )
    log_s = log_stirling(MAX_TABULATED_CUSTOMERS, discount)
    exact_indices = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_TABULATED_CUSTOMERS)
    )
    exact_indices = exact_indices[
        np.argsort(customer_counts[exact_indices].astype(np.uint8), kind="stable")
    ]
    for start, length in zip(*runs(customer_counts[exact_indices])):
        count = int(customer_counts[exact_indices[start]])
        for batch_indices in np.array_split(
            exact_indices[start : start + length],
            -(-length * count // _CELLS_PER_BATCH),
        ):
            log_weights = log_s[count, 1 : count + 1, None] + np.arange(count)[
                :, None
            ] * np.log(rates[batch_indices])
            cum_weights = np.cumsum(
                np.exp(log_weights - log_weights.max(axis=0)), axis=0
            )
            table_counts[batch_indices] += (
                cum_weights < cum_weights[-1] * rng.random(len(batch_indices))
            ).sum(axis=0)
    approx_indices = np.flatnonzero(customer_counts > MAX_TABULATED_CUSTOMERS)
    table_counts[approx_indices] += _draw_additional_tables(
        customer_counts[approx_indices], rates[approx_indices], discount, rng
    )
    return table_counts


def _draw_additional_tables(
    customer_counts: np.ndarray, rates: np.ndarray, d: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample the number of tables beyond the first for high-count dishes, using a moment-matched beta-binomial.

    Under exponential tilting by z per customer, the number of these tables is Poisson and their sizes are independent.
    Bisection on logit(z) finds the z at which the expected customer count equals the observed count; conditioning on
    that total reduces the variance.
    """
    low = np.full(len(customer_counts), -60.0)
    high = np.full(len(customer_counts), 60.0)
    for _ in range(48):
        logit = (low + high) / 2
        z = 1 / (1 + np.exp(-logit))
        one_minus_z = 1 / (1 + np.exp(logit))
        other_table_customers = rates * z * one_minus_z ** (d - 1)
        first_table_customers = (1 - d) * z / one_minus_z
        exceeds_target = (
            1 + first_table_customers + other_table_customers > customer_counts
        )
        low = np.where(exceeds_target, low, logit)
        high = np.where(exceeds_target, logit, high)
    mean = rates * -np.expm1(-d * np.logaddexp(0, logit)) / d
    customer_variance = (
        other_table_customers * (1 + first_table_customers)
        + first_table_customers / one_minus_z
    )
    variance_reduction = np.clip(
        other_table_customers**2 / customer_variance / mean, 1e-12, 1
    )
    trials = np.clip(np.ceil(mean / variance_reduction), 1, customer_counts - 1).astype(
        np.int64
    )
    success_prob = np.clip(mean / trials, 1e-300, 1 - 1e-12)
    correlation = np.clip(
        (success_prob - variance_reduction)
        / (1 - success_prob)
        / np.maximum(trials - 1, 1),
        1e-12,
        0.5,
    )
    return rng.binomial(
        trials,
        rng.beta(
            success_prob * (1 / correlation - 1),
            (1 - success_prob) * (1 / correlation - 1),
        ),
    )
