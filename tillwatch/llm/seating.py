"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through each dish's table count, so all customers
of a dish are resampled at once and only that count is stored (Buntine and Hutter, "A Bayesian view
of the Poisson-Dirichlet process", 2012). Given c customers, the probability of t tables is
proportional to S(c, t) * weight^t, where S is a generalised Stirling number and weight is the
dish's new-table weight.
"""

import itertools

import numpy as np

from tillwatch.llm.arrays import find_run_offsets

# Dishes with more customers use a binomial approximation with the same mean and variance.
MAX_EXACT_CUSTOMERS = 128
_DISH_BATCH_SIZE = 1 << 14
_NEWTON_STEPS = 20


def sample_table_counts(
    customer_counts: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and new-table weight."""
    table_counts = np.minimum(customer_counts, 1)
    log_stirling = log_stirling_numbers(MAX_EXACT_CUSTOMERS, discount)
    exact_indices = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_EXACT_CUSTOMERS)
    )
    exact_indices = exact_indices[
        np.argsort(customer_counts[exact_indices].astype(np.uint16), kind="stable")
    ]
    batch_offsets = find_run_offsets(
        customer_counts[exact_indices],
        np.arange(len(exact_indices)) // _DISH_BATCH_SIZE,
    )
    for start, end in itertools.pairwise(batch_offsets):
        dishes = exact_indices[start:end]
        num_customers = customer_counts[exact_indices[start]]
        candidates = np.arange(1, num_customers + 1)[:, None]
        logits = log_stirling[num_customers, candidates] + candidates * np.log(
            weights[dishes]
        )
        cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        table_counts[dishes] += (
            cumulative < rng.random(len(dishes)) * cumulative[-1]
        ).sum(axis=0)

    approx_indices = np.flatnonzero(customer_counts > MAX_EXACT_CUSTOMERS)
    table_counts[approx_indices] += _sample_additional_tables(
        customer_counts[approx_indices] - 1, weights[approx_indices], discount, rng
    )
    return table_counts


def sample_new_table_weights(
    table_counts: np.ndarray, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's new-table weight, with mean ``strength + discount * table_counts``.

    A restaurant's dishes are conditionally independent given this auxiliary variable, so multiple
    tasks can resample the same restaurant in parallel.
    """
    return discount * rng.standard_gamma(strength / discount + table_counts)


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute log S(c, t) for c customers at t tables, for c up to ``max_customers``."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for c in range(max_customers):
        t = np.arange(1, c + 1)
        log_stirling[c + 1, 1:] = log_stirling[c, :-1]
        existing_table_term = log_stirling[c, t] + np.log(c - discount * t)
        log_stirling[c + 1, t] = np.logaddexp(
            log_stirling[c + 1, t], existing_table_term
        )
    return log_stirling


def _sample_additional_tables(
    extra_customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables beyond the first, using a saddle-point approximation.

    The saddle point z solves extra_customers = weight * z * (1 - z)^(discount - 1).
    """
    log_target = np.log(extra_customers / weights)
    logit_z = np.zeros(len(extra_customers))
    for _ in range(_NEWTON_STEPS):
        log_z = -np.logaddexp(0, -logit_z)
        log_one_minus_z = -np.logaddexp(0, logit_z)
        logit_z += (log_target - log_z - (discount - 1) * log_one_minus_z) / (
            1 - discount * np.exp(log_z)
        )
    mean = weights / discount * -np.expm1(-discount * np.logaddexp(0, logit_z))
    # The mean minus the variance.
    variance_deficit = extra_customers * np.exp(
        -np.logaddexp(0, logit_z + np.log1p(-discount))
    )
    trials = np.maximum(
        np.rint(mean / np.clip(variance_deficit / mean, 1e-6, 1)), np.ceil(mean)
    )
    return np.minimum(
        rng.binomial(trials.astype(np.int64), mean / trials), extra_customers
    )
