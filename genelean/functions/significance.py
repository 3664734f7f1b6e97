"""Tail probabilities not available in Spark SQL. Applied to aggregates, one row per test."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MIN_P_VALUE = 1e-300
_MAX_FRACTION_TERMS = 10_000


def student_p_value(t_value: Column | str, degrees: Column | str) -> Column:
    """Return the two-sided Student's t p-value. Degrees of freedom may be fractional."""
    return arrow_udf(_student_p_values, "double")(t_value, degrees)


def hypergeometric_p_value(
    population: str, successes: str, draws: str, observed: str
) -> Column:
    """Return P(at least ``observed`` successes) in ``draws`` draws without replacement."""
    return arrow_udf(_hypergeometric_p_values, "double")(
        population, successes, draws, observed
    )


def _student_p_values(t_value: pa.Array, degrees: pa.Array) -> pa.Array:
    # The tail probability is the regularized incomplete beta function I_x(degrees / 2, 1 / 2).
    a = np.asarray(degrees) / 2
    b = np.full_like(a, 0.5)
    with np.errstate(divide="ignore", over="ignore"):
        ratio = np.asarray(t_value) ** 2 / (2 * a)
        log_x = -np.log1p(ratio)
        log_1_minus_x = -np.log1p(1 / ratio)
    prefactor = np.exp(
        _log_gamma_half_step(a) - math.lgamma(0.5) + a * log_x + b * log_1_minus_x
    )
    use_direct = np.exp(log_x) < (a + 1) / (a + b + 2)
    shape_a = np.where(use_direct, a, b)
    shape_b = np.where(use_direct, b, a)
    x = np.exp(np.where(use_direct, log_x, log_1_minus_x))
    incomplete_beta = (
        prefactor * _beta_continued_fraction(shape_a, shape_b, x) / shape_a
    )
    return _as_p_values(np.where(use_direct, incomplete_beta, 1 - incomplete_beta))


def _log_gamma_half_step(a: np.ndarray) -> np.ndarray:
    """Compute log(gamma(a + 1/2) / gamma(a)), using a series for large a to avoid cancellation."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    series = np.log(a) / 2 - 1 / (8 * a) + 1 / (192 * a**3)
    return np.where(a > 500, series, log_gamma(a + 0.5) - log_gamma(a))


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) using Lentz's method."""
    c = np.ones_like(x)
    d = 1 / (1 - (a + b) * x / (a + 1))
    value = d.copy()
    unconverged = np.ones(len(x), bool)
    for m in range(1, _MAX_FRACTION_TERMS):
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even_term, odd_term):
            d = 1 / (1 + term * d)
            c = 1 + term / c
            value *= np.where(unconverged, c * d, 1)
        unconverged &= np.abs(c * d - 1) > 1e-14
        if not unconverged.any():
            return value
    raise ArithmeticError(f"A p-value did not settle in {_MAX_FRACTION_TERMS} terms")


def _hypergeometric_p_values(
    population: pa.Array, successes: pa.Array, draws: pa.Array, observed: pa.Array
) -> pa.Array:
    max_population = max(population.to_pylist(), default=0)
    log_factorial = np.array([math.lgamma(n + 1) for n in range(max_population + 1)])

    def log_choose(n, k):
        return log_factorial[n] - log_factorial[k] - log_factorial[n - k]

    def tail_probability(n_total, n_successes, n_draws, n_observed):
        k = np.arange(
            max(n_observed, n_draws + n_successes - n_total),
            min(n_successes, n_draws) + 1,
        )
        log_numerator = log_choose(n_successes, k) + log_choose(
            n_total - n_successes, n_draws - k
        )
        return np.exp(log_numerator - log_choose(n_total, n_draws)).sum()

    tests = zip(
        *(column.to_pylist() for column in (population, successes, draws, observed))
    )
    return _as_p_values(np.array([tail_probability(*test) for test in tests]))


def _as_p_values(tail_probs: np.ndarray) -> pa.Array:
    return pa.array(
        np.where(tail_probs < MIN_P_VALUE, 0.0, np.minimum(tail_probs, 1.0)),
        pa.float64(),
    )
