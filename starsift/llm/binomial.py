"""The lower tail of the binomial distribution, computed in Spark SQL with constant memory.

The largest term uses the saddle-point expansion of the PMF (Loader, 2000), which is accurate for
any number of trials. The other terms are summed in decreasing order until they become negligible.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    exp,
    get,
    lit,
    log,
    log1p,
    struct,
    when,
)

# Two nested loops of this length reach full precision for up to 10 ** 11 trials. Beyond that, the
# truncated terms are replaced by an upper bound, so a hypothesis test on the result remains valid.
_LOOP_SIZE = 1024
_EPSILON = 1e-16
# Stirling error series coefficients, and the threshold from which it reaches double precision.
_STIRLING_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
_STIRLING_SERIES_THRESHOLD = 16


def binomial_tail(failures: Column, trials: Column, rate: float) -> Column:
    """Return the exact ``P(X <= failures)`` at ``rate``, or 1 if ``failures`` exceeds the mean."""

    def term_ratio(k: Column) -> Column:
        return k / (trials - k + 1) * ((1 - rate) / rate)

    def make_state(k: Column, term: Column, total: Column) -> Column:
        return struct(k.alias("k"), term.alias("term"), total.alias("total"))

    def add_term(acc: Column, _: Column) -> Column:
        term = acc.term * term_ratio(acc.k)
        return make_state(acc.k - 1, term, acc.total + term)

    def add_terms(acc: Column, _: Column) -> Column:
        has_converged = acc.term <= _EPSILON
        return when(has_converged, acc).otherwise(aggregate(loop, acc, add_term))

    def add_remainder_bound(acc: Column) -> Column:
        # The term ratios only decrease, so a geometric series bounds the truncated terms.
        return acc.total + acc.term * term_ratio(acc.k) / (1 - term_ratio(acc.k))

    loop = array_repeat(lit(0), _LOOP_SIZE)
    init = make_state(failures, lit(1.0), lit(1.0))
    tail_to_pmf_ratio = aggregate(loop, init, add_terms, add_remainder_bound)
    tail = exp(_log_probability(failures, trials, rate)) * tail_to_pmf_ratio
    return when(failures <= trials * rate, tail).otherwise(1.0)


def _log_probability(k: Column, n: Column, rate: float) -> Column:
    excess = k - n * rate
    deviance = k * log1p(excess / (n * rate)) + (n - k) * log1p(
        -excess / (n * (1 - rate))
    )
    correction = _stirling_error(n) - _stirling_error(k) - _stirling_error(n - k)
    log_normalizer = log(2 * math.pi * k * (n - k) / n) / 2
    return when(k == 0, n * math.log1p(-rate)).otherwise(
        correction - deviance - log_normalizer
    )


def _stirling_error(m: Column) -> Column:
    """Return ``log(m!)`` minus its Stirling approximation."""
    lookup = [
        math.lgamma(i + 1) - (i * math.log(i) - i + math.log(2 * math.pi * i) / 2)
        for i in range(1, _STIRLING_SERIES_THRESHOLD)
    ]
    series = sum(
        coefficient / m ** (2 * i + 1) for i, coefficient in enumerate(_STIRLING_SERIES)
    )
    return when(
        m < _STIRLING_SERIES_THRESHOLD, get(lit(lookup), (m - 1).cast("int"))
    ).otherwise(series)
