"""Statistical functions missing from Spark SQL: Hardy-Weinberg and Fisher exact tests, and chi-squared tails."""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from exospark.functions.arrays import nan_to_null, prefix_sums, make_arrow_udf

# Outcomes within this relative tolerance of the observed probability are treated as ties.
TIE_TOLERANCE = 1e-7

# The median of the chi-squared distribution with one degree of freedom.
CHI2_MEDIAN = 0.454936

_BATCH_ROWS = 65_536
_OUTCOME_BATCH_SIZE = 1 << 16
_FACTORIAL_TABLE_SIZE = 1024


def _log_factorials(counts: np.ndarray) -> np.ndarray:
    """Compute log(n!) by table lookup, or for large n by Stirling's series, which is then accurate to double precision."""
    logs = np.array([math.lgamma(n + 1) for n in range(_FACTORIAL_TABLE_SIZE)]).take(
        counts, mode="clip"
    )
    is_large = counts >= _FACTORIAL_TABLE_SIZE
    n = counts[is_large].astype(float)
    logs[is_large] = (
        n * (np.log(n) - 1)
        + np.log(2 * math.pi * n) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
    )
    return logs


def _log_exact_p(
    tables: np.ndarray, step: Sequence[int], log_step_weight: float = 0.0
) -> np.ndarray:
    """Return the log p-value of an exact test for each column of counts in ``tables``.

    The p-value is the fraction of the total weight on outcomes no more likely than the observed one. The outcomes
    are the observed counts plus any integer multiple of ``step``. An outcome's weight is the inverse product of its
    counts' factorials, times exp(``log_step_weight``) per step. Outcomes are processed in batches and summed relative
    to the observed one, so large counts neither exhaust memory nor exceed the range of a double.
    """
    step = np.array(step)
    max_backward, max_forward = (
        (tables[mask] // np.abs(step[mask, None])).min(axis=0)
        for mask in (step > 0, step < 0)
    )
    offsets = prefix_sums(max_backward + max_forward + 1)
    observed_log_fact = _log_factorials(tables).sum(axis=0)
    tail_weights = np.zeros(len(observed_log_fact))
    log_non_tail_weights = np.full(len(observed_log_fact), -np.inf)
    for start in range(0, offsets[-1], _OUTCOME_BATCH_SIZE):
        outcome_ids = np.arange(start, min(start + _OUTCOME_BATCH_SIZE, offsets[-1]))
        table_ids = np.searchsorted(offsets, outcome_ids, side="right") - 1
        n_steps = outcome_ids - offsets[table_ids] - max_backward[table_ids]
        counts = tables.take(table_ids, axis=1) + np.outer(step, n_steps)
        log_weights = (
            observed_log_fact[table_ids]
            + n_steps * log_step_weight
            - _log_factorials(counts).sum(axis=0)
        )
        is_more_likely = log_weights > math.log1p(TIE_TOLERANCE)
        tail_weights += np.bincount(
            table_ids[~is_more_likely],
            np.exp(log_weights[~is_more_likely]),
            len(tail_weights),
        )
        np.logaddexp.at(
            log_non_tail_weights, table_ids[is_more_likely], log_weights[is_more_likely]
        )
    return -np.logaddexp(0, log_non_tail_weights - np.log(tail_weights))


def hardy_weinberg_p(
    hom_ref: np.ndarray, het: np.ndarray, hom_alt: np.ndarray
) -> np.ndarray:
    """Compute exact Hardy-Weinberg p-values from genotype counts, without mid-p adjustment (Wigginton et al. 2005)."""
    return np.exp(
        _log_exact_p(np.array([hom_ref, het, hom_alt]), (-1, 2, -1), math.log(4))
    )


def fisher_phred_scores(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Compute Phred-scaled (-10 log10) two-sided Fisher exact p-values for tables with rows (a, b) and (c, d)."""
    return -10 / math.log(10) * _log_exact_p(np.array([a, b, c, d]), (1, -1, -1, 1))


def fisher_phred(a: str, b: str, c: str, d: str) -> Column:
    """Apply ``fisher_phred_scores`` to four count columns."""

    def fisher_test(*counts: pa.Array) -> pa.Array:
        return pa.array(fisher_phred_scores(*(column.to_numpy() for column in counts)))

    return make_arrow_udf(fisher_test, "double", _BATCH_ROWS)(a, b, c, d)


def chi2_p_values(statistics: np.ndarray) -> np.ndarray:
    """Compute upper-tail chi-squared probabilities with one degree of freedom, propagating NaN."""
    return np.vectorize(math.erfc, otypes=[float])(np.sqrt(statistics / 2))


def chi2_p_value(statistic: str) -> Column:
    """Return the p-value of a chi-squared statistic with one degree of freedom."""

    def upper_tail(values: pa.Array) -> pa.Array:
        return nan_to_null(chi2_p_values(values.to_numpy(zero_copy_only=False)))

    return make_arrow_udf(upper_tail, "double", _BATCH_ROWS)(statistic)


def chi2_from_p_value(p: str) -> Column:
    """Convert an upper-tail p-value to a chi-squared statistic with one degree of freedom; null if ``p`` is 0."""

    def inverse_tail(p_values: pa.Array) -> pa.Array:
        one_sided = [
            max(p_value / 2, math.ulp(0)) if p_value else None
            for p_value in p_values.to_pylist()
        ]
        return pa.array(
            [prob and NormalDist().inv_cdf(prob) ** 2 for prob in one_sided],
            pa.float64(),
        )

    return make_arrow_udf(inverse_tail, "double", _BATCH_ROWS)(p)
