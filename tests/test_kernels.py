"""Tests of numerical kernels against closed-form and brute-force results."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from exospark.functions.arrays import (
    Ragged,
    find_max_subarrays,
    count_keys,
    pack_windows,
)
from exospark.functions.ordinal import NullModel
from exospark.functions.statistics import (
    chi2_p_values,
    fisher_phred_scores,
    hardy_weinberg_p,
)
from tests import brute_force

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
counts = st.integers(0, 30)


def test_ragged_bytes_handles_slices_and_nulls():
    ragged = Ragged(pa.array(["skipped", "AC", None, "", "G"])[1:])
    assert ragged.values.tobytes() == b"ACG"
    assert ragged.sums(ragged.values).tolist() == [ord("A") + ord("C"), 0, 0, ord("G")]
    assert ragged.as_text(ragged.values + 32).to_pylist() == ["ac", "", "", "g"]


@deterministic_settings
@given(st.lists(st.lists(st.integers(-3, 3), max_size=9), min_size=1, max_size=5))
def test_max_subarray_breaks_ties_by_longest_then_leftmost(rows):
    actual = find_max_subarrays(
        np.array(sum(rows, []), np.int64), np.array([len(row) for row in rows])
    )
    for row, start, size, total in zip(rows, *actual):
        candidates = [
            (sum(row[a:b]), b - a, -a)
            for a in range(len(row) + 1)
            for b in range(a, len(row) + 1)
        ]
        assert (total, size, -start) == max(candidates)


@deterministic_settings
@given(st.lists(st.integers(0, 3), max_size=70))
def test_pack_windows_encodes_zero_padded_window_at_each_offset(codes):
    digits = "".join(map(str, codes))
    expected = [
        int(digits[offset : offset + 32].ljust(32, "0"), 4)
        for offset in range(len(codes))
    ]
    assert pack_windows(np.array(codes, np.uint8), 2).tolist() == expected


@pytest.mark.parametrize("largest", [5, 10**12])
def test_count_keys_handles_dense_and_sparse_keys(largest):
    keys, key_counts = count_keys(np.array([largest, 0, largest]))
    assert (keys.tolist(), key_counts.tolist()) == ([0, largest], [1, 2])


def test_known_hardy_weinberg_values():
    tables = np.array(
        [(25, 50, 25), (80, 17, 3), (3, 17, 80), (57, 14, 50), (100, 0, 0), (0, 0, 0)]
    )
    assert hardy_weinberg_p(*tables.T) == pytest.approx(
        [1, 0.113934, 0.113934, 5.56205e-19, 1, 1], rel=1e-5, abs=0
    )


@deterministic_settings
@given(counts, counts, counts, counts)
def test_fisher_matches_exact_arithmetic(a, b, c, d):
    weights = [
        math.comb(a + b, x) * math.comb(c + d, a + c - x) for x in range(a + c + 1)
    ]
    p = Fraction(
        sum(weight for weight in weights if weight <= weights[a]), sum(weights)
    )
    assert fisher_phred_scores(*np.array([[a], [b], [c], [d]])) == pytest.approx(
        [-10 * math.log10(p)], rel=1e-9, abs=0
    )


def test_fisher_and_hwe_match_exact_arithmetic_beyond_factorial_table():
    weights = [math.comb(2600, x) * math.comb(2500, 2550 - x) for x in range(2551)]
    p = Fraction(
        sum(weight for weight in weights if weight <= weights[1350]), sum(weights)
    )
    assert fisher_phred_scores(
        *np.array([[1350], [1250], [1200], [1300]])
    ) == pytest.approx([-10 * math.log10(p)], rel=1e-9)
    weights = {
        h: 2**h * math.comb(5000, h) * math.comb(5000 - h, (4800 - h) // 2)
        for h in range(0, 4801, 2)
    }
    p = Fraction(
        sum(weight for weight in weights.values() if weight <= weights[2400]),
        sum(weights.values()),
    )
    assert hardy_weinberg_p(*np.array([[1400], [2400], [1200]])) == pytest.approx(
        [float(p)], rel=1e-9
    )


def test_fisher_stays_finite_at_high_depth():
    depth = 200_000
    expected = (
        10
        * (math.lgamma(2 * depth + 1) - 2 * math.lgamma(depth + 1) - math.log(2))
        / math.log(10)
    )
    assert fisher_phred_scores(
        *np.array([[depth], [0], [0], [depth]])
    ) == pytest.approx([expected])


def test_ordinal_fit_matches_closed_form():
    severity = np.repeat([1, 2, 3, 1, 2, 3], [20, 10, 10, 10, 10, 20])
    dosage = np.repeat([0.0, 1.0], 40)
    model = NullModel(severity, np.empty((80, 0)))
    effects, statistics = model.likelihood_ratios(np.array([dosage, 2 - dosage]))
    assert model.log_likelihood == pytest.approx(-86.575642)
    assert effects == pytest.approx([math.log(3), -math.log(3)])
    assert statistics == pytest.approx([6.795961] * 2)
    assert chi2_p_values(statistics) == pytest.approx([0.00913643] * 2)


@pytest.mark.parametrize("n_levels", [2, 3, 6])
def test_ordinal_fits_match_brute_force_likelihood(n_levels):
    rng = np.random.default_rng(n_levels)
    covariates = np.column_stack([rng.integers(1, 3, 150), rng.normal(50, 15, 150)])
    dosages = rng.binomial(2, np.linspace(0.003, 0.3, 60)[:, None], (60, 150)).astype(
        float
    )
    liability = 3 * dosages[-1] + covariates[:, 1] / 20 + rng.logistic(size=150)
    severity = 10.0 * (liability.argsort().argsort() * n_levels // 150)
    expected = np.array(brute_force.ordinal_tests(severity, covariates, dosages), float)
    actual = NullModel(severity, covariates).likelihood_ratios(dosages)
    np.testing.assert_allclose(np.transpose(actual), expected[:, :2], atol=1e-8)


def test_ordinal_fit_handles_separation_and_collinearity():
    rng = np.random.default_rng(0)
    severity = rng.integers(1, 4, 90)
    sex = rng.integers(1, 3, 90).astype(float)
    singleton = np.arange(90) == np.argmax(severity == 3)
    model = NullModel(severity, np.column_stack([sex, np.ones(90), 2 * sex]))
    effects, statistics = model.likelihood_ratios(
        np.array([severity, severity == 1, singleton, sex - 1, 0 * sex])
    )
    assert model.used == [0]
    np.testing.assert_array_equal([effects, statistics], [[math.nan] * 3 + [0, 0]] * 2)


@pytest.mark.parametrize("severity", [[], [2, 2, 2], [1, 1, 2, 2]])
def test_unconverged_null_model_reports_no_association(severity):
    model = NullModel(
        np.array(severity), np.arange(len(severity), dtype=float)[:, None]
    )
    dosages = (np.arange(len(severity)) % 2.0)[None]
    assert not model.converged
    assert not model.likelihood_ratios(dosages)[1][0] > 0
    assert model.scores(dosages).tolist() == [0]
