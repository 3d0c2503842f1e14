"""Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky 2006).

Computes the leading eigenpairs of a positive semi-definite matrix using only its products with thin blocks of
vectors. A Chebyshev polynomial stays within [-1, 1] on the unwanted part of the spectrum and grows faster outside it
than any other such polynomial, so clustered eigenvalues need far fewer products than with power iteration.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import acosh, ceil, inf, log

import numpy as np

MatrixMultiply = Callable[[np.ndarray], np.ndarray]

_MAX_DEGREE = 10
# Maximum amplification ratio between two wanted directions. Above it, the weaker one is lost to rounding error.
_MAX_IMBALANCE = 1e8
# Stall detection: if this many products reduce the residuals by less than this factor, the block is too narrow.
_REVIEW_AFTER, _LEAST_PROGRESS = 20, 100


@dataclass(frozen=True, eq=False)
class Eigenpairs:
    """Eigenvalues in descending order (``values``) and their unit eigenvectors (the columns of ``vectors``).

    ``residual`` is the largest norm of Av - lambda * v. It bounds the distance from each value to a true eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    n_products: int


@dataclass(frozen=True)
class _DampedInterval:
    """The interval of the spectrum that a filter suppresses."""

    low: float
    high: float

    def onto_unit(
        self, product: np.ndarray | float, operand: np.ndarray | float = 1.0
    ) -> np.ndarray | float:
        """Shift and scale ``product`` (the matrix times ``operand``) so that this interval maps to [-1, 1]."""
        return (2 * product - (self.high + self.low) * operand) / (self.high - self.low)

    def growth(self, eigenvalue: float) -> float:
        """Return the log amplification per filter degree for an eigenvector with this eigenvalue."""
        return acosh(max(self.onto_unit(eigenvalue), 1))


def _choose_filter_degree(
    damped: _DampedInterval, unconverged_values: np.ndarray, reduction: float
) -> int:
    """Return the lowest degree expected to reduce the residuals by ``reduction``, capped for numerical stability."""
    max_growth = damped.growth(unconverged_values[0])
    min_growth = damped.growth(unconverged_values[-1])
    required_degree = ceil(acosh(reduction) / min_growth) if min_growth else inf
    max_stable_degree = (
        log(_MAX_IMBALANCE) // (max_growth - min_growth)
        if max_growth > min_growth
        else inf
    )
    return int(max(min(required_degree, max_stable_degree, _MAX_DEGREE), 1))


def _apply_chebyshev_filter(
    multiply: MatrixMultiply,
    block: np.ndarray,
    product: np.ndarray,
    locked: np.ndarray,
    damped: _DampedInterval,
    degree: int,
) -> np.ndarray:
    """Apply the three-term recurrence to ``block``, reusing its ``product`` and projecting out ``locked`` vectors."""
    previous = block
    current = damped.onto_unit(product, block)
    for _ in range(degree - 1):
        current = current - locked @ (locked.T @ current)
        norms = np.maximum(np.linalg.norm(current, axis=0), 1)
        previous = previous / norms
        current = current / norms
        previous, current = (
            current,
            2 * damped.onto_unit(multiply(current), current) - previous,
        )
    return current


def _rayleigh_ritz(
    multiply: MatrixMultiply, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the descending Ritz values of a block's span, its orthonormal Ritz vectors V, and the product AV."""
    basis = np.linalg.qr(block).Q
    product = multiply(basis)
    values, rotation = (
        part[..., ::-1]
        for part in np.linalg.eigh((basis.T @ product + product.T @ basis) / 2)
    )
    return values, basis @ rotation, product @ rotation


def compute_top_eigenpairs(
    multiply: MatrixMultiply,
    size: int,
    n_eigenpairs: int,
    tolerance: float,
    seed: int = 0,
) -> Eigenpairs:
    """Compute the leading eigenpairs, iterating until each residual is at most ``tolerance`` times its eigenvalue.

    If rounding error prevents this for small eigenvalues, ``tolerance`` times the largest eigenvalue is accepted.

    Each iteration filters, orthonormalises and projects an oversampled block. The smallest Ritz value of the extra
    columns is the upper bound of the damped interval. The lower bound is the running minimum of that value minus its
    residual: anything below it is amplified by the filter, appears as a Ritz value and corrects the bound. Converged
    vectors are locked and no longer filtered. The block is widened if repeated eigenvalues extend past it, since no
    polynomial can separate them.
    """
    rng = np.random.default_rng(seed)
    float_info = np.finfo(float)
    basis = rng.standard_normal(
        (size, min(size, n_eigenpairs + max(n_eigenpairs // 2, 8)))
    )
    low = inf
    residual_ratio = inf
    target_ratio = inf
    next_stall_check = 0
    n_products = 1
    while True:
        values, basis, product = _rayleigh_ritz(multiply, basis)
        residuals = np.linalg.norm(product - basis * values, axis=0)
        width = basis.shape[1]
        thresholds = np.maximum(
            tolerance * values, max(float_info.eps * values[0], float_info.tiny)
        )
        thresholds[values <= thresholds[0]] = thresholds[0]
        max_residual = residuals[:n_eigenpairs].max()
        previous_ratio = residual_ratio
        residual_ratio = (residuals / thresholds)[:n_eigenpairs].max()
        if (
            residual_ratio <= 1
            or max_residual <= thresholds[0]
            and (2 * residual_ratio > previous_ratio or width == size)
        ):
            return Eigenpairs(
                values[:n_eigenpairs],
                basis[:, :n_eigenpairs],
                float(max_residual),
                n_products,
            )
        if width == size:
            raise ArithmeticError(
                f"Rounding leaves a residual of {max_residual / values[0]:.1e}; allow a larger tolerance."
            )

        n_locked = int(np.argmax(residuals > thresholds))
        high = max(values[-1], thresholds[0])
        low = max(min(low, high - max(residuals[-1], thresholds[0])), 0)
        damped = _DampedInterval(low, high)
        locked = basis[:, :n_locked]
        n_added = 0
        if n_products >= next_stall_check:
            n_added = (
                min(width // 2, size - width) if residual_ratio > target_ratio else 0
            )
            target_ratio = residual_ratio / _LEAST_PROGRESS
            next_stall_check = n_products + _REVIEW_AFTER
        degree = (
            1
            if n_added
            else _choose_filter_degree(
                damped, values[n_locked:n_eigenpairs], residual_ratio
            )
        )
        filtered = _apply_chebyshev_filter(
            multiply, basis[:, n_locked:], product[:, n_locked:], locked, damped, degree
        )
        basis = np.hstack([locked, filtered, rng.standard_normal((size, n_added))])
        n_products = n_products + degree
