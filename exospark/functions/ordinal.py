"""Batched maximum-likelihood estimation of the proportional-odds model across variants.

The model is logit P(level <= j) = theta_j - x.beta - dosage * effect. For a sample between two thresholds,

    log P = log sigmoid(theta_upper - eta) + log sigmoid(eta - theta_lower) + log(1 - exp(-gap))

so the likelihood is that of a logistic regression with up to two rows per sample, plus a term in the gaps
between thresholds. All variants share this design matrix, which reduces each Newton step to a few matrix products.
"""

import numpy as np

# A column is considered collinear if the other columns leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-9

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-6
# Curvature tends to zero when the likelihood has no finite maximum; treat an inverse curvature this large as flat.
_FLAT_LIKELIHOOD_THRESHOLD = 1e8


def _find_independent_columns(centred: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Return the indices and an orthonormal basis of the non-constant columns not collinear with earlier ones."""
    indices, basis = [], np.empty((len(centred), 0))
    for index, column in enumerate(centred.T):
        residual = column - basis @ (basis.T @ column)
        if (
            column != column[:1]
        ).any() and residual @ residual >= COLLINEARITY_TOLERANCE * (column @ column):
            indices.append(index)
            basis = np.column_stack([basis, residual / np.linalg.norm(residual)])
    return indices, basis


class NullModel:
    """Covariate-only proportional-odds model, used as the starting point for each variant's test.

    ``levels`` holds the distinct response values, ``used`` holds the indices of the linearly independent
    covariates, and ``converged`` indicates whether the fit reached a finite maximum of the likelihood.
    """

    def __init__(self, response: np.ndarray, covariates: np.ndarray):
        self.n_people = len(response)
        self.levels, level_idx, counts = np.unique(
            response, return_inverse=True, return_counts=True
        )
        self._means = covariates.sum(axis=0) / max(self.n_people, 1)
        self.used, self._basis = _find_independent_columns(covariates - self._means)
        self.converged = False
        n_thresholds = len(self.levels) - 1
        if n_thresholds < 1:
            return

        self._scales = covariates[:, self.used].std(axis=0)
        standardised = (covariates - self._means)[:, self.used] / self._scales
        upper_bounded = np.flatnonzero(level_idx < n_thresholds)
        lower_bounded = np.flatnonzero(level_idx > 0)
        self._person = np.concatenate([upper_bounded, lower_bounded])
        self._sign = np.repeat([1.0, -1.0], [len(upper_bounded), len(lower_bounded)])
        indicators = np.eye(n_thresholds)[
            np.concatenate([level_idx[upper_bounded], level_idx[lower_bounded] - 1])
        ]
        self._rows = self._sign[:, None] * np.hstack(
            [indicators, -standardised[self._person]]
        )
        self._gaps = np.diff(np.eye(n_thresholds, self._rows.shape[1]), axis=0)
        self._between = counts[1:-1]

        cum_counts = np.cumsum(counts)[:-1]
        initial_params = np.concatenate(
            [
                np.log(cum_counts / (self.n_people - cum_counts)),
                np.zeros(len(self.used)),
            ]
        )
        (self._fit,), (self.log_likelihood,), (self.converged,) = self._maximise(
            initial_params[None], None
        )

    def coefficients(self) -> tuple[np.ndarray, np.ndarray]:
        """Return estimates and standard errors on the original scale: thresholds first, then the used covariates."""
        n_thresholds = len(self.levels) - 1
        transform = np.diag(np.concatenate([np.ones(n_thresholds), 1 / self._scales]))
        transform[:n_thresholds, n_thresholds:] = self._means[self.used] / self._scales
        _, _, (information,) = self._evaluate(self._fit[None], None)
        return transform @ self._fit, np.sqrt(
            np.diag(transform @ np.linalg.inv(information) @ transform.T)
        )

    def likelihood_ratios(self, dosages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the effect size and likelihood-ratio statistic for each variant (row of ``dosages``).

        Both are 0 if the variant is constant or collinear with the covariates, and NaN if the fit does not converge.
        """
        informative_idx, residuals, scales = self._new_information(dosages)
        effects = np.zeros(len(dosages))
        statistics = np.zeros(len(dosages))
        effects[informative_idx] = statistics[informative_idx] = np.nan
        if self.converged:
            initial_params = np.tile(np.append(self._fit, 0.0), (len(residuals), 1))
            params, log_liks, converged = self._maximise(
                initial_params, self._as_rows(residuals)
            )
            effects[informative_idx[converged]] = (params[:, -1] / scales)[converged]
            statistics[informative_idx[converged]] = np.maximum(
                2 * (log_liks - self.log_likelihood), 0
            )[converged]
        return effects, statistics

    def scores(self, dosages: np.ndarray) -> np.ndarray:
        """Return each variant's signed score statistic without refitting; 0 for constant or collinear variants."""
        informative_idx, residuals, _ = self._new_information(dosages)
        scores = np.zeros(len(dosages))
        if self.converged:
            dosage_cols = self._as_rows(residuals)
            _, derivatives, weights = _log_sigmoid_with_derivatives(
                self._rows @ self._fit
            )
            _, _, (information,) = self._evaluate(self._fit[None], None)
            cross_info = (dosage_cols * weights) @ self._rows
            variance = dosage_cols**2 @ weights - (
                cross_info * np.linalg.solve(information, cross_info.T).T
            ).sum(axis=1)
            scores[informative_idx] = (
                dosage_cols
                @ derivatives
                / np.sqrt(np.maximum(variance, 1 / _FLAT_LIKELIHOOD_THRESHOLD))
            )
        return scores

    def _new_information(
        self, dosages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Regress the covariates out of the dosages, dropping constant and collinear variants.

        Return the remaining variants' indices, unit-variance residuals and residual standard deviations.
        """
        non_constant_idx = np.flatnonzero((dosages != dosages[:, :1]).any(axis=1))
        centred = dosages[non_constant_idx] - dosages[non_constant_idx].sum(
            axis=1, keepdims=True
        ) / max(self.n_people, 1)
        residuals = centred - centred @ self._basis @ self._basis.T
        residual_ss = (residuals**2).sum(axis=1)
        is_informative = residual_ss >= COLLINEARITY_TOLERANCE * (centred**2).sum(
            axis=1
        )
        scales = np.sqrt(residual_ss[is_informative] / max(self.n_people, 1))
        return (
            non_constant_idx[is_informative],
            residuals[is_informative] / scales[:, None],
            scales,
        )

    def _as_rows(self, columns: np.ndarray) -> np.ndarray:
        return -self._sign * columns.take(self._person, axis=1)

    def _evaluate(
        self, params: np.ndarray, dosage_cols: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the log-likelihood, gradient and observed information for each parameter vector.

        If given, ``dosage_cols`` holds one additional design matrix column per parameter vector.
        """
        n_null_params = self._rows.shape[1]
        predictor = params[:, :n_null_params] @ self._rows.T
        if dosage_cols is not None:
            predictor += params[:, -1:] * dosage_cols
        log_terms, derivatives, weights = _log_sigmoid_with_derivatives(predictor)
        with np.errstate(all="ignore"):
            gap_factors = -np.expm1(-params[:, :n_null_params] @ self._gaps.T)
            log_liks = log_terms.sum(axis=1) + np.log(gap_factors) @ self._between
            gap_gradient = self._between * (1 - gap_factors) / gap_factors
            gap_curvature = gap_gradient / gap_factors

        gradient = np.empty(params.shape)
        information = np.empty((*params.shape, params.shape[1]))
        gradient[:, :n_null_params] = (
            derivatives @ self._rows + gap_gradient @ self._gaps
        )
        for term in range(n_null_params):
            information[:, term, :n_null_params] = weights @ (
                self._rows * self._rows[:, term, None]
            )
            information[:, term, :n_null_params] += gap_curvature @ (
                self._gaps * self._gaps[:, term, None]
            )
        if dosage_cols is not None:
            weights *= dosage_cols
            gradient[:, -1] = (derivatives * dosage_cols).sum(axis=1)
            information[:, -1, :n_null_params] = information[:, :n_null_params, -1] = (
                weights @ self._rows
            )
            information[:, -1, -1] = (weights * dosage_cols).sum(axis=1)
        return log_liks, gradient, information

    def _maximise(
        self, params: np.ndarray, dosage_cols: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximise the log-likelihood using Newton's method with step halving.

        A fit is removed from the active set once it converges or its likelihood is found to be flat.
        """
        n_fits, n_params = params.shape
        log_liks = np.full(n_fits, -np.inf)
        converged = np.zeros(n_fits, bool)
        steps = np.zeros_like(params)
        active_idx = np.arange(n_fits)
        probe_vector = np.sqrt(np.arange(2, n_params + 2) / (n_params + 1))
        for _ in range(_MAX_ITERATIONS):
            if not len(active_idx):
                break
            trial_params = params[active_idx] + steps[active_idx]
            trial_log_liks, gradient, information = self._evaluate(
                trial_params, None if dosage_cols is None else dosage_cols[active_idx]
            )
            is_accepted = trial_log_liks >= log_liks[active_idx] * (1 + 1e-12)
            accepted_idx = active_idx[is_accepted]
            gradient = gradient[is_accepted]
            steps[active_idx[~is_accepted]] /= 2
            params[accepted_idx], log_liks[accepted_idx] = (
                trial_params[is_accepted],
                trial_log_liks[is_accepted],
            )

            rhs = np.stack(
                [gradient, np.broadcast_to(probe_vector, gradient.shape)], axis=2
            )
            solutions = np.linalg.solve(
                information[is_accepted] + 1e-11 * np.eye(n_params), rhs
            )
            steps[accepted_idx] = solutions[:, :, 0]
            step_size, inv_curvature = np.abs(solutions).max(axis=1).T
            converged_idx = accepted_idx[
                (step_size < _CONVERGENCE_TOLERANCE)
                & (inv_curvature < _FLAT_LIKELIHOOD_THRESHOLD)
            ]
            params[converged_idx] += steps[converged_idx]
            converged[converged_idx] = True
            active_idx = np.concatenate(
                [
                    active_idx[~is_accepted],
                    accepted_idx[
                        (step_size >= _CONVERGENCE_TOLERANCE)
                        & (inv_curvature < _FLAT_LIKELIHOOD_THRESHOLD)
                    ],
                ]
            )
        return params, log_liks, converged


def _log_sigmoid_with_derivatives(
    predictor: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log-sigmoid, its first derivative and its negated second derivative."""
    inverse_odds = np.exp(np.minimum(-predictor, 700))
    probabilities = 1 / (1 + inverse_odds)
    derivatives = inverse_odds * probabilities
    return np.log(probabilities), derivatives, derivatives * probabilities
