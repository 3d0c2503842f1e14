"""PCA whitening of embeddings: project onto the top principal components and scale each to unit variance.

The covariance matrix is never materialized. The vectors are stored once in blocks, and each ``chebyshev`` iteration is
one pass in which tasks centre their blocks X and sum X^T(XQ) for a tall-skinny matrix Q. Only Q and that sum are
transferred.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.arrays import slice_batches
from exospark.functions.expressions import with_sql_columns
from exospark.llm.chebyshev import compute_top_eigenpairs
from exospark.llm.scratch import ScratchDirectory
from exospark.llm.vectors import (
    MAX_BATCH_CELLS,
    to_list_array,
    to_matrix,
    select_finite_vectors,
    sum_over_batches,
    infer_dimension,
)

# Components below this fraction of the largest variance are indistinguishable from rounding error.
_EPSILON = 1e-12


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """The ``mean`` of ``n`` vectors, their unit-norm ``components`` as columns, and the ``variances`` in descending order.

    ``residual`` bounds the error of each variance, and ``n_passes`` is the number of passes needed to reach it.
    ``identity_error`` is the maximum absolute difference between the whitened covariance and the identity matrix.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    n_passes: int = 0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def _to_blocks(vectors: DataFrame, dimension: int) -> DataFrame:
    """Serialize vectors into bounded-size matrices in ``cells``, downcasting to float32 when it is lossless."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, MAX_BATCH_CELLS // dimension):
            matrix = to_matrix(batch["embedding"])
            with np.errstate(over="ignore"):
                matrix_f32 = matrix.astype(np.float32)
            block = matrix_f32 if np.array_equal(matrix_f32, matrix) else matrix
            yield pa.record_batch(
                {"kind": [block.dtype.str], "cells": [block.tobytes()]}
            )

    return vectors.where(f"size(embedding) = {dimension}").mapInArrow(
        serialize_blocks, "kind string, cells binary"
    )


def _mean_over_blocks(
    blocks: DataFrame,
    n: int,
    centre: np.ndarray,
    shape: tuple[int, ...],
    block_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``block_fn(block - centre)`` over all blocks in a single pass and divide by ``n``."""

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for dtype, block in zip(batch["kind"].to_pylist(), batch["cells"]):
            yield block_fn(
                np.frombuffer(block.as_buffer(), dtype).reshape(-1, len(centre))
                - centre
            )

    return sum_over_batches(blocks, compute_partial_sums, shape, float) / n


def fit_whitening(
    embeddings: DataFrame,
    n_components: int = 32,
    tolerance: float = 1e-13,
    seed: int = 0,
) -> WhiteningModel:
    """Compute the top eigenvectors of the population covariance (divisor n) of all vectors (``vec_id``, ``embedding``).

    Each has a residual within ``tolerance`` times the largest variance, and its largest-magnitude entry is positive.
    Zero-variance directions can't be whitened and are dropped, so there are fewer components than vectors, and none if
    the input is empty or all vectors are identical. Components of equal variance form an arbitrary orthonormal basis
    of their eigenspace.

    Rows are dropped if the id is null or the vector is null, non-finite or not of the most common dimension. Rows are
    deduplicated by id.
    """
    if n_components < 1:
        raise ValueError("Ask for at least one component.")
    vectors = select_finite_vectors(embeddings).select("embedding")
    dimension, n, _ = infer_dimension(vectors)
    if not n:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0))

    with ScratchDirectory(embeddings.sparkSession) as scratch:
        blocks = scratch.table(_to_blocks(vectors, dimension))
        # The second pass corrects the first pass's rounding error, so identical vectors have exactly zero variance.
        approx_mean = _mean_over_blocks(
            blocks, n, np.zeros(dimension), (dimension,), lambda x: x.sum(axis=0)
        )
        correction, mean_squares = _mean_over_blocks(
            blocks,
            n,
            approx_mean,
            (2, dimension),
            lambda x: np.stack([x, x * x]).sum(axis=1),
        )
        mean = approx_mean + correction

        def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
            return _mean_over_blocks(
                blocks, n, mean, basis.shape, lambda x: x.T @ (x @ basis)
            )

        eigenpairs = compute_top_eigenpairs(
            multiply_by_covariance,
            dimension,
            min(n_components, dimension),
            tolerance,
            seed,
        )
        has_variance = eigenpairs.values > _EPSILON * eigenpairs.values[0]
        variances, components = (
            eigenpairs.values[has_variance],
            eigenpairs.vectors[:, has_variance],
        )
        components = components * np.sign(
            components[np.abs(components).argmax(axis=0), range(len(variances))]
        )
        transform = components / np.sqrt(variances)
        identity = np.eye(len(variances))

        def compute_whitened_gram(centred: np.ndarray) -> np.ndarray:
            whitened = centred @ transform
            return whitened.T @ whitened

        identity_error = np.abs(
            _mean_over_blocks(blocks, n, mean, identity.shape, compute_whitened_gram)
            - identity
        ).max(initial=0)
    total_variance = float((mean_squares - correction * correction).sum())
    return WhiteningModel(
        n,
        mean,
        components,
        variances,
        total_variance,
        eigenpairs.residual,
        eigenpairs.n_products,
        float(identity_error),
    )


def whiten(
    embeddings: DataFrame, model: WhiteningModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Centre each vector, project it onto the components and scale to unit variance.

    Returns ``vec_id``, the ``keep`` columns and ``whitened``. Drops the same rows as ``fit_whitening`` and does not
    shuffle the rest.
    """
    mean = model.mean
    transform = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, MAX_BATCH_CELLS // max(len(mean), 1)):
            whitened = to_list_array((to_matrix(batch["embedding"]) - mean) @ transform)
            yield batch.drop_columns(["embedding"]).append_column("whitened", whitened)

    vectors = select_finite_vectors(embeddings, *keep).where(
        f"size(embedding) = {len(mean)}"
    )
    return vectors.mapInArrow(
        project,
        with_sql_columns(
            vectors.drop("embedding"), whitened="CAST(NULL AS array<double>)"
        ).schema,
    )
