"""Product quantisation of embeddings to one byte per subvector (Jégou, Douze and Schmid 2011).

Components are quantised to integers, so distances and sums are exact and results do not depend on partitioning.
Training runs on distinct subvectors, weighted by their counts. Subvectors are range-partitioned in lexicographic order,
so each task traverses a contiguous section of their trie and each iteration shuffles only per-task partial sums.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.arrays import Ragged, slice_batches, matrix_to_strings
from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    aggregate_by,
)
from exospark.llm.hashing import run_start_mask
from exospark.llm.part_trie import deduplicate_subvectors, traverse_trie
from exospark.llm.scratch import ScratchDirectory
from exospark.llm.vectors import (
    MAX_BATCH_CELLS,
    to_list_array,
    to_matrix,
    select_finite_vectors,
    sum_over_batches,
    infer_dimension,
)
from exospark.operators.ordering import sort_by_range


@dataclass(frozen=True)
class QuantisationSettings:
    """Product quantisation parameters.

    Each component x is quantised to floor(``scale`` * x). Each vector is split into ``n_parts`` subvectors, and each
    subvector is assigned to one of ``n_entries`` centroids.
    """

    n_parts: int = 8
    n_entries: int = 16
    n_rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if not (
            self.n_parts > 0
            and 0 < self.n_entries <= 256
            and self.n_rounds >= 0
            and self.scale > 0
        ):
            raise ValueError(
                f"Need at least one part, 1 to 256 entries and a positive scale: {self}"
            )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Codebooks for vectors of length ``dimension``, scaled by ``scale``.

    ``entries`` holds the integer centroids, indexed by subspace, centroid and component.
    """

    entries: np.ndarray
    dimension: int
    scale: int


def _max_component(dimension: int, scale: int) -> float:
    """Return the largest component magnitude for which squared distances between quantised vectors fit in 63 bits."""
    return ((2**61 / max(dimension, 1)) ** 0.5 - 2) / scale


def _quantise_vectors(
    vectors_df: DataFrame, dimension: int, n_subspaces: int, scale: int
) -> DataFrame:
    """Quantise the vectors of length ``dimension`` to integers, zero-padded to a multiple of ``n_subspaces``."""
    limit = _max_component(dimension, scale)
    valid_df = vectors_df.where(f"size(embedding) = {dimension}")
    return with_sql_columns(
        valid_df,
        embedding=f"""IF(greatest(array_max(embedding), -array_min(embedding)) > {limit!r}D,
            raise_error('A component beyond {limit:.0f} could overflow the distances; use a smaller scale.'),
            transform(embedding, x -> int(floor({scale} * x))) || array_repeat(0, {-dimension % n_subspaces}))""",
    )


def _count_subvectors(
    quantised_df: DataFrame, n_subspaces: int, width: int
) -> DataFrame:
    """Count distinct subvectors as (``part_no``, ``part``, ``weight``), range-partitioned in lexicographic order.

    Duplicates are pre-aggregated within each task.
    """
    slice_exprs = ", ".join(
        f"slice(embedding, {i * width + 1}, {width})" for i in range(n_subspaces)
    )
    subvectors_df = with_sql_columns_once(
        quantised_df, embedding="embedding"
    ).selectExpr(f"posexplode(array({slice_exprs})) AS (part_no, part)")
    return sort_by_range(
        aggregate_by(subvectors_df, ["part_no", "part"], weight="count(*)"),
        ["part_no", "part"],
    )


def _centroid_sums(entries: np.ndarray, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the weighted sum of the batch's subvectors nearest to each centroid, with their total weight appended."""
    subspaces = batch["part_no"].to_numpy()
    subvectors = to_matrix(batch["part"])
    weighted = (
        np.pad(subvectors, ((0, 0), (0, 1)), constant_values=1)
        * batch["weight"].to_numpy()[:, None]
    )
    sums = np.zeros((*entries.shape[:2], weighted.shape[1]), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(run_start_mask(subspaces)), len(batch)]
    ):
        for leaves in traverse_trie(subvectors[start:end], entries[subspaces[start]]):
            np.add.at(
                sums[subspaces[start]], leaves.nearest, weighted[start:end][leaves.rows]
            )
    yield sums


def fit_codebooks(
    embeddings_df: DataFrame, settings: QuantisationSettings = QuantisationSettings()
) -> Codebooks:
    """Train one codebook per subspace by running k-means on all vectors (``vec_id``, ``embedding``).

    Centroids are initialised from the vectors with the smallest ids. Each iteration assigns every subvector to its
    nearest centroid, breaking ties by lowest index, and updates each centroid to the mean of its subvectors, rounded
    down. Centroids of empty clusters are left unchanged.

    Rows without an id or a finite vector are dropped, as are vectors whose length is not the most common one, and rows
    are deduplicated by id. With fewer vectors than ``n_entries`` there is one centroid per vector, so empty input gives
    empty codebooks. Raises ``ValueError`` if a component is large enough to overflow the integer arithmetic.
    """
    vectors_df = select_finite_vectors(embeddings_df)
    n_subspaces = settings.n_parts
    dimension, n_vectors, max_abs = infer_dimension(vectors_df)
    if not n_vectors:
        return Codebooks(np.zeros((n_subspaces, 0, 0), np.int64), 0, settings.scale)
    if max_abs > min(
        _max_component(dimension, settings.scale), 2**62 / n_vectors / settings.scale
    ):
        raise ValueError(
            f"A component of {max_abs} could overflow the distances or sums; use a smaller scale."
        )

    quantised_df = _quantise_vectors(vectors_df, dimension, n_subspaces, settings.scale)
    initial_vectors = [
        row.embedding for row in quantised_df.orderBy("vec_id").take(settings.n_entries)
    ]
    entries = (
        np.array(initial_vectors, np.int64)
        .reshape(len(initial_vectors), n_subspaces, -1)
        .swapaxes(0, 1)
    )
    width = entries.shape[2]
    with ScratchDirectory(embeddings_df.sparkSession) as scratch:
        subvectors_df = scratch.table(
            _count_subvectors(quantised_df, n_subspaces, width)
        )
        for _ in range(settings.n_rounds):
            totals = sum_over_batches(
                subvectors_df,
                partial(_centroid_sums, entries),
                (n_subspaces, len(initial_vectors), width + 1),
                int,
            )
            sums, weights = np.split(totals, [width], axis=2)
            previous_entries, entries = entries, np.where(
                weights > 0, sums // np.maximum(weights, 1), entries
            )
            if np.array_equal(previous_entries, entries):
                break
    return Codebooks(entries, dimension, settings.scale)


def encode_vectors(
    embeddings_df: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ()
) -> DataFrame:
    """Encode each vector as the indices of its nearest centroids.

    Returns ``vec_id``, the ``keep`` columns, ``code`` (one byte per subvector) and ``error`` (the squared distance in
    quantised units). Rows are filtered as in ``fit_codebooks``. Each task traverses the trie of its own distinct
    subvectors, so the vectors are not shuffled.
    """
    entries = codebooks.entries
    n_subspaces = len(entries)
    batch_size = max(MAX_BATCH_CELLS // max(codebooks.dimension, 1), 1)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, batch_size):
            codes = np.empty((len(batch), n_subspaces), np.uint8)
            errors = np.zeros(len(batch), np.int64)
            for subspace, subvectors in enumerate(
                np.hsplit(to_matrix(batch["embedding"]), n_subspaces)
            ):
                distinct, inverse_indices = deduplicate_subvectors(subvectors)
                _, nearest, distances = zip(*traverse_trie(distinct, entries[subspace]))
                codes[:, subspace] = np.concatenate(nearest)[inverse_indices]
                errors += np.concatenate(distances)[inverse_indices]
            encoded = batch.drop_columns(["embedding"]).append_column(
                "code", matrix_to_strings(codes, pa.binary())
            )
            yield encoded.append_column("error", pa.array(errors))

    quantised_df = _quantise_vectors(
        select_finite_vectors(embeddings_df, *keep),
        codebooks.dimension,
        n_subspaces,
        codebooks.scale,
    )
    return quantised_df.mapInArrow(
        encode_batches,
        with_sql_columns(
            quantised_df.drop("embedding"), code="binary(NULL)", error="bigint(NULL)"
        ).schema,
    )


def decode_vectors(codes_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return ``vec_id`` and the ``embedding`` decoded from each non-null ``code``, using quantisation bin midpoints."""
    midpoints = (codebooks.entries + 0.5) / codebooks.scale
    dimension = codebooks.dimension

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, max(MAX_BATCH_CELLS // max(dimension, 1), 1)
        ):
            codes = Ragged(batch["code"]).values.reshape(len(batch), len(midpoints))
            vectors = midpoints[np.arange(len(midpoints)), codes].reshape(
                len(batch), -1
            )[:, :dimension]
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "embedding": to_list_array(vectors)}
            )

    valid_df = codes_df.selectExpr("bigint(vec_id) AS vec_id", "code").where(
        "code IS NOT NULL"
    )
    return valid_df.mapInArrow(decode_batches, "vec_id bigint, embedding array<double>")
