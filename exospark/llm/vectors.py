"""Embedding vector utilities: validation, Arrow/NumPy conversion and distributed array sums."""

from collections.abc import Callable, Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.llm.corpus import deduplicate_by_key

# Fitted models are sent to every task, and their size depends only on the vector dimension.
MAX_DIMENSION = 8192

# Maximum number of elements that a task holds in one matrix.
MAX_BATCH_CELLS = 1 << 18

# The first condition evaluates to null for a null vector or component, so those rows are filtered out too.
_IS_FINITE = """NOT array_contains(embedding, double('NaN'))
    AND array_max(embedding) < double('Infinity') AND array_min(embedding) > double('-Infinity')"""


def select_finite_vectors(embeddings_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``vec_id``, ``embedding`` (as doubles) and ``columns`` for finite vectors, deduplicated by id.

    Vectors that are null, empty or contain a null, NaN or infinity are dropped. The greatest row is kept for each id.
    """
    vectors_df = with_sql_columns(
        embeddings_df.select("vec_id", "embedding", *columns),
        embedding="CAST(embedding AS array<double>)",
    )
    return deduplicate_by_key(
        vectors_df.where(_IS_FINITE), "embedding", *columns, key="vec_id"
    )


def infer_dimension(vectors_df: DataFrame) -> tuple[int, int, float]:
    """Return the most common vector length, the number of such vectors and their largest absolute component.

    Ties go to the greater length.
    """
    stats_df = aggregate_by(
        with_sql_columns(vectors_df, dimension="size(embedding)"),
        ["dimension"],
        n="count(*)",
        largest="max(greatest(array_max(embedding), -array_min(embedding)))",
    )
    dimension, n_vectors, max_abs = stats_df.orderBy(
        "n", "dimension", ascending=False
    ).first() or (0, 0, 0.0)
    if dimension > MAX_DIMENSION:
        raise ValueError(
            f"Vectors may have at most {MAX_DIMENSION:,} components, not {dimension:,}."
        )
    return dimension, n_vectors, max_abs


def to_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. This is the inverse of ``to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def sum_over_batches(
    df: DataFrame,
    compute_terms: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Sum the ``int`` or ``float`` arrays that ``compute_terms`` yields for each batch, in a single pass.

    Each task emits one partial sum. These are aggregated element-wise, so the driver receives a single array.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (term for batch in batches for term in compute_terms(batch)),
            np.zeros(shape, dtype),
        ).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(
        sum_partition, f"cell bigint, amount {'bigint' if dtype is int else 'double'}"
    )
    cell_totals = aggregate_by(
        partial_sums_df, ["cell"], amount="sum(amount)"
    ).toArrow()
    result = np.zeros(prod(shape), dtype)
    result[cell_totals["cell"].to_numpy()] = cell_totals["amount"].to_numpy()
    return result.reshape(shape)
