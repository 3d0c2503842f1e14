"""Builders for small test tables of synthetic embeddings."""

from collections.abc import Iterable
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exospark.runtime import create_local_table

_SCHEMA = "vec_id bigint, embedding array<double>, label int"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "part part_no weight code error whitened dimension n cell kind"


def make_embeddings(
    spark: SparkSession, vectors: Iterable[Iterable[float]]
) -> DataFrame:
    """Build an embeddings DataFrame with ids starting at 0, coalesced to three partitions."""
    return create_local_table(
        spark, [(i, list(vector), i % 3) for i, vector in enumerate(vectors)], _SCHEMA
    ).coalesce(3)


def make_edge_case_embeddings(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    """Extend ``make_embeddings`` with conflicting columns and invalid or duplicate rows that must be ignored."""
    first = vectors[0].tolist()
    tail = vectors[0, 1:].tolist()
    invalid_vectors = [
        None,
        [],
        tail,
        *([invalid_value, *tail] for invalid_value in (None, nan, inf, -inf)),
    ]
    edge_cases = [(-i, vector, None) for i, vector in enumerate(invalid_vectors, 1)]
    edge_cases += [
        (None, first, 0),
        (0, first, 0),
        (0, [first[0] - 1, *tail], 0),
        (0, [nan, *tail], 0),
    ]
    df = make_embeddings(spark, vectors).union(
        create_local_table(spark, edge_cases, _SCHEMA).coalesce(1)
    )
    return df.withColumns(
        {name: F.lit("extra") for name in _CONFLICTING_COLUMNS.split()}
    )


def load_vectors(folder: str) -> tuple[list[int], np.ndarray, list[int]]:
    """Load the ids, vectors and labels of the embeddings in ``folder``, sorted by id."""
    table = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id").to_pydict()
    return table["vec_id"], np.array(table["embedding"]), table["label"]
