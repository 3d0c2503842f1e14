"""Intermediate tables that survive executor loss and use disk space only while an operator runs."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exospark.runtime import (
    MAX_LOOKUP_BYTES,
    MAX_LOOKUP_ROWS,
    new_scratch_path,
    releasing_shuffles,
    store,
)


def settle(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame with ``store`` and eagerly release its upstream shuffle data."""
    with releasing_shuffles(frame.sparkSession):
        return store(frame, folder)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized DataFrame if it fits the row and byte limits; otherwise hint a sort-merge join."""
    n_rows, n_bytes = df.selectExpr(
        "count(*)", "nvl(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return (
        F.broadcast(df)
        if n_rows <= MAX_LOOKUP_ROWS and n_bytes <= MAX_LOOKUP_BYTES
        else df.hint("merge")
    )


class ScratchDirectory:
    """A temporary directory under ``spark.checkpoint.dir`` that is deleted when the ``with`` block exits.

    Results needed after the block must be written elsewhere with ``settle``.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._serials = count()

    def table(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` and truncate its lineage."""
        return settle(frame, f"{self._folder}/{next(self._serials)}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
