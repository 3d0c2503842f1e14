"""Bucketed, sorted Parquet tables that later sessions can join and group on the bucket keys without a shuffle.

Spark stores bucketing metadata only in its catalog. This module stores it in a sidecar file and registers the table
just long enough to write or open it, so no metastore is needed and the folder can be moved or shared.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from exospark.functions.expressions import text
from exospark.runtime import TABLE_OPTIONS
from exospark.sources.files import (
    prepare_output_path,
    qualify_path,
    read_metadata_file,
    write_note,
)

_BUCKET_SPEC_FILE = "_buckets.json"


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing specification: rows are hash-partitioned on ``keys`` into ``n`` buckets."""

    keys: Sequence[str]
    n: int

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets, so only its side of a join is shuffled. Key types must match."""
        return df.repartition(self.n, *self.keys)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table_name = f"buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def save_bucketed(table: DataFrame, path: str, spec: BucketSpec) -> None:
    """Write one sorted file per bucket, superseding any table at ``path``. The bucket keys must not be skewed."""
    spark = table.sparkSession
    folder = qualify_path(spark, prepare_output_path(spark, path))
    writer = spec.align(table).write.bucketBy(spec.n, *spec.keys).sortBy(*spec.keys)
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=folder, **TABLE_OPTIONS)
    metadata = {
        "keys": list(spec.keys),
        "n": spec.n,
        "columns": table.schema.toNullable().toDDL(),
    }
    write_note(f"{folder}/{_BUCKET_SPEC_FILE}", json.dumps(metadata))


def load_bucketed(spark: SparkSession, path: str) -> tuple[DataFrame, BucketSpec]:
    """Load a table written by ``save_bucketed`` and its bucket spec, exposing the bucketing to the optimizer."""
    folder = qualify_path(spark, path)
    if (metadata_json := read_metadata_file(f"{folder}/{_BUCKET_SPEC_FILE}")) is None:
        raise FileNotFoundError(f"{path} is not a complete bucketed table.")
    metadata = json.loads(metadata_json)
    keys = ", ".join(metadata["keys"])
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({metadata["columns"]}) USING parquet
            CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {metadata["n"]} BUCKETS LOCATION {text(folder)}"""
        )
        return spark.table(table_name), BucketSpec(
            tuple(metadata["keys"]), metadata["n"]
        )
