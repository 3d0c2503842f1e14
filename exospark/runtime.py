"""Spark runtime helpers for shared storage, checkpointing, task counts and bounded collects."""

import atexit
import os
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Broadcast size limits for ``prepare_lookup``.
MAX_LOOKUP_ROWS = 500_000
MAX_LOOKUP_BYTES = 32 << 20

# Small row groups, with a size check after every row, bound writer and reader memory even when values are large.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Spark's maximum number of buckets per table.
_MAX_TASKS = 100_000

_checkpoint_setup_lock = threading.Lock()

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active writes, and the shuffle cleanup setting's value before the first one started.
_active_writes: dict[SparkSession, tuple[int, str]] = {}
_active_writes_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can access.

    The setting is optional only in local mode, which falls back to a temporary folder that is deleted at exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_setup_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir:
            if not (
                current_dir
                and os.path.normpath(urlsplit(configured_dir).path).lstrip("./")
                in current_dir
            ):
                sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            temp_dir = tempfile.mkdtemp(prefix="exospark-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table, by default to a new scratch path, and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning and row group skipping.
    """
    spark = df.sparkSession
    folder = folder or new_scratch_path(spark, "table")
    df.write.options(**TABLE_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each action's shuffle files when it finishes instead of at garbage collection.

    The setting is session-wide, so when contexts overlap only the last one to exit restores it.
    """
    with _active_writes_lock:
        n_writes, original_value = _active_writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _active_writes[spark] = n_writes + 1, original_value
    try:
        yield
    finally:
        with _active_writes_lock:
            n_writes, original_value = _active_writes.pop(spark)
            if n_writes > 1:
                _active_writes[spark] = n_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for a CPU- or I/O-bound stage, which adaptive execution would coalesce by data size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def task_count_for_rows(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return ``default_task_count``, increased as needed (up to ``_MAX_TASKS``) to stay within ``rows_per_task``."""
    return max(default_task_count(spark), min(-(-n_rows // rows_per_task), _MAX_TASKS))


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan or checkpoint across all cores, but only if it would leave at least half of them idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *keys)
        if 2 * df.rdd.getNumPartitions() <= n_cores
        else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, raising instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit:,} {description}.")
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Collect ``df`` and return it with a broadcast hint, or return None if it exceeds the broadcast size limits."""
    arrow_table = df.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_LOOKUP_ROWS or arrow_table.nbytes > MAX_LOOKUP_BYTES:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a lookup table for a broadcast join if it is small enough, or for a sort-merge join otherwise.

    Adaptive execution would only learn its size after shuffling the large side.
    """
    broadcast_df = broadcast_if_small(df)
    return df.hint("merge") if broadcast_df is None else broadcast_df


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose exact size is known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def distribute_work_items(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small, evenly partitioned DataFrame of work items to read, with no size statistics.

    With statistics, the optimizer would assume the data read by the tasks is as small as the list, and broadcast it.
    """
    return spark.createDataFrame(list(rows), schema).repartition(
        default_task_count(spark)
    )


class _CloudpickleWrapper:
    """Serialize a value with cloudpickle, as Spark does for tasks, so this package's classes ship with instances."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object to every executor. The caller must check its size first."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
