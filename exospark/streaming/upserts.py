"""Atomic upserts into plain Parquet directories, with a cost that scales with the size of the change."""

import json
import uuid
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from exospark.functions.expressions import aggregate_by
from exospark.runtime import create_local_table, store
from exospark.sources.files import (
    exists,
    list_entries,
    resolve_filesystem,
    qualify_path,
    read_metadata_file,
    write_note,
)

# Merges older and newer DataFrames, each with unique keys, into one row per key. Must be associative.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Minimum size ratio between a layer and the next newer one, maintained by compaction.
_LAYER_RATIO = 2


def make_sum_merge(*keys: str) -> MergeFunction:
    """Return a merge function that groups by ``keys`` and sums all other columns."""

    def sum_by_key(older: DataFrame, newer: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in older.columns if name not in keys}
        return aggregate_by(older.unionByName(newer), keys, **sum_exprs)

    return sum_by_key


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: layer directories with their row counts, oldest first, and writer-defined metadata."""

    number: int = -1
    layers: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class UpsertTable:
    """A single-writer, merge-on-read table stored as layers of changes.

    An upsert writes its changes as a new layer, then commits a manifest listing the active layers; a failure before
    the commit leaves the previous version intact. The newest layers are compacted when they approach the size of the
    preceding one, so both the layer count and write amplification are logarithmic. Merges shuffle on the full key,
    which distributes a large sample across all tasks and avoids skew.

    A writer deletes the layers it created once none of its last ``keep_versions`` versions references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: MergeFunction,
        keep_versions: int = 10,
    ):
        self._spark = spark
        self._path = qualify_path(spark, path)
        self._schema = schema
        self._merge = merge
        self._own_layers: set[str] = set()
        self._kept_versions: deque[TableVersion] = deque(maxlen=max(keep_versions, 1))

    def _names_in(self, directory: str) -> list[str]:
        directory = f"{self._path}/{directory}"
        return (
            [entry.base_name for entry in list_entries(directory)]
            if exists(directory)
            else []
        )

    def latest(self) -> TableVersion:
        """Return the latest committed version."""
        manifests = [
            name for name in self._names_in("versions") if name.endswith(".json")
        ]
        return (
            TableVersion(
                **json.loads(
                    read_metadata_file(f"{self._path}/versions/{max(manifests)}")
                )
            )
            if manifests
            else TableVersion()
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the table at ``version`` (default: latest)."""
        return self._read_layers(list((version or self.latest()).layers))

    def superseded_folders(self) -> list[str]:
        """List layer directories from any writer that the latest version doesn't reference, for manual cleanup."""
        return [
            self._folder(name)
            for name in sorted(self._names_in("data") - self.latest().layers.keys())
        ]

    def _folder(self, layer: str) -> str:
        return f"{self._path}/data/{layer}"

    def _read_layers(self, layers: Sequence[str]) -> DataFrame:
        if not layers:
            return create_local_table(self._spark, [], self._schema)
        newest_first = (
            self._spark.read.schema(self._schema).parquet(self._folder(name))
            for name in reversed(layers)
        )
        return reduce(lambda newer, older: self._merge(older, newer), newest_first)

    def _write_layer(self, rows: DataFrame, version_number: int) -> dict[str, int]:
        name = f"{version_number:09d}-{uuid.uuid4().hex[:8]}"
        n_rows = store(rows, self._folder(name)).count()
        self._own_layers.add(name)
        return {name: n_rows} if n_rows else {}

    def _compacted(self, layers: dict[str, int], version_number: int) -> dict[str, int]:
        names = list(layers)
        sizes = list(layers.values())
        start = len(layers) - 1
        while start > 0 and _LAYER_RATIO * sum(sizes[start:]) > sizes[start - 1]:
            start -= 1
        if start == len(layers) - 1:
            return layers
        return dict(zip(names[:start], sizes)) | self._write_layer(
            self._read_layers(names[start:]), version_number
        )

    def _expire_own_layers(self) -> None:
        for name in self._own_layers.difference(
            *(version.layers for version in self._kept_versions)
        ):
            filesystem, path = resolve_filesystem(self._folder(name))
            filesystem.delete_dir(path)
            self._own_layers.remove(name)

    def upsert(
        self,
        changes: DataFrame,
        version_number: int | None = None,
        notes: dict | None = None,
    ) -> TableVersion:
        """Upsert ``changes``, which must match the table schema and have at most one row per key.

        A ``version_number`` at or below the latest is treated as a replay and leaves the table unchanged. The changes
        are still evaluated, because a streaming micro-batch only commits its state once it has been consumed.
        """
        version = self.latest()
        version_number = (
            version.number + 1 if version_number is None else version_number
        )
        if version_number <= version.number:
            changes.write.format("noop").mode("append").save()
            return version
        layers = self._compacted(
            version.layers | self._write_layer(changes, version_number), version_number
        )
        version = TableVersion(
            version_number, layers, version.notes if notes is None else notes
        )
        self._kept_versions.append(version)
        write_note(
            f"{self._path}/versions/{version_number:09d}.json",
            json.dumps(asdict(version)),
        )
        self._expire_own_layers()
        return version
