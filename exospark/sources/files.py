"""Direct file access for cases Spark's data sources don't support: marker files, exact file names and raw bytes."""

import gzip
import io
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from exospark.functions.arrays import Ragged, group_sorted_batches
from exospark.functions.expressions import aggregate_by
from exospark.runtime import (
    collect_bounded,
    create_local_table,
    materialize,
    new_scratch_path,
    default_task_count,
)

SUCCESS = "_SUCCESS"
SUPERSEDED = "_superseded"

# Maximum number of files per folder whose names or headers are held in memory.
MAX_FILES = 2_000_000

# Entries expected in a table folder: shards, markers, their checksums and temporary files, and partition folders.
_TABLE_ENTRY = re.compile(r"\.?(part-|_)|\w+=")

_PARTS_METADATA_FILE = "_parts.json"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4
_CHUNK_BYTES = 4 << 20


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI as Spark would, so tasks and Spark's readers refer to the same file."""
    path = str(path).rstrip("/")
    if re.match(r"[a-z][a-z0-9]*:/", path):
        return path
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a qualified URI and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_entries(uri: str, recursive: bool = False) -> list[fs.FileInfo]:
    """List a folder's entries sorted by path. If ``uri`` is a file, list only that file."""
    filesystem, path = resolve_filesystem(uri)
    file_info = filesystem.get_file_info(path)
    entries = (
        [file_info]
        if file_info.is_file
        else filesystem.get_file_info(fs.FileSelector(path, recursive=recursive))
    )
    return sorted(entries, key=lambda entry: entry.path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``name`` of each file in a folder. The listing runs on an executor.

    Unlike Spark's data sources, this includes empty files and names that begin with an underscore.
    """

    def list_file_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            file_names = [
                entry.base_name for entry in list_entries(uri) if entry.is_file
            ]
            yield pa.record_batch({"name": pa.array(file_names, pa.string())})

    if not exists(uri := qualify_path(spark, folder)):
        raise FileNotFoundError(f"There is no folder {folder}.")
    return create_local_table(spark, [(uri,)], "uri string").mapInArrow(
        list_file_names, "name string"
    )


@contextmanager
def staging_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Create a staging folder under ``parent`` (default: shared scratch space) and delete it recursively on exit."""
    uri = (
        f"{parent}/_staging-{uuid.uuid4().hex}"
        if parent
        else new_scratch_path(spark, "parts")
    )
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)
    try:
        yield uri
    finally:
        filesystem.delete_dir(path)


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Prepare and return ``path`` for writing a new table in append mode, without deleting anything.

    Any existing table, complete or not, is moved to a sibling ``_superseded`` folder, which Spark's readers skip and
    the user may delete. Raises FileExistsError if the path contains anything other than a table.
    """
    uri = qualify_path(spark, path)
    if exists(uri) and (entries := list_entries(uri)):
        if unexpected_names := [
            entry.base_name
            for entry in entries
            if not _TABLE_ENTRY.match(entry.base_name)
        ]:
            raise FileExistsError(
                f"{path} holds {unexpected_names[0]}, which is not part of a table; use a new folder."
            )
        parent, _, name = uri.rpartition("/")
        existing_path, backup_path = map(
            spark._jvm.org.apache.hadoop.fs.Path,
            (uri, f"{parent}/{SUPERSEDED}/{name}-{uuid.uuid4()}"),
        )
        filesystem = existing_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not (
            filesystem.mkdirs(backup_path.getParent())
            and filesystem.rename(existing_path, backup_path)
        ):
            raise OSError(f"The earlier table at {path} could not be set aside.")
    return str(path)


def read_metadata_file(uri: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    if not exists(uri):
        return None
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(path) as stream:
        return stream.read().decode()


@contextmanager
def replacing(uri: str, drafts: str | None = None) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so no reader or retried task sees a partial file.

    The temporary file is created next to the target, or in the ``drafts`` folder on the same file system.
    """
    filesystem, path = resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{resolve_filesystem(drafts)[1] if drafts else folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def write_note(uri: str, content: str = "") -> None:
    """Write a small text file atomically."""
    with replacing(uri) as stream:
        stream.write(content.encode())


def is_gzip(uri: str) -> bool:
    """Return whether a file starts with the gzip magic bytes, regardless of its extension."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as stream:
        return stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC


class _ByteRangeReader(io.RawIOBase):
    """A file-like reader over a byte range of an open file."""

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file, self._at, self._end = file, start, end

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        remaining = self._end - self._at
        data = (
            self._file.read_at(
                remaining if size < 0 else min(size, remaining), self._at
            )
            if remaining
            else b""
        )
        self._at += len(data)
        return data


def split_lines(data: bytes) -> pa.Array:
    """Decode and split a buffer of complete lines, dropping the line terminators."""
    content = data.decode(errors="replace").replace("\r\n", "\n").removesuffix("\n")
    return pc.split_pattern(pa.array([content]), "\n").flatten()


def stream_lines(
    uri: str, byte_range: Sequence[int] | None = None, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield chunks of lines from a plain or gzip file, or from one ``byte_range`` given by ``read_part_ranges``."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        stream = pa.input_stream(
            _ByteRangeReader(file, *byte_range) if byte_range else file,
            "gzip" if is_gzip(uri) else None,
        )
        pending = b""
        while chunk := stream.read(chunk_bytes):
            complete_lines, newline, pending = (pending + chunk).rpartition(b"\n")
            if newline:
                yield split_lines(complete_lines + newline)
        if pending:
            yield split_lines(pending)


def file_bytes(file_name: str, contents: pa.Array) -> bytes:
    """Concatenate ``contents`` into bytes, compressed as one gzip member if ``file_name`` ends in ``.gz``."""
    data = Ragged(contents).values.tobytes()
    return (
        gzip.compress(data, _GZIP_LEVEL, mtime=0) if file_name.endswith(".gz") else data
    )


def _write_parts(
    staging: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(staging)
    written_parts = []
    for file_name, file_batches in group_sorted_batches(batches, "file"):
        part = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(f"{folder}/{part}") as stream:
            for batch in file_batches:
                stream.write(file_bytes(file_name, batch["content"]))
        written_parts.append({"file": file_name, "part": part})
    yield pa.RecordBatch.from_pylist(
        written_parts, pa.schema({"file": pa.string(), "part": pa.string()})
    )


def _concat_parts_task(
    staging: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(staging)
    for file in (row for batch in batches for row in batch.to_pylist()):
        end_offsets = []
        with replacing(f"{target}/{file['file']}") as output:
            for part in file["parts"]:
                with filesystem.open_input_stream(
                    f"{folder}/{part}", compression=None
                ) as stream:
                    while chunk := stream.read_buffer(_CHUNK_BYTES):
                        output.write(chunk)
                end_offsets.append(output.tell())
        yield pa.record_batch({"file": [file["file"]], "ends": [end_offsets]})


def concat_parts(files: DataFrame, source: str, folder: str) -> dict[str, list[int]]:
    """Concatenate the ``parts`` of each ``file`` from ``source`` into ``folder``; return their end offsets per file."""
    offsets_df = files.mapInArrow(
        partial(_concat_parts_task, source, folder), "file string, ends array<bigint>"
    )
    return dict(collect_bounded(materialize(offsets_df), MAX_FILES, "files"))


def publish_concatenated_files(parts: DataFrame, source: str, folder: str) -> None:
    """Build files in ``folder`` from (file, part) rows and record their part ranges. Fails on another run's files."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    parts_by_file = parts.repartition(default_task_count(parts.sparkSession), "file")
    end_offsets = concat_parts(
        aggregate_by(parts_by_file, ["file"], parts="sort_array(collect_list(part))"),
        source,
        folder,
    )

    suffixes = tuple({"." + name.rpartition(".")[2] for name in end_offsets})
    mtimes = {
        entry.base_name: entry.mtime_ns
        for entry in list_entries(folder)
        if entry.base_name.endswith(suffixes)
    }
    if unexpected_names := mtimes.keys() - end_offsets.keys():
        raise FileExistsError(
            f"{folder} also holds files of another run, such as {min(unexpected_names)}; use a new folder."
        )
    write_note(
        f"{folder}/{_PARTS_METADATA_FILE}",
        json.dumps(
            {name: (mtimes[name], end_offsets[name]) for name in sorted(end_offsets)}
        ),
    )
    write_note(f"{folder}/{SUCCESS}")


def write_named_files(
    df: DataFrame, folder: str, order: Sequence[str], together: str = "file"
) -> None:
    """Write each row's ``content`` to its ``file``, sorted by ``order``; ``.gz`` files are compressed.

    Use this for formats that require specific file names. Large files are sorted, compressed and staged as parts in
    parallel; only the final concatenation runs in a single task. Files with the same value in the ``together``
    column are split at the same ``order`` boundaries. Rerunning overwrites files with the same name.
    """
    spark = df.sparkSession
    with staging_folder(spark) as staging:
        parts = (
            df.repartitionByRange(default_task_count(spark), together, *order)
            .sortWithinPartitions("file", *order)
            .select("file", "content")
            .mapInArrow(partial(_write_parts, staging), "file string, part string")
        )
        publish_concatenated_files(parts, staging, qualify_path(spark, folder))


def read_part_ranges(folder: str) -> dict[str, list[tuple[int, int]]]:
    """Return the part byte ranges of each file that is unmodified since ``write_named_files`` wrote it.

    Each range can be read independently, even in a gzip file.
    """
    metadata = json.loads(
        read_metadata_file(f"{folder}/{_PARTS_METADATA_FILE}") or "{}"
    )
    part_ranges = {}
    for entry in list_entries(folder):
        mtime, end_offsets = metadata.get(entry.base_name, (None, [None]))
        if (mtime, end_offsets[-1]) == (entry.mtime_ns, entry.size):
            part_ranges[entry.base_name] = list(pairwise([0, *end_offsets]))
    return part_ranges
