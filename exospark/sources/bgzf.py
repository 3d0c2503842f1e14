"""Block gzip (BGZF, SAM specification section 4.1): gzip members of at most 64 KB that each record their own size.

A task can find the next block from any byte offset, so BGZF files are splittable without an index. Positions are
*virtual offsets*: the file offset of a block times 65,536, plus an offset into the block's uncompressed data.
"""

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from exospark.functions.arrays import prefix_sums
from exospark.functions.expressions import with_sql_columns
from exospark.runtime import default_task_count, distribute_work_items
from exospark.sources.files import resolve_filesystem, split_lines

# Each block's gzip header has one extra field, 'BC', holding the block size minus one. An empty block marks EOF.
_HEADER = bytes.fromhex("1f8b08040000000000ff060042430200")
_HEADER_PATTERN = re.compile(rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00", re.DOTALL)
EOF_MARKER = _HEADER + bytes.fromhex("1b0003000000000000000000")

OFFSET_BITS = 16
BLOCK_DATA_BYTES = 0xFF00

_HEADER_BYTES = len(_HEADER) + 2
_TRAILER_BYTES = 8
_COMPRESSION_LEVEL = 4
_BLOCKS_PER_BATCH = 64
_READ_AHEAD_BYTES = 1 << 18
_TYPICAL_COMPRESSION_RATIO = 4

LinesWithOffsets = tuple[np.ndarray, pa.Array]


def compress_blocks(
    data: bytes, offsets: np.ndarray | Iterable[int] = ()
) -> tuple[bytes, np.ndarray]:
    """Compress ``data`` into BGZF blocks and map ``offsets`` (up to and including its length) to virtual offsets."""
    compressed_blocks = []
    for start in range(0, len(data), BLOCK_DATA_BYTES):
        content = data[start : start + BLOCK_DATA_BYTES]
        deflated = zlib.compress(content, _COMPRESSION_LEVEL, -zlib.MAX_WBITS)
        size_field = struct.pack(
            "<H", _HEADER_BYTES + len(deflated) + _TRAILER_BYTES - 1
        )
        compressed_blocks.append(
            _HEADER
            + size_field
            + deflated
            + struct.pack("<II", zlib.crc32(content), len(content))
        )
    offsets = np.asarray(offsets, np.int64)
    block_starts = prefix_sums(
        np.array([len(block) for block in compressed_blocks], np.int64)
    )
    block_indices, offsets_in_block = np.divmod(
        np.where(
            offsets == len(data), len(compressed_blocks) * BLOCK_DATA_BYTES, offsets
        ),
        BLOCK_DATA_BYTES,
    )
    return (
        b"".join(compressed_blocks),
        block_starts[block_indices] << OFFSET_BITS | offsets_in_block,
    )


def open_file(uri: str) -> io.BufferedReader:
    """Open a file for this module's readers, with a read-ahead buffer sized for remote file systems."""
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _READ_AHEAD_BYTES)


def get_bgzf_size(uri: str) -> int | None:
    """Return the file size if the file has a BGZF header and EOF marker, otherwise None."""
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        size, marker_size = file.size(), len(EOF_MARKER)
        has_bgzf_header = size >= marker_size and _HEADER_PATTERN.match(
            file.read(_HEADER_BYTES)
        )
        return (
            size
            if has_bgzf_header
            and file.read_at(marker_size, size - marker_size) == EOF_MARKER
            else None
        )


def blocks(file: io.BufferedReader, offset: int) -> Iterator[tuple[int, int, bytes]]:
    """Yield (start, end, decompressed content) for each block from ``offset`` onward, verifying checksums."""
    file.seek(offset)
    while header := file.read(_HEADER_BYTES):
        size = int.from_bytes(header[-2:], "little") + 1
        if not _HEADER_PATTERN.match(header) or size < len(EOF_MARKER):
            raise ValueError(f"No gzip block starts at byte {offset}.")
        try:
            content = zlib.decompress(
                header + file.read(size - _HEADER_BYTES), 16 + zlib.MAX_WBITS
            )
        except zlib.error as error:
            raise ValueError(f"The gzip block at byte {offset} is damaged.") from error
        yield offset, (offset := offset + size), content


def find_next_block(file: io.BufferedReader, offset: int) -> int:
    """Return the offset of the first block at or after ``offset``, or the file size if there is none.

    Compressed data can match the header pattern by chance, so a match must point to another header or to EOF.
    """
    file_size = file.raw.size()
    file.seek(min(offset, file_size))
    window = file.read((2 << OFFSET_BITS) + _HEADER_BYTES)
    for header in _HEADER_PATTERN.finditer(window):
        block_end = (
            header.start()
            + int.from_bytes(window[header.end() : header.end() + 2], "little")
            + 1
        )
        if offset + block_end == file_size or _HEADER_PATTERN.match(window, block_end):
            return offset + header.start()
    if file_size - offset >= len(EOF_MARKER):
        raise ValueError(f"No gzip block follows byte {offset}.")
    return file_size


def read_lines_between(
    file: io.BufferedReader, start: int, stop: int | None = None
) -> Iterator[LinesWithOffsets]:
    """Yield batches of (virtual offsets, lines) for the lines starting in the virtual offset range ``[start, stop)``.

    No blocks are decompressed past the end of the last line.
    """
    stop = np.iinfo(np.int64).max if stop is None else stop
    block_iter = blocks(file, start >> OFFSET_BITS)
    skip_bytes = start % (1 << OFFSET_BITS)
    pending, pending_offset = b"", start
    while pending_offset < stop:
        batch = []
        for block in islice(block_iter, _BLOCKS_PER_BATCH):
            batch.append(block)
            if block[1] << OFFSET_BITS >= stop and b"\n" in block[2]:
                break
        if not batch:
            if pending:
                yield np.array([pending_offset]), split_lines(pending)
            return
        block_starts, block_ends, contents = zip(*batch)
        data = pending + b"".join(contents)[skip_bytes:]
        bounds = (
            len(pending)
            - skip_bytes
            + prefix_sums(np.array([len(content) for content in contents]))
        )
        line_starts = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
        block_indices = np.searchsorted(bounds, line_starts) - 1
        same_block_offsets = (
            np.take(block_starts, block_indices) << OFFSET_BITS
            | line_starts - bounds[block_indices]
        )
        offsets = np.where(
            line_starts < bounds[block_indices + 1],
            same_block_offsets,
            np.take(block_ends, block_indices) << OFFSET_BITS,
        )
        offsets = np.append(pending_offset, offsets)
        line_starts = np.append(0, line_starts)
        if n_lines := np.searchsorted(offsets[:-1], stop):
            yield offsets[:n_lines], split_lines(data[: line_starts[n_lines]])
        pending = data[line_starts[-1] :]
        pending_offset = int(offsets[-1])
        skip_bytes = 0


def read_split_lines(uri: str, start: int, end: int) -> Iterator[LinesWithOffsets]:
    """Apply ``read_lines_between`` to a byte-range split. A line belongs to the split holding the preceding newline."""
    with open_file(uri) as file:
        virtual_start, virtual_end = (
            find_next_block(file, offset) << OFFSET_BITS for offset in (start, end)
        )
        for offsets, lines in (
            read_lines_between(file, virtual_start, virtual_end + 1)
            if virtual_start < virtual_end
            else ()
        ):
            n_skipped = int(start > 0 and offsets[0] == virtual_start)
            yield offsets[n_skipped:], lines[n_skipped:]


def count_line_ends(uri: str, start: int, end: int) -> tuple[int, int]:
    """Return the virtual offset of a split's first block and the number of newlines in its blocks."""
    with open_file(uri) as file:
        first_block_offset = find_next_block(file, start)
        split_blocks = takewhile(
            lambda block: block[0] < end, blocks(file, first_block_offset)
        )
        return first_block_offset << OFFSET_BITS, sum(
            content.count(b"\n") for _, _, content in split_blocks
        )


def target_split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the compressed split size: about one partition once decompressed, or less to keep all cores busy."""
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        // _TYPICAL_COMPRESSION_RATIO
    )
    return max(
        min(
            max_split_bytes,
            max(total_bytes // spark.sparkContext.defaultParallelism, 1 << OFFSET_BITS),
        ),
        1,
    )


def plan_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Explode files by ``size`` into one row per split (``start``, ``end``), distributed evenly across tasks."""
    splits = with_sql_columns(
        files, start=f"explode(sequence(0L, size - 1, {split_bytes}))"
    )
    return with_sql_columns(splits, end=f"start + {split_bytes}").repartition(
        default_task_count(files.sparkSession)
    )


def read_bgzf_lines(
    spark: SparkSession, files: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Read BGZF files, given as (name, uri, size) tuples, into rows of (file, virtual_offset, line)."""

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            for offsets, lines in read_split_lines(
                split["uri"], split["start"], split["end"]
            ):
                file_names = pa.repeat(split["file"], len(lines))
                yield pa.record_batch(
                    {"file": file_names, "virtual_offset": offsets, "line": lines}
                )

    files = list(files)
    files_df = distribute_work_items(
        spark, files, "file string, uri string, size bigint"
    )
    splits = plan_splits(
        files_df, target_split_bytes(spark, sum(size for *_, size in files))
    )
    return splits.mapInArrow(
        read_splits, "file string, virtual_offset bigint, line string"
    )
