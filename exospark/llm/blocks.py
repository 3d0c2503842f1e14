"""Utilities for batching texts into size-bounded blocks and storing NumPy arrays as binary columns."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exospark.functions.arrays import Ragged, find_run_starts, prefix_sums

BLOCK_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total size, excluding the last row, is at most ``limit``."""
    starts = find_run_starts(prefix_sums(sizes)[:-1] // limit)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``limit`` bytes of ``text`` to bound a kernel's memory usage."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def to_blocks(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack rows into compressed blocks (``block``, ``n_bytes``, ``rows``). Materialise the result for stable ids."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in slice_batches_by_bytes(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            n_bytes = pc.sum(pc.binary_length(batch["text"])).as_py()
            yield pa.record_batch(
                {"n_bytes": [n_bytes], "rows": [sink.getvalue().to_pybytes()]}
            )

    return texts.mapInArrow(encode_blocks, "n_bytes bigint, rows binary").withColumn(
        "block", F.monotonically_increasing_id()
    )


def decode_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the id and decoded record batch of each block."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in batches:
        for block_id, payload in zip(batch["block"], batch["rows"]):
            yield block_id.as_py(), pa.ipc.open_stream(
                payload.as_buffer(), options=options
            ).read_next_batch()


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose i-th value holds ``values[offsets[i] : offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(column: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a column built by ``pack_binary``."""
    data = Ragged(column.combine_chunks())
    return data.values.view(dtype).copy(), data.offsets // np.dtype(dtype).itemsize
