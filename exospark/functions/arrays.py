"""Arrow text columns as flat numpy arrays, so that per-base arithmetic runs over a whole batch at once."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from exospark.functions.sequences import BASES

# Kernels see this many rows at a time, which keeps their per-base arrays inside the processor's cache.
KERNEL_BATCH_ROWS = 512

INVALID_BASE_CODE = len(BASES)
BASE_CODES = np.full(256, INVALID_BASE_CODE, np.uint8)
BASE_CODES[list(BASES.encode())] = range(len(BASES))


class Ragged:
    """The bytes of a text column laid end to end, with each row's start and length. Null counts as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        self.values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.starts = self.offsets[:-1]
        self.lengths = np.diff(offsets)

    def expand(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat one value per row for each of the row's bytes."""
        return np.repeat(per_row, self.lengths)

    def row_of(self, indices: np.ndarray) -> np.ndarray:
        """The rows that the given flat indices fall in."""
        return np.searchsorted(self.offsets, indices, side="right") - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Add up one value per byte within each row."""
        return np.diff(prefix_sums(per_byte)[self.offsets])

    def cut(self, rows: np.ndarray, skipped: np.ndarray, width: int) -> np.ndarray:
        """A matrix with ``width`` bytes of each of ``rows`` after its ``skipped`` ones. It runs on past a row's end."""
        padded = np.concatenate([self.values, np.zeros(width, np.uint8)])
        return sliding_window_view(padded, width)[
            np.minimum(self.starts[rows] + skipped, len(self.values))
        ]

    def as_text(self, values: np.ndarray) -> pa.Array:
        """A text column with the same row lengths but other bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets),
            pa.py_buffer(np.ascontiguousarray(values, np.uint8)),
        ]
        return pa.Array.from_buffers(
            pa.large_string(), len(self.lengths), buffers
        ).cast(pa.string())


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums with a leading zero: ``total[end] - total[start]`` adds up any stretch."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total


def places(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each of several consecutive runs."""
    offsets = prefix_sums(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every index of several runs, after the number of the run that it belongs to."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, starts[runs] + places(lengths)


def list_item_indices(
    lists: pa.ListArray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ``spans`` that the lists in ``rows`` take in the flattened column. Null counts as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return expand_ranges(prefix_sums(lengths)[rows], lengths[rows])


def find_run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """The index at which each run of equal non-negative keys begins."""
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1))


def isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """For each of some non-negative values, whether it is one of the keys."""
    return np.append(sorted_keys, -1)[np.searchsorted(sorted_keys, values)] == values


def matrix_to_strings(matrix: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    """Each row of a byte matrix as one text or binary value."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * np.int32(width)
    data = np.ascontiguousarray(matrix, np.uint8).reshape(-1)
    return pa.Array.from_buffers(
        kind, n_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def pack_windows(codes: np.ndarray, bits: int) -> np.ndarray:
    """For each place, a 64-bit word of the ``bits``-wide codes from there on, the first in the highest bits."""
    words = codes.astype(np.uint64) << np.uint64(64 - bits)
    step = 1
    while step * bits < 64:
        words[:-step] |= words[step:] >> np.uint64(step * bits)
        step *= 2
    return words


def find_max_subarrays(
    scores: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and total of each row's highest-scoring unbroken stretch: longest on ties, then leftmost.

    The best stretch ending at a place begins at the lowest prefix sum before it. A deep drop between rows makes
    that minimum start afresh in each row, so one pass serves the whole batch.
    """
    drop = -1 - int(lengths.max(initial=0)) * int(scores.max(initial=0))
    prefix = np.cumsum(
        np.insert(scores.astype(np.int64, copy=False), prefix_sums(lengths)[:-1], drop)
    )
    lowest = np.minimum.accumulate(prefix)
    gains = prefix - lowest
    origins = prefix_sums(lengths + 1)[:-1]
    totals = np.maximum.reduceat(gains, origins)

    ends = np.flatnonzero(gains == np.repeat(totals, lengths + 1))
    begins = np.searchsorted(-lowest, -lowest[ends])
    rows = np.searchsorted(origins, ends, side="right") - 1
    ranked = np.lexsort((begins, begins - ends, rows))
    best = ranked[find_run_starts(rows[ranked])]
    return begins[best] - origins, ends[best] - begins[best], totals


def count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values among non-negative integers, and how often each occurs."""
    if keys.max(initial=0) > 8 * len(keys):
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys)
    present = np.flatnonzero(counts)
    return present, counts[present]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Several results of a kernel as one struct column."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], names=list(fields)
    )


def nan_to_null(values: np.ndarray) -> pa.Array:
    """A double column with null in place of NaN."""
    return pa.array(values, pa.float64(), mask=np.isnan(values))


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int = KERNEL_BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Record batches cut to at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Each value of the column that the batches are sorted by, with its rows a slice at a time."""

    def runs() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = find_run_starts(batch[key].dictionary_encode().indices.to_numpy())
            yield from (
                batch[start:end] for start, end in pairwise([*heads, len(batch)])
            )

    return groupby(runs(), key=lambda run: run[key][0].as_py())


def make_arrow_udf(
    kernel: Callable[..., pa.Array],
    returns: str,
    rows: int = KERNEL_BATCH_ROWS,
    after_filters: bool = False,
) -> Callable[..., Column]:
    """Turn a function of Arrow arrays into a Spark column function.

    Kernels are deterministic, but are not declared so: the optimizer would otherwise copy a kernel into every
    filter on its result and run it twice. A kernel that fetches data should run ``after_filters`` instead: it is
    declared deterministic, so that later filters on other columns move before it.
    """

    def run(*columns):
        starts = range(0, len(columns[0]), rows)
        return pa.concat_arrays(
            [
                kernel(*(column.slice(start, rows) for column in columns))
                for start in starts
            ]
        )

    run.__name__ = getattr(kernel, "func", kernel).__name__.lstrip("_")
    function = F.arrow_udf(run, returns)
    return function if after_filters else function.asNondeterministic()
