"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and also computes longest common prefix (LCP) lengths, as in Egidi and
Manzini (2017). A BWT has one row per suffix of each string, in sorted order, holding the symbol before that suffix.
Every string is terminated by ``END_MARKER``, which sorts first and never matches another symbol. Ties between end
markers are broken by string order.
"""

from collections.abc import Sequence

import numpy as np

from exospark.functions.arrays import prefix_sums
from exospark.llm.hashing import run_start_mask, uint64_windows

END_MARKER = 0


def compute_bwt(symbols: np.ndarray) -> np.ndarray:
    """Compute the BWT of concatenated strings by prefix doubling, re-sorting only the suffixes that are still tied."""
    n = len(symbols)
    ends = np.flatnonzero(symbols == END_MARKER)
    suffix_lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(n)
    excess_bits = (64 - 8 * np.minimum(suffix_lengths + 1, 8)).astype(np.uint64)
    keys = uint64_windows(symbols).byteswap() >> excess_bits << excess_bits

    suffix_array = np.argsort(keys, kind="stable")
    is_group_start = run_start_mask(keys[suffix_array]) | (
        suffix_lengths[suffix_array] < 8
    )
    ranks = np.empty(n, np.int64)
    rows = np.arange(n)
    tied = suffix_array
    depth = 8
    while len(rows):
        ranks[tied] = np.maximum.accumulate(rows * is_group_start)
        rows = rows[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffix_array[rows]
        keys = ranks[tied] * n + ranks[tied + depth]
        order = np.argsort(keys)
        suffix_array[rows] = tied = tied[order]
        is_group_start = run_start_mask(keys[order])
        depth = 2 * depth
    return symbols[suffix_array - 1]


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Return the LF mapping, which maps each row to the row of the suffix that is one symbol longer."""
    lf_mapping = np.empty(len(bwt), np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt))
    return lf_mapping


def _leading_symbols(
    shards: Sequence[np.ndarray], n_symbols: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's first ``n_symbols`` packed into an integer, and the LF mapping applied that many times."""
    offsets = prefix_sums([len(shard) for shard in shards])
    inverse_lf = np.concatenate(
        [
            offset + np.argsort(shard, kind="stable")
            for offset, shard in zip(offsets, shards)
        ]
    )
    bwt = np.concatenate(shards)
    rows = np.arange(len(inverse_lf))
    prefixes = np.zeros(len(rows), np.uint64)
    symbols = np.ones_like(bwt)
    strided_lf = np.empty_like(rows)
    for _ in range(n_symbols):
        rows = inverse_lf[rows]
        symbols = bwt[rows] * (symbols != END_MARKER)
        prefixes = prefixes << np.uint64(8) | symbols
    strided_lf[rows] = np.arange(len(rows))
    return prefixes, strided_lf


def merge(
    shards: Sequence[np.ndarray], depth: int, max_stride: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several BWTs so that all suffixes are sorted by their first ``depth`` symbols.

    Suffixes are never compared directly. Starting from the concatenated shards, each pass stably sorts the rows into
    buckets by the symbols preceding their suffixes and extends the suffixes by those symbols, so the sorted prefix
    grows by that length. Tied rows form a block, and two rows remain tied if they shared both a block and a bucket.
    Each pass advances by a stride that divides ``depth`` and is at most ``max_stride`` symbols.

    Returns the interleave, as row indices into the concatenated shards, and each row's LCP length with the previous
    row, rounded down to a multiple of the stride and capped at ``depth``.
    """
    n_rows = sum(map(len, shards))
    position_bits = n_rows.bit_length()
    stride = max(
        step
        for step in range(1, max_stride + 1)
        if depth % step == 0 and 8 * step + position_bits <= 64
    )
    prefixes, strided_lf = _leading_symbols(shards, stride)
    positions = np.arange(n_rows, dtype=np.uint64)
    position_mask = np.uint64((1 << position_bits) - 1)

    def stable_argsort(keys: np.ndarray) -> np.ndarray:
        return (
            np.sort(keys << np.uint64(position_bits) | positions) & position_mask
        ).view(np.int64)

    # A suffix that ends within the stride is in its final position after the first pass.
    interleave = stable_argsort(prefixes)
    preceding = prefixes[strided_lf]
    is_short = prefixes[interleave].astype(np.uint8) == END_MARKER
    short_positions = np.flatnonzero(is_short)
    short_rows = interleave[is_short]
    is_block_start = is_bucket_start = run_start_mask(prefixes[interleave]) | is_short
    n_tied_passes = (~is_block_start).astype(np.min_scalar_type(depth))
    for _ in range(1, depth // stride):
        order = stable_argsort(preceding[interleave])
        interleave = strided_lf[interleave[order]]
        interleave[short_positions] = short_rows
        is_block_start = is_bucket_start | run_start_mask(
            np.cumsum(is_block_start, dtype=np.int32)[order]
        )
        if is_block_start.all():
            break
        n_tied_passes += ~is_block_start
    return interleave, n_tied_passes * stride


def recover_suffix_array(bwt: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Recover the suffix array from a BWT and its string ``lengths`` by following the LF mapping from each end."""
    lf_mapping = _last_to_first(bwt)
    suffix_array = np.empty(len(bwt), np.int64)
    rows = np.arange(len(lengths))
    positions = np.cumsum(lengths + 1) - 1
    while len(rows):
        suffix_array[rows] = positions
        is_active = bwt[rows] != END_MARKER
        rows = lf_mapping[rows[is_active]]
        positions = positions[is_active] - 1
    return suffix_array
