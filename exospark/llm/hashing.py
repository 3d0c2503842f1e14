"""Vectorised 64-bit hashing of the words and word n-grams in a batch of texts."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from exospark.functions.arrays import Ragged, places, prefix_sums

# Lookup tables of word bytes: everything but ASCII whitespace, or only letters, digits and non-ASCII bytes.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes monotonically to bucket ids below ``n_buckets``, so that sorted hashes are grouped by bucket."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first row and wherever any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int = 0
) -> np.ndarray:
    """Look up ``query_keys`` in a table sorted by ``keys``, returning ``default`` for missing keys."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = uint64_windows(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            (windows[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    offsets = 8 * (places(n_extra) + 1)
    extra_hashes = hash_chunks(
        np.repeat(starts[long_spans], n_extra) + offsets,
        np.repeat(lengths[long_spans], n_extra) - offsets,
    )
    hashes[long_spans] += np.add.reduceat(extra_hashes, prefix_sums(n_extra)[:-1])
    return hashes


class WordHashes:
    """The ``hashes`` of all words in a text column, with each text's ``offsets`` into them and word ``counts``."""

    def __init__(self, column: pa.Array, word_bytes: bytes = NON_WHITESPACE):
        texts = Ragged(column)
        in_word = np.frombuffer(texts.values.tobytes().translate(word_bytes), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        self._data = texts.values
        self._is_last = in_word & ~continues_word[1:]
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.offsets = np.searchsorted(self._starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    @property
    def _lengths(self) -> np.ndarray:
        return np.flatnonzero(self._is_last) + 1 - self._starts

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hash_spans(self._data, self._starts, self._lengths)

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and prefix hashes of words longer than ``n_bytes``, remixed to differ from word hashes."""
        long_words = np.flatnonzero(self._lengths > n_bytes)
        return long_words, mix64(
            _hash_spans(
                self._data, self._starts[long_words], np.full(len(long_words), n_bytes)
            )
        )

    def ends_ngram(self, n: int) -> np.ndarray:
        """Return a mask of the words that end a full n-gram, i.e. are at least the n-th in their text."""
        mask = np.ones(self.offsets[-1], bool)
        n_partial = np.minimum(self.counts, n - 1)
        mask[np.repeat(self.offsets[:-1], n_partial) + places(n_partial)] = False
        return mask

    def rows(self) -> np.ndarray:
        """Return the source row index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """For n from 1 to ``order``, yield the hash of the n-gram ending at each word, truncated at a text's start."""
        ngram_hashes = self.hashes
        text_starts = self.offsets[:-1][self.counts > 0]
        yield ngram_hashes
        for _ in range(order - 1):
            context = np.roll(ngram_hashes, 1)
            context[text_starts] = 0
            ngram_hashes = mix64(context * GOLDEN_RATIO + self.hashes)
            yield ngram_hashes
