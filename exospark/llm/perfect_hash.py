"""Minimal perfect hash function built from multi-level bit arrays (Limasset et al. 2017), about 3.3 bits per key."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from exospark.functions.arrays import prefix_sums
from exospark.llm.hashing import mix64

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    return (mix64(keys + np.uint64(level)) % np.uint64(64 * n_words)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n known keys to unique slots 0 to n - 1 without storing the keys.

    Each level sets the bits that exactly one key hashes to; colliding keys fall through to the next level. A key's
    slot is the rank of its bit, i.e. the number of set bits before it.
    """

    level_words: np.ndarray
    words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct, well-mixed unsigned 64-bit keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("A perfect hash function needs distinct keys.")
        levels = []
        while len(keys):
            n_words = _BITS_PER_KEY * len(keys) // 64 + 1
            positions = _bit_positions(keys, len(levels), n_words)
            is_unique = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").tobytes())
            keys = keys[~is_unique[positions]]
        return cls(
            np.array([len(level) // 8 for level in levels], "<u8"),
            np.frombuffer(b"".join(levels), "<u8"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: the level count, each level's word count, then the bit arrays."""
        return (
            len(self.level_words).to_bytes(8, "little")
            + self.level_words.tobytes()
            + self.words.tobytes()
        )

    @cached_property
    def _ranks(self) -> np.ndarray:
        return prefix_sums(np.bitwise_count(self.words))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot (1.65 probes on average). An unknown key returns -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words.tolist()):
            word_idx, bit = np.divmod(
                64 * word_offset + _bit_positions(keys[pending], level, n_words), 64
            )
            prefix_bits = self.words[word_idx] << (63 - bit).astype(np.uint64)
            found = prefix_bits >> np.uint64(63) == 1
            slots[pending[found]] = (
                self._ranks[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
            word_offset = word_offset + n_words
        return slots
