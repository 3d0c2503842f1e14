"""Spaced seed masks for finding overlaps with substitutions, and seed hashing for token arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from exospark.functions.expressions import with_sql_columns_once, text

# Code point ranges of scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)
_UNSPACED = "".join(
    rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in _UNSPACED_RANGES
)
_LETTER = r"\p{L}\p{M}\p{N}"
TOKENS_EXPR = f"regexp_extract_all(lower(text), {text(f'[a-z[{_LETTER}&&[^{_UNSPACED}]]]+|[{_LETTER}]')}, 0)"


def _match_positions(mask: str) -> list[int]:
    return [pos for pos, symbol in enumerate(mask) if symbol == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds and the spaced seed masks used to find matches.

    ``window`` consecutive tokens of an item and of a document overlap if they differ in at most ``substitutions``
    positions. A mask hashes the tokens at its ``1`` positions and ignores those at its ``0`` positions. The masks must
    be lossless: for any set of substituted positions, at least one mask fits in the window with no ``1`` on a
    substitution (Burkhardt and Kärkkäinen 2003).

    An item shorter than the window must match over its full length, with proportionally fewer substitutions (rounded
    down). An item shorter than ``min_item_tokens`` may be a common phrase, so its matches are reported but do not mark
    a document as contaminated.
    """

    window: int = 13
    substitutions: int = 2
    masks: Sequence[str] = ("1111111", "111010111", "111000010111")
    min_item_tokens: int = 5

    def __post_init__(self):
        placements = [
            {shift + pos for pos in _match_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(substituted) for positions in placements):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {substituted}."
                )

    def _n_parts(self, width: int) -> int:
        """Return how many parts to split a window into so that at least one has no substitutions."""
        return self.substitutions * width // self.window + 1

    def masks_for(self, width: int) -> Sequence[str]:
        """Return lossless masks for a full window or a shorter item."""
        return (
            self.masks
            if width == self.window
            else ["1" * (width // self._n_parts(width))]
        )

    def extensions(self, mask: str, width: int) -> set[tuple[int, ...]]:
        """Return groups of extra match positions that make a mask more selective while keeping it lossless.

        Positions are offsets from the start of the mask. For each placement of the mask, the window's remaining tokens
        are assigned round-robin to parts, at least one of which has no substitutions. Interleaving them prevents a
        phrase shared by many items from filling an entire part.
        """
        positions = set(_match_positions(mask))
        n_parts = self._n_parts(width)
        unused_offsets = (
            sorted(set(range(-shift, width - shift)) - positions)
            for shift in range(width - len(mask) + 1)
        )
        return {
            tuple(offsets[part::n_parts])
            for offsets in unused_offsets
            for part in range(n_parts)
        }


def with_token_hashes(tokens_df: DataFrame) -> DataFrame:
    """Add a ``hashes`` column with the hash of each element of ``tokens``."""
    return with_sql_columns_once(
        tokens_df, hashes="transform(tokens, token -> xxhash64(token))"
    )


def generate_seeds(
    tokens_df: DataFrame, masks: Sequence[str], *columns: str
) -> DataFrame:
    """Return ``columns``, ``at``, ``mask`` (its index) and ``seed`` for each mask at each position where it fits."""
    stack_args = ", ".join(
        f"{mask_idx}, IF(at + {len(mask)} <= size(hashes),"
        f" xxhash64({mask_idx}, {', '.join(f'hashes[at + {i}]' for i in _match_positions(mask))}), NULL)"
        for mask_idx, mask in enumerate(masks)
    )
    positions_df = with_token_hashes(tokens_df).selectExpr(
        "*", "posexplode(hashes) AS (at, hash)"
    )
    return positions_df.selectExpr(
        *columns, "at", f"stack({len(masks)}, {stack_args}) AS (mask, seed)"
    ).where("seed IS NOT NULL")


def extend_seeds(
    seeds_df: DataFrame, extensions: dict[str, set[tuple[int, ...]]], *columns: str
) -> DataFrame:
    """Return ``columns`` and an extended ``seed`` for each extension that is within bounds.

    ``seeds_df`` is the output of ``generate_seeds`` and must include ``hashes``. ``extensions`` is keyed by the SQL
    condition that selects the rows each set of extensions applies to.
    """

    def to_sql_literal(offsets: set[tuple[int, ...]]) -> str:
        return f"from_json('{sorted(map(list, offsets))}', 'array<array<int>>')"

    cases = " ".join(
        f"WHEN {condition} THEN {to_sql_literal(offsets)}"
        for condition, offsets in extensions.items()
    )
    return (
        seeds_df.selectExpr("*", f"explode(CASE {cases} END) AS offsets")
        .where("forall(offsets, offset -> at + offset BETWEEN 0 AND size(hashes) - 1)")
        .selectExpr(
            *columns,
            "xxhash64(seed, offsets, transform(offsets, offset -> get(hashes, at + offset))) AS seed",
        )
    )
