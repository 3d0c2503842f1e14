"""Read pair cleaning: validation, then contaminant, read-through and quality trimming, then a length filter.

Every step is a narrow transformation, so the pipeline needs no shuffle. Steps preserve all other columns and
add trimming metrics, which the reports aggregate.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.arrays import (
    BASE_CODES,
    Ragged,
    find_max_subarrays,
    pack_windows,
    places,
    find_run_starts,
    to_struct_array,
    make_arrow_udf,
)
from exospark.functions.expressions import with_sql_columns
from exospark.functions.sequences import PHRED_OFFSET
from exospark.operators.contaminants import ContaminantScreen, KmerRule

MATES = (1, 2)
PAIR_COLUMNS = ("sample_id", "read_name", "seq1", "qual1", "seq2", "qual2")
PAIR_BASES = "(octet_length(seq1) + octet_length(seq2))"

_STATUS = """CASE
    WHEN '' IN (nvl(seq1, ''), nvl(qual1, ''), nvl(seq2, ''), nvl(qual2, '')) THEN 'missing'
    WHEN length(seq1) != length(qual1) OR length(seq2) != length(qual2) THEN 'length'
    WHEN seq1 || seq2 NOT RLIKE r'^[ACGTNacgtn]*+\\z' THEN 'bad_base'
    WHEN qual1 || qual2 NOT RLIKE r'^[!-~]*+\\z' THEN 'bad_quality'
    ELSE 'valid' END"""

# One-hot encode the bases, with N as zero, so the popcount of two ANDed words is their number of matching bases.
_BASE_BITS = np.array([1, 2, 4, 8, 0], np.uint8)[BASE_CODES]
_COMPLEMENT_BITS = np.array([8, 4, 2, 1, 0], np.uint8)[BASE_CODES]
_BASES_PER_WORD = 16


@dataclass(frozen=True)
class TrimSettings:
    """Parameters for the trimming pipeline."""

    kmers: KmerRule = KmerRule()
    min_overlap: int = 8
    max_overlap_mismatch_percent: int = 5
    quality: int = 25
    min_length: int = 80


def validate_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``status``: 'valid', or the first of 'missing', 'length', 'bad_base' and 'bad_quality' that applies."""
    return with_sql_columns(pairs, status=_STATUS)


def select_valid_pairs(validated: DataFrame) -> DataFrame:
    """Return the pairs that passed ``validate_pairs``, with their bases uppercased."""
    return with_sql_columns(
        validated.where("status = 'valid'").drop("status"),
        seq1="upper(seq1)",
        seq2="upper(seq2)",
    )


def select_invalid_pairs(validated: DataFrame) -> DataFrame:
    """Return the pairs that failed ``validate_pairs``, unmodified and with their status."""
    return validated.where("status != 'valid'")


def explode_mates(
    pairs: DataFrame, *passthrough_columns: str, **fields: str
) -> DataFrame:
    """Explode pairs to one row per read, adding ``mate``. ``#`` in a field expression stands for the mate number."""
    mate_structs = [
        f"struct({mate} AS mate, {', '.join(f'{sql} AS {name}' for name, sql in fields.items())})".replace(
            "#", str(mate)
        )
        for mate in MATES
    ]
    return pairs.selectExpr(
        *passthrough_columns, f"inline(array({', '.join(mate_structs)}))"
    )


def _build_trim_exprs(offset_expr: str, length_expr: str) -> dict[str, str]:
    """Build expressions that trim each mate's bases and qualities together; ``#`` stands for the mate number."""
    return {
        f"{field}{mate}": f"substring({field}#, {offset_expr} + 1, {length_expr})".replace(
            "#", str(mate)
        )
        for mate in MATES
        for field in ("seq", "qual")
    }


def trim_adapters(pairs: DataFrame, screen: ContaminantScreen) -> DataFrame:
    """Trim each read from its leftmost contaminant to its 3' end; adds contaminant1/2 and adapter_cut1/2."""
    metrics = {f"contaminant{mate}": f"match{mate}.contaminant" for mate in MATES}
    metrics |= {
        f"adapter_cut{mate}": f"octet_length(seq{mate}) - match{mate}.clean"
        for mate in MATES
    }
    return with_sql_columns(
        screen.find(pairs), **metrics, **_build_trim_exprs("0", "match#.clean")
    ).drop("match1", "match2")


def _find_best_overlaps(
    min_overlap: int, max_percent: int, first: pa.Array, second: pa.Array
) -> pa.StructArray:
    """Find each pair's best insert size, comparing 16 bases at a time and pruning sizes with too many mismatches."""
    reads1, reads2 = Ragged(first), Ragged(second)
    forward = pack_windows(_BASE_BITS.take(reads1.values), 4)
    revcomp = pack_windows(_COMPLEMENT_BITS.take(reads2.values[::-1]), 4)

    n_sizes = np.maximum(
        np.minimum(reads1.lengths, reads2.lengths) - min_overlap + 1, 0
    )
    rows = np.repeat(np.arange(len(first)), n_sizes)
    sizes = places(n_sizes) + min_overlap
    mismatches = np.zeros(len(rows), np.int64)
    offset = 0
    valid_overlaps = [np.empty((3, 0), np.int64)]
    while len(rows):
        width = np.minimum(sizes - offset, _BASES_PER_WORD)
        match_bits = (
            forward[reads1.starts[rows] + offset]
            & revcomp[len(revcomp) + offset - reads2.starts[rows] - sizes]
        )
        mismatches += width - np.bitwise_count(
            match_bits >> (64 - 4 * width).view(np.uint64)
        )
        offset += _BASES_PER_WORD
        within_limit = np.flatnonzero(100 * mismatches <= max_percent * sizes)
        candidates = np.stack(
            [rows[within_limit], sizes[within_limit], mismatches[within_limit]]
        )
        valid_overlaps.append(candidates[:, candidates[1] <= offset])
        rows, sizes, mismatches = candidates[:, candidates[1] > offset]

    rows, sizes, mismatches = np.hstack(valid_overlaps)
    sort_order = np.lexsort((-sizes, mismatches / sizes, rows))
    best_indices = sort_order[find_run_starts(rows[sort_order])]
    overlaps = np.zeros((2, len(first)), np.int32)
    overlaps[:, rows[best_indices]] = sizes[best_indices], mismatches[best_indices]
    null_mask = overlaps[0] == 0
    return to_struct_array(
        size=pa.array(overlaps[0], mask=null_mask),
        mismatches=pa.array(overlaps[1], mask=null_mask),
    )


def trim_by_overlap(
    pairs: DataFrame, min_overlap: int = 8, max_mismatch_percent: int = 5
) -> DataFrame:
    """Trim both mates to the insert where they overlap end to end; adds insert_size and overlap_mismatches.

    Selects the insert size with the lowest mismatch rate, preferring the longest on ties. N is always a mismatch.
    """
    overlap_udf = make_arrow_udf(
        partial(_find_best_overlaps, max(min_overlap, 1), max_mismatch_percent),
        "size int, mismatches int",
    )
    return with_sql_columns(
        pairs.withColumn("overlap", overlap_udf("seq1", "seq2")),
        insert_size="overlap.size",
        overlap_mismatches="overlap.mismatches",
        **_build_trim_exprs("0", "coalesce(overlap.size, octet_length(seq#))"),
    ).drop("overlap")


def _find_quality_trim_bounds(quality: int, column: pa.Array) -> pa.StructArray:
    # Store error rates as integers scaled by 1e9, so that ties between segments are exact.
    error_rates = np.rint(
        10 ** (9 - np.maximum(np.arange(256) - PHRED_OFFSET, 0) / 10)
    ).astype(np.int64)
    reads = Ragged(column)
    offsets, lengths, _ = find_max_subarrays(
        (error_rates[quality + PHRED_OFFSET] - error_rates).take(reads.values),
        reads.lengths,
    )
    return to_struct_array(skip=offsets.astype(np.int32), keep=lengths.astype(np.int32))


def trim_quality(pairs: DataFrame, quality: int = 25) -> DataFrame:
    """Trim both ends of each read to its highest-scoring segment; adds left_cut1/2.

    A base's score is the error rate at ``quality`` minus its own, so isolated low-quality bases can be retained.
    """
    bounds_udf = make_arrow_udf(
        partial(_find_quality_trim_bounds, quality), "skip int, keep int"
    )
    return with_sql_columns(
        pairs.withColumns({f"best{mate}": bounds_udf(f"qual{mate}") for mate in MATES}),
        **{f"left_cut{mate}": f"best{mate}.skip" for mate in MATES},
        **_build_trim_exprs("best#.skip", "best#.keep"),
    ).drop("best1", "best2")


def mark_pair_length(pairs: DataFrame, min_length: int = 80) -> DataFrame:
    """Add ``pair_kept``, which is false if either mate is shorter than ``min_length``."""
    return with_sql_columns(
        pairs,
        pair_kept=f"least(octet_length(seq1), octet_length(seq2)) >= {min_length}",
    )


def trim_pairs(
    pairs: DataFrame, screen: ContaminantScreen, settings: TrimSettings = TrimSettings()
) -> DataFrame:
    """Run the trimming pipeline on valid pairs, recording base counts at each step without dropping any pairs.

    Adds bases_in, bases_after_adapter, bases_after_overlap, bases_left and pair_kept to the steps' own columns.
    """
    pairs = with_sql_columns(pairs, bases_in=PAIR_BASES)
    pairs = with_sql_columns(
        trim_adapters(pairs, screen), bases_after_adapter=PAIR_BASES
    )
    pairs = trim_by_overlap(
        pairs, settings.min_overlap, settings.max_overlap_mismatch_percent
    )
    pairs = trim_quality(
        with_sql_columns(pairs, bases_after_overlap=PAIR_BASES), settings.quality
    )
    return mark_pair_length(
        with_sql_columns(pairs, bases_left=PAIR_BASES), settings.min_length
    )


def validate_and_trim_pairs(
    pairs: DataFrame, screen: ContaminantScreen, settings: TrimSettings = TrimSettings()
) -> DataFrame:
    """Apply ``validate_pairs`` and ``trim_pairs`` in one pass over raw pairs.

    Invalid pairs pass through the pipeline as empty reads, with their original values preserved in ``refused``.
    """
    fields = PAIR_COLUMNS[2:]
    normalized_exprs = {
        name: f"upper({name})" if name.startswith("seq") else name for name in fields
    }
    sanitized = with_sql_columns(
        validate_pairs(pairs),
        refused=f"IF(status = 'valid', NULL, struct({', '.join(fields)}))",
        **{
            name: f"IF(status = 'valid', {expr}, '')"
            for name, expr in normalized_exprs.items()
        },
    )
    return with_sql_columns(
        trim_pairs(sanitized, screen, settings),
        pair_kept="pair_kept AND status = 'valid'",
    )


def select_rejected_pairs(trimmed: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the invalid pairs from ``validate_and_trim_pairs``, with their original values and status."""
    return select_invalid_pairs(trimmed).select(
        *PAIR_COLUMNS[:2], "refused.*", *passthrough_columns, "status"
    )


def select_passing_pairs(trimmed: DataFrame) -> DataFrame:
    """Return the pairs from ``trim_pairs`` that pass the length filter, without the metric columns."""
    return trimmed.where("pair_kept").select(*PAIR_COLUMNS)
