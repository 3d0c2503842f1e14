"""Compare read bases with the reference to build evidence for variant calling, recalibration and error reports.

Reads are split into *segments*, ungapped intervals within one genome window, and shuffled as strings. They are
exploded to one row per base only after the joins, and mostly only at mismatches. Read depth is highly skewed, so
the joins are plain equi-joins that adaptive query execution can split, and all counts are pre-aggregated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.alignments import IS_REVERSE
from exospark.functions.arrays import (
    BASE_CODES,
    INVALID_BASE_CODE,
    Ragged,
    slice_batches,
    find_run_starts,
    matrix_to_strings,
)
from exospark.functions.expressions import (
    bins,
    with_sql_columns,
    with_sql_columns_once,
    aggregate_by,
)
from exospark.functions.sequences import BASES, PHRED_OFFSET, is_base, decode_phred
from exospark.operators.alignments import aligned_blocks, covered_blocks
from exospark.operators.genome import WINDOW_SIZE, genome_windows

SITE_KEY = ("sample_id", "contig", "pos")

# Join keys for segments and sites; only those present in the sites are used. Only a read store salts windows by lane.
WINDOW_KEY = ("sample_id", "contig", "window_no", "lane")

# Alignment columns required to build evidence, in addition to the read key.
EVIDENCE_COLUMNS = ("flag", "contig", "pos", "mapq", "cigar", "seq", "qual")

# Segments are compared with the reference in words of this many bases; only mismatching words are exploded further.
_WORD_SIZE = 12

# A partial pileup holds one window's counts for a batch of segments. A cell's slot is the flat index of
# (window offset, read base, reference base).
_PILEUP_KEY = ("sample_id", "contig", "window_no")
_PILEUP_CELL_DTYPE = np.dtype(
    [("slot", "<i2"), ("n", "<i2"), ("n_reverse", "<i2"), ("quality", "<i4")]
)
_SLOT_SHAPE = (WINDOW_SIZE, len(BASES), len(BASES))
_N_SLOTS = WINDOW_SIZE * len(BASES) ** 2


@dataclass(frozen=True)
class EvidenceThresholds:
    """Minimum mapping quality and base quality required to count as evidence."""

    min_mapq: int = 20
    min_quality: int = 10


def segments(alignments: DataFrame) -> DataFrame:
    """Split the aligned blocks of all mapped reads at window boundaries.

    Adds window_no, ``start`` on the genome and ``offset`` in the read (both 0-based), size, bases, quals,
    read_length and reverse.
    """
    read_segments = covered_blocks(alignments).selectExpr(
        "*", f"explode({bins('genome_start', 'genome_end', WINDOW_SIZE)}) AS window_no"
    )
    start = f"greatest(genome_start, window_no * {WINDOW_SIZE})"
    read_segments = with_sql_columns(
        read_segments,
        start=start,
        offset=f"int(read_start + {start} - genome_start)",
        size=f"int(least(genome_end, (window_no + 1) * {WINDOW_SIZE}) - {start})",
    )
    return with_sql_columns(
        read_segments,
        bases="substring(binary(seq), offset + 1, size)",
        quals=(
            "substring(binary(qual), offset + 1, size)"
            if "qual" in alignments.columns
            else "binary(NULL)"
        ),
        read_length="octet_length(seq)",
        reverse=IS_REVERSE,
    )


def slice_genome_bases(intervals: DataFrame) -> DataFrame:
    """Replace ``window_bases`` with the ``genome_bases`` each interval covers, padded with N beyond the reference."""
    ref_slice = (
        f"substring(binary(window_bases), start - window_no * {WINDOW_SIZE} + 1, size)"
    )
    padded = f"rpad(nvl({ref_slice}, binary('')), size, binary('N'))"
    return with_sql_columns(intervals, genome_bases=padded).drop("window_bases")


def with_genome_bases(
    intervals: DataFrame, genome: DataFrame, hot: bool = True
) -> DataFrame:
    """Add ``genome_bases`` to intervals (contig, window_no, start, size) that each lie within one window.

    Pass ``hot=False`` for distinct sites or exons, which unlike reads are not skewed; see ``genome_windows``.
    """
    return slice_genome_bases(
        intervals.join(genome_windows(genome, hot), ["contig", "window_no"], "left")
    )


def compact_segments(read_segments: DataFrame, *columns: str) -> DataFrame:
    """Select the segment columns needed for calling and recalibration, plus ``columns``.

    ``lead_in`` is the base sequenced immediately before the segment.
    """
    return read_segments.selectExpr(
        *"sample_id mate mapq reverse read_length contig window_no start offset size bases quals".split(),
        "substring('N' || seq || 'N', IF(reverse, offset + size + 2, offset + 1), 1) AS lead_in",
        *columns,
    )


def build_reference_segments(alignments: DataFrame, genome: DataFrame) -> DataFrame:
    """Return ``compact_segments`` with their reference bases. Jobs that reuse them persist them in a read store."""
    return with_genome_bases(compact_segments(segments(alignments)), genome)


def _extract_base_at_offset(read_segments: DataFrame) -> DataFrame:
    """Add pos, read_offset, base and quality for the base at the 1-based offset ``place`` in each segment."""
    return with_sql_columns(
        read_segments,
        pos="start + place",
        read_offset="offset + place - 1",
        base="string(substring(bases, place, 1))",
        quality=decode_phred("string(substring(quals, place, 1))"),
    )


def find_mismatched_bases(reference_segments: DataFrame) -> DataFrame:
    """Return one row per base in ``with_genome_bases`` segments that differs from the reference or is N."""

    def has_mismatch(read: str, genome: str) -> str:
        return f"{read} != {genome} OR contains(string({read}), 'N')"

    candidate_positions = (
        with_sql_columns_once(
            reference_segments, bases="bases", genome_bases="genome_bases"
        )
        .where(has_mismatch("bases", "genome_bases"))
        .selectExpr("*", f"explode(sequence(1, size, {_WORD_SIZE})) AS word")
        .where(
            has_mismatch(
                f"substring(bases, word, {_WORD_SIZE})",
                f"substring(genome_bases, word, {_WORD_SIZE})",
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence(word, least(word + {_WORD_SIZE - 1}, size))) AS place",
        )
    )
    bases = with_sql_columns(
        _extract_base_at_offset(candidate_positions),
        ref="string(substring(genome_bases, place, 1))",
    )
    return bases.where("base != ref OR base = 'N'")


def _is_evidence(rule: EvidenceThresholds) -> str:
    return f"quality >= {rule.min_quality} AND {is_base('base')} AND {is_base('ref')}"


def filter_by_mapping_quality(
    alignments: DataFrame, rule: EvidenceThresholds
) -> DataFrame:
    """Keep the reads or segments that meet the minimum mapping quality."""
    return alignments.where(f"mapq >= {rule.min_mapq}")


def mismatch_evidence(
    reference_segments: DataFrame, rule: EvidenceThresholds = EvidenceThresholds()
) -> DataFrame:
    """Return one row per non-reference evidence base in the output of ``build_reference_segments``."""
    return find_mismatched_bases(
        filter_by_mapping_quality(reference_segments, rule)
    ).where(_is_evidence(rule))


def assign_site_windows(sites: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the sites with their ``window_no``, and the keys for joining them to segments."""
    windowed = (
        sites
        if "window_no" in sites.columns
        else with_sql_columns(sites, window_no=f"(pos - 1) DIV {WINDOW_SIZE}")
    )
    return windowed, [key for key in WINDOW_KEY if key in windowed.columns]


def _join_segments_to_sites(read_segments: DataFrame, sites: DataFrame) -> DataFrame:
    """Join segments to the sites they cover, per sample if the sites have ``sample_id``, and add the offset ``place``."""
    joined = read_segments.drop("pos").join(*assign_site_windows(sites))
    return with_sql_columns(
        joined.where("pos > start AND pos <= start + size"), place="int(pos - start)"
    )


def get_site_evidence(
    read_segments: DataFrame,
    sites: DataFrame,
    rule: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Return one row per evidence base at the given distinct sites (contig, pos, ref and optionally sample_id)."""
    return _extract_base_at_offset(
        _join_segments_to_sites(filter_by_mapping_quality(read_segments, rule), sites)
    ).where(_is_evidence(rule))


def _compute_partial_pileups(
    min_quality: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count bases in each batch of sorted segments, using a single coordinate axis with uncovered gaps removed."""
    for batch in slice_batches(batches, 2048):
        reads = Ragged(batch["bases"])
        starts = batch["start"].to_numpy()
        key_codes = [
            batch[name].dictionary_encode().indices.to_numpy()
            for name in ("sample_id", "contig")
        ]
        group_ids = np.cumsum(np.diff(key_codes, prepend=0).any(axis=0))
        axis_starts = starts + (group_ids << 40)
        prev_max_ends = np.concatenate(
            [[0], np.maximum.accumulate(axis_starts + reads.lengths)[:-1]]
        )
        axis_starts -= np.cumsum(np.maximum(axis_starts - prev_max_ends, 0))

        bases = BASE_CODES.take(reads.values)
        refs = Ragged(batch["genome_bases"]).values
        quals = Ragged(batch["quals"]).values - PHRED_OFFSET
        valid_idx = np.flatnonzero(
            (quals >= min_quality)
            & ((bases | BASE_CODES.take(refs)) < INVALID_BASE_CODE)
        )
        rows = reads.expand(np.arange(len(batch)))[valid_idx]
        cell_ids = ((axis_starts - reads.starts)[rows] + valid_idx) * len(
            BASES
        ) + bases[valid_idx]
        representatives = np.full(cell_ids.max(initial=-1) + 1, -1)
        representatives[cell_ids] = np.arange(len(cell_ids))
        observed_cells = np.flatnonzero(representatives >= 0)
        cell_rows = rows[representatives[observed_cells]]
        base_idx = valid_idx[representatives[observed_cells]]
        is_reverse = batch["reverse"].to_numpy(zero_copy_only=False)[rows]
        window_nos, offsets = np.divmod(
            starts[cell_rows] + base_idx - reads.starts[cell_rows], WINDOW_SIZE
        )
        cells = np.empty(len(observed_cells), _PILEUP_CELL_DTYPE)
        cells["slot"] = np.ravel_multi_index(
            (offsets, bases[base_idx], BASE_CODES.take(refs[base_idx])), _SLOT_SHAPE
        )
        for name, weights in (
            ("n", None),
            ("n_reverse", is_reverse),
            ("quality", quals[valid_idx]),
        ):
            cells[name] = np.bincount(cell_ids, weights)[observed_cells]
        run_starts = find_run_starts(group_ids[cell_rows] << 40 | window_nos)
        yield pa.record_batch(
            {
                "sample_id": batch["sample_id"].take(cell_rows[run_starts]),
                "contig": batch["contig"].take(cell_rows[run_starts]),
                "window_no": window_nos[run_starts],
                "cells": pa.array(
                    [
                        window_cells.tobytes()
                        for window_cells in np.split(cells, run_starts)[1:]
                    ],
                    pa.binary(),
                ),
            }
        )


def _build_pileup_batch(
    windows: pa.RecordBatch, slots: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    window, offset, base, ref = np.unravel_index(slots, (len(windows), *_SLOT_SHAPE))
    alphabet = np.frombuffer(BASES.encode(), np.uint8)[:, None]
    n, n_reverse, quality = sums
    return pa.record_batch(
        {
            "sample_id": windows["sample_id"].take(window),
            "contig": windows["contig"].take(window),
            "pos": windows["window_no"].to_numpy()[window] * WINDOW_SIZE + offset + 1,
            "base": matrix_to_strings(alphabet[base]),
            "ref": matrix_to_strings(alphabet[ref]),
            "n_forward": n - n_reverse,
            "n_reverse": n_reverse,
            "sum_quality": quality,
        }
    )


def _merge_partial_pileups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge partial pileups sorted by window. Only the last window's sums are buffered between batches."""
    last_window = None
    pending_slots = np.empty(0, np.int64)
    pending_sums = np.empty((3, 0), np.int64)
    for batch in slice_batches(batches, 128):
        windows = batch.select(_PILEUP_KEY)
        windows = pa.concat_batches(
            [windows[:1] if last_window is None else last_window, windows]
        )
        key_codes = [
            column.dictionary_encode().indices.to_numpy() for column in windows.columns
        ]
        is_new_window = np.diff(key_codes, prepend=-1).any(axis=0)
        windows, partial_pileups = windows.filter(pa.array(is_new_window)), Ragged(
            batch["cells"]
        )

        cells = partial_pileups.values.view(_PILEUP_CELL_DTYPE)
        slots = (
            np.repeat(
                np.cumsum(is_new_window)[1:] - 1,
                partial_pileups.lengths // _PILEUP_CELL_DTYPE.itemsize,
            )
            * _N_SLOTS
            + cells["slot"]
        )
        slots = np.concatenate([pending_slots, slots])
        order = np.argsort(slots, kind="stable")
        run_starts = find_run_starts(slots[order])
        counts = np.hstack(
            [pending_sums, [cells[name] for name in _PILEUP_CELL_DTYPE.names[1:]]]
        )
        slots = slots[order[run_starts]]
        sums = np.add.reduceat(counts.take(order, axis=1), run_starts, axis=1)

        n_complete = np.searchsorted(slots, (len(windows) - 1) * _N_SLOTS)
        yield _build_pileup_batch(windows, slots[:n_complete], sums[:, :n_complete])
        last_window = windows[len(windows) - 1 :]
        pending_slots = slots[n_complete:] % _N_SLOTS
        pending_sums = sums[:, n_complete:]
    if last_window is not None:
        yield _build_pileup_batch(last_window, pending_slots, pending_sums)


def pileup(
    alignments: DataFrame,
    genome: DataFrame,
    rule: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Aggregate evidence by sample, position and base, returning the reference base, strand counts and summed quality."""
    return compute_segment_pileup(build_reference_segments(alignments, genome), rule)


def compute_segment_pileup(
    reference_segments: DataFrame, rule: EvidenceThresholds = EvidenceThresholds()
) -> DataFrame:
    """Compute the ``pileup`` from the output of ``build_reference_segments``.

    Each task pre-aggregates its own segments and shuffles one packed row per window and batch. These are combined in
    a sorted streaming merge, so no task holds all of its positions in memory.
    """
    partial_pileups = (
        filter_by_mapping_quality(reference_segments, rule)
        .select(
            "sample_id", "contig", "start", "reverse", "bases", "quals", "genome_bases"
        )
        .sortWithinPartitions("sample_id", "contig", "start")
        .mapInArrow(
            partial(_compute_partial_pileups, rule.min_quality),
            "sample_id string, contig string, window_no bigint, cells binary",
        )
    )
    return (
        partial_pileups.repartition(*_PILEUP_KEY)
        .sortWithinPartitions(*_PILEUP_KEY)
        .mapInArrow(
            _merge_partial_pileups,
            """sample_id string, contig string, pos bigint, base string, ref string,
            n_forward bigint, n_reverse bigint, sum_quality bigint""",
        )
    )


def indel_evidence(
    alignments: DataFrame,
    genome: DataFrame,
    rule: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Extract CIGAR insertions and deletions as VCF alleles anchored on the preceding aligned base.

    ``n_support`` counts the sample's reads that support the indel, and ``n_covering`` those that cover the anchor.
    Alleles keep the aligner's position and are not left-aligned.
    """
    reads = filter_by_mapping_quality(alignments, rule)
    indel_blocks = aligned_blocks(reads.where("cigar RLIKE '[ID]'")).where(
        "op IN ('I', 'D') AND after_aligned"
    )
    indel_blocks = with_sql_columns(
        indel_blocks,
        pos="genome_start",
        inserted="IF(op = 'I', upper(substring(seq, read_start + 1, op_length)), '')",
        ref_end="genome_end",
    )
    indel_key = [*SITE_KEY, "inserted", "ref_end"]
    indels = aggregate_by(indel_blocks, indel_key, n_support="count(*)")

    intervals = indels.selectExpr(
        "*", f"explode({bins('pos - 1', 'ref_end', WINDOW_SIZE)}) AS window_no"
    )
    start = f"greatest(pos - 1, window_no * {WINDOW_SIZE})"
    intervals = with_sql_columns(
        intervals,
        start=start,
        size=f"int(least(ref_end, (window_no + 1) * {WINDOW_SIZE}) - {start})",
    )
    alleles = aggregate_by(
        with_genome_bases(intervals, genome, hot=False),
        [*indel_key, "n_support"],
        ref="array_join(sort_array(collect_list(struct(start, string(genome_bases) AS part))).part, '')",
    )

    anchors = indels.select(*SITE_KEY).distinct()
    coverage = aggregate_by(
        _join_segments_to_sites(segments(reads), anchors),
        SITE_KEY,
        n_covering="count(*)",
    )
    return alleles.join(coverage, list(SITE_KEY), "left").selectExpr(
        *SITE_KEY,
        "ref",
        "left(ref, 1) || inserted AS alt",
        "n_support",
        "nvl(n_covering, 0) AS n_covering",
    )
