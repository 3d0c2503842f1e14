"""Alignment post-processing: read groups, coordinate sorting, CIGAR blocks and duplicate marking.

These operators expect one row per read; apply ``deduplicate_reads`` first if the input has duplicate rows.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.alignments import (
    CIGAR_OPERATIONS,
    REFERENCE_END,
    IS_MAPPED,
    consumes_reference,
    is_aligned,
)
from exospark.functions.arrays import Ragged, make_arrow_udf
from exospark.functions.contigs import CANONICAL_CONTIGS, contig_rank
from exospark.functions.expressions import (
    with_sql_columns,
    with_sql_columns_once,
    aggregate_by,
)
from exospark.functions.sequences import PHRED_OFFSET
from exospark.operators.ordering import number_rows
from exospark.runtime import prepare_lookup

PAIR_KEY = ("sample_id", "read_name")
READ_KEY = (*PAIR_KEY, "mate")
FRAGMENT_KEY = ("sample_id", "contig", "outer_start", "outer_end")

_HAS_POSITION = "contig IS NOT NULL AND pos IS NOT NULL"

CONTIG_RANK = contig_rank(ordered=CANONICAL_CONTIGS)

# Coordinate sort keys. Unmapped reads sort at their mate's position if they carry it, and last otherwise.
COORDINATE_ORDER = (
    f"IF({_HAS_POSITION}, {CONTIG_RANK}, 1000)",
    f"IF({_HAS_POSITION}, contig, NULL)",
    f"IF({_HAS_POSITION}, pos, NULL)",
    "read_name",
    "mate",
)


def deduplicate_reads(alignments: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of the read key and ``columns`` (all by default), so only those are scanned and shuffled."""
    return (
        alignments.select(*READ_KEY, *columns) if columns else alignments
    ).distinct()


def deduplicate_reads_by_pair(alignments: DataFrame) -> DataFrame:
    """Repartition by read pair and deduplicate, so ``mark_duplicates`` does not shuffle the bases again."""
    return deduplicate_reads(alignments.repartition(*PAIR_KEY))


def with_read_group(alignments: DataFrame) -> DataFrame:
    """Set each read's ``read_group`` to its sample id."""
    return with_sql_columns(alignments, read_group="sample_id")


def sort_alignments(alignments: DataFrame) -> DataFrame:
    """Add ``sort_no``, each read's 1-based row number in coordinate order within its sample."""
    numbered = number_rows(alignments, ["sample_id"], COORDINATE_ORDER)
    return numbered.withColumnRenamed("row_no", "sort_no").drop("n_rows")


def with_span(alignments: DataFrame) -> DataFrame:
    """Add ``genome_start`` and ``genome_end``, which are null for unmapped reads."""
    return with_sql_columns(
        alignments,
        genome_start=f"IF({IS_MAPPED}, pos - 1, NULL)",
        genome_end=f"IF({IS_MAPPED}, {REFERENCE_END}, NULL)",
    )


def find_out_of_bounds_reads(
    alignments: DataFrame, contig_lengths: DataFrame
) -> DataFrame:
    """Return mapped reads on unknown contigs or outside contig bounds, which indicate an assembly mismatch."""
    spans = with_span(alignments.where(IS_MAPPED)).select(
        *READ_KEY, "contig", "genome_start", "genome_end"
    )
    spans_with_lengths = spans.join(prepare_lookup(contig_lengths), "contig", "left")
    return spans_with_lengths.where(
        "length IS NULL OR genome_start < 0 OR genome_end > length"
    )


def aligned_blocks(alignments: DataFrame) -> DataFrame:
    """Explode mapped reads into one row per CIGAR operation.

    Adds op_no, op, op_length, read_start, genome_start, genome_end, covers and after_aligned.
    """
    operations = alignments.where(IS_MAPPED).selectExpr(
        "*", f"posexplode({CIGAR_OPERATIONS}) AS (place, block)"
    )
    return operations.selectExpr(
        *alignments.columns,
        "place + 1 AS op_no",
        "block.*",
        f"block.genome_start + IF({consumes_reference('block.op')}, block.op_length, 0) AS genome_end",
        f"{is_aligned('block.op')} AS covers",
    )


def covered_blocks(alignments: DataFrame) -> DataFrame:
    """Return the CIGAR blocks that align at least one read base to the reference."""
    return aligned_blocks(alignments).where("covers AND op_length > 0")


def aggregate_fragments(alignments: DataFrame, **aggregates: str) -> DataFrame:
    """Return half-open outer coordinates and ``aggregates`` for each pair with both mates mapped to the same contig."""
    reads = with_sql_columns(alignments.where(IS_MAPPED), read_end=REFERENCE_END)
    pairs = aggregate_by(
        reads,
        [*PAIR_KEY, "contig"],
        n_mates="count(*)",
        outer_start="min(pos) - 1",
        outer_end="max(read_end)",
        **aggregates,
    )
    return pairs.where("n_mates = 2").drop("n_mates")


def _sum_base_qualities(column: pa.Array) -> pa.Array:
    quals = Ragged(column)
    return pa.array(quals.sums(quals.values) - PHRED_OFFSET * quals.lengths)


def mark_duplicates(alignments: DataFrame) -> DataFrame:
    """Add ``is_duplicate``, true for all but the best of a sample's pairs with equal outer coordinates.

    The best pair has the highest summed mapq, then the highest summed base quality, then the smallest name. It
    is selected by a ``min`` with map-side partial aggregation and joined back on read name, so a heavily duplicated
    fragment does not cause skew. Reads without both mates mapped to the same contig are never marked.
    """
    # Block predicate pushdown so this branch reuses any upstream shuffle together with the join below.
    shared_reads = with_sql_columns_once(
        alignments,
        **{name: name for name in (*PAIR_KEY, "flag", "contig", "pos", "cigar")},
    )
    scored_reads = shared_reads.where(IS_MAPPED).withColumn(
        "base_quality", make_arrow_udf(_sum_base_qualities, "bigint")("qual")
    )
    pairs = aggregate_fragments(
        scored_reads, mapq="sum(mapq)", base_quality="sum(base_quality)"
    )
    best_pairs = aggregate_by(
        pairs,
        FRAGMENT_KEY,
        read_name="min(struct(-mapq, -base_quality, read_name)).read_name",
    )
    flagged_reads = alignments.join(
        best_pairs.selectExpr(*PAIR_KEY, "true AS is_best"), list(PAIR_KEY), "left"
    )
    in_mapped_pair = (
        f"count_if({IS_MAPPED}) OVER (PARTITION BY sample_id, read_name, contig) = 2"
    )
    return flagged_reads.selectExpr(
        *alignments.columns, f"{in_mapped_pair} AND is_best IS NULL AS is_duplicate"
    )


def remove_duplicates(alignments: DataFrame) -> DataFrame:
    """Drop the reads flagged by ``mark_duplicates``."""
    return mark_duplicates(alignments).where("NOT is_duplicate").drop("is_duplicate")
