"""Predict the effects of insertions and deletions on nearby transcripts.

An allele is a genomic interval and a transcript is a list of intervals labelled by region, so they are matched with an
interval join instead of exploding to one row per base. Only alleles that edit a coding sequence (CDS) are joined to it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exospark.functions.arrays import (
    BASE_CODES,
    INVALID_BASE_CODE,
    Ragged,
    places,
    prefix_sums,
    make_arrow_udf,
)
from exospark.functions.contigs import contig_join_key
from exospark.functions.expressions import (
    bins,
    with_sql_columns,
    with_sql_columns_once,
    concat_distinct,
    string_literals,
)
from exospark.functions.sequences import (
    GENETIC_CODE,
    RESIDUE_LETTERS,
    START_CODON,
    translate_codon,
    reverse_complement,
)
from exospark.operators.effects import (
    ALLELE_KEY,
    EFFECTS_BY_IMPACT,
    FLANK,
    exon_bases,
    with_coding_sequence,
)
from exospark.operators.merging import SITE

_BIN_SIZE = 1 << 14
_CODING = "coding_sequence_variant"
_SPLICE_REGION = "splice_region_variant"
_HIGH_IMPACT_EFFECTS = (*EFFECTS_BY_IMPACT["HIGH"], "frameshift_variant")


def indel_alleles(records: DataFrame) -> DataFrame:
    """Return the distinct non-symbolic alleles (contig, pos, ref, allele) that differ from ref in length."""
    alleles = records.selectExpr(*SITE, "explode(split(alt, ',')) AS allele")
    return alleles.where(
        "length(allele) != length(ref) AND allele RLIKE '^[A-Za-z]+$'"
    ).distinct()


def _common_prefix_length(left: str, right: str) -> str:
    """Build a SQL expression for the length of the common prefix of two strings."""
    first_mismatch = f"array_position(zip_with(split({left}, ''), split({right}, ''), (a, b) -> a = b), false)"
    return f"int(nvl(nullif({first_mismatch}, 0) - 1, least(length({left}), length({right}))))"


def _to_edits(alleles: DataFrame) -> DataFrame:
    """Trim each allele to an edit: ``inserted`` replaces [start, end), and [low, high) is the affected interval."""
    edits = with_sql_columns_once(alleles, lead=_common_prefix_length("ref", "allele"))
    edits = with_sql_columns(
        edits, old="substring(ref, lead + 1)", new="substring(allele, lead + 1)"
    )
    edits = with_sql_columns_once(
        edits, trail=_common_prefix_length("reverse(old)", "reverse(new)")
    ).selectExpr(
        *ALLELE_KEY,
        "pos - 1 + lead AS start",
        "pos - 1 + length(ref) - trail AS end",
        "upper(left(new, length(new) - trail)) AS inserted",
    )
    return with_sql_columns(
        edits,
        low="IF(start < end, start, greatest(start - 1, 0))",
        high="IF(start < end, end, end + 1)",
    )


def _transcript_regions(flank: int) -> str:
    """Build a SQL array of (region, low, high) intervals for a transcript's flanking, exonic and intronic regions."""

    def region_array(*intervals: tuple[str, str, str]) -> str:
        structs = (
            f"('{name}' AS region, {low} AS low, {high} AS high)"
            for name, low, high in intervals
        )
        return f"array({', '.join(structs)})"

    def label_by_strand(
        left: tuple[str, ...], right: tuple[str, ...], five_prime: str, three_prime: str
    ) -> str:
        forward = (five_prime, *left)
        reverse = (five_prime, *right)
        return f"IF(forward, {region_array(forward, (three_prime, *right))}, {region_array(reverse, (three_prime, *left))})"

    start = "exon.exon_start"
    end = "exon.exon_end"
    next_start = "nvl(get(exons, no + 1).exon_start, exon.exon_end)"
    left_utr = (start, f"least({end}, cds_start)")
    right_utr = (f"greatest({start}, cds_start, cds_end)", end)
    utrs = label_by_strand(
        left_utr, right_utr, "5_prime_UTR_variant", "3_prime_UTR_variant"
    )
    coding = region_array(
        (_CODING, f"greatest({start}, cds_start)", f"least({end}, cds_end)")
    )
    non_coding = region_array(("non_coding_transcript_exon_variant", start, end))
    # In introns shorter than four bases, the splice donor takes precedence.
    left_site = end, f"least({end} + 2, {next_start} - IF(forward, 0, 2))"
    right_site = f"greatest({next_start} - 2, {end} + IF(forward, 2, 0))", next_start
    splice_sites = label_by_strand(
        left_site, right_site, "splice_donor_variant", "splice_acceptor_variant"
    )
    other_regions = region_array(
        ("intron_variant", f"{end} + 2", f"{next_start} - 2"),
        (_SPLICE_REGION, start, f"least({start} + IF(no > 0, 3, 0), {end})"),
        (
            _SPLICE_REGION,
            f"greatest({end} - IF(no + 1 < size(exons), 3, 0), {start})",
            end,
        ),
        (_SPLICE_REGION, f"{end} + 2", f"least({end} + 8, {next_start} - 2)"),
        (_SPLICE_REGION, f"greatest({next_start} - 8, {end} + 2)", f"{next_start} - 2"),
    )
    regions = f"IF(cds_start + cds_end IS NULL, {non_coding}, {utrs} || {coding}) || {splice_sites} || {other_regions}"
    flank_bounds = (f"first - {flank}", "first"), ("last", f"last + {flank}")
    flanks = label_by_strand(
        *flank_bounds, "upstream_gene_variant", "downstream_gene_variant"
    )
    return f"filter({flanks} || flatten(transform(exons, (exon, no) -> {regions})), each -> each.low < each.high)"


def _join_overlapping_transcripts(
    edits: DataFrame, transcripts: DataFrame, flank: int
) -> DataFrame:
    """Join edits to overlapping transcripts and list the overlapped regions in ``touched``.

    Each pair is kept only in its first shared bin, to avoid duplicates.
    """
    spans = with_sql_columns(
        transcripts,
        forward="strand != '-'",
        first="exons[0].exon_start",
        last="element_at(exons, -1).exon_end",
    )
    spans = with_sql_columns_once(
        spans, contig_key=contig_join_key(), stretches=_transcript_regions(flank)
    ).drop("contig")
    spans = with_sql_columns(
        spans, bin=f"explode({bins(f'first - {flank}', f'last + {flank}', _BIN_SIZE)})"
    )
    binned_edits = with_sql_columns(
        edits,
        contig_key=contig_join_key(),
        bin=f"explode({bins('low', 'high', _BIN_SIZE)})",
    )
    overlaps = binned_edits.join(spans, ["contig_key", "bin"]).where(
        f"low < last + {flank} AND high > first - {flank} AND bin = greatest(low, first - {flank}) DIV {_BIN_SIZE}"
    )
    overlapping_regions = (
        "filter(stretches, each -> each.low < high AND each.high > low)"
    )
    return with_sql_columns(
        overlaps, touched=f"array_distinct({overlapping_regions}.region)"
    )


def _coding_bases(low: str, high: str) -> str:
    return exon_bases(f"greatest({low}, cds_start)", f"least({high}, cds_end)")


def _coding_edits(overlaps: DataFrame) -> DataFrame:
    """Map edits to strand-aware CDS coordinates: offset (``kept``), deleted length (``removed``), bases ``added``."""
    within_cds = (
        f"{_coding_bases('start - 1', 'start')} + {_coding_bases('end', 'end + 1')} = 2"
    )
    is_coding = f"array_contains(touched, '{_CODING}')"
    exon_no = "nullif(array_position(transform(exons, one -> one.exon_start < high AND one.exon_end > low), true), 0)"
    return with_sql_columns_once(
        overlaps,
        kept=f"IF(forward, {_coding_bases('NULL', 'start')}, {_coding_bases('end', 'NULL')})",
        removed=f"IF({is_coding}, {_coding_bases('start', 'end')}, 0)",
        added=f"IF({is_coding} AND {within_cds}, IF(forward, inserted, {reverse_complement('inserted')}), '')",
        exon_rank=f"IF(forward, {exon_no}, size(exons) + 1 - {exon_no}) || '/' || size(exons)",
        distance="int(nullif(greatest(first - high + 1, low - last + 1, 0), 0))",
    ).select(
        *ALLELE_KEY,
        *"transcript_id gene gene_id biotype touched kept removed added exon_rank distance".split(),
    )


def _translate(sequences: pa.Array) -> pa.Array:
    """Translate complete codons to one-letter amino acid codes: ``*`` for a stop, X if any base is invalid."""
    codon_table = np.full((INVALID_BASE_CODE + 1,) * 3, ord("X"), np.uint8)
    for residue, codons in GENETIC_CODE.items():
        for codon in codons.split():
            codon_table[tuple(BASE_CODES[list(codon.encode())])] = ord(
                RESIDUE_LETTERS[residue]
            )
    bases = Ragged(sequences)
    n_codons = bases.lengths // 3
    codon_starts = np.repeat(bases.starts, n_codons) + 3 * places(n_codons)
    residues = codon_table[
        tuple(
            BASE_CODES.take(bases.values[codon_starts + offset]) for offset in range(3)
        )
    ]
    buffers = [
        None,
        pa.py_buffer(prefix_sums(n_codons).astype(np.int32)),
        pa.py_buffer(residues),
    ]
    return pa.Array.from_buffers(pa.string(), len(sequences), buffers)


def _with_proteins(edits: DataFrame) -> DataFrame:
    translate_udf = make_arrow_udf(_translate, "string")
    edits = with_sql_columns(
        edits, new_cds="left(cds, kept) || added || substring(cds, kept + removed + 1)"
    )
    edits = edits.withColumns(
        {"before": translate_udf("cds"), "after": translate_udf("new_cds")}
    )
    stop_count_delta = "regexp_count(after, '[*]') - regexp_count(before, '[*]')"
    effects = with_sql_columns_once(
        edits,
        coding_effect=f"""CASE WHEN cds IS NULL THEN NULL
            WHEN startswith(cds, '{START_CODON}') AND NOT startswith(new_cds, '{START_CODON}') THEN 'start_lost'
            WHEN (length(added) - removed) % 3 != 0 THEN 'frameshift_variant'
            WHEN {stop_count_delta} > 0 THEN 'stop_gained' WHEN {stop_count_delta} < 0 THEN 'stop_lost'
            WHEN length(added) > removed THEN 'inframe_insertion' ELSE 'inframe_deletion' END""",
        protein="IF(cds IS NULL, NULL, regexp_extract(after, '^[^*]*[*]?', 0))",
        codon_no=f"IF(cds IS NULL, NULL, {_common_prefix_length('before', 'after')} + 1)",
        cds_pos="IF(cds IS NULL, NULL, kept + 1)",
    )
    deletion = "cds_pos || IF(removed > 1, '_' || (kept + removed), '') || 'del'"
    ref_residue = translate_codon("substring(cds, 3 * codon_no - 2, 3)")
    return with_sql_columns(
        effects,
        cds_length="octet_length(cds)",
        hgvs_c=f"'c.' || IF(removed > 0, {deletion}, kept || '_' || cds_pos) || IF(added = '', '', 'ins' || added)",
        hgvs_p=f"IF(coding_effect = 'frameshift_variant', 'p.' || {ref_residue} || codon_no || 'fs', NULL)",
    ).drop("cds", "new_cds", "before", "after", "kept", "removed", "added")


def annotate_indels(
    alleles: DataFrame, transcripts: DataFrame, genome: DataFrame, flank: int = FLANK
) -> DataFrame:
    """Annotate materialized indel alleles, returning one row per allele and transcript within ``flank`` bases.

    An allele with no nearby transcript gets one intergenic row with transcript_id ''.

    The common prefix of ref and allele is trimmed first, then the common suffix; the remainder is not realigned.
    ``regions`` lists the regions overlapping the deleted bases or, for a pure insertion, the two adjacent bases.
    The CDS is edited when coding bases are deleted or bases are inserted between two coding bases. Only those rows
    have a ``coding_effect`` and a ``protein``, which is translated through the first stop or the last complete codon.
    ``effect`` holds all effect terms, and the remaining columns are those expected by ``attach_effects``.
    """
    edits = _coding_edits(
        _join_overlapping_transcripts(_to_edits(alleles), transcripts, flank)
    )
    sequences = with_coding_sequence(transcripts, genome).selectExpr(
        "transcript_id AS edited_id", "cds"
    )
    join_condition = (edits.transcript_id == sequences.edited_id) & (
        (edits.removed > 0) | (edits.added != "")
    )
    effects = _with_proteins(
        edits.join(sequences, join_condition, "left").drop("edited_id")
    )

    annotated = with_sql_columns(
        alleles.join(effects, list(ALLELE_KEY), "left"),
        transcript_id="nvl(transcript_id, '')",
        touched="nvl(touched, array('intergenic_region'))",
    )
    region_terms = f"sort_array(IF(coding_effect IS NULL, touched, array_remove(touched, '{_CODING}')))"
    return with_sql_columns(
        annotated,
        regions=concat_distinct(f"array_remove(touched, '{_SPLICE_REGION}')", "&"),
        effect=f"concat_ws('&', coding_effect, {region_terms})",
        impact=f"""CASE WHEN arrays_overlap(array_append(touched, coding_effect), array({string_literals(_HIGH_IMPACT_EFFECTS)})) THEN 'HIGH'
            WHEN coding_effect IS NOT NULL THEN 'MODERATE'
            WHEN array_contains(touched, '{_SPLICE_REGION}') THEN 'LOW' ELSE 'MODIFIER' END""",
        cdna_pos="int(NULL)",
        cdna_length="int(NULL)",
    ).drop("touched")
