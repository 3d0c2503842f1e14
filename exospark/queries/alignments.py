"""Alignment queries: sorting, CIGAR blocks, coverage and mapping reports."""

from pyspark.sql import DataFrame, SparkSession

from exospark.operators import alignment_reports, alignments, coverage
from exospark.operators.alignments import READ_KEY
from exospark.operators.samples import sample_ids
from exospark.plans.outputs import RunFolder
from exospark.sources.delimited import write_bedgraph
from exospark.sources.stores import Region, save_alignments, save_table, scan_regions
from exospark.sources.tables import StudyTables

REGIONS_OF_INTEREST = (
    Region("chr1", 0, 2_000_000),
    Region("chr3", 1_000, 1_000_000),
    Region("chrM", 1_150, 1_250),
)

_ALIGNMENT_COLUMNS = ("flag", "contig", "pos", "cigar")


def _compute_coverage_runs(tables: StudyTables) -> DataFrame:
    return coverage.coverage(tables.reads(*_ALIGNMENT_COLUMNS))


def scaffold_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count ambiguously and unambiguously mapped reads and bases per sample and contig."""
    return alignment_reports.scaffold_stats(
        StudyTables(spark, folder).reads(*_ALIGNMENT_COLUMNS, "mapq", "seq")
    )


def match_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute match and error rates against the reference genome per sample, mate and cycle."""
    tables = StudyTables(spark, folder)
    return alignment_reports.match_histogram(
        tables.reads(*_ALIGNMENT_COLUMNS, "seq"), tables["genome_tiles"]
    )


def alignment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize mapping rate, duplication and insert size per sample to identify failed libraries."""
    return alignment_reports.alignment_summary(
        StudyTables(spark, folder).reads(*_ALIGNMENT_COLUMNS)
    )


def sort_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Write each sample's reads in coordinate order, and return each read's rank in that order."""
    ranked_reads = alignments.sort_alignments(StudyTables(spark, folder).reads())
    sorted_reads = ranked_reads.sortWithinPartitions("sample_id", "sort_no")
    with RunFolder.fresh(spark, "sorted-alignments") as run:
        run.export("sorted", lambda path: save_table(sorted_reads, path, ["sample_id"]))
    return ranked_reads.select(
        "sample_id", "sort_no", "read_name", "mate", "contig", "pos"
    )


def aligned_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per CIGAR operation, with its read and reference offsets."""
    return alignments.aligned_blocks(
        StudyTables(spark, folder).reads(*_ALIGNMENT_COLUMNS)
    ).select(
        *READ_KEY,
        "op_no",
        "op",
        "op_length",
        "contig",
        "read_start",
        "genome_start",
        "genome_end",
        "covers",
    )


def coverage_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Write each sample's coverage as bedGraph, and return its constant-depth intervals."""
    with RunFolder.fresh(spark, "coverage") as run:
        return run.keep(
            "bedgraph",
            lambda: _compute_coverage_runs(StudyTables(spark, folder)),
            write_bedgraph,
        )


def exon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exon coverage per sample and gene."""
    tables = StudyTables(spark, folder)
    return coverage.exon_coverage(
        _compute_coverage_runs(tables),
        tables["transcripts"],
        sample_ids(tables["alignments"]),
    )


def depth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute depth percentiles over each sample's covered bases."""
    return coverage.depth_quantiles(_compute_coverage_runs(StudyTables(spark, folder)))


def reads_in_regions(
    spark: SparkSession, folder: str, regions: tuple[Region, ...] = REGIONS_OF_INTEREST
) -> DataFrame:
    """Store all alignments by region, then fetch the mapped reads that overlap ``regions``."""
    with RunFolder.fresh(spark, "region-store") as run:
        run.export(
            "alignments",
            lambda path: save_alignments(StudyTables(spark, folder).reads(), path),
        )
    overlapping_reads = scan_regions(spark, run.path("alignments"), regions)
    return overlapping_reads.select(
        *READ_KEY, "contig", "genome_start", "genome_end", "mapq", "cigar"
    )
