"""Ingest raw input files into tables."""

from pyspark.sql import DataFrame, SparkSession

from exospark.operators.filtering import parse_calls
from exospark.operators.genome import WINDOW_SIZE, contig_lengths, with_tile_stats
from exospark.operators.trimming import (
    select_invalid_pairs,
    select_valid_pairs,
    validate_pairs,
)
from exospark.plans.outputs import RunFolder
from exospark.plans.study import PeopleFiles, load_sample_sheet
from exospark.runtime import materialize
from exospark.sources.delimited import write_table
from exospark.sources.fasta import read_fasta
from exospark.sources.fastq import read_fastq
from exospark.sources.stores import load_table, save_table
from exospark.sources.vcf import read_sample_vcfs


def ingest_fastq(spark: SparkSession, fastq: str, output: str) -> DataFrame:
    """Load paired FASTQ into the ``pairs`` table (valid, uppercased) and the ``quarantine`` table (invalid).

    Returns all pairs with their ``status``.
    """
    with RunFolder(spark, output, [fastq]) as run:
        if not run.finished("pairs", "quarantine"):
            validated = materialize(validate_pairs(read_fastq(spark, fastq)))
            run.export(
                "pairs", lambda path: save_table(select_valid_pairs(validated), path)
            )
            run.export(
                "quarantine",
                lambda path: save_table(select_invalid_pairs(validated), path),
            )
    valid_pairs = load_table(spark, run.path("pairs")).selectExpr(
        "*", "'valid' AS status"
    )
    return valid_pairs.unionByName(load_table(spark, run.path("quarantine")))


def ingest_fasta(
    spark: SparkSession, fasta: str, output: str, tile_width: int = WINDOW_SIZE
) -> DataFrame:
    """Load a genome into the ``tiles`` table, write its ``contig_lengths`` and return the tiles."""
    with RunFolder(spark, output, [fasta], tile_width) as run:
        tiles = run.table(
            "tiles", lambda: with_tile_stats(read_fasta(spark, fasta, tile_width))
        )
        run.export(
            "contig_lengths",
            lambda path: write_table(contig_lengths(tiles), path, "\t", header=False),
        )
    return tiles


def ingest_calls(spark: SparkSession, vcfs: str, output: str) -> DataFrame:
    """Load single-sample VCF files into the typed ``calls`` table and return it."""
    with RunFolder(spark, output, [vcfs]) as run:
        return run.table("calls", lambda: parse_calls(read_sample_vcfs(spark, vcfs)[0]))


def ingest_sample_sheet(
    samples: DataFrame, files: PeopleFiles, output: str, trait: str = "severity"
) -> DataFrame:
    """Join the lists and phenotypes to the genotyped ``samples``; write the ``sample_sheet`` CSV and return it."""
    sheet = materialize(load_sample_sheet(samples, files, trait))
    write_table(sheet, f"{output}/sample_sheet", order=["sample_id"])
    return sheet
