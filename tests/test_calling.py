import gzip
import math
import random

import pytest

from exospark.operators import evidence
from exospark.queries import calling as queries
from exospark.queries import calling_sql
from tests.builders import make_alignments, random_dna, genome, read
from tests.comparison import rows, run_sql


def make_pileup_reads(pos, bases, **columns):
    """Build a single-base read at ``pos`` for each base in ``bases``."""
    return [
        read(f"{pos}-{i}-{bases}-{columns}", pos, base, **columns)
        for i, base in enumerate(bases)
    ]


def test_indels_are_anchored_within_and_across_genome_windows(spark):
    bases = random_dna(random.Random(7), 2100)
    reads = [
        read("deletion", 997, "ACGT", cigar="2M1005D2M"),
        read("insertion", 998, "ATTC", cigar="1M2I1M"),
        read("unanchored", 998, "ATTC", cigar="1S2I1M"),
    ]
    assert rows(
        evidence.indel_evidence(
            make_alignments(spark, reads), genome(spark, chr1=bases.lower())
        )
    ) == [
        ("S1", "chr1", 998, bases[997], bases[997] + "TT", 1, 3),
        ("S1", "chr1", 998, bases[997:2003], bases[997], 1, 3),
    ]


def test_haplotype_calls_recover_high_confidence_pileup_calls(spark, folder):
    key_columns = ("sample_id", "contig", "pos", "ref", "alt")
    calls = rows(queries.haplotype_calls(spark, folder), *key_columns)
    assert len(calls) == len(set(calls))

    snps = run_sql(
        folder, f"SELECT * FROM ({calling_sql.SNP_CALLS}) WHERE qual >= 100"
    ).to_pylist()
    assert (
        sum(tuple(snp[name] for name in key_columns) in calls for snp in snps)
        >= 0.97 * len(snps)
        > 100
    )
    indels = run_sql(
        folder,
        f"FROM ({calling_sql.INDEL_EVIDENCE}) WHERE n_support >= greatest(4, n_covering / 3)",
    ).to_pylist()
    is_recovered = [
        any(
            (sample, contig, len(alt) - len(ref))
            == (
                indel["sample_id"],
                indel["contig"],
                len(indel["alt"]) - len(indel["ref"]),
            )
            and abs(pos - indel["pos"]) < 20
            for sample, contig, pos, ref, alt in calls
        )
        for indel in indels
    ]
    assert sum(is_recovered) >= 0.9 * len(indels) > 10


def make_indel_reads(name, bases, pos, deletion_len=0, inserted_bases="", n_reads=30):
    """Build reads containing 100 reference bases and an indel after ``pos``."""
    indel_cigar = f"{deletion_len}D" if deletion_len else f"{len(inserted_bases)}I"
    return [
        read(
            f"{name}-{prefix_len}",
            pos - prefix_len + 1,
            bases[pos - prefix_len : pos]
            + inserted_bases
            + bases[pos + deletion_len : pos + deletion_len + 100 - prefix_len],
            cigar=f"{prefix_len}M{indel_cigar}{100 - prefix_len}M",
        )
        for prefix_len in range(35, 35 + n_reads)
    ]
