"""Indel annotation tests with hand-computed effects for a synthetic gene on each strand."""

import random
import re

import pytest

from exospark import schemas
from exospark.cli import main
from exospark.queries import calls as queries
from exospark.queries import calls_sql
from exospark.sources.delimited import read_table
from exospark.sources.stores import load_table
from exospark.sources.vcf import write_sample_vcfs
from tests.builders import (
    make_call,
    make_calls,
    random_dna,
    genome,
    reverse_complement,
    table,
)
from tests.comparison import assert_same_rows, read_gzip_text, rows, run_sql

FLANK = "C" * 6000
# UTR 0-6, coding 6-21, intron 21-51, coding 51-66 and UTR 66-72. The protein is MKYGFEDWH.
GENE = (
    "CCGCCC" + "ATGAAATACGGGTTT" + "GT" + "C" * 26 + "AG" + "GAAGATTGGCATTAA" + "CCGCCC"
)
CODING = "coding_sequence_variant"
DONOR = "splice_donor_variant"
INTRON = "intron_variant"

# (start, end, replacement bases) in gene coordinates -> expected (regions, effect, impact, protein).
CASES = {
    (9, 10, ""): (CODING, "frameshift_variant", "HIGH", "MNTGLKIGI"),
    (12, 12, "TA"): (CODING, "frameshift_variant", "HIGH", "MKYTGLKIGI"),
    (9, 12, ""): (CODING, "inframe_deletion", "MODERATE", "MYGFEDWH*"),
    (12, 12, "CCN"): (CODING, "inframe_insertion", "MODERATE", "MKXYGFEDWH*"),
    (14, 14, "AGG"): (CODING, "stop_gained", "HIGH", "MK*"),
    (63, 66, ""): (CODING, "stop_lost", "HIGH", "MKYGFEDWH"),
    (4, 9, ""): (f"5_prime_UTR_variant&{CODING}", "start_lost", "HIGH", "KYGFEDWH*"),
    (6, 6, "G"): (f"5_prime_UTR_variant&{CODING}", None, "MODIFIER", None),
    (18, 25, ""): (
        f"{CODING}&{INTRON}&{DONOR}",
        "inframe_deletion",
        "HIGH",
        "MKYGEDWH*",
    ),
    (21, 21, "A"): (f"{CODING}&{DONOR}", None, "HIGH", None),
    (20, 52, ""): (
        f"{CODING}&{INTRON}&splice_acceptor_variant&{DONOR}",
        "frameshift_variant",
        "HIGH",
        "MKYGLRLAL",
    ),
    (27, 30, ""): (INTRON, None, "LOW", None),
    (29, 43, ""): (INTRON, None, "MODIFIER", None),
    (70, 75, ""): (
        "3_prime_UTR_variant&downstream_gene_variant",
        None,
        "MODIFIER",
        None,
    ),
    (-5003, -4999, ""): ("upstream_gene_variant", None, "MODIFIER", None),
    (-5003, -5000, ""): ("intergenic_region", None, "MODIFIER", None),
}


def make_transcript(
    name: str, contig: str, strand: str, cds_bounds: tuple, exons: list[tuple[int, int]]
) -> dict:
    metadata = {
        "transcript_id": name,
        "gene": "G;1",
        "gene_id": f"g{name}",
        "biotype": "any",
        "strand": strand,
    }
    spans = [{"exon_start": start, "exon_end": end} for start, end in sorted(exons)]
    return (
        metadata
        | {"contig": contig, "exons": spans}
        | dict(zip(("cds_start", "cds_end"), cds_bounds))
    )


@pytest.mark.parametrize("strand", "+-")
def test_annotate_indels_writes_expected_effects_and_files(spark, tmp_path, strand):
    def orient_to_strand(bases: str) -> str:
        return bases if strand == "+" else reverse_complement(bases)

    def to_genomic_interval(start: int, end: int) -> tuple[int, int]:
        return tuple(
            sorted(
                len(FLANK) + (offset if strand == "+" else len(GENE) - offset)
                for offset in (start, end)
            )
        )

    bases = orient_to_strand(FLANK + GENE + FLANK)
    expected = {}
    for (*interval, inserted), annotation in CASES.items():
        start, end = to_genomic_interval(*interval)
        expected[
            start, bases[start - 1 : end], bases[start - 1] + orient_to_strand(inserted)
        ] = annotation
    records = [
        make_call("S1", pos, f"{allele},*", ref=ref) for pos, ref, allele in expected
    ] + [make_call("S2", 6010)]
    write_sample_vcfs(make_calls(spark, records), f"{tmp_path}/vcfs")
    transcript = make_transcript(
        "t",
        "1",
        strand,
        to_genomic_interval(6, 66),
        [to_genomic_interval(0, 21), to_genomic_interval(51, 72)],
    )
    table(spark, schemas.TRANSCRIPTS, [transcript]).write.parquet(
        f"{tmp_path}/transcripts"
    )
    genome(spark, chr1=bases.lower()).write.parquet(f"{tmp_path}/genome")
    path_args = [
        f"--{name}={tmp_path}/{name}"
        for name in ("vcfs", "transcripts", "genome", "output")
    ]
    main(["annotate-indels", *path_args], spark)

    effects = load_table(spark, f"{tmp_path}/output/effects")
    actual = rows(
        effects, "pos", "ref", "allele", "regions", "coding_effect", "impact", "protein"
    )
    assert {row[:3]: row[3:] for row in actual} == expected
    assert rows(
        effects.where("protein IN ('MNTGLKIGI', 'MK*', 'MYGFEDWH*')"),
        "hgvs_c",
        "hgvs_p",
        "exon_rank",
    ) == [
        ("c.4_6del", None, "1/2"),
        ("c.4del", "p.Lys2fs", "1/2"),
        ("c.8_9insAGG", None, "1/2"),
    ]
    entries = re.findall(
        "(?:\tANN=|,)([ACGTN]+[|][^,\n]*)",
        read_gzip_text(tmp_path.glob("output/indels.vcf/*.gz")),
    )
    assert [entry.count("|") for entry in entries] == [15] * len(CASES)
    assert {entry.split("|")[3] for entry in entries} == {"G%3B1", ""}
    counts = read_table(
        spark, f"{tmp_path}/output/gene_effects", "effect string, n_entries int", "\t"
    )
    assert ("frameshift_variant", 3) in rows(counts)


def test_random_indels_across_short_exons_and_bin_boundaries_match_reference_sql(
    spark, tmp_path, scattered
):
    rng, boundary = random.Random(26), 1 << 14
    bases = random_dna(rng, 3 * boundary)
    transcripts = []
    for i in range(30):
        exon_bounds = sorted(
            rng.sample(range(boundary - 40, boundary + 40), 2 * rng.randint(1, 7))
        )
        cds_bounds = (
            sorted(rng.sample(range(exon_bounds[0], exon_bounds[-1] + 1), 2))
            if i % 5
            else ()
        )
        transcripts.append(
            make_transcript(
                f"t{i}",
                "MT",
                rng.choice("+-"),
                cds_bounds,
                list(zip(exon_bounds[::2], exon_bounds[1::2])),
            )
        )
    records = [
        make_call("S1", 9, bases[8], ref=bases[8 : 2 * boundary + 9], contig="chrM")
    ]
    for pos in rng.choices(range(boundary - 60, boundary + 50), k=150):
        ref = bases[pos - 1 : pos + rng.choice([0, 1, 2, 3, 6, 30])]
        allele = rng.choice(
            [ref[0], ref[-1], ref[0] + random_dna(rng, rng.choice([1, 3])) + ref[1:]]
        )
        records.append(make_call("S1", pos, allele, ref=ref, contig="chrM"))
    tables = {
        "sample_calls": make_calls(spark, records),
        "transcripts": table(spark, schemas.TRANSCRIPTS, transcripts),
        "genome_tiles": genome(spark, chrM=bases),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        queries.indel_effects(spark, tmp_path),
        run_sql(tmp_path, calls_sql.INDEL_EFFECTS),
    )
