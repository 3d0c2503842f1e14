"""Report tests on small inputs with hand-computed expected values."""

import pytest

from exospark import schemas
from exospark.operators.alignments import sort_alignments
from exospark.operators.evidence import pileup
from exospark.operators.filtering import call_summary
from exospark.operators.qc import heterozygosity_outliers
from exospark.queries import association
from exospark.runtime import create_local_table
from tests.builders import (
    make_alignments,
    make_call,
    make_calls,
    genome,
    make_genotype_set,
    pairs,
    encode_qualities,
    read,
    table,
)
from tests.comparison import rows

CATALOGUE_SCHEMA = "contig string, pos bigint, ref string, alt string, variant_id string, significance string"


def test_pileup(spark):
    reads = [
        read("forward", 1, "ACT", qual=encode_qualities(30, 9, 20), cigar="2M1D1M"),
        read("reverse", 1, "AGN", qual=encode_qualities(15, 10, 40), flag=16),
        read("poorly mapped", 1, "TTTT", mapq=19),
    ]
    pileup_df = pileup(make_alignments(spark, reads), genome(spark, chr1="acGT"))
    assert rows(
        pileup_df, "pos", "base", "ref", "n_forward", "n_reverse", "sum_quality"
    ) == [
        (1, "A", "A", 1, 1, 45),
        (2, "G", "C", 0, 1, 10),
        (4, "T", "T", 1, 0, 20),
    ]


def test_call_summary(spark):
    records = [
        make_call("S", 1),
        make_call("S", 2, gt="1/1"),
        make_call("S", 3, "G,T", "1/2"),
    ]
    records += [make_call("S", 4, qual=5.0), make_call("S", 5, "AT")]
    known_variants_df = create_local_table(
        spark,
        [("1", 3, "A", "C,T", "v1", None), ("1", 4, "A", "G", "v2", None)],
        CATALOGUE_SCHEMA,
    )
    assert rows(call_summary(make_calls(spark, records), known_variants_df)) == [
        ("S", 5, 4, 3, 2, 1, 3, 1, 1, 3.0)
    ]


def test_alignments_on_other_contigs_sort_by_code_point(spark):
    contigs = ["chr2", "chr10", "chrM", "chrEBV", "chrMT", "chrUn"]
    sorted_df = sort_alignments(
        make_alignments(spark, [read(name, 1, "A", contig=name) for name in contigs])
    )
    assert rows(sorted_df, "sort_no", "contig") == list(enumerate(contigs, 1))


def test_heterozygosity_outliers(spark):
    # The four polymorphic autosomal variants have allele frequency 0.5. F has mean -0.2 and standard deviation 0.837.
    variants = [
        "02111",
        "20111",
        "00000",
        {"contig": "chrX", "dosages": "00222"},
        "01211",
        "21011",
    ]
    report = heterozygosity_outliers(make_genotype_set(spark, variants), deviations=1.4)
    assert rows(report, "n_sites", "n_hom", "expected_hom", "f", "low_het") == [
        (4, 0, 2, -1, False),
        (4, 0, 2, -1, False),
        (4, 2, 2, 0, False),
        (4, 2, 2, 0, False),
        (4, 4, 2, 1, True),
    ]


def test_regional_association(spark, tmp_path, monkeypatch):
    variants = [
        {"snpid": "index", "dosages": "0022"},
        "0122",
        {"pos": 1_000_002, "dosages": "0022"},
    ]
    monkeypatch.setattr(
        association,
        "controlled_genotypes",
        lambda *_: make_genotype_set(spark, variants),
    )
    assoc_results = [
        {"chr": 1, "pos": 1, "hwepval": 0.05, "pval": 0.1},
        {"chr": 1, "pos": 2, "hwepval": 0.5, "pval": 0.2},
    ]
    annotated_variants = [
        {
            "contig": "chr1",
            "pos": 2,
            "info": "ANN=G|x|LOW|B,G|x|LOW|,G|y|LOW|A,G|z|LOW|B",
        }
    ]
    table(spark, schemas.ASSOC_RESULTS, assoc_results * 2).write.parquet(
        f"{tmp_path}/assoc_results.parquet"
    )
    table(spark, schemas.TABLES["cohort_variants"], annotated_variants).write.parquet(
        f"{tmp_path}/cohort_variants.parquet"
    )
    assert rows(association.regional_association(spark, str(tmp_path), "index")) == [
        (1, 1, 1, "index", 1, None, None),
        (1, 1, 2, ".", pytest.approx(9 / 11), 0.2, "A,B"),
    ]
