import math

from pyspark.sql import functions as F

from exospark.operators import filtering, merging
from exospark.streaming.cohort import IncrementalCohort
from tests.builders import make_call, make_calls
from tests.comparison import rows

GENOTYPES_EXPR = "replace(genotypes, '\t', ' ')"


def test_get_latest_calls_drops_superseded_and_duplicate_calls(spark):
    records = [
        make_call("S1", 1, "C"),
        make_call("S1", 1, "T", day=2),
        make_call("S1", 1, "T", day=2),
        make_call("S1", 1, "A", ref="AC"),
    ]
    assert rows(
        filtering.get_latest_calls(make_calls(spark, records)), "ref", "alt"
    ) == [("A", "T"), ("AC", "A")]


def test_variant_types(spark):
    expected_types = {
        "G": "SNP",
        "G,T": "SNP",
        "AT": "OTHER",
        "AT,G": "MIXED",
        "G,*": "MIXED",
        "*": "OTHER",
    }
    records = make_calls(spark, [make_call("S1", 1, alt) for alt in expected_types])
    assert (
        dict(rows(filtering.parse_calls(records), "alt", "variant_type"))
        == expected_types
    )
    assert rows(filtering.select_variant_type(records, "MIXED"), "alt") == [
        ("AT,G",),
        ("G,*",),
    ]


def test_filters_label_without_dropping_and_pass_missing_or_non_finite_values(spark):
    labels = {
        "QD=2;SOR=3;FS=60;MQ=40;MQRankSum=-12.5;ReadPosRankSum=-8": "PASS",
        "QD=1.9;FS=6.1e1": "FS60;QD2",
        "MQRankSum=-13;DB;MQ=39;ReadPosRankSum=-9;SOR=4": "MQ40;MQRankSum-12.5;ReadPosRankSum-8;SOR3",
        "AS_QD=1;RAW_MQ=1;qd=1;SOR=NaN;FS=Infinity;MQ=.;QD": "PASS",
        None: "PASS",
    }
    assert (
        dict(
            rows(
                filtering.label_snps(
                    make_calls(
                        spark, [make_call("S1", 1, info=info) for info in labels]
                    )
                ),
                "info",
                "filters",
            )
        )
        == labels
    )
    qual_cases_df = make_calls(
        spark,
        [
            make_call("S1", pos, qual=qual)
            for pos, qual in enumerate([29.9, 30.0, None, math.nan, -math.inf])
        ],
    )
    assert rows(
        filtering.exclude_filtered(filtering.label_snps(qual_cases_df)), "pos"
    ) == [(1,), (2,), (3,), (4,)]


def test_label_snps_accepts_custom_rules(spark):
    labelled_df = filtering.label_snps(
        make_calls(spark, [make_call("S1", 1, dp=3)]),
        {"thin": F.col("dp") < 10, "early": "pos < 5"},
    )
    assert rows(labelled_df, "filters") == [("early;thin",)]


def test_merging_renumbers_alleles_and_fills_absent_samples(spark):
    records = [
        make_call("B", 1, "G", dp=3, info="QD=1"),
        make_call("C", 1, "T", "1/1", qual=70.0, info="FS=99;QD=1"),
        make_call("A", 2, "T,C", "1|2", qual=None),
        make_call("D", 2, "G", "./1", qual=None),
    ]
    labelled_df = filtering.label_snps(make_calls(spark, records))
    assert rows(
        merging.merge_samples(labelled_df, list("ABCD")).records,
        "pos",
        "alt",
        "qual",
        "info",
        "filters",
        GENOTYPES_EXPR,
    ) == [
        (1, "G,T", 70.0, "DP=3", "FS60;QD2", "0/0 0/1 2/2 0/0"),
        (2, "C,G,T", None, None, "PASS", "1/3 0/0 0/0 ./."),
    ]
    merged_with_missing = merging.merge_samples(
        labelled_df.where("pos = 1"), list("ABCD"), missing_to_ref=False
    )
    assert rows(merged_with_missing.records, GENOTYPES_EXPR) == [("./. 0/1 2/2 ./.",)]


def test_canonical_contigs(spark):
    records = make_calls(
        spark,
        [
            make_call("S1", 1, contig=name)
            for name in ("chr22", "chrM", "chr23", "chr1_random", "1")
        ],
    )
    assert rows(merging.filter_canonical_contigs(records), "contig") == [
        ("chr22",),
        ("chrM",),
    ]


def test_incremental_cohort_handles_new_samples_updated_calls_and_removed_sites(
    spark, tmp_path
):
    cohort = IncrementalCohort(spark, str(tmp_path))
    first_version = cohort.add(
        make_calls(
            spark, [make_call("B", pos, "T", day=2) for pos in (1, 2, 3, 5_000_000)]
        )
    )
    updates_df = make_calls(
        spark,
        [
            make_call("A", 1, "C", "1/1"),
            make_call("B", 2, "AT", day=3),
            make_call("B", 3, "C", day=1),
            make_call("A", 4),
            make_call("C", 9, contig="unplaced"),
        ],
    )
    for _ in range(2):
        cohort.add(updates_df)
        assert rows(
            cohort.changes_since(first_version), "pos", "alt", GENOTYPES_EXPR, "change"
        ) == [
            (1, "C,T", "1/1 0/2 0/0", "alleles_changed"),
            (3, "T", "0/0 0/1 0/0", "alleles_same"),
            (4, "G", "0/1 0/0 0/0", "new_site"),
            (5_000_000, "T", "0/0 0/1 0/0", "alleles_same"),
        ]
    assert rows(cohort.read(first_version).records, GENOTYPES_EXPR) == [("0/1",)] * 4
