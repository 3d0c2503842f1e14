import math

import pytest

from exospark import schemas
from exospark.operators import genotypes, qc
from exospark.operators.samples import Person, collect_people, sample_sheet
from exospark.queries import cohort as queries
from exospark.queries import cohort_sql
from exospark.runtime import create_local_table
from tests.builders import cohort, make_genotype_set
from tests.comparison import assert_same_rows, rows, run_sql


def test_sample_sheet_takes_all_fields_from_last_record_per_sample(spark):
    sample_lists = [
        (1, "keep", "A", "A", None),
        (2, "keep", "x", "B", None),
        (3, "remove", "b", "b", None),
    ]
    sample_lists += [
        (4, "sex", "A", "A", 1),
        (5, "sex", "A", "A", None),
        (7, "sex", "B", "B", 2),
        (6, "sex", "B", "B", 1),
    ]
    phenotypes = [
        (1, "A", "A", 2, 1, 40.0),
        (2, "A", "A", -9, 0, math.nan),
        (3, "Z", "Z", 1, 1, 1.0),
    ]
    sheet = sample_sheet(
        create_local_table(spark, [("B", 0), ("A", 1)], schemas.COHORT_SAMPLES),
        create_local_table(spark, sample_lists, schemas.SAMPLE_LISTS),
        create_local_table(spark, phenotypes, schemas.PHENOTYPES),
    )
    assert collect_people(sheet) == (
        Person("A", True, False, True, 0),
        Person("B", False, False, False, 2),
    )


def test_dosages_count_most_frequent_alt_in_sample_order(spark):
    records = cohort(
        spark,
        "B C A",
        {"alt": "G,T", "genotypes": "2/2 0/0 0/1"},
        {"alt": "G,T", "genotypes": "0|2 1|0 ./2"},
        {"genotypes": "0/2 1 ."},
        {"format": "GT:DP", "genotypes": "1/1:7 0/1:. ./.:0"},
    )
    assert rows(genotypes.to_genotypes(records).variants, "pos", "alt", "dosages") == [
        (1, "T", ".20"),
        (2, "G", "..1"),
        (3, "G", "..."),
        (4, "G", ".21"),
    ]


def test_record_with_too_few_genotypes_raises(spark):
    with pytest.raises(Exception, match="one genotype for each of the 2 samples"):
        genotypes.to_genotypes(
            cohort(spark, "A B", {"genotypes": "0/1"})
        ).variants.collect()


def test_filters_by_sample_and_chromosome(spark):
    genotype_set = make_genotype_set(
        spark, ["012.", {"contig": "chr3", "dosages": "2100"}]
    )
    subset = genotypes.remove_samples(
        genotypes.keep_samples(genotype_set, ["P003", "P001", "P000", "nobody"]),
        ["P000"],
    )
    assert (subset.sample_ids, rows(subset.variants, "dosages")) == (
        ["P001", "P003"],
        [("1.",), ("10",)],
    )
    assert rows(genotypes.select_chromosome(genotype_set, 3).variants, "pos") == [(2,)]
    assert rows(qc.qc_summary(genotype_set)) == [(4, 2, 7 / 8)]


def test_qc_thresholds_are_inclusive(spark):
    missingness_cases = make_genotype_set(
        spark, ["." * 5 + "1" * 95, "." * 6 + "1" * 94]
    )
    assert rows(qc.filter_variant_missingness(missingness_cases).variants, "pos") == [
        (1,)
    ]
    maf_cases = make_genotype_set(
        spark, ["1" * 10 + "2" * 90, "1" * 9 + "0" * 91, "." * 100]
    )
    assert rows(qc.filter_maf(maf_cases).variants, "pos") == [(1,)]
    hwe_cases = make_genotype_set(
        spark,
        [
            "0" * 80 + "1" * 17 + "2" * 3,
            "02" * 50,
            {"contig": "chrMT", "dosages": "02" * 50},
        ],
    )
    assert rows(qc.filter_hwe(hwe_cases).variants, "pos") == [(1,), (3,)]
    assert qc.filter_sample_missingness(
        make_genotype_set(spark, [".."] * 5 + ["0."] + ["00"] * 94)
    ).sample_ids == ["P000"]


def test_males_are_haploid_on_sex_chromosomes(spark):
    samples = [Person(name, sex=sex) for name, sex in zip("ABCD", (1, 1, 2, 0))]
    variants = make_genotype_set(
        spark,
        [{"contig": name, "dosages": "2110"} for name in ("chr1", "chrX", "chrY")],
        samples,
    )
    assert rows(
        qc.assess_variants(variants).variants,
        "contig",
        "n_alleles",
        "alt_freq",
        "n_het",
        "hwe_p",
    ) == [
        ("chr1", 8, 0.5, 2, 1.0),
        ("chrX", 6, 2.5 / 6, 1, 1.0),
        ("chrY", 2, 0.75, 2, None),
    ]


def test_qc_filters_are_applied_sequentially(spark):
    samples = [
        Person("A", on_keep=False),
        Person("B", phenotyped=False),
        Person("C", on_remove=True),
        *map(Person, "DEF"),
    ]
    quality_control = qc.QualityControl(
        make_genotype_set(spark, ["....01", "111100"], samples)
    )
    assert (
        quality_control.passed.sample_ids,
        rows(quality_control.passed.variants, "dosages"),
    ) == (["E", "F"], [("01",)])
    assert [row[1:] for row in rows(quality_control.attrition())] == [
        ("input", 6, 2, 0, 8 / 12),
        ("keep", 4, 2, 2, 6 / 8),
        ("remove", 3, 2, 1, 5 / 6),
        ("sample_missingness", 2, 2, 1, 1.0),
        ("variant_missingness", 2, 2, 0, 1.0),
        ("hwe", 2, 2, 0, 1.0),
        ("maf", 2, 1, 1, 1.0),
    ]


def test_qc_handles_no_remaining_samples_or_variants(spark):
    no_samples_qc = qc.QualityControl(
        make_genotype_set(spark, ["1"], [Person("A", on_keep=False)])
    )
    assert rows(no_samples_qc.attrition())[-1] == (6, "maf", 0, 0, 1, None)
    no_variants = make_genotype_set(spark, ["1"]).where("false")
    assert rows(
        qc.sample_missingness(no_variants), "n_variants", "missing_rate", "passes"
    ) == [(0, None, True)]
    assert rows(qc.heterozygosity_outliers(no_variants)) == [
        ("P000", 0, 0, 0.0, None, False)
    ]


def test_sex_is_inferred_from_homozygosity_on_x(spark):
    samples = [Person(name, sex=sex) for name, sex in zip("ABCD", (1, 2, 2, 1))]
    variants = make_genotype_set(
        spark,
        [
            {"contig": "chrX", "dosages": dosages}
            for dosages in ("021.", "201.", "0000")
        ],
        samples,
    )
    assert rows(
        qc.check_sex(variants),
        "sample_id",
        "n_sites",
        "f",
        "snp_sex",
        "status",
        "imputed_status",
    ) == [
        ("A", 2, 1.0, 1, "OK", "OK"),
        ("B", 2, 1.0, 1, "PROBLEM", "OK"),
        ("C", 2, -1.0, 2, "OK", "OK"),
        ("D", 0, None, 0, "PROBLEM", "PROBLEM"),
    ]


def test_hwe_pearson_chi_square(spark, folder):
    (stats,) = qc.variant_stats(
        make_genotype_set(spark, ["0" * 80 + "1" * 17 + "222."]).variants
    ).collect()
    assert (stats.maf, stats.chi2, stats.hwepval) == pytest.approx(
        (0.115, 2.716707, 0.0993027)
    )
    actual = queries.variant_stats(spark, folder).toArrow()
    assert_same_rows(
        actual.drop_columns("hwepval"), run_sql(folder, cohort_sql.VARIANT_CHI_SQUARES)
    )
    assert actual["hwepval"].to_pylist() == [
        math.erfc(math.sqrt(chi2 / 2)) for chi2 in actual["chi2"].to_pylist()
    ]
