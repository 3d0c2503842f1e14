"""Test that sparse genotypes match dense results, scale with the call count and avoid collecting the sample list."""

import random

from exospark.cli import main
from exospark.operators import qc, samples
from exospark.operators.filtering import get_latest_calls, label_snps
from exospark.operators.genotypes import to_genotypes
from exospark.operators.merging import filter_canonical_contigs, merge_samples
from exospark.operators.samples import Person, collect_people, sample_ids, sample_sheet
from exospark.queries import cohort as queries
from exospark.sources.stores import load_genotypes
from exospark.sources.tables import StudyTables
from exospark.sources.vcf import write_sample_vcfs
from tests.builders import make_call, make_calls
from tests.comparison import assert_same_rows, rows


def make_random_cohort(spark):
    """Build calls with conflicting ALTs and missing alleles on autosomes and sex chromosomes, plus varied samples."""
    rng = random.Random(30)
    people = [
        Person(f"P{i:02d}", i != 1, i == 2, i != 3, rng.randrange(3)) for i in range(30)
    ]
    records = [
        make_call(person.sample_id, pos, alt, gt, contig=contig)
        for contig in ("chr1", "chrX", "chrY", "chrM")
        for pos in range(1, 25)
        for person in rng.sample(people, pos)
        for alt, gt in rng.choices(
            [
                ("G", "0/1"),
                ("G", "1|1"),
                ("T", "1/0"),
                ("T,G", "1/2"),
                ("C", "0/0"),
                ("G", "./1"),
            ],
            [
                12,
                4,
                1 + 20 * (pos % 5 == 0),
                1,
                1,
                1 + 20 * (person.sample_id == "P07"),
            ],
        )
    ]
    return label_snps(make_calls(spark, records)), people


def test_sparse_query_matches_dense_merge_without_collecting_samples(
    spark, folder, monkeypatch
):
    tables = StudyTables(spark, folder)
    calls_df = tables["sample_calls"]
    sample_sheet_df = sample_sheet(
        calls_df.select("sample_id").distinct(),
        tables["sample_lists"],
        tables["phenotypes"],
    )
    merged = merge_samples(
        label_snps(get_latest_calls(filter_canonical_contigs(calls_df))),
        sample_ids(calls_df),
    )
    expected_df = qc.QualityControl(
        to_genotypes(merged, collect_people(sample_sheet_df)).stored()
    ).passed.variants
    for module in (samples, qc):
        monkeypatch.setattr(module, "MAX_PEOPLE", 0)
    actual = queries.sparse_merge_qc(spark, folder).toArrow()
    assert actual.num_rows
    assert_same_rows(actual, expected_df.select(*actual.column_names))


def test_qc_calls_job_writes_standard_genotype_set(spark, tmp_path):
    records = [
        make_call("A", 1),
        make_call("B", 1, gt="1/1"),
        make_call("D", 2),
        make_call("A", 3, contig="chrUn"),
        make_call("A", 4, "AT"),
    ]
    write_sample_vcfs(make_calls(spark, records), f"{tmp_path}/vcfs", ["C"])
    (tmp_path / "phenotypes").write_text("FID IID severity\nA A 1\nB B 2\nC C 1\n")
    main(
        [
            "qc-calls",
            *(
                f"--{name}={tmp_path}/{name}"
                for name in ("vcfs", "phenotypes", "output")
            ),
        ],
        spark,
    )
    genotypes = load_genotypes(spark, f"{tmp_path}/output/genotypes")
    assert [(person.sample_id, person.severity) for person in genotypes.people] == [
        ("A", 1),
        ("B", 2),
        ("C", 1),
    ]
    assert rows(genotypes.variants, "pos", "dosages") == [(1, "120")]
