"""Tests for models with covariates other than sex and age. All samples and phenotypes are synthetic."""

import numpy as np
import pytest

from exospark import cli
from exospark.plans.study import (
    PeopleFiles,
    StudySettings,
    associate,
    load_sample_sheet,
    run_study,
)
from exospark.runtime import create_local_table
from exospark.sources.delimited import read_table
from exospark.sources.vcf import write_cohort_vcf
from tests.brute_force import ordinal_tests
from tests.builders import cohort
from tests.comparison import rows


def test_adjusting_for_confounder_column_removes_false_positive(spark, tmp_path):
    rng = np.random.default_rng(20)
    samples = [f"P{i:03d}" for i in range(200)]
    confounded = rng.permutation(np.repeat([0, 1, 2], [50, 100, 50]))
    is_late_batch = confounded + rng.normal(0, 0.6, 200) > 1
    stages = np.digitize(4 * is_late_batch + rng.logistic(size=200), [1, 3]) + 1
    batches = np.where(is_late_batch, "late", "early")
    lines = [
        f"{name} {name} {stage} {batch} NA\n"
        for name, stage, batch in zip(samples, stages, batches)
    ]
    (tmp_path / "people.txt").write_text(
        "".join(["FID IID Stage Batch unused\n", *lines])
    )
    records = [
        {
            "genotypes": " ".join(["0/0", "0/1", "1/1"][dosage] for dosage in dosages),
            "info": "ANN=G|x|LOW|A%3BB%3D1%25",
        }
        for dosages in (confounded, *(rng.permutation(confounded) for _ in range(5)))
    ]
    vcf = f"{tmp_path}/cohort.vcf"
    sample_files = PeopleFiles(f"{tmp_path}/people.txt")
    write_cohort_vcf(cohort(spark, " ".join(samples), *records), vcf)

    path_args = [
        "--cohort",
        vcf,
        "--phenotypes",
        sample_files.phenotypes,
        "--output",
        f"{tmp_path}/plain",
    ]
    overrides = [
        f"--set=study.{override}"
        for override in ("trait=stage", "terms=", "n_covariate_components=0")
    ]
    cli.main(["model", *path_args, *overrides], spark)
    assert (
        dict(
            rows(read_table(spark, tmp_path / "plain/pvalues", "pos int, pval double"))
        )[1]
        < 1e-8
    )
    assert read_table(spark, tmp_path / "plain/covariates").columns == [
        "fid",
        "iid",
        "stage",
        "batch",
        "unused",
    ]

    settings = StudySettings(trait="stage", terms=("batch",), n_covariate_components=0)
    hits = run_study(
        spark, vcf, sample_files, f"{tmp_path}/adjusted", settings, decode_genes=True
    )
    ((pval, genes),) = rows(hits.where("pos = 1"), "pval", "genes")
    assert pval > 0.05 and genes == "A;B=1%"
    assert ("batch=late",) in rows(
        read_table(spark, tmp_path / "adjusted/null_model", "term string")
    )

    with pytest.raises(ValueError, match=r"lack the columns \['age', 'sex'\]"):
        defaults = StudySettings(trait="stage", n_covariate_components=0)
        associate(
            spark,
            f"{tmp_path}/plain/genotypes",
            f"{tmp_path}/plain/covariates",
            f"{tmp_path}/none",
            defaults,
        )


def test_non_numeric_value_in_numeric_column_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "people.txt").write_text("FID IID severity sex age\nA A 2 F .\n")
    (tmp_path / "sex.txt").write_text("A A M\n")
    sample_files = PeopleFiles(f"{tmp_path}/people.txt", sex=f"{tmp_path}/sex.txt")
    sheet = load_sample_sheet(
        create_local_table(spark, "A", "sample_id string"), sample_files
    )
    assert rows(sheet, "sex", "severity", "pheno_sex", "age") == [(0, 2, None, None)]
