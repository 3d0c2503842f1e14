"""Tiled genotype processing matches row-based processing without collecting the sample list to the driver."""

import random

import pytest

from exospark.operators import qc, samples
from exospark.operators.genotypes import VARIANT_COLUMNS, keep_samples
from exospark.operators.samples import MAX_PEOPLE
from exospark.plans import study
from exospark.plans.outputs import RunFolder
from exospark.sources.stores import load_genotypes
from exospark.sources.vcf import write_cohort_vcf
from tests.builders import cohort
from tests.comparison import rows

QC_LIMITS = qc.QcLimits(0.15, 0.05, 0.05, 0.2)


def test_tiled_qc_matches_row_based_qc_without_collecting_samples(
    spark, tmp_path, monkeypatch
):
    input_cohort = cohort(
        spark,
        "D b A C",
        {"genotypes": "0/0 0/1 1/1 0/1"},
        {"genotypes": "0/1 0/0 0/0 0/0"},
        {"genotypes": "0/1 1/1 0/0 0/1", "contig": "chrX"},
    )
    write_cohort_vcf(input_cohort, f"{tmp_path}/cohort")
    (tmp_path / "phenotypes").write_text(
        "FID IID severity site\nA A 1 north\nb b 2 south\nC C 1 north\n"
    )
    sample_files = study.PeopleFiles(f"{tmp_path}/phenotypes")
    with RunFolder(spark, tmp_path / "rows") as run:
        expected = study.run_quality_control(
            run, input_cohort, sample_files, study.StudySettings()
        )
    with monkeypatch.context() as patch:
        for module in (samples, qc):
            patch.setattr(module, "MAX_PEOPLE", 0)
        filtered_df = study.filter_cohort(
            spark, f"{tmp_path}/cohort", sample_files, tmp_path / "tiles"
        )
        patch.delattr(study, "control_in_tiles")
        resumed_df = study.filter_cohort(
            spark, f"{tmp_path}/cohort", sample_files, tmp_path / "tiles"
        )
    assert (
        rows(filtered_df, "pos", "dosages")
        == rows(resumed_df, "pos", "dosages")
        == [(1, "211"), (3, "012")]
    )

    stored = load_genotypes(spark, tmp_path / "tiles/genotypes")
    assert stored.people == expected.people
    assert rows(stored.variants) == rows(expected.variants, *VARIANT_COLUMNS)
    for report in ("sex_check", "imputed_sex", "people", "attrition"):
        expected_lines, actual_lines = (
            {
                line
                for file in (tmp_path / job / report).glob("part-*")
                for line in file.read_text().splitlines()
            }
            for job in ("rows", "tiles")
        )
        assert expected_lines == actual_lines != set()
