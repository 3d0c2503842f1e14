import random

import pytest
from exospark.queries import association as queries
from exospark.queries import reports_sql
from exospark.runtime import materialize
from tests import brute_force
from tests.comparison import assert_same_rows, rows, run_sql


def test_clumps_match_sequential_greedy_clumping(spark, folder):
    study = brute_force.study(folder)
    dosages = {
        (variant["chr"], variant["pos"]): row
        for variant, row in zip(study.variants, study.dosages)
    }
    significant = run_sql(
        folder, f"FROM ({reports_sql.REPORTABLE_RESULTS}) WHERE pval < 0.05"
    ).to_pylist()
    pvalues = {(row["chr"], row["pos"]): row["pval"] for row in significant}
    expected = brute_force.clump_variants(
        {
            locus: (pval, dosages[locus])
            for locus, pval in pvalues.items()
            if locus in dosages
        }
    )
    assert_same_rows(queries.clumps(spark, folder), expected)
