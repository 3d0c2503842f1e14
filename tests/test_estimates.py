"""Test that approximate statistics match the exact values within their stated error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from exospark.queries import (
    alignments,
    alignments_sql,
    calls,
    calls_sql,
    reports,
    reports_sql,
)
from tests.comparison import rows, run_sql


def query_values_by_group(folder, sql):
    groups = defaultdict(list)
    for group, value in zip(*run_sql(folder, sql).to_pydict().values()):
        groups[group].append(value)
    return {group: np.array(values) for group, values in groups.items()}


def assert_percentile(values, percentile, estimate, tolerance):
    assert estimate in values
    assert 100 * np.mean(values < estimate) <= percentile + tolerance
    assert 100 * np.mean(values <= estimate) >= percentile - tolerance


def test_depth_percentiles(spark, folder):
    depths = query_values_by_group(
        folder, f"SELECT sample_id, depth FROM ({alignments_sql.BASE_DEPTHS})"
    )
    actual = rows(alignments.depth_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (sample, p) for sample in sorted(depths) for p in (5, 25, 50, 75, 95, 99)
    ]
    for sample, percentile, n_covered, depth in actual:
        assert n_covered == len(depths[sample])
        assert_percentile(depths[sample], percentile, depth, 1e-9)


def test_metric_percentiles(spark, folder):
    values = query_values_by_group(folder, calls_sql.METRIC_VALUES)
    actual = rows(calls.metric_quantiles(spark, folder))
    assert [row[:2] for row in actual] == [
        (metric, p) for metric in sorted(values) for p in (1, 5, 25, 50, 75, 95, 99)
    ]
    for metric, percentile, n_values, estimate in actual:
        assert n_values == len(values[metric])
        assert_percentile(values[metric], percentile, estimate, 0.1)


def test_genomic_inflation(spark, folder):
    sql = f"SELECT unnest([chr, 0]), pval FROM ({reports_sql.REPORTABLE_RESULTS}) WHERE pval IS NOT NULL"
    pvalues = query_values_by_group(folder, sql)
    actual = rows(reports.genomic_inflation(spark, folder))
    assert [row[:2] for row in actual] == [
        (chrom, len(pvalues[chrom])) for chrom in sorted(pvalues)
    ]
    for chrom, _, median, inflation in actual:
        assert_percentile(pvalues[chrom], 50, median, 0.5)
        assert math.erfc(math.sqrt(inflation * 0.454936 / 2)) == pytest.approx(median)
