"""Mergeable quantile sketch in plain SQL, using logarithmically spaced buckets (DDSketch, Masson et al. 2019).

Each group's sketch is a set of (``level``, ``n``) rows. Merging sums the counts, so unlike sampling-based sketches the
result is independent of partitioning and row order. A group of any size needs only a few hundred rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from exospark.functions.expressions import with_sql_columns, double, aggregate_by

# Ratio between adjacent buckets. Bounds the relative error of a quantile at 1%.
BUCKET_GROWTH_FACTOR = 1.02


def build_sketch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a sketch of the non-negative ``value`` column for each group."""
    bucket_expr = f"IF(value > 0, pow({double(BUCKET_GROWTH_FACTOR)}, round(log({double(BUCKET_GROWTH_FACTOR)}, value))), 0)"
    return aggregate_by(
        with_sql_columns(df, level=bucket_expr), [*keys, "level"], n="count(*)"
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``."""
    return aggregate_by(sketches, [*keys, "level"], n="sum(n)")


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], /, **quantiles: float
) -> DataFrame:
    """Merge the sketches and return ``keys``, ``n_values`` and one column per named quantile."""
    partition_by = "PARTITION BY " + ", ".join(keys)
    cdf = with_sql_columns(
        merge(sketches, keys),
        share=f"sum(n) OVER ({partition_by} ORDER BY level) / sum(n) OVER ({partition_by})",
    )
    quantile_exprs = {
        name: f"min(level) FILTER (WHERE share >= {double(q)})"
        for name, q in quantiles.items()
    }
    return aggregate_by(cdf, keys, n_values="sum(n)", **quantile_exprs)
