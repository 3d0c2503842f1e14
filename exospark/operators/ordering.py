"""Distributed row numbering for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exospark.functions.expressions import with_sql_columns, aggregate_by
from exospark.runtime import broadcast_if_small, materialize


def sort_by_range(
    df: DataFrame, order: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` into sorted partitions of similar size. A skewed group may span several partitions."""
    keys = [F.expr(key) for key in order]
    partitioned = (
        df.repartitionByRange(n_partitions, *keys)
        if n_partitions
        else df.repartitionByRange(*keys)
    )
    return partitioned.sortWithinPartitions(*keys)


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number by ``order`` within each group, and the group size ``n_rows``.

    A window function would sort each group in a single task. Instead, each task numbers its own range partition,
    and offsets are computed from the per-partition row counts. The checkpoint fixes the sampled partition
    boundaries so they cannot change on a task retry. The output is range-partitioned and sorted.
    """
    keys = list(group_cols) or ["_everything"]
    partitioned = sort_by_range(df, [*group_cols, *order])
    partitioned = materialize(
        with_sql_columns(
            partitioned,
            _everything="0",
            _range="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    partition_sizes = aggregate_by(
        partitioned, [*keys, "_range"], _first="min(_serial)", _size="count(*)"
    )
    partition_clause = "PARTITION BY " + ", ".join(keys)
    offsets = partition_sizes.selectExpr(
        *keys,
        "_range",
        f"sum(_size) OVER ({partition_clause} ORDER BY _range) - _size - _first + 1 AS _shift",
        f"sum(_size) OVER ({partition_clause}) AS n_rows",
    )
    broadcast_offsets = broadcast_if_small(offsets)
    numbered = partitioned.join(
        offsets if broadcast_offsets is None else broadcast_offsets,
        [*keys, "_range"],
        "left",
    )
    numbered = numbered.selectExpr(*df.columns, "_serial + _shift AS row_no", "n_rows")
    return (
        sort_by_range(numbered, [*group_cols, "row_no"])
        if broadcast_offsets is None
        else numbered
    )


def number_loci(variants: DataFrame, bin_size: int = 100_000) -> DataFrame:
    """Add ``locus_no``, the 0-based index within each contig, and the contig's ``n_loci`` to materialized variants.

    Each position holds at most one variant, so fixed-width bins have a bounded row count and need neither
    sampling nor a checkpoint.
    """
    binned = with_sql_columns(variants, _section=f"pos DIV {bin_size}")
    offsets = aggregate_by(binned, ["contig", "_section"], _size="count(*)").selectExpr(
        "contig",
        "_section",
        "sum(_size) OVER (PARTITION BY contig ORDER BY _section) - _size - 1 AS _shift",
        "sum(_size) OVER (PARTITION BY contig) AS n_loci",
    )
    numbered = with_sql_columns(
        binned, _serial="row_number() OVER (PARTITION BY contig, _section ORDER BY pos)"
    )
    return numbered.join(offsets, ["contig", "_section"]).selectExpr(
        *variants.columns, "_serial + _shift AS locus_no", "n_loci"
    )
