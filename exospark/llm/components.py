"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame

from exospark.functions.expressions import aggregate_by
from exospark.llm.scratch import ScratchDirectory, settle


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that prevent the graph from being a star forest, each with its ``lowest`` parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    nodes = aggregate_by(endpoints, ["node"], lowest="min(parent)", degree="count(*)")
    return nodes.where("lowest IS NOT NULL AND degree > 1").select("node", "lowest")


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = edges.join(unsettled.withColumnRenamed("node", "parent"), "parent", "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reattach each node's other parents to its smallest parent."""
    joined = edges.join(unsettled, "node", "left")
    return joined.selectExpr(
        "IF(parent > lowest, parent, node) AS node",
        "coalesce(lowest, parent) AS parent",
    )


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, omitting that smallest node's own row.

    Nodes may have any orderable type. Edges with a null endpoint, self-loops and duplicates are ignored. Converges in
    O(log^2 n) steps, none of which adds edges or collects a node's neighbours: high-degree nodes are pre-aggregated,
    and their rows are split in the joins.
    """
    edges = input_edges.selectExpr(
        f"greatest({src_col}, {dst_col}) AS node",
        f"least({src_col}, {dst_col}) AS parent",
    )
    with ScratchDirectory(input_edges.sparkSession) as scratch:
        for step in cycle((_large_star, _small_star)):
            edges = scratch.table(edges.where("node > parent").distinct())
            unconverged = scratch.table(_find_unconverged_nodes(edges))
            if unconverged.isEmpty():
                break
            edges = step(edges, unconverged)
        return settle(edges.withColumnRenamed("parent", "component"))
