"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from brinelab.cluster import Workspace
from brinelab.llm.frames import aggregate_by_key


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_parents = aggregate_by_key(
        edges, "node", root=F.min("parent")
    ).withColumnRenamed("node", "parent")
    return edges.join(min_parents, "parent", "left").selectExpr(
        "node", "nvl(root, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_root = edges.join(
        aggregate_by_key(edges, "node", root=F.min("parent")), "node"
    )
    return edges_with_root.selectExpr(
        "if(parent = root, node, parent) AS node", "root AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        not endpoints.groupBy("node")
        .agg(expr("any(is_child) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .count()
    )


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to a ``parent``, the smallest node in its connected component.

    The smallest nodes themselves are omitted. The number of iterations is logarithmic in the component size.
    """
    oriented = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    parent_edges = workspace.store(oriented.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = workspace.store(_small_star(_large_star(parent_edges)))
    return parent_edges
