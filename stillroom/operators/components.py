"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import functools

from pyspark.sql import DataFrame

from stillroom.core.relational import skew_join, aggregate_by
from stillroom.core.runtime import save


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (a, b) of any orderable type, return (node, root), where root is the component's minimum node.

    Roots have no row of their own. The iteration count is logarithmic in the longest path, converged
    components are excluded from later iterations, and no step collects a node's neighbours in a single task.
    """
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    converged = []
    while True:
        edges = save(edges.distinct())
        unconverged_roots = save(_find_unconverged_roots(edges))
        if unconverged_roots.isEmpty():
            return functools.reduce(DataFrame.unionByName, converged, edges)
        flagged_edges = save(skew_join(edges, unconverged_roots, ["root"], "node"))
        converged.append(flagged_edges.where("unfinished IS NULL").drop("unfinished"))
        edges = _small_star(save(_large_star(flagged_edges.where("unfinished"))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbors = aggregate_by(edges, ["node AS root"], "min(root) AS smallest")
    return skew_join(edges, min_neighbors, ["root"], "node").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    min_neighbors = aggregate_by(edges, ["node"], "min(root) AS smallest")
    joined = skew_join(edges, min_neighbors, ["node"], "root", "inner")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _find_unconverged_roots(edges: DataFrame) -> DataFrame:
    """Return roots whose star is not yet a full component: one of its nodes has an outgoing edge and degree > 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    shared_nodes = aggregate_by(
        endpoints, ["node"], "bool_or(points) AND count(*) > 1 AS unfinished"
    ).where("unfinished")
    unconverged_edges = skew_join(edges, shared_nodes, ["node"], "root", "inner")
    return unconverged_edges.selectExpr(
        "explode(array(node, root)) AS root", "unfinished"
    ).distinct()
