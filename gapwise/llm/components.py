"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from gapwise.plans.cluster import Materializer, look_up, pin


def connected_components(
    pairs: DataFrame, materialize: Materializer = pin
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest id in its component.

    Roots have no row of their own. Iterations never add edges, and their number is logarithmic in
    the longest path. Neighbours are reduced to their minimum rather than collected, so high-degree
    nodes are safe. ``materialize`` persists the result of each step.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "root"
    )
    edges = materialize(pairs.select(*endpoints).where("node != root"))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = look_up(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of its neighbourhood."""
    joined = look_up(edges, _find_min_neighbours(edges), ["node"])
    new_edges = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    node_status = endpoints.groupBy("id").agg(
        expr("any(points) AND count(*) > 1").alias("unsettled")
    )
    return node_status.where("unsettled").isEmpty()
