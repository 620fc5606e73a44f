"""Connected components, using the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014).

An edge is a row (``node``, ``anchor``), where ``anchor`` is the smaller endpoint. The steps never
increase the edge count, and the number of iterations grows only logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup
from martwright.sources.folders import new_work_path
from martwright.sources.snapshots import materialize, write_snapshot


def link_to_min_node(df: DataFrame, node_column: str, *group_by: str) -> DataFrame:
    """Link each row's node to the minimum node in its ``group_by`` group, excluding self-loops.

    This connects a group with a linear number of edges instead of one for every pair of nodes.
    """
    anchors = (
        df.groupBy(*group_by)
        .agg(
            F.expr(f"min({node_column}) AS anchor"),
            F.expr(f"max({node_column}) AS greatest"),
        )
        .filter("anchor < greatest")
    )
    edges = lookup(df, anchors, *group_by, how="inner").filter(
        f"{node_column} > anchor"
    )
    return edges.withColumnRenamed(node_column, "node").drop("greatest")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Iterate until each node's only anchor is the minimum node of its component."""
    edges = materialize(edges.select("node", "anchor").distinct(), "links")
    while True:
        snapshot = write_snapshot(
            _small_star(_large_star(edges)),
            new_work_path(edges.sparkSession, "links"),
            {"moved": "moved"},
        )
        edges = snapshot.read().drop("moved")
        if not snapshot.counts["moved"]:
            return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's anchor with that anchor's own minimum anchor, if it has one."""
    min_anchors = edges.groupBy("node").agg(F.expr("min(anchor) AS onward"))
    return lookup(
        edges, min_anchors.withColumnRenamed("node", "anchor"), "anchor"
    ).selectExpr(
        "node", "coalesce(onward, anchor) AS anchor", "onward IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum anchor, and link its other anchors to that one."""
    min_anchors = edges.groupBy("node").agg(F.expr("min(anchor) AS smallest"))
    return (
        lookup(edges, min_anchors, "node", how="inner")
        .selectExpr(
            "IF(anchor = smallest, node, anchor) AS node",
            "moved OR anchor != smallest AS moved",
            "smallest",
        )
        .groupBy("node", F.expr("smallest AS anchor"))
        .agg(F.expr("bool_or(moved) AS moved"))
    )
