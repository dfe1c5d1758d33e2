"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from classmill.sources.storage import Materializer


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each endpoint of the (``node``, ``root``) edges to the smallest node in its component.

    Returns one (``node``, ``root``) row per node that is connected to another. Edges are directed
    towards their smaller endpoint, and a node's parent is the smallest node it points to. Each
    iteration links nodes to their grandparents (pointer jumping) and moves all other edges to the
    parents of their endpoints. Path lengths halve and the edge count never grows, until every
    component is a star.
    """
    edges = edges.filter("node != root")
    edges = edges.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    )
    while True:
        # Materialize so Spark can split skewed keys, which it cannot do when joining an aggregate.
        parents = materializer(edges.groupBy("node").agg(F.min("root").alias("parent")))
        edges = materializer(_shortcut_edges(edges, parents))
        if edges.filter("moved").isEmpty():
            roots = edges.selectExpr("root AS node", "root").distinct()
            return materializer(edges.select("node", "root").unionByName(roots))


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    return (
        edges.join(parents, "node")
        .join(parents.toDF("root", "above"), "root", "left")
        .withColumn("above", coalesce("above", "root"))
        .filter("root = parent OR above != parent")
        .selectExpr(
            "if(root = parent, node, greatest(parent, above)) AS node",
            "least(parent, above) AS root",
            "root != parent OR root != above AS moved",
        )
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )
