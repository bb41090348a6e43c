"""Connected components by repeated star contraction (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.scratch import ScratchDir

# Extra parent pointers followed per pass, so that a chain's depth shrinks fourfold each time.
_HOPS_PER_PASS = 3


def find_connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node ID in its component.

    Each row of ``edges`` connects a ``node`` to one with a ``lower`` ID. Every pass attaches a
    node's lower neighbours to the smallest of them, then compresses paths towards the root. The
    edge count never grows, and no component is ever collected in one place.
    """
    edges = scratch.materialize(edges)
    while True:
        parents = scratch.materialize(
            edges.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        edges = edges.join(parents, "node").selectExpr(
            "if(lower = parent, node, lower) AS node",
            "parent AS lower",
            "lower != parent AS moved",
        )
        for _ in range(_HOPS_PER_PASS):
            edges = edges.join(
                parents.toDF("lower", "above"), "lower", "left"
            ).selectExpr(
                "node",
                "coalesce(above, lower) AS lower",
                "moved OR above IS NOT NULL AS moved",
            )
        edges = scratch.materialize(
            edges.groupBy("node", "lower").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "lower AS root")
