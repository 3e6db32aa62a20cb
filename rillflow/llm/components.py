"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component (node, root), for all nodes of ``links`` (a, b).

    Every round hangs each node's larger and then its smaller neighbours on the smallest node around it,
    which halves long chains. A round costs two aggregates and two joins, and no node's neighbours are
    ever gathered in one place. Links of a node with itself keep it in the result.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges, seen = _distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        wide = both.join(around, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = wide.where("a > b").distinct()
        below = wide.groupBy("a").agg(F.min("b").alias("least"))
        own = below.select("a", F.col("least").alias("b"))
        edges = _distinct(wide.join(below, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(own))
    return nodes.join(edges, nodes["node"] == edges["a"], "left").select("node", F.coalesce("b", "node").alias("root"))


def _distinct(edges: DataFrame) -> DataFrame:
    return stored(edges.where("a > b").distinct(), "component_edges")
