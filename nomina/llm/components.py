"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nomina.llm.storage import Scratch


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has at most one smaller neighbour, and that neighbour has none itself."""
    ends = edges.selectExpr("inline(array(struct(u AS node, 1 AS smaller, 0 AS larger), struct(v AS node, 0 AS smaller, 1 AS larger)))")
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return not nodes.where("smaller + larger > 1 AND smaller > 0").agg(F.count("*")).first()[0]


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Give every node of `edges` (columns a, b) the smallest node that it can reach.

    Alternates two steps until each component is a star around its smallest node: link each node's
    larger neighbours to the least of its neighbourhood, then do the same for its smaller ones. The
    number of rounds grows with the logarithm of the longest path; edges never outnumber those of the
    input. Returns node, component for nodes that have an edge to another node; without edges the
    result is empty.
    """
    edges = scratch.save(edges.where("a <> b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct(), f"{name}-0")
    turn = 0
    while not _is_settled(edges):
        turn += 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").selectExpr("v AS u", "m AS v").where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").selectExpr("explode(array(struct(u, m AS v), struct(v AS u, m AS v))) AS e")
        edges = scratch.save(small.select("e.*").where("u <> v").distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
    ends = edges.selectExpr("u AS node", "v AS component")
    return ends.union(edges.selectExpr("v AS node", "v AS component").distinct())
