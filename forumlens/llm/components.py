"""Connected components of a graph given as links, by alternating star contractions.

Every round points nodes at the smallest node they know of, first over all neighbours (large star),
then over smaller ones only (small star), until each component is one star around its smallest node.
Minima are combined before each shuffle and neighbours are never gathered into one value, so a node
with very many links stays cheap.  The number of rounds grows with the logarithm of a component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.llm.corpus import saved


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` (a, b); ``root`` is the smallest node of its component.

    Rows with a null end and links of a node with itself are ignored; no links give no rows.
    """
    edges = saved(_downward(links.where("a is not null and b is not null")), "components")
    state = _state(edges)
    while True:
        edges = saved(_small_star(_large_star(edges)), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root")))


def _downward(links: DataFrame) -> DataFrame:
    """Links as (larger node a, smaller node b), each once."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _state(edges: DataFrame):
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _downward(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.unionByName(smallest.select("a", F.col("m").alias("b"))))
