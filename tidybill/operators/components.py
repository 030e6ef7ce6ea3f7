"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for each node of ``edges`` (columns a, b).

    Alternates two steps until nothing changes: each node links its larger neighbours, then its smaller ones, to the
    least node it knows. The number of rounds grows with the logarithm of the graph. Neighbours are never gathered in
    a list; a node with very many of them is a skewed join, which adaptive execution splits.
    """
    checkpoint_root(edges.sparkSession)
    links = _links(edges.select("a", "b")).checkpoint()
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        star = _links(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = star.groupBy("a").agg(F.min("b").alias("m"))
        joined = star.join(least, "a")
        links = _links(joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))).checkpoint()
        before, state = state, _state(links)
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _links(pairs: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
