"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamflow.llm.shared import write_shared


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each node of an undirected graph after the smallest node that it can reach.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; loops, repeats and either direction are
    fine, and edges with a null end are no edges.  Returns ``node`` and ``component`` for every node with an
    edge to another one.

    The large-star and small-star steps of Kiveris et al. ("Connected Components in MapReduce and Beyond",
    2014) move edges towards the smallest neighbour until every component is a star.  Each step is a grouped
    minimum, which collapses hubs before the shuffle, and an equality join, which adaptive execution splits
    where a hub is large.  The number of rounds grows with the logarithm of the longest chain.
    """
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = write_shared(links, "links")
    state = _fingerprint(links)
    while True:
        links = write_shared(_small_star(_large_star(links)), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b"), F.col("b")).distinct())


def _fingerprint(links: DataFrame) -> tuple:
    code = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(code), F.sum(code % 1_000_003)).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
