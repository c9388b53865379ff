"""Connected components of an undirected graph, given as an edge list.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): each round is a
grouped minimum and a join over the edge list, and the number of rounds grows
with the logarithm of the component size, not its diameter. Every round's
edges are checkpointed to the shared folder, so lineage stays one round long
and a lost executor recomputes at most one round. A hub is only ever reduced
by aggregations (partial minimums before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    directed = _both_ways(edges)
    smallest = directed.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (directed.where(F.col("b") > F.col("a")).join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    linked = down.join(smallest, "a")
    return (linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(linked.select("a", F.col("m").alias("b")))
            .where(F.col("a") != F.col("b")).distinct())


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Per node: ``component`` (smallest node of its component) and its ``size``.

    nodes: column ``node``; edges: columns ``a``, ``b`` (self loops allowed).
    """
    current = (edges.where(F.col("a") != F.col("b"))
               .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
               .distinct().checkpoint(eager=True))
    signature, previous = _signature(current), None
    while signature != previous:
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        signature, previous = _signature(current), signature
    roots = current.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    labelled = (nodes.join(roots, "node", "left")
                .select("node", F.least(F.coalesce("root", "node"), F.col("node"))
                        .alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")
