"""Connected components of a large graph, by turning its edges into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from emporia.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (columns ``a``, ``b``) the smallest node it is connected to.

    Returns ``node`` and ``component`` for each node that has an edge to a
    smaller one; all other nodes are their own component. Each round links
    every node's larger neighbours, then its smaller ones, to the smallest
    node in reach, so paths shrink quickly. Minima are aggregates joined
    back, so the neighbours of a busy node are never gathered in one task.
    The edges of each round are written to the shared folder.
    """
    links = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links")
    state = None
    while (found := _state(links)) != state:
        state = found
        both = links.union(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        least = larger.groupBy("node").agg(F.min("near").alias("least"))
        smaller = larger.join(least, "node")
        links = written(
            smaller.select("node", F.col("least").alias("near"))
            .union(smaller.where("near <> least").select(F.col("near"), F.col("least")))
            .distinct(),
            "links",
        )
    return links.select("node", F.col("near").alias("component"))


def _state(links: DataFrame) -> tuple:
    """Number of links and a digest of their set."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first())
