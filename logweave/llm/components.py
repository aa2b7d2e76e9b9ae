"""Connected components of an edge table, without collecting edges anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.tables import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``(node, root)``.

    ``edges`` has columns ``a`` and ``b`` in any direction, repeats allowed;
    roots and nodes without an edge do not appear, and an empty table gives an
    empty one.

    Alternates two steps until nothing changes. First every node hands its
    larger neighbours to the smallest node it knows, then its smaller ones. The
    number of edges never grows, and the rounds grow with the logarithm of the
    longest chain, not with its length. Each round is stored in the checkpoint
    folder, so that lineage stays short.
    """
    links = keep(edges.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (both.join(lowest, "a").where(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), "m")
        links = keep(smaller.union(lowest).toDF("a", "b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links.toDF("node", "root")


def _state(links: DataFrame) -> tuple:
    """The number of links and an order-free digest of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
