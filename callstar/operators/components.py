"""Connected components of a large undirected graph with DataFrame joins.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) run until the edges no longer
change, after O(log^2 n) rounds.  Each round is a grouping and a join on node
ids; the edge list is written to the shared checkpoint folder after every
round so plans stay short and a lost executor only repeats one round.  A
high-degree node is a large group for the ``min`` aggregate (combined before
the shuffle) and a skewed join key on one side only, which adaptive execution
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callstar.session import saved


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges stored once each, pointing from the larger id to the smaller."""
    return edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = both.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("m"))
    linked = both.join(mins, "u").where(F.col("v") > F.col("u"))
    return _undirected(linked.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    mins = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _undirected(linked.unionByName(mins.select("a", F.col("m").alias("b"))))


def _stored(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges written out once, with their number and a checksum that does not depend on their order."""
    stored = saved(edges, "component-edges")
    digest = stored.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    return stored, tuple(digest)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; the component is its smallest node id.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.
    """
    current, seen = _stored(_undirected(edges))
    while seen[0]:
        current, now = _stored(_small_star(_large_star(current)))
        if now == seen:
            break
        seen = now
    # Every edge now points straight at its component, so the ends are the components' smallest nodes.
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
