"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.session import checkpointed


def _to_least(pairs: DataFrame) -> DataFrame:
    """Link every ``b`` of a node ``a`` to the least node around ``a``, itself included."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    return (pairs.join(least, "a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"), F.col("a").alias("via")))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: links ``(a, b)`` to ``(node, component)``.

    The component is the least node reachable.  Rounds alternate between
    tying all larger neighbours of a node, then all smaller ones, to the least
    node in reach, until every node hangs directly on its component; the
    number of rounds grows with the logarithm of the longest path.  Minima are
    aggregated before they are joined, so a node with very many links is no
    bottleneck.  Without links the result is empty.
    """
    edges = checkpointed(links.select("a", "b").filter("a <> b").distinct())
    seen = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).filter("a > via and a <> b").select("a", "b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = _to_least(down)
        edges = checkpointed(small.select("a", "b").unionAll(small.select(F.col("via").alias("a"), "b"))
                             .filter("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component")))
