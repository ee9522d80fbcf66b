"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logsift.session import checkpointed


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link both ends' neighbours to the smallest node around: once over larger, once over smaller neighbours."""
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("m"))
    smaller = larger.join(least, "a").where("b != m").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
    return smaller.unionAll(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for all nodes in ``links`` (columns ``a, b``) but the roots.

    Every round at least halves the distances to the smallest nodes in practice; the
    links are written to the shared checkpoint folder after each, so lost executors cost one round.
    """
    edges = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        edges = checkpointed(_to_smallest(edges))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
