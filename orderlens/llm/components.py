"""Connected components of a graph given as links between 64-bit node keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and ``root``, without
    rows for nodes that have no link.  Large-star and small-star steps alternate: each
    node's neighbours are re-linked to the smallest of them, which keeps the number of
    links and halves distances, so rounds grow with the logarithm of a chain's length.
    Minima combine before the shuffle.  Every round is checkpointed to shared storage.
    """
    star = lambda hub, leaf: F.struct(F.greatest(hub, leaf).alias("a"), F.least(hub, leaf).alias("b"))
    edges = links.where("a != b").select(star(F.col("a"), F.col("b")).alias("e")).select("e.*").distinct().checkpoint()
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b"), F.col("b")).distinct()
            )
        seen = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        linked = large.join(least, "a")
        small = linked.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(linked.select("a", "m"))
        edges = small.where("a != b").distinct().checkpoint()
