"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lower(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, or the node itself."""
    return links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hangs its larger neighbours on its smallest one."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.join(_lower(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node hangs itself and its smaller neighbours on its smallest one."""
    least = _lower(links)
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """For links `a`, `b` (long, never null): each linked node but the smallest
    of its component, as `a`, with that smallest node as `b`.

    Large and small stars alternate until the links no longer change. Each
    round is checkpointed, so a lost executor costs one round at most.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, seen = links.checkpoint(), None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            return links
        seen, links = now, _small_star(_large_star(links)).checkpoint()
