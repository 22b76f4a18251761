"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aguacero.session import cut_lineage


def _to_least(links: DataFrame, whole: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and itself.

    ``whole`` moves its greater neighbours; otherwise its smaller ones and itself move.
    """
    sides = links.select("a", "b")
    if whole:
        sides = sides.union(links.select("b", "a"))
    least = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = sides.join(least, "a")
    moved = joined.where("b > a" if whole else "b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not whole:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for all nodes of ``links`` (a, b).

    Alternates two steps that hang neighbours below their least one until every
    component is a star. Each step is one grouped minimum and one join, so a node
    with many links is never gathered in one place. Links of a node to itself
    and null nodes are left out; an empty table gives an empty one.
    """
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    mark = F.struct(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))"))
    before, now = None, stars.select(mark).first()
    while now != before:
        stars = cut_lineage(_to_least(_to_least(stars, whole=True), whole=False))
        before, now = now, stars.select(mark).first()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        stars.select("b", "b").distinct())
