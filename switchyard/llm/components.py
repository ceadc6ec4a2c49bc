"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to one row (id, root) per linked node; root is the smallest id it can reach.

    Alternates the large-star and small-star steps: each node's neighbours are
    hung under its smallest neighbour until only stars are left. Every step is
    a grouped minimum and a join, so a node with very many neighbours is never
    gathered in one place, and each pass is written to the shared work folder.
    """
    stars = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                              F.col("m").alias("b"))
        stars = materialize(small.where("a <> b").distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("id"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
