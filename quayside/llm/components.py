"""Connected components of a link table, for groups of any size and chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node that it is connected to.

    Links are rewired in turn: each node's larger neighbours are linked to its
    smallest one, then each node's smaller neighbours are. Rounds grow with the
    logarithm of the longest chain, and the number of links never does. A node
    with many neighbours is only ever reduced to its minimum, never gathered.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = small.unionByName(least.select("a", F.col("root").alias("b"))).distinct().checkpoint()
        # Settled when no node has two links and no link leads on.
        tangled = links.groupBy("a").count().where("count > 1").select("a")
        if not tangled.unionByName(links.select(F.col("b").alias("a")).join(links, "a", "left_semi")).limit(1).count():
            break
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
