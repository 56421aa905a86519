"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, most_rounds: int = 60) -> DataFrame:
    """Smallest member of each linked node's component: ``node`` and ``component``.

    ``links`` has ``a`` and ``b``; nodes without a link do not occur. Each
    round hangs every node's larger neighbours, then its smaller ones, on the
    smallest of all, until nothing changes (Kiveris and others, "Connected
    Components in MapReduce and Beyond"), so the rounds grow with the
    logarithm of the number of nodes, not with the length of chains. Links are
    checkpointed every round; they never outnumber those given.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct().checkpoint()
    before = None
    for _ in range(most_rounds):
        links = _hang(_hang(links, both_ways=True), both_ways=False).checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's larger (both ways) or smaller neighbours to the smallest of them and itself."""
    around = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    if both_ways:
        around = around.unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("near")))
    least = around.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    joined = around.join(least, "node")
    if both_ways:
        moved = joined.where(F.col("near") > F.col("node")).select(F.col("near").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("near").alias("a"), F.col("least").alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()
