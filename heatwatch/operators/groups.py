"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.session import checkpoint_root


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` for every node of ``links`` (a, b); a group is named by one of its nodes.

    In each round every node moves to the smallest node next to it, and the links move with their ends.  Links
    within a node vanish, so the graph shrinks until none is left; the moves put together give the groups.  Nodes are
    ordered by a hash first, so that long chains shrink by a share in each round, and not by one node.
    """
    checkpoint_root(links.sparkSession)

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct().checkpoint()

    hashed = [F.struct(F.xxhash64(end).alias("order"), F.col(end).alias("node")).alias(end) for end in ("a", "b")]
    links, rounds = tidy(links.select(*hashed)), []
    while not links.isEmpty():
        both = links.unionAll(links.select("b", "a"))
        moves = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
        moves = moves.select("node", F.least("node", "next").alias("group")).checkpoint()
        rounds.append(moves)
        links = tidy(links.join(moves.toDF("a", "to_a"), "a").join(moves.toDF("b", "to_b"), "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
    if not rounds:
        return links.select(F.col("a.node").alias("node"), F.col("b.node").alias("group"))
    groups = rounds.pop()
    while rounds:
        later = groups.toDF("group", "last")
        groups = rounds.pop().join(later, "group", "left").select("node", F.coalesce("last", "group").alias("group"))
    return groups.select("node.node", F.col("group.node").alias("group"))
