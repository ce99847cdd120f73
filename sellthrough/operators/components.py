"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellthrough.sinks import store


def _staged(df: DataFrame, name: str) -> DataFrame:
    return store.stage(df, store.fresh_folder(df.sparkSession, name))


def _to_roots(forest: DataFrame) -> DataFrame:
    """A forest ``(node, root)`` of next steps with every node led to its last step, by doubling."""
    while True:
        above = forest.select(F.col("node").alias("root"), F.col("root").alias("top"))
        if forest.join(above, "root", "left_semi").isEmpty():
            return forest
        forest = _staged(
            forest.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "forest"
        )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` that is not the smallest of its component.

    In each round every node with a smaller neighbour moves to the smallest of them; the moves are
    followed to their ends, and all links pass to those.  A node that moved has no links left, so it
    moves once.  Every table of a round is written and read again, so no lineage grows and joins
    with a much repeated key can be split.  Links of a node with itself or with null are ignored;
    an empty table has no rows in the result.  Nodes may be numbers or strings (in binary order).
    """

    def distinct(pairs: DataFrame) -> DataFrame:
        ordered = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return _staged(ordered.distinct(), "links")

    pairs = distinct(links)
    parents = pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    while not pairs.isEmpty():
        moves = _to_roots(_staged(pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")), "moves"))
        parents = parents.unionByName(moves)
        to_a = moves.toDF("a", "_a")
        to_b = moves.toDF("b", "_b")
        passed = pairs.join(to_a, "a").join(to_b, "b", "left")
        pairs = distinct(passed.select(F.col("_a").alias("a"), F.coalesce("_b", "b").alias("b")))
    return _to_roots(_staged(parents, "forest"))
