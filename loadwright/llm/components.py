"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every end of the links ``a``, ``b``; the root names the component.

    In each step every node joins its smallest neighbour, and the links are
    redrawn between the joined groups; the number of groups at least halves, so
    even a chain of n nodes needs only about log n steps.  Each step's tables are
    written to shared storage.
    """
    links = materialize(links.where("a != b").select(F.least("a", "b").alias("a"),
                                                     F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = None
    while roots is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.first("a"), F.min("b")).alias("root"))
        # Where the smallest neighbour has joined another one, follow it.
        next_root = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
        joined = materialize(joined.join(next_root, "root").select("node", F.col("next").alias("root")),
                             "joined")
        ends = joined.select(F.col("node").alias("a"), F.col("root").alias("x"))
        others = joined.select(F.col("node").alias("b"), F.col("root").alias("y"))
        links = materialize(links.join(ends, "a").join(others, "b").where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        if roots is None:
            roots = joined
        else:
            moved = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = materialize(roots.join(moved, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")), "roots")
    return roots
