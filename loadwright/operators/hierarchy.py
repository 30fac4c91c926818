"""Parent-link hierarchies: each node's root and depth by pointer jumping.

Each round joins every unresolved node to the node it points at and jumps
over it, so a chain of depth ``d`` resolves in about ``log2(d)`` rounds of
distributed joins.  Nodes whose walk never reaches a root (a cycle, or a path
into one) stay unresolved; when ``m`` nodes are left, any acyclic walk among
them ends within ``ceil(log2(m)) + 2`` more rounds, so the walk stops by then
and flags what is left.  Each round's state is written to the shared folder,
which cuts the lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.session import materialize


def resolve_roots(nodes: DataFrame, id_col: str = "id", parent_col: str = "parent_id"
                  ) -> DataFrame:
    """``nodes`` (one row per id) to (id, parent, root_id, depth, in_cycle).

    A parent counts only if it is itself a node; a node without one is a root
    at depth 0.
    """
    base = nodes.select(F.col(id_col).alias("id"), F.col(parent_col).alias("parent"))
    ids = base.select(F.col("id").alias("parent"), F.lit(True).alias("__parent_known"))
    cur = base.join(ids, "parent", "left").select(
        "id", "parent",
        F.when(F.col("__parent_known"), F.col("parent")).otherwise(F.col("id")).alias("anc"),
        F.when(F.col("__parent_known"), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.coalesce(F.col("__parent_known"), F.lit(False)).alias("open"))
    cur = materialize(cur, "hierarchy")
    deadline = math.ceil(math.log2(max(cur.count(), 1))) + 2
    r = 0
    while r < deadline:
        still_open = cur.where("open").count()
        if still_open == 0:
            break
        deadline = min(deadline, r + math.ceil(math.log2(max(still_open, 1))) + 2)
        hop = cur.select(F.col("id").alias("anc"), F.col("anc").alias("__next"),
                         F.col("dist").alias("__d"), F.col("open").alias("__open"))
        moved = cur.where("open").join(hop, "anc", "inner").select(
            "id", "parent", F.col("__next").alias("anc"),
            (F.col("dist") + F.col("__d")).alias("dist"), F.col("__open").alias("open"))
        cur = materialize(cur.where(~F.col("open")).unionByName(moved), "hierarchy")
        r += 1
    return cur.select(
        F.col("id"), F.col("parent"),
        F.when(~F.col("open"), F.col("anc")).alias("root_id"),
        F.when(~F.col("open"), F.col("dist")).cast("int").alias("depth"),
        F.col("open").alias("in_cycle"))
