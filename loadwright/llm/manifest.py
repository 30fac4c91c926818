"""A Merkle tree over a table: one root for all rows, and a proof for each.

Every row becomes a leaf, the hash of its fields.  The leaves of a group (a language, say) are
numbered; each run of eight becomes a node, runs of eight nodes the nodes above, up to one hash
for each group, and the hashes of all groups lead to the root the same way.

The tree is built as nested structs.  Rows are first dealt into blocks of 512 by their number; in a
block, the last octal digit of the number is grouped away first, then the one before it, and each
time a node takes its run of children in.  The top nodes of the blocks are the rows of
the next tree above.  On the way back a block unfolds, and each leaf finds its siblings around
it; only what lies above a block is joined, one row to a block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.ranks import ranked
from loadwright.session import materialize

#: Nodes that share a parent, and levels of them in a block.
FAN_OUT = 8
BLOCK_LEVELS = 3


def row_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each as its UTF-8 length, a colon and its text; ``-`` if null."""
    written = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
               for text in (field.cast("string") for field in fields)]
    return F.sha2(F.concat(*written), 256)


def _joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def _level(below: DataFrame, keys: list[str], digit: str, level: int) -> DataFrame:
    """Group one digit away: each run of nodes becomes a node that holds them.

    A tree ends at the level at which one node is left; above it that node stands for itself.
    """
    run = F.array_sort(F.collect_list(F.struct(digit, "hash", "held")))
    hashes = F.transform("held", lambda x: x["hash"])
    return below.groupBy(*keys, "total").agg(run.alias("held")).withColumn("hash", F.when(
        F.col("total") > FAN_OUT ** level, F.sha2(F.array_join(hashes, ""), 256)).otherwise(hashes[0]))


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of every tier, from the leaves up to one block for each tree.

    ``leaves`` has ``tree``, ``total`` (the tree's number of leaves), ``rank``, ``hash`` and ``held``, whatever
    goes with the leaf.
    """
    digits = [f"digit{i}" for i in range(BLOCK_LEVELS)]
    tiers = []
    while not tiers or not tiers[-1].where("block > 0").isEmpty():
        nodes = leaves.withColumns({"block": F.floor(F.col("rank") / FAN_OUT ** BLOCK_LEVELS)} | {
            digit: F.floor(F.col("rank") / FAN_OUT ** i) % FAN_OUT for i, digit in enumerate(digits)})
        # All levels of a block are grouped where its rows are.
        nodes = nodes.repartition("tree", "block")
        for i, digit in enumerate(digits):
            nodes = _level(nodes, ["tree", "block", *digits[i + 1:]], digit,
                           BLOCK_LEVELS * len(tiers) + i)
        tiers.append(materialize(nodes, "merkle-blocks"))
        leaves = tiers[-1].select("tree", "total", F.col("block").alias("rank"), "hash",
                                  F.struct("tree", "block").alias("held"))
    return tiers


def _unfolded(tiers: list[DataFrame], above: DataFrame, carried: list[str]) -> DataFrame:
    """``held``, ``path`` and the ``carried`` columns of every leaf.

    ``above`` has the path and carried columns of each tree, named by ``of_tree`` and ``of_block`` (0).
    """
    for tier in reversed(range(len(tiers))):
        nodes = tiers[tier].join(above, F.col("tree").eqNullSafe(F.col("of_tree"))
                                 & (F.col("block") == F.col("of_block")))
        for level in reversed(range(BLOCK_LEVELS * tier, BLOCK_LEVELS * (tier + 1))):
            nodes = nodes.select("total", "path", *carried, F.col("held").alias("run"),
                                 F.posexplode("held").alias("at", "node"))
            hashes = F.transform("run", lambda x: x["hash"])
            siblings = F.struct(
                F.array_join(F.slice(hashes, F.lit(1), F.col("at")), "").alias("before"),
                F.array_join(F.slice(hashes, F.col("at") + 2, F.lit(FAN_OUT)), "").alias("after"))
            nodes = nodes.select("total", *carried, F.col("node.held").alias("held"), F.when(
                F.col("total") > FAN_OUT ** level, F.concat(F.array(siblings), "path")
            ).otherwise(F.col("path")).alias("path"))
        above = nodes.select(F.col("held.tree").alias("of_tree"), F.col("held.block").alias("of_block"),
                             "path", *carried) if tier else nodes
    return above


def merkle_proofs(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and ``path`` to every row; columns so named are replaced.

    Leaves stand in the order of ``key`` within their group, those of equal keys in the order of their
    hashes; groups ascend by their UTF-8 bytes.  A null key or group comes first.  ``path`` lists, from
    the leaf up to the root, the joined hashes ``before`` and ``after`` the row's own node in its run.
    An empty table gives no rows.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = ranked(rows.select(F.col(group).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("hash"),
                                F.struct(*kept).alias("held")), "tree", ["key", "hash"])
    blocks = _tiers(leaves)
    groups = ranked(blocks[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "hash",
                                      F.struct("tree", "hash").alias("held")), "tree", ["name"])
    group_blocks = _tiers(groups)
    none = F.array().cast("array<struct<before string, after string>>")
    top = group_blocks[-1].select(F.col("tree").alias("of_tree"), F.col("block").alias("of_block"),
                                  none.alias("path"), F.col("hash").alias("root"))
    above = _unfolded(group_blocks, top, ["root"]).select(
        F.col("held.tree").alias("of_tree"), F.lit(0).alias("of_block"), "path",
        F.col("held.hash").alias("subroot"), "root")
    return _unfolded(blocks, above, ["subroot", "root"]).select("held.*", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def proof_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a path, level by level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["before"], x["after"])), ""), 256)
