"""Gapless ranks within groups of any size, without one task per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.broadcasts import broadcast_if_small
from loadwright.session import materialize


def ranked(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, from 0 in the order of ``order`` within each group, and the group's ``total``.

    Rows are sorted into ranges over all tasks and written once; each task's stretch of a
    group then starts after the stretches before it.  Those are a table of one row
    for each range and group.  Nulls form a group and come first.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(
        rows.repartitionByRange(parts, group, *order).sortWithinPartitions(group, *order)
        .withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", 33)
    stretches = placed.groupBy(part.alias("of_part"), F.col(group).alias("of_group")).agg(
        F.min("place").alias("begin"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("of_group").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = materialize(stretches.select(
        "of_part", "of_group", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("begin")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("of_group")).alias("total")), "stretches")
    return placed.join(broadcast_if_small(stretches), (part == F.col("of_part"))
                       & F.col(group).eqNullSafe(F.col("of_group"))).select(
        *rows.columns, (F.col("place") + F.col("shift")).alias("rank"), "total")
