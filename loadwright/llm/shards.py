"""Sharding a table with a k-d tree over its metadata.

All rows are cut in two by size again and again: each part at the weighted median of the dimension
in which it is widest, until parts reach the size of a shard.  Rows of one shard are thus alike in
their metadata, and shards are near equal in size.

A median is found by digits.  A row's place in its part has five of them: where the row lies in the
part's widest dimension, then a hash of its text (two), then a hash of its key (two).  One
aggregation sums the sizes by the first digit and finds the one that holds the median; the next looks
only at rows with that digit, until so little is left that it does not matter.  So rows
of equal texts and metadata stay together unless they outweigh that.
The driver sees a few numbers for each part, never rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.ranks import ranked
from loadwright.session import materialize

#: Bits and number of the digits of a place.
DIGIT_BITS, DIGITS = 12, 5
#: A cut may miss its median by this share of a shard, or by half a row.
TOLERANCE = 0.001


def category(value: Column) -> Column:
    """Where a category lies in its dimension.  Categories have no order, so a hash spreads them."""
    return F.xxhash64(value).cast("double")


def _table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    """A few numbers for each part, for a join; they are part of the plan, so no job makes them."""
    values = ", ".join("(" + ", ".join(f"{x}D" if isinstance(x, float) else f"{x}L" for x in row) + ")" for row in rows)
    return F.broadcast(spark.sql(f"SELECT * FROM VALUES {values} AS parts({columns})"))


def _medians(placed: DataFrame, aims: dict[int, float], tolerance: float) -> dict[int, int]:
    """For each part the place before which it holds about ``aims`` bytes."""
    spark = placed.sparkSession
    cuts: dict[int, int] = {}
    begun = {part: (0, 0) for part in aims}  # the digits so far, and the size of all rows before them
    for digit in range(DIGITS):
        rest = DIGIT_BITS * (DIGITS - 1 - digit)
        known = _table(spark, [(part, *at, float(aims[part])) for part, at in begun.items()],
                       "part, digits, before, aim")
        sums = placed.join(known, placed["shard"] == known["part"]).where(
            F.shiftright("place", rest + DIGIT_BITS) == F.col("digits")).groupBy(
            "part", "before", "aim", F.shiftright("place", rest).alias("next")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
        upto = F.sum("size").over(Window.partitionBy("part").orderBy("next")) + F.col("before")
        # The last digit before whose rows the aim is not yet reached.
        at = sums.withColumn("begins", upto - F.col("size")).where("begins < aim").groupBy("part").agg(
            F.max(F.struct("next", "begins", "size", "rows")).alias("at")).select("part", "at.*")
        for row in at.collect():
            if row["size"] <= tolerance or row["rows"] == 1 or not rest:
                missing = aims[row["part"]] - row["begins"]
                cuts[row["part"]] = (row["next"] + (2 * missing > row["size"])) << rest
                del begun[row["part"]]
            else:
                begun[row["part"]] = (row["next"], row["begins"])
        if not begun:
            break
    return cuts


def shard_documents(documents: DataFrame, dimensions: Mapping[str, Column], shards: int | None = None,
                    shard_bytes: int | None = None, key: str = "doc_id", text: str = "text",
                    row_bytes: int = 8) -> DataFrame:
    """One row per document: its key, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``dimensions`` are numbers by name (:func:`category` makes one of a text); null lies lowest.  Either
    ``shards`` or ``shard_bytes`` is given.  A size is that of the text in UTF-8 plus ``row_bytes``.
    Slots number a shard's rows from 0 by key.  Null texts count as empty, rows that are
    equal in key and text may share a shard or not, and an empty table gives no rows.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + row_bytes
    low = float("-inf")
    tie = F.shiftleft(F.pmod(F.xxhash64(F.col(text)), F.lit(1 << 24)), 24) + F.pmod(
        F.xxhash64(F.lit(1), F.col(key)), F.lit(1 << 24))
    points = materialize(documents.select(
        F.col(key).alias("key"), size.cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"), tie.alias("tie"),
        F.array(*[F.coalesce(d.cast("double"), F.lit(low)) for d in dimensions.values()]).alias("at"),
        F.lit(0).cast("long").alias("shard")), "points")
    whole = points.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, math.ceil(whole / shard_bytes))
    widths = {0: shards}  # shards still to be made of each part; a part is named by its first shard
    scale = None
    while any(width > 1 for width in widths.values()):
        finite = [F.when(F.col("at")[i] > low, F.col("at")[i]) for i in range(len(dimensions))]
        ranges = points.groupBy("shard").agg(F.sum("size").alias("size"), *[
            F.coalesce(f(d), F.lit(0.0)).alias(f"{f.__name__}{i}") for i, d in enumerate(finite) for f in (F.min, F.max)])
        found = {r["shard"]: r for r in ranges.collect() if widths[r["shard"]] > 1}
        if not found:
            break
        spans = {part: [(r[f"min{i}"], r[f"max{i}"] - r[f"min{i}"]) for i in range(len(dimensions))]
                 for part, r in found.items()}
        scale = scale or [width or 1.0 for _, width in spans[0]]
        aims, rows = {}, []
        for part, span in spans.items():
            widest = max(range(len(span)), key=lambda i: span[i][1] / scale[i])
            aims[part] = found[part]["size"] * (widths[part] // 2) / widths[part]
            rows.append((part, widest, span[widest][0], span[widest][1] or 1.0))
        chosen = _table(points.sparkSession, rows, "part, widest, low, width")
        value = F.greatest((F.get("at", F.col("widest").cast("int")) - F.col("low")) / F.col("width"), F.lit(-1.0))
        # Nulls have the digit 0, the lowest value 1.
        first = F.when(value < 0, 0).otherwise(1 + F.floor(value * ((1 << DIGIT_BITS) - 2)))
        placed = points.join(chosen, F.col("shard") == F.col("part"), "left").withColumn(
            "place", F.shiftleft(first.cast("long"), DIGIT_BITS * (DIGITS - 1)) + F.col("tie")
        ).select(*points.columns, "place")
        cuts = _medians(placed, aims, TOLERANCE * whole / shards)
        moves = _table(points.sparkSession, [(part, int(cut), widths[part] // 2) for part, cut in cuts.items()],
                       "part, cut, left")
        points = materialize(placed.join(moves, F.col("shard") == F.col("part"), "left").withColumn(
            "shard", F.when(F.col("place") >= F.col("cut"), F.col("shard") + F.col("left")).otherwise(F.col("shard"))
        ).select(*points.columns), "points")
        for part in cuts:
            left = widths[part] // 2
            widths[part + left], widths[part] = widths[part] - left, left
    return ranked(points.select("key", "size", "text_crc32", "shard"), "shard", ["key", "text_crc32"]).select(
        F.col("key").alias(key), "size", "text_crc32", F.col("shard").cast("int"), F.col("rank").alias("slot"))
