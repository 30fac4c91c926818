"""Comparing the values of feed files through small stored summaries.

A file's summary holds its row counts, a sketch of its distinct accounts (HyperLogLog) and
one of its amounts (KLL, which knows the share of rows up to any amount).  Two files are
compared by their sketches alone, however large they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size parameters of the sketches: about 0.5 % error of a rank, 1.6 % of a distinct count.
KLL_K, HLL_LG_K = 800, 12
#: Amounts taken from each file at even ranks; each stands for that share of the file's rows.
POINTS = 250


def file_summaries(rows: DataFrame) -> DataFrame:
    """One summary per file of journal rows."""
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("memo").isNull()).alias("null_memos"),
        F.hll_sketch_agg("account", F.lit(HLL_LG_K)).alias("accounts"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), F.lit(KLL_K)).alias("amounts"))


def largest_gap(sketch: Column, other: Column) -> Column:
    """The largest difference between the shares of rows up to x in two sketches, over all x."""
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    one, two = [F.kll_sketch_get_quantile_double(s, ranks) for s in (sketch, other)]

    def upto(points: Column, x: Column) -> Column:
        return F.size(F.filter(points, lambda p: p <= x))

    return F.array_max(F.transform(F.concat(one, two), lambda x: F.abs(upto(one, x) - upto(two, x)))) / POINTS


def compare_files(summaries: DataFrame) -> DataFrame:
    """Each file against the one before it by name (the rows are one small summary per file)."""
    before = Window.orderBy("file_name")
    seen = summaries.withColumns({"previous_file": F.lag("file_name").over(before),
                                  "previous": F.lag("amounts").over(before)})
    return seen.select("file_name", "previous_file", "row_count", "null_memos",
                       F.hll_sketch_estimate("accounts").cast("double").alias("accounts"),
                       F.when(F.col("previous").isNotNull(), largest_gap(F.col("amounts"), F.col("previous")))
                       .alias("amount_drift"))
