"""Dropping the lines that a site repeats over its pages.

A line is boilerplate of its site when the share of the site's pages that hold it exceeds a
ratio.  A story and its near copies say the same only once, so a frequent line is counted by families
of pages, those whose sets of lines agree in a short MinHash key (the mean over a few such keys, as each
also joins some pages that have little but boilerplate).  On a small site, chance
alone may put a line on several pages; so the share must exceed the ratio by its
margin of error, which shrinks as a site grows.  Only line hashes are counted and
joined; the texts meet the lines to drop once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.broadcasts import broadcast_if_small
from loadwright.session import materialize

#: Share of a site's pages above which a line is boilerplate, and the errors of margin it must exceed that by.
#: Sites vary their notices and adverts, so each is on a few pages in a hundred.
MAX_RATIO, MARGIN = 0.01, 2.5
#: MinHash keys of a page, and minima in each.
KEYS, MINIMA = 6, 3


def _line_hashes(text: Column) -> Column:
    """A hash of each line without the white space around it; blank lines have none."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\r\x0b\x0c")))
    return F.transform(F.filter(lines, lambda x: x != ""), lambda x: F.xxhash64(x))


def _family_keys(lines: Column) -> list[Column]:
    """Keys of which near copies share most, and pages that share only boilerplate few."""
    def minimum(n: int) -> Column:
        return F.array_min(F.transform(lines, lambda x: F.xxhash64(x, F.lit(n))))

    return [F.xxhash64(*[minimum(n) for n in range(key * MINIMA, (key + 1) * MINIMA)]) for key in range(KEYS)]


def surely_above(count: Column, total: Column, ratio: float, margin: float) -> Column:
    """Whether a share exceeds ``ratio`` even at the lower end of its margin of error (Wilson's)."""
    share, square = count / total, margin * margin
    middle = share + square / (2 * total)
    error = margin * F.sqrt(share * (1 - share) / total + square / (4 * total * total))
    return (middle - error) / (1 + square / total) > ratio


def site_boilerplate(pages: DataFrame, site: str, text: str, max_ratio: float = MAX_RATIO,
                     margin: float = MARGIN) -> DataFrame:
    """``site``, ``line`` (hash) and ``ratio`` of every line that surely more than ``max_ratio`` of the
    site's different pages hold, near copies counted once."""
    lines = F.array_distinct(_line_hashes(F.col(text).cast("string")))
    different = materialize(pages.select(F.col(site).alias("site"), F.coalesce(lines, F.array()).alias("lines"))
                            .distinct(), "site-pages")
    totals = different.groupBy(F.col("site").alias("of")).agg(F.count(F.lit(1)).alias("total"))
    counts = different.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(
        F.count(F.lit(1)).alias("pages")).where("pages > 1")
    frequent = materialize(counts.join(totals, F.col("site").eqNullSafe(F.col("of"))).where(
        surely_above(F.col("pages"), F.col("total"), max_ratio, margin)).select("of", F.col("line").alias("held"), "total"),
        "frequent-lines")
    keys = [f"key{i}" for i in range(KEYS)]
    # Keys are made for each page before its lines part.
    keyed = different.select("site", "lines", *[
        k.alias(name) for k, name in zip(_family_keys(F.col("lines")), keys, strict=True)]).select(
        "site", F.explode("lines").alias("line"), *keys)
    families = keyed.join(broadcast_if_small(frequent), (F.col("line") == F.col("held"))
                          & F.col("site").eqNullSafe(F.col("of"))).groupBy("site", "line", "total").agg(
        (sum(F.count_distinct(k) for k in keys) / KEYS).alias("families"))
    return families.where(surely_above(F.col("families"), F.col("total"), max_ratio, margin)).select(
        "site", "line", (F.col("families") / F.col("total")).alias("ratio"))


def drop_site_lines(pages: DataFrame, key: str, site: str, text: str,
                    max_ratio: float = MAX_RATIO, margin: float = MARGIN) -> DataFrame:
    """One row per page: its key, site, text without the site's boilerplate, and lines dropped.

    Pages with a null site form one site.  Lines are compared without the white
    space around them and kept as they were written; blank lines always stay.
    A null text stays null with 0 lines dropped.  Other columns are ignored.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(site).alias("site"),
                        F.col(text).cast("string").alias("text"))
    bad = site_boilerplate(rows, "site", "text", max_ratio, margin)
    held = rows.select("key", "site", F.xxhash64("text").alias("of"), F.explode(
        F.array_distinct(_line_hashes(F.col("text")))).alias("line"))
    marked = (held.join(bad.select(F.col("site").alias("bad_site"), F.col("line").alias("bad")),
                        (F.col("line") == F.col("bad"))
                        & F.col("site").eqNullSafe(F.col("bad_site")))
              .groupBy("key", "site", "of").agg(F.collect_set("line").alias("bad_lines")))
    a, b = rows.withColumn("of", F.xxhash64("text")).alias("a"), marked.alias("b")
    joined = a.join(b, (F.col("a.of") == F.col("b.of")) & F.col("a.key").eqNullSafe(F.col("b.key"))
                    & F.col("a.site").eqNullSafe(F.col("b.site")), "left")
    lines = F.split(F.col("a.text"), "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains(
        F.col("b.bad_lines"), F.xxhash64(F.btrim(x, F.lit(" \t\r\x0b\x0c")))))
    has_bad = F.col("b.bad_lines").isNotNull()
    return joined.select(
        F.col("a.key").alias(key), F.col("a.site").alias(site),
        F.when(has_bad, F.array_join(kept, "\n")).otherwise(F.col("a.text")).alias(text),
        F.when(has_bad, F.size(lines) - F.size(kept)).otherwise(0).alias("dropped_lines"))
