"""Judging URLs by host and path rules, the way browsers look up unsafe sites.

A rule names a host and the start of a path; it fits the host, all its
subdomains, and every path that begins so.  Each distinct URL is expanded into
the host suffixes and path prefixes that could name a rule, these are joined to
the rules on the first bytes of their SHA-256 digests, and full digests confirm
the match.  The longest fitting rule decides; among equally long ones the
longer host, then a block.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest that the join uses.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _expressions(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The host suffix and path prefix of every shape (labels, path length) that the URL has."""
    labels = F.size(F.split(host, r"\."))
    found = [F.when((labels >= n) & (F.char_length(path) >= m),
                    F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, m)))
             for n, m in shapes]
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """All rows of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block); of the same
    rule given twice, block holds.  A URL that no rule fits gets a null rule and
    ``default``; so does a null URL or one without ``://``, with empty host and
    path.  Columns of ``pages`` that carry one of these names are replaced.
    """
    named = rules.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"),
                         F.size(F.split("host", r"\.")).alias("labels"),
                         F.char_length("path").alias("path_length"), "verdict")
    # Rules come in few shapes: a host has at most 127 labels, and prefixes are short.
    shapes = sorted((r["labels"], r["path_length"])
                    for r in named.select("labels", "path_length").distinct().collect())
    digest = F.sha2("rule", 256)
    known = named.select(F.substring(digest, 1, PREFIX_DIGITS).alias("prefix"),
                         digest.alias("digest"), F.struct(
                             F.char_length("rule").alias("length"), "host_length",
                             (F.col("verdict") == "block").alias("blocks"), "rule").alias("match"))
    urls = pages.select(F.col(url).alias("judged")).where(F.col(url).contains("://")).distinct()
    parts = urls.select("judged", F.explode(_expressions(
        url_host(F.col("judged")), url_path(F.col("judged")), shapes)).alias("part"))
    parts = parts.select("judged", F.sha2("part", 256).alias("full"))
    matches = (parts.withColumn("prefix", F.substring("full", 1, PREFIX_DIGITS))
               .join(known, "prefix").where(F.col("full") == F.col("digest"))
               .groupBy("judged").agg(F.max("match").alias("match")))
    link, match = F.col(f"p.`{url}`"), F.col("m.match")
    judged = {"host": url_host(link), "path": url_path(link), "rule": match["rule"],
              "verdict": F.when(match.isNull(), F.lit(default)).when(match["blocks"], "block").otherwise("allow")}
    return pages.alias("p").join(matches.alias("m"), link == F.col("m.judged"), "left").select(
        *[judged.pop(c, F.col(f"p.`{c}`")).alias(c) for c in pages.columns],
        *[value.alias(c) for c, value in judged.items()])
