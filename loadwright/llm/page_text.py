"""Main text of web pages, from the template that pages of one host share.

Every page is read as a sequence of tokens: the page itself, its container
elements (by their path) and the text blocks outside marked areas.  Tokens that
occur equally often on the same pages of a host have the same occurrence vector
and form an equivalence class.  Classes that at least half of the host's pages show
make up its template.  They are nested by the container that each token stands in: a
container's path fixes its place, and a text belongs to the template only if it
always stands in the same container and shares its class with other tokens.  So a
site's slogan, which comes and goes with its box, is template, and a phrase
that many articles use in their own ways is not.  What remains in the slots is the
main text: in those of the article where the template has one, else in all.
Menus, footers, adverts, forms, scripts and reader comments are left out
wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType
from xxhash import xxh3_64_intdigest

from loadwright.llm.broadcasts import broadcast_if_small
from loadwright.llm.url_rules import url_host
from loadwright.session import materialize

#: Host templates that may be sent to every task (about 100 bytes each); more are joined by shuffle.
BROADCAST_HOSTS = 200_000
#: A text is fixed if at least so many pages of a host, and half of them, show it.
FIXED_PAGES = 3
#: The rank of the page as a token.
PAGE = 5

_UNSHOWN = "script|style|noscript|template|svg|iframe|textarea|select|canvas|object|title"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_UNSHOWN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q "
                    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article aside body center dialog div fieldset footer form header main menu "
                        "nav ol section table td ul".split())
_FURNITURE = frozenset("aside button dialog footer form menu nav".split())
#: Words in a class, id or role that mark an element as not part of the article.
_FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sidebar social sponsored subscribe toolbar widget".split())
#: Words that only say where such an element stands or what it looks like.
_SHAPES = frozenset(
    "area articles bar block bottom box buttons container form global head header inner left links list "
    "main page posts right section signup site stories thread top wrapper".split())
_ARTICLE_NAMES = frozenset("article content entry main post story".split())


def _blocks(html: str) -> Iterator[tuple[int, tuple[int, ...], int, str, int]]:
    """Yield the containers and text blocks of a page in order.

    Each is (token, tokens of the article-like containers around it, rank, text,
    token of the container that it stands in, 0 for the page): a
    container has a rank of 1 to 4 (4: an article element) and no text; a
    text block has rank 0.  Text in furniture is skipped.
    """
    path, skipping, text, at = [], 0, [], 0
    ends = [*_MARKUP.finditer(html), None]
    for m in ends:
        if not skipping:
            text.append(html[at:m.start() if m else len(html)])
        at = m.end() if m else len(html)
        name = m[3].lower() if m and m[3] else ""
        inside_article = any(p[2] > 1 for p in path)
        names = _names(m[4]) if name and not m[2] and m[4] else ()
        furniture = _is_furniture(name, names, inside_article)
        closes = m and m[2] and path and path[-1][0] == name
        if m and (name in _INLINE or (not name and m[0].startswith("<!--"))) and not furniture and not closes:
            continue
        if words := " ".join(unescape("".join(text)).split()):
            inside = tuple(p[1] for p in path if p[2] > 1)
            yield xxh3_64_intdigest(words) >> 1, inside, 0, words, path[-1][1] if path else 0
        text = []
        if not name:
            continue
        if m[2]:
            for i in range(len(path) - 1, -1, -1):
                if path[i][0] == name:
                    skipping -= sum(p[3] for p in path[i:])
                    del path[i:]
                    break
            continue
        if (name in _CONTAINERS or furniture) and not m[4].endswith("/"):
            rank = 0 if furniture else 4 if name == "article" else 3 if name == "main" else (
                2 if name != "body" and any(_ARTICLE_NAMES & n for n in names) else 1)
            above = path[-1][1] if path else 0
            token = xxh3_64_intdigest(f"{above}>{name}.{' '.join(sorted(set().union(*names)))}") >> 1
            path.append((name, token, rank, furniture))
            skipping += furniture
            if not skipping:
                yield token, (), rank, "", above


def _names(attributes: str) -> list[frozenset[str]]:
    """The words of each class, id and role; ``has-sidebar`` and the like say nothing of the element itself."""
    tokens = " ".join(value.strip("\"'") for value in _NAMES.findall(attributes)).lower().split()
    return [frozenset(re.findall("[a-z]+", t)) for t in tokens if not re.match("(has|with|without|no)[-_]", t)]


def _is_furniture(name: str, names: Sequence[frozenset[str]], inside_article: bool) -> bool:
    """Whether an element is not part of the article.

    Articles and what is named like one never are furniture.  Within them, and for single texts, a name
    must say nothing else: ``share-bar`` does, ``share-price`` does not.
    """
    if name in ("article", "main", "body"):
        return False
    if name in _FURNITURE or (name == "header" and not inside_article):
        return True
    strict = inside_article or name not in _CONTAINERS
    return any(n & _FURNITURE_NAMES and (not strict or n <= _FURNITURE_NAMES | _SHAPES) for n in names)


def _page_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page, its distinct tokens outside articles with their places and what they add to the vectors."""
    for batch in batches:
        rows = []
        for host, url, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            page = xxh3_64_intdigest(f"{url}\n{html}")
            found, places = Counter([(0, PAGE)]), {}
            for token, inside, rank, _, place in _blocks(html or ""):
                if not inside:
                    found[token, rank] += 1
                    # A token in several places has none of its own.
                    places[token] = place if places.get(token, place) == place else -1
            rows += [(host, token, rank, places.get(token, 0), xxh3_64_intdigest(f"{page} {n}") >> 1)
                     for (token, rank), n in found.items()]
        yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)] if rows else [
            pa.array([], t) for t in (pa.string(), *[pa.int64()] * 4)],
            names=["host", "token", "rank", "place", "occurs"])


def host_templates(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row per host: ``slots``, the containers that hold its articles, and ``fixed``, the texts
    of its template outside them.  Both are lists of tokens in classes that at
    least half of the host's pages show, so they are no longer than two usual pages."""
    tokens = (pages.select(url_host(F.col(url)).alias("host"), F.col(url).cast("string"),
                           F.col(html).cast("string"))
              .mapInArrow(_page_tokens, "host string, token long, rank long, place long, occurs long")
              .groupBy("host", "token", "rank")
              .agg(F.bit_xor("occurs").alias("vector"), F.count(F.lit(1)).alias("pages"),
                   ((F.min("place") == F.max("place")) & (F.min("place") >= 0)).alias("nested")))
    tokens = materialize(tokens.where("pages > 1 OR rank > 1"), "page-tokens")
    total = tokens.where(F.col("rank") == PAGE).select("host", F.col("pages").alias("total"))
    text = F.col("rank") == 0
    classes = (tokens.join(total, "host", "left")
               .where((F.col("pages") * 2 >= F.coalesce("total", F.lit(1)))
                      & (~text | (F.col("nested") & (F.col("pages") >= FIXED_PAGES))))
               .groupBy("host", "vector").agg(
                   F.count(F.lit(1)).alias("tokens"),
                   F.collect_set(F.when(text, F.col("token"))).alias("fixed"),
                   F.collect_set(F.when(F.col("rank").between(2, PAGE - 1), F.struct("rank", "token")))
                   .alias("slots")))
    fixed = F.when(F.col("tokens") > 1, F.col("fixed"))  # a text alone in its class is no template
    best = F.array_max(F.transform("slots", lambda x: x["rank"]))
    return classes.groupBy("host").agg(F.flatten(F.collect_list(fixed)).alias("fixed"),
                                       F.flatten(F.collect_list("slots")).alias("slots")).select(
        "host", "fixed", F.transform(F.filter("slots", lambda x: x["rank"] == best),
                                     lambda x: x["token"]).alias("slots"))


@arrow_udf(StringType())
def _slot_text(html: pa.Array, slots: pa.Array, fixed: pa.Array) -> pa.Array:
    texts = []
    for page, inside, repeated in zip(html, slots, fixed, strict=True):
        blocks = [b for b in _blocks(page.as_py() or "") if b[3]]
        wanted = set(inside.as_py() or ())
        chosen = [b[3] for b in blocks if wanted.intersection(b[1])]
        if not chosen:  # the page does not follow the template: all slots but the fixed texts
            static = set(repeated.as_py() or ())
            chosen = [b[3] for b in blocks if b[0] not in static]
        texts.append(" ".join(chosen))
    return pa.array(texts, pa.string())


def main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """All rows and columns of ``pages`` with ``text``, the main text (a column so named is replaced).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space.  Null and empty
    pages, and pages of nothing but furniture, get an empty text.  Pages whose
    URL names no host are treated as one host.
    """
    templates = materialize(host_templates(pages, url, html), "templates").withColumnRenamed(
        "host", "template_host")
    templates = templates.select(F.struct("template_host", "slots", "fixed").alias("t"))
    joined = pages.alias("p").join(broadcast_if_small(templates, BROADCAST_HOSTS).alias("found"),
                                   url_host(F.col(f"p.`{url}`")) == F.col("found.t.template_host"), "left")
    found = _slot_text(F.col(f"p.`{html}`").cast("string"), F.col("found.t.slots"), F.col("found.t.fixed"))
    return joined.select(*[F.col(f"p.`{c}`") for c in pages.columns if c != "text"], found.alias("text"))
