"""Sharding, token alignment and Merkle proofs against plain versions."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadwright.llm import manifest, shards, token_alignment


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """The last node left, and for each of ``nodes`` its siblings on every level."""
    paths, where = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for first in range(0, len(nodes), 8):
            run = nodes[first:first + 8]
            for i in range(len(run)):
                for leaf in where[first + i]:
                    paths[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(sha(*run))
            held.append(sum(where[first:first + 8], []))
        nodes, where = above, held
    return nodes[0], paths


def test_proofs_match_a_plain_tree(spark):
    # Groups of one leaf, of full runs, and of more than one block, and one without a name.
    sizes = {None: 9, "de": 1, "en": 700, "fr": 64, "é": 2}
    rows = [(i, lang, sha(str(lang), str(i))) for lang, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "id long, lang string, leaf string").withColumn("root", F.lit("clash"))
    trees = {lang: climb([sha(str(lang), str(i)) for i in range(n)]) for lang, n in sizes.items()}
    root, upper = climb([top for top, _ in trees.values()])
    above = dict(zip(trees, upper, strict=True))
    proven = manifest.merkle_proofs(frame, "lang", "id", "leaf")
    found = proven.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], r["folded"]) == (trees[r["lang"]][0], root, root)
        assert [tuple(s) for s in r["path"]] == trees[r["lang"]][1][r["id"]] + above[r["lang"]]


def test_no_rows_no_proofs(spark):
    empty = spark.createDataFrame([], "id long, lang string, leaf string")
    assert manifest.merkle_proofs(empty, "lang", "id", "leaf").collect() == []


def test_shards_are_near_equal(spark, nothing):
    """Half of the rows are copies of one text, which must be cut; other equal texts stay together."""
    texts = ["same text"] * 3000 + [f"{'x' * (i % 50)} {i // 2}" for i in range(3000)]
    rows = spark.createDataFrame([(i, t, "ab"[i % 2] if i % 5 else None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, shard string")
    dimensions = {"length": F.char_length("text"), "kind": shards.category(F.col("shard"))}
    found = shards.shard_documents(rows, dimensions, 7).collect()
    sizes, slots = Counter(), {}
    for r in found:
        assert r["size"] == len(texts[r["doc_id"]]) + 8
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(sizes) == set(range(7)) and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_size = shards.shard_documents(rows, dimensions, shard_bytes=20_000)
    assert by_size.groupBy("shard").agg(F.sum("size").alias("n")).where("n > 20500").isEmpty()
    assert shards.shard_documents(nothing, {"size": F.col("size")}, 3).collect() == []


def test_odd_documents_get_shards(spark, documents):
    found = shards.shard_documents(documents, {"length": F.char_length("text")}, 3).collect()
    assert len(found) == documents.count() and {r["shard"] for r in found} <= {0, 1, 2}


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def test_alignment_matches_whole_texts(spark, documents, vocabularies):
    """Texts with odd white space and special strings, cut into groups token by token."""
    odd = ["a", " ", "a ", "  a \n b", "<s> </s> <|endoftext|>", "▁x", "x　y z\t ", "日本語 テ", "\x85 a",
           "don't! 12  34", "é ’s“q”"]
    rows = documents.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    aligned = token_alignment.align_tokens(rows, *vocabularies)
    b_size = token_alignment.vocabulary_size(vocabularies[1])
    a, b = token_alignment.byte_level(vocabularies[0]), token_alignment.pieces(vocabularies[1])

    def plain(text):
        sides = [side.encode([" " + text])[0] for side in (a, b)] if text else [[], []]
        size = [[side.bytes.begins[i + 1] - side.bytes.begins[i] for i in ids]
                for side, ids in zip((a, b), sides, strict=True)]
        if not text or {sum(s) for s in size} != {len(text.encode()) + 1} or "▁" in text:
            return "", Counter()
        groups, at, ends = [], [0, 0], [0, 0]
        while at[0] < len(sides[0]):
            group = [[], []]
            while not group[0] or not group[1] or ends[0] != ends[1]:
                side = int(ends[1] < ends[0] or (ends[0] == ends[1] and bool(group[0])))
                group[side].append(sides[side][at[side]])
                ends[side] += size[side][at[side]]
                at[side] += 1
            groups.append(group)
        links = Counter(x * b_size + y for g in groups for x in g[0] for y in g[1])
        return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), links

    expected = {t: plain(t) for t in {r["text"] for r in rows.collect()}}
    holding = Counter(pair for r in rows.collect() for pair in expected[r["text"]][1])
    best = Counter()
    for pair, n in holding.items():
        best[pair // b_size] = max(best[pair // b_size], n)
    found = aligned.join(rows.withColumnRenamed("text", "t"), "doc_id").where("doc_id < 7 OR doc_id > 7").collect()
    assert len(found) == rows.where("doc_id <> 7").count()
    for r in found:
        groups, links = expected[r["t"]]
        assert r["groups"] == groups and dict(zip(r["pairs"], r["links"], strict=True)) == links
        assert (r["n_groups"], r["n_links"]) == (groups.count("|"), sum(links.values()))
    rated = token_alignment.rate_links(aligned, b_size).collect()
    sums = Counter((r["doc_id"], r["n_best"], r["count_sum"]) for r in rated)
    assert sums == Counter((r["doc_id"], sum(n for p, n in links.items() if holding[p] == best[p // b_size]),
                            sum(n * holding[p] for p, n in links.items()))
                           for r in rows.collect() for links in [expected[r["text"]][1]])
