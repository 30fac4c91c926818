import os

import duckdb
from loadwright.llm import components, near_copies, queries, stream_dedup
from loadwright.llm.expected import EXACT_DOCUMENT_COPIES


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(rows):
    """Smallest key of each row's component, comparing every pair."""
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    keys = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None)
            for g in group}
    return sorted(((k, len(s), keys[g]) for (k, _), s, g in zip(rows, sets, group)), key=str)


def test_near_copies_match_all_pairs(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    found = near_copies.near_copies(documents).collect()
    assert sorted((tuple(r)[:3] for r in found), key=str) == brute_components(rows)
    kept = near_copies.without_near_copies(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 7, 9, 10, None}


def test_near_copies_without_a_key_go(spark):
    docs = spark.createDataFrame([(1, "one two three"), (None, "One two  three"), (None, "something else")],
                                 "doc_id long, text string")
    kept = near_copies.without_near_copies(docs).collect()
    assert sorted(r.text for r in kept) == ["one two three", "something else"]


def test_near_copies_on_whole_table(spark, small_root):
    docs = queries.read_table(spark, small_root, "documents")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = queries.near_document_copies(spark, small_root).collect()
    assert sorted((tuple(r)[:3] for r in found), key=str) == brute_components(rows)


def test_near_copies_of_nothing(nothing):
    assert near_copies.near_copies(nothing).collect() == []


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(0, 300)] + [(500, 501), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(chain).collect()}
    assert {roots[i] for i in range(301)} == {0} and roots[501] == 500


def test_exact_copies_match_sql(spark, odd_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{os.path.join(odd_root, 'documents.parquet')}'")
    expected = con.execute(EXACT_DOCUMENT_COPIES).fetchall()
    found = queries.exact_document_copies(spark, odd_root).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_digests_remember_earlier_files(spark, tmp_path):
    """A copy that arrives in a later run is found, and no file is counted twice."""
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    for batch in ([(2, "a  b"), (3, "c")], [(1, "a\tb"), (4, None)]):
        spark.createDataFrame(batch, "doc_id long, text string").write.mode("append").parquet(source)
        stream = spark.readStream.schema("doc_id long, text string").parquet(source)
        stream_dedup.update_digests(stream, state)
    found = stream_dedup.exact_copies(spark.read.parquet(source), stream_dedup.read_digests(spark, state))
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()} == {
        (1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True), (4, 4, 1, True)}


def test_stored_ids_decide_and_texts_are_compared(spark, tmp_path):
    """The state names the row that stays; a text made to share its digest stays apart."""
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    rows = [(5, "a  b"), (3, "a b"), (4, "other"), (6, "other"), (7, "long " * 200_000), (None, "a\nb")]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(source)
    schema = "doc_id long, text string"
    stream_dedup.update_digests(spark.readStream.schema(schema).parquet(source), state)
    digests, docs = stream_dedup.read_digests(spark, state), spark.read.parquet(source)
    assert {(r.doc_id, r.keep_id) for r in stream_dedup.exact_copies(docs, digests).collect()} == {
        (5, 3), (3, 3), (None, 3), (4, 4), (6, 4), (7, 7)}
    # As if "other" had been stored with the row of another text: its group answers for itself.
    moved = digests.selectExpr("text_sha256", "group_size", """named_struct('first', named_struct(
        'missing', false, 'id', 99L), 'file', kept.file, 'row', IF(kept.first.id = 4, 0L, kept.row)) AS kept""")
    assert {(r.doc_id, r.keep_id) for r in stream_dedup.exact_copies(docs, moved).collect()} == {
        (5, 99), (3, 99), (None, 99), (4, 4), (6, 4), (7, 7)}


def test_exact_copies_of_nothing(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(source)
    stream_dedup.update_digests(spark.readStream.schema("doc_id long, text string").parquet(source), state)
    assert stream_dedup.exact_copies(spark.read.parquet(source),
                                     stream_dedup.read_digests(spark, state)).collect() == []
