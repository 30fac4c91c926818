from pyspark.sql import functions as F

from loadwright.llm import contamination, mixing, page_text, quality, queries, site_lines, url_rules


def test_items_inside_long_documents(spark, documents):
    passage = " ".join(f"x{i}" for i in range(20_000, 20_040))
    items = spark.createDataFrame([
        (1, passage), (2, passage + " " + " ".join("abcdefghijklm")), (3, passage[:60] + " q w e r t y u i o p"),
        (4, None), (5, ""), (6, "ONE two"), (1, passage)], "item_id long, text string")
    found = contamination.contained_items(documents, items)
    pairs = sorted((r.doc_id, m.item) for r in found.collect() for m in r.matches)
    # Item 2 has 36 of its 49 shingles in the document: just too few.
    assert pairs == [(7, 6), (7, 6), (8, 6), (9, 1), (9, 1)]
    assert all(r.matches == [] for r in contamination.contained_items(documents, items.where("false")).collect())


def test_leaks_match_a_full_count(spark, small_root):
    def shingles(text):
        words = text.lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    items = [(r.item_id, shingles(r.text)) for r in queries.read_table(spark, small_root, "benchmark").collect()]
    expected = sorted((r.doc_id, i) for r in queries.read_table(spark, small_root, "documents").collect()
                      for s in [shingles(r.text)] for i, q in items if 4 * len(q & s) >= 3 * len(q))
    found = queries.benchmark_leaks(spark, small_root).collect()
    assert expected and sorted((r.doc_id, r.item_id) for r in found) == expected


def test_lines_that_a_site_repeats(spark):
    pages = spark.createDataFrame(
        [(i, "s", f"Menu \n text {i}\n\nshared") for i in range(4)] + [(4, "s", "text 4"), (5, None, "Menu"),
                                                                     (6, "s", None), (7, "s", "")],
        "page long, host string, body string")
    found = site_lines.drop_site_lines(pages, "page", "host", "body", max_ratio=0.4, margin=0)
    assert {tuple(r) for r in found.collect()} == {(i, "s", f" text {i}\n", 2) for i in range(4)} | {
        (4, "s", "text 4", 0), (5, None, "Menu", 0), (6, "s", None, 0), (7, "s", "", 0)}


def test_rare_notices_and_copies_on_a_large_site(spark):
    """Pages made up for this test: 3 % hold a notice, and one page has 200 copies."""
    pages = spark.createDataFrame(
        [(i, "s", f"text {i}\nAll rights reserved" if i < 30 else f"text {i}") for i in range(1000)]
        + [(i, "s", "copied\npage") for i in range(1000, 1200)], "page long, host string, body string")
    found = {r.page: (r.body, r.dropped_lines)
             for r in site_lines.drop_site_lines(pages, "page", "host", "body").collect()}
    assert found == {i: (f"text {i}", int(i < 30)) for i in range(1000)} | {
        i: ("copied\npage", 0) for i in range(1000, 1200)}


def test_near_copies_of_a_story_keep_their_lines(spark):
    """Pages made up for this test: a notice on 3 %, and three versions of one story."""
    story = [f"story line {i}" for i in range(20)]
    rows = [(i, "s", "\n".join([f"{i} {j}" for j in range(8)] + ["notice"] * (i % 33 == 0))) for i in range(200)]
    rows += [(200 + i, "s", "\n".join([*story, f"own {i}"])) for i in range(3)]
    found = site_lines.drop_site_lines(
        spark.createDataFrame(rows, "page long, host string, body string"), "page", "host", "body")
    assert {r.page: r.dropped_lines for r in found.where("dropped_lines > 0").collect()} == dict.fromkeys(
        range(0, 200, 33), 1)


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("a.org", "/x", "block"), ("org", "/", "allow"), ("a.org", "/x/y", "allow"),
                                   ("a.org", "/x", "allow"), ("com", "", "block")],
                                  "host string, path string, verdict string")
    urls = {"http://A.org/xz?q": ("a.org/x", "block"), "s://b.a.org/x/yy": ("a.org/x/y", "allow"),
            "http://ba.org/x": ("org/", "allow"), "http://a.org": (None, "allow"), "a.org/x": (None, "allow"),
            "http://w.com#/": ("com", "block"), None: (None, "allow"), "": (None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in [*urls, None]], "url string, rule string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == 9 and all((r.rule, r.verdict) == urls[r.url] for r in found)
    assert url_rules.judge_urls(pages, rules.where("false")).where("verdict = 'allow'").count() == 9


def test_main_text_of_pages(spark):
    """Pages made up for this test: with an article element, and with plain containers only."""
    plain = ("<body><div class=top>Our site</div><div id=menu>A B</div><div><p>Text {0} &amp; <b>b</b>old"
             "<br>next {0}</p></div><div class='comments'>Nice!</div><script>x('</p>')</script>")
    pages = [(f"http://p.org/{i}", plain.format(i)) for i in range(4)] + [
        ("http://q.org/", "<nav>m</nav><article><h1>T</h1>a\n b<aside>no</aside></article><footer>f</footer>"),
        ("http://q.org/2", None), (None, ""), ("http://p.org/9", "<nav>only a menu</nav>"), (None, "1 < 2")]
    found = page_text.main_text(spark.createDataFrame(pages, "url string, html string")).collect()
    texts = {(r.url, r.html): r.text for r in found}
    assert [texts[p] for p in pages] == [*(f"Text {i} & bold next {i}" for i in range(4)), "T a b", "", "", "", "1 < 2"]


def test_articles_are_never_furniture(spark):
    """Pages made up for this test, each on a host of its own."""
    pages = ['<article class="post has-sidebar"><p>Story</p><div class="share-bar">Tell</div></article>',
             "<html><head><title>t</title><body><p>Story</p>",
             '<article><p>Story</p><p class="share-price">Up 3</p><section class="comments">No</section></article>',
             '<article><p>Story <span class="ad">Buy</span> ends</p></article>']
    rows = spark.createDataFrame([(f"http://h{i}/", p, 1, "x") for i, p in enumerate(pages)],
                                 "url string, html string, slots int, fixed string")
    assert [r["text"] for r in page_text.main_text(rows).orderBy("url").collect()] == [
        "Story", "Story", "Story Up 3", "Story ends"]


def test_template_texts_share_their_occurrences(spark):
    """Pages made up for this test, without any names that tell the parts apart."""
    def page(i):
        # The slogan comes and goes with its box; the phrase stands where each story wants it.
        box = "<div><table>Buy from us</table></div>" if i != 3 else ""
        phrase = "<p>To be continued</p>" * (1 + i % 2)
        return f"<body><p>Our site</p>{box}<section><p>Story {i}</p>{phrase}</section></body>"

    rows = [(f"http://s.org/{i}", page(i)) for i in range(6)]
    found = page_text.main_text(spark.createDataFrame(rows, "url string, html string")).orderBy("url")
    assert [r["text"] for r in found.collect()] == [
        f"Story {i}" + " To be continued" * (1 + i % 2) for i in range(6)]
    assert page_text.main_text(found.where("false")).collect() == []


def test_grades_on_held_out_documents(spark):
    """Ratings made up for this test: bad words give 0, dull ones 1, the rest 2."""
    words = {0: "awful", 1: "dull", 2: "fine"}
    rows = [(i, f"{words[i % 3]} text number {i} about thing {i % 7}", i % 3) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (999, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400] + [(5, None)],
                                    "doc_id long, grade int")
    model = quality.fit_grades(docs, ratings)
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    graded = docs.select("doc_id", quality.graded(model, F.col("text")).alias("g")).collect()
    assert len(graded) == 602
    assert all(round(r.g.expected_grade) == r.doc_id % 3 for r in graded if r.doc_id and 400 <= r.doc_id < 600)
    unrated = quality.fit_grades(docs, ratings.where("false"))
    assert {r.g.top_probability for r in docs.select(quality.graded(unrated, F.col("text")).alias("g")).collect()} == {0.5}


def test_mix_meets_its_targets(spark, documents, nothing, small_root):
    plan = queries.source_mix(spark, small_root).collect()
    assert plan == queries.source_mix(spark, small_root).collect()
    sources = {}
    for r in plan:
        assert r.taken <= 3 * r.size
        sources.setdefault((r.source_size, r.target), []).append(r)
    for (size, target), rows in sources.items():
        assert size == sum(r.size for r in rows) and target <= 3 * size + 1e-6
        assert abs(sum(r.taken for r in rows) - target) <= max(r.size for r in rows) / 2 + 1e-6
    assert abs(sum(t for _, t in sources) - sum(s for s, _ in sources)) < 1e-3
    mixed = mixing.mixed_documents(documents)
    taken = sum(r.taken for r in mixing.mixing_plan(documents).dropDuplicates(["doc_id", "text_hash"]).collect())
    assert mixed.columns == documents.columns and mixed.count() > 0 and taken > 0
    assert mixing.mixed_documents(nothing).collect() == []


def test_long_documents_leave_room_for_short_ones(spark):
    """Documents made up for this test: in each source, one holds half of the words."""
    docs = spark.createDataFrame(
        [(f"{source}{i}", source, "word " * (8 if i else 400)) for source in "abc" for i in range(51)],
        "doc_id string, source string, text string")
    plan = mixing.mixing_plan(docs).collect()
    taken = {s: sum(r.taken for r in plan if r.source == s) for s in "abc"}
    assert taken == {"a": 400, "b": 800, "c": 1200}
    assert all(0 < p <= 1 for r in plan for p in r.positions) and max(len(r.positions) for r in plan) <= 3
