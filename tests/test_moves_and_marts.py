"""Item moves, whole journal files, the euro mart and the backfill against plain-Python readings."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from loadwright.operators.conform import split_outside_quotes
from loadwright.operators.history import overlapping_loads
from loadwright.plans import feeds, history
from loadwright.sources.delimited import file_records
from pyspark.sql import functions as F


def test_files_are_cut_into_records(spark):
    """File contents made up for the test: quotes, line ends, encodings and unreadable bytes."""
    text = '\ufeffa,b\r\n"x\r\ny",1\r\n\r\n"q""\r\n""",2\nz\r\n"open\r\nrest'
    files = [("u8", "utf-8", text.encode()), ("u16", "utf-16", text[1:].encode("utf-16")),
             ("ansi", None, "café\r\n".encode("cp1252")), ("bad", "utf-8", b"\xff\xfe\xfd"),
             ("unknown", "no-such", b"a"), ("empty", None, b"")]
    rows = file_records(spark.createDataFrame(files, "file_name string, encoding string, content binary"))
    got = {}
    for r in rows.orderBy("file_name", "line_no").collect():
        got.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    want = [(1, "a,b"), (2, '"x\r\ny",1'), (3, ""), (4, '"q""\r\n""",2\nz'), (5, '"open\r\nrest')]
    assert got == {"u8": want, "u16": want, "ansi": [(1, "café"), (2, "")], "bad": [(0, None)],
                   "unknown": [(0, None)], "empty": [(1, "")]}


def test_journal_files_load_and_fail_their_run(spark, small_root, tmp_path):
    loaded = feeds.journal_file_load(spark, small_root, warehouse=str(tmp_path))
    run = feeds.FeedRun(spark, small_root, str(tmp_path))
    bad = spark.read.csv(f"{tmp_path}/quarantine/run=1/flow=journal-files", sep="\t", multiLine=True)
    records = file_records(run.tables("landing_files").where("file_name LIKE '/inbox/journal/%'"))
    data = records.where("line_no = 0 OR (line_no > 1 AND line <> '')").count()
    assert loaded.count() > 0 and loaded.count() <= data
    assert loaded.where(F.col("memo").contains("\r\n")).count() > 0
    status = {r["status_id"] for r in run.store.read("run_status").collect()}
    assert status == ({4} if loaded.count() < data else {2})
    assert (bad.count() > 0) == (loaded.count() < data)


def test_private_use_characters_do_not_split_fields(spark):
    line = 'a\ue000b,"c,\ue001",\ue001\ue002,\ue001\ue003'
    row = spark.createDataFrame([(line,)], "line string").select(
        split_outside_quotes(F.col("line"), ",").alias("f")).first()
    assert row["f"] == ["a\ue000b", '"c,\ue001"', "\ue001\ue002", "\ue001\ue003"]


def test_mart_converts_at_the_rate_of_the_day(spark, small_root, tmp_path):
    mart = feeds.journal_mart_load(spark, small_root, warehouse=str(tmp_path)).collect()
    journal = feeds.journal_feed_load(spark, small_root, warehouse=str(tmp_path)).collect()
    rates = [r for r in feeds.fxrate_feed_load(spark, small_root, warehouse=str(tmp_path)).collect()
             if r["to_currency"] == "EUR"]
    want = {}
    for r in journal:
        known = [(f["rate_date"], f["file_name"], f["line_no"], f["rate"]) for f in rates
                 if f["from_currency"] == r["currency"] and f["rate_date"] <= r["posting_date"]]
        rate = Decimal(1) if r["currency"] == "EUR" else max(known)[3] if known else None
        key = r["account"].split("-")[0], r["posting_date"].date().replace(day=1)
        lines, without, total = want.get(key, (0, 0, Decimal(0)))
        want[key] = (lines + 1, without + (rate is None), total + r["amount"] * (rate or 0))
    assert {(r["main_account"], r["month"]): (r["lines"], r["unconverted"], r["amount_eur"])
            for r in mart} == {k: (n, u, t.quantize(Decimal("0.01"), ROUND_HALF_UP))
                               for k, (n, u, t) in want.items()}


def test_second_backfill_accepts_nothing(spark, small_root, tmp_path):
    first = history.missing_period_backfill(spark, small_root, warehouse=str(tmp_path))
    accepted = first.where("accepted").count()
    second = history.missing_period_backfill(spark, small_root, warehouse=str(tmp_path))
    assert accepted > 0 and second.where("accepted").isEmpty()
    queue = spark.read.parquet(f"{tmp_path}/ctl/RequestQueue")
    held = spark.read.parquet(f"{small_root}/requests.parquet")
    assert held.exceptAll(queue.select(*held.columns)).isEmpty()
    added = queue.join(held, "queue_id", "left_anti")
    assert added.count() == accepted == added.select("queue_id").distinct().count()
    assert added.select("lineage_id").distinct().count() == accepted


def test_overlaps_agree_with_comparing_all_loads(spark):
    """Loads drawn at random, with ties, empty spans and ends before their starts."""
    import random

    draw = random.Random(5)
    day = dt.datetime(2024, 1, 1)
    loads = [(draw.choice("ab"), draw.randrange(5), day + dt.timedelta(hours=(at := draw.randrange(60))),
              day + dt.timedelta(hours=at + draw.choice([-1, 0, 1, 2, 5]))) for _ in range(60)]
    rows = spark.createDataFrame(loads, "target_table string, queue_id long, start timestamp_ntz, end timestamp_ntz")
    want = sorted(a for a in loads if any(
        a[0] == b[0] and a[1] != b[1] and a[2] < b[3] and b[2] < a[3] for b in loads))
    assert sorted(tuple(r) for r in overlapping_loads(rows).collect()) == want
    assert 0 < len(want) < len(loads)
