"""The four-family load set: summary, audit events and repeatability."""

import os
import uuid

from pyspark.sql import functions as F

from loadwright.operators.sinks import TableStore
from loadwright.plans import feeds
from loadwright.session import shared_dir


def test_load_set_logs_each_file_once_and_repeats_cleanly(spark, small_root):
    wh = os.path.join(shared_dir(spark), "set-" + uuid.uuid4().hex)
    summary = {r["family"]: r for r in feeds.feed_load_set(spark, small_root, wh).collect()}
    counts = feeds.feed_file_counts(spark, small_root).collect()
    assert set(summary) == set(feeds.FAMILIES)
    for fam, spec in feeds.FAMILIES.items():
        mine = [c for c in counts if c["target_table"] == spec.target]
        assert summary[fam]["files"] == len(mine)
        assert summary[fam]["good_rows"] == sum(c["good_rows"] for c in mine)
        assert summary[fam]["bad_rows"] == sum(c["bad_rows"] for c in mine)
    store = TableStore(spark, wh)
    log = store.read("run_log").collect()
    assert len(log) == 2 * len(counts)
    assert len({r["log_id"] for r in log}) == len(log)
    by_task = {}
    for r in log:
        by_task.setdefault(r["process_step"], {})[r["status_id"] == 1] = r["log_id"]
    assert all(v[False] > v[True] for v in by_task.values())
    before = {f.target: sorted(store.read(f.target).drop("row_guid").collect())
              for f in feeds.FAMILIES.values()}
    feeds.feed_load_set(spark, small_root, wh)
    after = {f.target: sorted(store.read(f.target).drop("row_guid").collect())
             for f in feeds.FAMILIES.values()}
    assert before == after
    assert store.read("run_log").where(F.col("status_id") == 1).count() == 2 * len(counts)


def test_copies_of_a_line_load_once(spark):
    import datetime as dt

    from loadwright.operators import conform
    from loadwright.plans.feeds import FAMILIES, FeedRun

    root = os.path.join(shared_dir(spark), "copies-" + uuid.uuid4().hex)
    # Made-up landing lines: line 2 appears twice as a copy, line 3 repeats line 2's text.
    rows = [("/landing/fxrate/fxrate_20220301_1.csv", 1, "2022-03-01;EUR;USD;1.1;ECB;"),
            ("/landing/fxrate/fxrate_20220301_1.csv", 2, "2022-03-02;EUR;USD;1.2;ECB;"),
            ("/landing/fxrate/fxrate_20220301_1.csv", 2, "2022-03-02;EUR;USD;1.2;ECB;"),
            ("/landing/fxrate/fxrate_20220301_1.csv", 3, "2022-03-02;EUR;USD;1.2;ECB;")]
    spark.createDataFrame(rows, "file_name string, line_no long, line string") \
        .write.parquet(os.path.join(root, "landing_lines.parquet"))
    from loadwright.session import read_table

    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    read_table(spark, small, "target_columns").write.parquet(
        os.path.join(root, "target_columns.parquet"))
    run = FeedRun(spark, root, load_time=dt.datetime(2025, 1, 1))
    good = conform.good_rows(run.parse(FAMILIES["fxrate"])).collect()
    assert sorted(r["line_no"] for r in good) == [1, 2, 3]
