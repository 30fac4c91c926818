"""The quarantine summary adds up to the quarantined lines."""

from collections import Counter

from loadwright.plans import feeds


def test_summary_counts_every_bad_line(spark, small_root):
    lines = feeds.feed_quarantine(spark, small_root).collect()
    want = Counter((r["target_table"], r["reason"], r["column_name"]) for r in lines)
    got = {(r["target_table"], r["reason"], r["column_name"]): r
           for r in feeds.quarantine_summary(spark, small_root).collect()}
    assert {k: v["bad_lines"] for k, v in got.items()} == dict(want)
    assert all(0 < v["share"] <= 1 for v in got.values())
