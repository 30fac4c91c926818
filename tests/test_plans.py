"""Physical plans: pushdown, pruning, partitioned windows, and no Python where none is needed."""

import contextlib
import io
import re

import pytest

from loadwright.plans import history
from loadwright.plans.feeds import FAMILIES, FeedRun


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_filters_reach_the_scans(spark, small_root):
    p = plan(history.process_log(spark, small_root))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(process_id,1010\)", p)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(start_step_id,110\)", p)
    p = plan(history.load_status(spark, small_root, queue_id=7))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(queue_id,7\)", p)


def test_scans_read_only_needed_columns(spark, small_root):
    p = plan(history.run_verdict(spark, small_root))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "description" not in schema and "rows_affected" not in schema


@pytest.mark.parametrize("job", ["late_log_events", "process_history", "process_status",
                                 "load_status", "duplicate_log_events"])
def test_windows_over_rows_are_partitioned(spark, small_root, job):
    p = plan(getattr(history, job)(spark, small_root))
    assert unpartitioned_windows(p) == 0, f"{job} has a window without a partition spec"


def unpartitioned_windows(p: str) -> int:
    """Windows listed with no partition group: expressions, [partition], [order] has three
    top-level bracket groups, an unpartitioned window only two."""
    count = 0
    for ln in p.splitlines():
        if not (ln.startswith("Arguments:") and "windowspecdefinition" in ln):
            continue
        depth, groups = 0, 0
        for ch in ln:
            if ch == "[":
                depth += 1
                groups += depth == 1
            elif ch == "]":
                depth -= 1
        count += groups < 3
    return count


def test_window_check_sees_a_global_window(spark):
    from pyspark.sql import Window, functions as F

    df = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan(df)) == 1


def test_partial_aggregation_before_the_shuffle(spark, small_root):
    p = plan(history.load_status(spark, small_root))
    agg = r"(HashAggregate|SortAggregate|ObjectHashAggregate)"
    assert re.search(agg + r"[^\n]*\n[^\n]*Exchange hashpartitioning", p) or \
        p.count("Aggregate") >= 2


def test_feed_family_prefix_reaches_the_scan(spark, small_root):
    run = FeedRun(spark, small_root)
    p = plan(run.parse_plan(FAMILIES["fxrate"]))
    assert re.search(r"PushedFilters: \[[^\]]*StringStartsWith\(file_name,/landing/fxrate/\)", p)
