"""Approximate reports stay within their stated error of the exact answers."""

import math
from collections import defaultdict

from loadwright.plans import history
from loadwright.session import read_table


def test_duration_percentiles_within_rank_tolerance(spark, small_root):
    exact = defaultdict(list)
    for r in history.task_durations(spark, small_root).collect():
        if r["duration_seconds"] is not None:
            exact[r["etl_task"]].append(r["duration_seconds"])
    got = {r["etl_task"]: r for r in history.task_duration_percentiles(spark, small_root).collect()}
    assert set(got) == set(exact)
    for task, values in exact.items():
        values.sort()
        n = len(values)
        assert got[task]["runs"] == n
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds")):
            lo = values[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            exact_value = values[min(max(math.ceil(q * n), 1), n) - 1]
            v = got[task][col]
            assert lo <= v <= hi or abs(v - exact_value) <= 0.05 * abs(exact_value), (task, q)


def test_distinct_tasks_within_five_percent(spark, small_root):
    log = read_table(spark, small_root, "run_log").toPandas()
    req = read_table(spark, small_root, "requests").toPandas()[["queue_id", "process_id"]]
    joined = log.merge(req, on="queue_id")
    joined["year"] = joined["process_date"].dt.year
    joined["month"] = joined["process_date"].dt.month
    exact = joined.groupby(["process_id", "year", "month"]).agg(
        events=("log_id", "size"), tasks=("process_step", "nunique"))
    got = {(r["process_id"], r["year"], r["month"]): r
           for r in history.approx_distinct_tasks(spark, small_root).collect()}
    assert len(got) == len(exact)
    for key, row in exact.iterrows():
        g = got[tuple(int(k) for k in key)]
        assert g["events"] == row["events"]
        assert abs(g["distinct_tasks"] - row["tasks"]) <= 0.05 * row["tasks"]
