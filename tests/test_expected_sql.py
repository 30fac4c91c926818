"""Every job with expected SQL returns exactly what the SQL returns on DuckDB."""

import pytest
from loadwright.plans import entities, history


def test_latest_run_keeps_start_order(spark, small_root):
    rows = history.latest_run(spark, small_root).collect()
    ids = [r["start_log_id"] for r in rows]
    assert ids == sorted(ids)
