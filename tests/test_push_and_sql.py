"""Batched pushes with a made-up sender, and parameterised SQL helpers."""

import datetime as dt
import sys

import pytest
from pyspark import cloudpickle

from loadwright.operators import sql
from loadwright.operators.push import batched_push

# The made-up senders below run inside Python workers, so they travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS = "change_id long, list_name string, command string, item_id long, changed_at timestamp_ntz"


def changes(spark, n=450):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame(
        [(i, "L" if i % 3 else "M", "Update", i % 40, t + dt.timedelta(seconds=i))
         for i in range(1, n + 1)], ROWS)


class FlakySender:
    """A made-up service: the first send of any chunk holding change 7 fails."""

    def __init__(self):
        self.failed = set()

    def __call__(self, list_name, chunk):
        ids = set(chunk["change_id"])
        if 7 in ids and 7 not in self.failed:
            self.failed.add(7)
            raise RuntimeError("made-up transient failure")
        return [("0x00000000", None)] * len(chunk)


def always_down(list_name, chunk):
    raise RuntimeError("made-up outage")


def test_one_outcome_per_row_in_chunks(spark):
    out = batched_push(changes(spark), FlakySender(), chunk_size=50, retry_pause=0.0).collect()
    assert sorted(r["change_id"] for r in out) == list(range(1, 451))
    assert all(r["error_code"] == "0x00000000" for r in out)
    by_chunk = {}
    for r in out:
        by_chunk.setdefault((r["list_name"], r["chunk"]), []).append(r)
    assert max(len(v) for v in by_chunk.values()) <= 50
    retried = [r for r in out if r["attempt"] == 2]
    assert 7 in {r["change_id"] for r in retried}


def test_failed_chunk_is_retried_once_then_marked(spark):
    out = batched_push(changes(spark, 30), always_down, chunk_size=10, retry_pause=0.0).collect()
    assert len(out) == 30
    assert {r["error_code"] for r in out} == {"0x00000001"}
    assert {r["attempt"] for r in out} == {2}


def test_bind_from_query_and_types(spark):
    spark.createDataFrame([(3, "x"), (1, "y")], "k int, v string").createOrReplaceTempView("kv")
    got = sql.bind_from_query(spark, "SELECT v, k FROM kv ORDER BY k LIMIT 1",
                              {"v_text": "string", "v_key": "int32"})
    assert got == {"v_text": "y", "v_key": 1}
    with pytest.raises(ValueError):
        sql.bind_from_query(spark, "SELECT v FROM kv WHERE k > 10", {"v": "string"})
    with pytest.raises(ValueError):
        sql.typed_variable("Boolean", "maybe")
    assert sql.typed_variable("UInt64", "18446744073709551615") == 18446744073709551615


def test_batch_runs_in_order_or_concurrently(spark):
    spark.range(5).createOrReplaceTempView("nums")
    stmts = [sql.Statement("ok", "SELECT count(*) FROM nums WHERE id > :lo"),
             sql.Statement("bad", "SELECT no_such_column FROM nums")]
    for parallel in (False, True):
        res = {r["task"]: r for r in sql.run_batch(spark, stmts, {"lo": 1}, parallel=parallel)}
        assert res["ok"]["status_id"] == 2 and res["bad"]["status_id"] == 4
