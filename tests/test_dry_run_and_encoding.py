"""Dry runs of list changes, entities encoded from typed rows, and statement batches."""

import json
import os
import uuid
from collections import Counter

import duckdb

from loadwright.plans import entities, sql_tasks
from loadwright.session import read_table, shared_dir


def warehouse(spark):
    return os.path.join(shared_dir(spark), "jobs-" + uuid.uuid4().hex)


def test_entities_hold_the_typed_rows(spark, odd_root):
    """Every encoded property reads back as the value of the typed row."""
    typed = {(r["partition_key"], r["row_key"]): r
             for r in entities.entity_export_load(spark, odd_root, warehouse(spark)).collect()}
    encoded = entities.entity_encode(spark, odd_root).collect()
    assert len(encoded) == len(typed) > 0
    for r in encoded:
        row, props = typed[r["partition_key"], r["row_key"]], r["props"]
        assert {k: v["type"] for k, v in props.items()} == {
            "DeviceId": "Edm.Guid", "Reading": "Edm.Double", "Counter": "Edm.Int64",
            "Healthy": "Edm.Boolean", "ReadAt": "Edm.DateTime", "Note": "Edm.String"}
        value = {k: v["value"] for k, v in props.items()}
        assert (value["Reading"] and float(value["Reading"])) == row["reading"]
        assert "e" not in (value["Reading"] or "").lower()
        assert value["Counter"] == (None if row["counter"] is None else str(row["counter"]))
        assert value["Healthy"] == (None if row["healthy"] is None else json.dumps(row["healthy"]))
        assert value["ReadAt"] == (row["read_at"] and row["read_at"].replace(microsecond=0).isoformat())
        note = row["note"] or None
        for mark, name in (("&", "amp"), ("<", "lt"), (">", "gt"), ('"', "quot"), ("'", "apos")):
            note = note and note.replace(mark, f"&{name};")
        assert value["Note"] == note


def test_statement_batch_writes_its_tables_and_events(spark, small_root):
    wh = warehouse(spark)
    tasks = sql_tasks.sql_batch_run(spark, small_root, wh, year=2022, month=3).collect()
    assert sorted(r["task"] for r in tasks) == ["CheckPeriod", "StatusCounts", "TaskCounts"]
    assert all(r["status_id"] == 2 and r["error"] is None for r in tasks)
    log = {r["log_id"]: r for r in spark.read.parquet(f"{wh}/run_log").collect()}
    for r in tasks:
        start, end = log[r["start_log_id"]], log[r["end_log_id"]]
        assert (start["status_id"], end["status_id"]) == (1, 2) and start["process_step"] == r["task"]
    expected = duckdb.sql(f"""
        SELECT status_id, count(*), sum(rows_affected) FROM '{small_root}/run_log.parquet'
        WHERE date_trunc('month', process_date) = DATE '2022-03-01' GROUP BY status_id""").fetchall()
    found = spark.read.parquet(f"{wh}/sql_batch/status_counts").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
