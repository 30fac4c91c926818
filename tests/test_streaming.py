"""Streaming jobs end equal to their batch forms and resume without double counting."""

import os
import uuid

from loadwright.operators import history
from loadwright.session import read_table, shared_dir
from loadwright.streaming import log_streams


def warehouse(spark):
    return os.path.join(shared_dir(spark), "stream-" + uuid.uuid4().hex)


def test_status_stream_equals_batch_and_resumes(spark, small_root):
    wh = warehouse(spark)
    first = sorted(log_streams.log_stream_status(spark, small_root, wh).collect())
    log = read_table(spark, small_root, "run_log")
    batch = log_streams.status_rows(history.task_spans(log)).select(
        *log_streams.status_rows(history.task_spans(log)).columns)
    assert first == sorted(batch.collect())
    again = sorted(log_streams.log_stream_status(spark, small_root, wh).collect())
    assert again == first


def test_dedup_stream_is_log_minus_copies(spark, small_root):
    wh = warehouse(spark)
    clean = {r["log_id"] for r in log_streams.log_stream_dedup(spark, small_root, wh).collect()}
    log = read_table(spark, small_root, "run_log")
    copies = {r["log_id"] for r in history.duplicate_log_events(log).collect()}
    everything = {r["log_id"] for r in log.select("log_id").collect()}
    assert clean == everything - copies


def test_feed_stream_loads_each_file_once(spark, small_root):
    wh = warehouse(spark)
    first = log_streams.feed_stream_ingest(spark, small_root, wh).count()
    again = log_streams.feed_stream_ingest(spark, small_root, wh).count()
    assert first == again > 0


def test_feed_stream_replay_of_a_batch_loads_nothing_twice(spark, small_root):
    import shutil

    from loadwright.plans.feeds import FAMILIES, FeedRun

    wh = warehouse(spark)
    first = sorted(map(repr, log_streams.feed_stream_ingest(spark, small_root, wh)
                       .drop("row_guid").collect()))
    # Forget that the query ran (its checkpoint only), as after a lost commit:
    # the batch is replayed against the tables it already wrote.
    checkpoints = os.path.join(wh.replace("file:", ""), "_checkpoints")
    shutil.rmtree(checkpoints)
    again = sorted(map(repr, log_streams.feed_stream_ingest(spark, small_root, wh)
                       .drop("row_guid").collect()))
    assert again == first
    run = FeedRun(spark, small_root, wh)
    log = run.store.read("run_log").collect()
    assert len(log) == len({(r["process_step"], r["status_id"]) for r in log})
    files = {r["file_name"] for r in run.store.read("stream.journal_files").collect()}
    assert len(run.store.read("stream.journal_files").collect()) == len(files)
    assert FAMILIES["journal"].folder in next(iter(files))
