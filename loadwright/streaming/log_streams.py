"""Streaming jobs over the run log and the landing folder.

Each job reads its source with Structured Streaming, keeps what it needs in
the state store, merges every micro-batch into a table with an idempotent
``foreachBatch`` upsert, and resumes from its checkpoint: a restarted query
neither loses nor double-counts events.  ``availableNow`` processes whatever
has landed and then stops, which suits scheduled runs; pass another trigger
for a continuously running query.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.codes import task_status_name
from loadwright.operators import overdue
from loadwright.operators.history import EVENT_FIELDS, LOG_CONTENT
from loadwright.operators.sinks import TableStore
from loadwright.session import read_table, warehouse_dir
from loadwright.streaming.upsert import read_table as read_bucketed
from loadwright.streaming.upsert import upsert_by_key


def source_stream(spark: SparkSession, root: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table of the source folder read as a stream of its files."""
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _checkpoint(spark: SparkSession, root: str, job: str, warehouse: str | None) -> str:
    """A query's checkpoint lives with the table it maintains."""
    return f"{warehouse_dir(spark, root, warehouse)}/_checkpoints/{job}"


def _result(spark: SparkSession, table: str, schema) -> DataFrame:
    """The maintained table, or an empty one if no batch has written yet."""
    from loadwright.streaming.upsert import _exists

    if _exists(spark, table):
        return read_bucketed(spark, table)
    return spark.createDataFrame([], schema)


def task_status_state(log: DataFrame) -> DataFrame:
    """Per-task first/last event state: a streaming aggregation in update mode."""
    event = F.struct(*[F.col(c) for c in EVENT_FIELDS])
    return log.groupBy("queue_id", "process_step").agg(
        F.min(event).alias("first"), F.max(event).alias("last"),
        F.count(F.lit(1)).alias("events"))


def status_rows(state: DataFrame) -> DataFrame:
    lone = F.col("events") == 1
    return state.select(
        "queue_id", F.col("process_step").alias("etl_task"),
        F.col("first.log_id").alias("start_log_id"),
        F.when(~lone, F.col("last.log_id")).alias("end_log_id"),
        F.col("first.process_date").alias("process_start_date"),
        F.when(~lone, F.col("last.process_date")).alias("process_end_date"),
        task_status_name(F.col("last.status_id")).alias("process_status"),
        F.col("first.rows_affected").alias("source_rows"),
        F.col("last.rows_affected").alias("target_rows"),
        F.col("events"))


def log_stream_status(spark: SparkSession, root: str, warehouse: str | None = None,
                      trigger_available_now: bool = True) -> DataFrame:
    """Keep per-task load status current while log events stream in."""
    table = f"{warehouse_dir(spark, root, warehouse)}/run_log_status"
    state = task_status_state(source_stream(spark, root, "run_log"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(status_rows(batch), table, ["queue_id", "etl_task"], "queue_id")

    query = (state.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation",
                     _checkpoint(spark, root, "log_stream_status", warehouse)))
    query = query.trigger(availableNow=True) if trigger_available_now else query
    query.start().awaitTermination()
    return _result(spark, table, status_rows(task_status_state(
        read_table(spark, root, "run_log"))).schema)


def log_stream_dedup(spark: SparkSession, root: str, warehouse: str | None = None,
                     trigger_available_now: bool = True) -> DataFrame:
    """Ingest the log as a stream into a clean log holding each event once.

    State keeps the lowest log_id per event content; when a copy with a lower
    log_id arrives later it replaces the kept one, and a later copy with a
    higher log_id never does.
    """
    table = f"{warehouse_dir(spark, root, warehouse)}/run_log_clean"
    lowest = source_stream(spark, root, "run_log").groupBy(*LOG_CONTENT).agg(
        F.min("log_id").alias("log_id"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, table, list(LOG_CONTENT), "queue_id")

    query = (lowest.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation",
                     _checkpoint(spark, root, "log_stream_dedup", warehouse)))
    query = query.trigger(availableNow=True) if trigger_available_now else query
    query.start().awaitTermination()
    return _result(spark, table, read_table(spark, root, "run_log").schema).select(
        "log_id", *LOG_CONTENT)


def overdue_task_watch(spark: SparkSession, root: str, warehouse: str | None = None,
                       files_per_batch: int | None = None,
                       trigger_available_now: bool = True) -> DataFrame:
    """Close every task that reported nothing for 24 hours after it started.

    Each batch updates the days of the tasks it touches and then the Stopped
    events in ``overdue_task_stops``, one per overdue start, dated when it was closed.
    A late event that shows a task at work withdraws its Stopped event; one that is
    still due keeps its log id, so a restart closes nothing twice.
    """
    store = TableStore(spark, warehouse_dir(spark, root, warehouse))
    days = overdue.task_days(source_stream(spark, root, "run_log", files_per_batch))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = store.path("overdue_task_days")
        upsert_by_key(batch, table, ["queue_id", "process_step", "day"], "queue_id")
        overdue.update_stops(store, "overdue_task_stops", read_bucketed(spark, table))

    query = (days.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation",
                     _checkpoint(spark, root, "overdue_task_watch", warehouse)))
    query = query.trigger(availableNow=True) if trigger_available_now else query
    query.start().awaitTermination()
    if not store.exists("overdue_task_stops"):
        return overdue.overdue_starts(overdue.task_days(read_table(spark, root, "run_log")))
    return store.read("overdue_task_stops").select(
        "queue_id", "process_step", (F.col("process_date") - F.lit(overdue.PATIENCE)).alias("started_at"),
        F.col("process_date").alias("closed_at"))


def feed_stream_ingest(spark: SparkSession, root: str, warehouse: str | None = None,
                       family: str = "journal", run_id: int = 1,
                       load_time: dt.datetime | None = None,
                       trigger_available_now: bool = True) -> DataFrame:
    """Load feed files as they land, each file once, appending per file.

    A micro-batch skips files already in the ingest ledger, parses the rest
    with the family's rules, and writes everything it produces keyed by its
    batch id: good rows into the target's partition for the batch, bad lines
    into the batch's quarantine folder, and the files into the ledger's
    partition for the batch, each by overwrite.  Its start and end events are
    kept the same way and appended to the run log last, unless they are there already.  A batch
    replayed after a failure therefore rewrites the same partitions and loads
    no file twice.
    """
    from loadwright.operators import audit, conform
    from loadwright.plans.feeds import FAMILIES, LOG_COLUMNS, FeedRun

    run = FeedRun(spark, root, warehouse, run_id, load_time)
    fam = FAMILIES[family]
    target = f"stream.{fam.target.split('.')[-1]}"
    ledger = f"stream.{family}_files"
    lines = source_stream(spark, root, "landing_lines").where(
        F.col("file_name").startswith(fam.folder))

    def write_batch(name: str, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("ingest_batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ingest_batch")
         .parquet(run.store.path(name)))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        new_lines = batch.dropDuplicates(["file_name", "line_no"])
        if run.store.exists(ledger):
            earlier = run.store.read(ledger).where(F.col("ingest_batch") != batch_id)
            new_lines = new_lines.join(earlier.select("file_name").distinct(), "file_name",
                                       "left_anti")
        new_lines = run.store.staged(new_lines, f"ingest-{batch_id}")
        if new_lines.isEmpty():
            return
        parsed = run.parse_staged(fam, new_lines)
        write_batch(target, conform.good_rows(parsed), batch_id)
        run.quarantine(fam, conform.bad_rows(parsed, fam.target), batch=batch_id)
        counts = run.store.staged(audit.file_counts(new_lines, parsed, fam.target), "ingest")
        write_batch(ledger, counts.select("file_name", "good_rows", "bad_rows"), batch_id)
        tasks = run.tasks(fam, counts)
        # The batch's events are fixed under its id first, so a replay appends the same ones once.
        kept = f"stream.{family}_events"
        if not run.store.exists(kept) or run.store.read(kept).where(
                F.col("ingest_batch") == batch_id).isEmpty():
            write_batch(kept, run.events_for(tasks), batch_id)
        events = run.store.read(kept).where(F.col("ingest_batch") == batch_id).select(*LOG_COLUMNS)
        if run.store.exists("run_log") and not run.store.read("run_log").join(
                events.select("log_id"), "log_id", "left_semi").isEmpty():
            return
        run.append_events(events)

    query = (lines.writeStream.foreachBatch(ingest)
             .option("checkpointLocation",
                     _checkpoint(spark, root, f"feed_stream_{family}", warehouse)))
    query = query.trigger(availableNow=True) if trigger_available_now else query
    query.start().awaitTermination()
    if not run.store.exists(target):
        return spark.createDataFrame([], conform.good_rows(run.parse_plan(fam)).schema)
    return run.store.read(target).drop("ingest_batch")
