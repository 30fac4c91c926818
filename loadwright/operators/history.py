"""Run-history analytics over the run log.

The log holds one row per event: a task normally writes a start and an end
event, retried tasks repeat under one name, and events may be written late or
twice.  Every report starts from :func:`task_spans`, one row per run and task
with its first and last event by ``log_id`` (the order of writing, not time).

All aggregations here are partial-then-final, so a run that holds a large share
of the log is reduced on the map side before any shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.codes import status_name, task_outcome, task_status_name
from loadwright.functions.times import ntz
from loadwright.operators.ordered import (exclusive_prefix, kth_largest, running_max_before,
                                          with_neighbours)
from loadwright.session import materialize

EPOCH = dt.datetime(1970, 1, 1)

EVENT_FIELDS = ("log_id", "process_date", "status_id", "rows_affected", "description")

LOAD_STATUS_COLUMNS = (
    "calendar_year", "calendar_month", "lineage_id", "process_id", "queue_id", "start_step_id",
    "process_name", "etl_task", "process_start_date", "process_end_date", "process_status",
    "source_rows", "target_rows", "description", "user_name", "process_date",
    "process_start_time", "process_end_time", "last_description", "start_description",
    "start_log_id",
)


def task_spans(run_log: DataFrame) -> DataFrame:
    """One row per (queue_id, process_step): first and last event and the event count.

    ``first``/``last`` are structs ordered by ``log_id`` (unique), so ``min``/``max``
    of the struct pick the events with the lowest and highest ``log_id``.
    """
    event = F.struct(*[F.col(c) for c in EVENT_FIELDS])
    return run_log.groupBy("queue_id", "process_step").agg(
        F.min(event).alias("first"),
        F.max(event).alias("last"),
        F.count(F.lit(1)).alias("events"),
    )


def load_status(run_log: DataFrame, requests: DataFrame, processes: DataFrame,
                calendar_year: int | None = None, calendar_month: int | None = None,
                queue_id: int | None = None) -> DataFrame:
    """One status row per run and task, joined to its request and process.

    A NULL filter argument means no filter.  Events whose run has no request, or
    whose request names an unknown process, drop out (inner joins).  The status
    is that of the last event; a lone event has no end date or end time.
    """
    log = run_log
    req = requests
    if queue_id is not None:
        log = log.where(F.col("queue_id") == F.lit(queue_id))
        req = req.where(F.col("queue_id") == F.lit(queue_id))
    if calendar_year is not None:
        req = req.where(F.col("calendar_year") == F.lit(calendar_year))
    if calendar_month is not None:
        req = req.where(F.col("calendar_month") == F.lit(calendar_month))
    spans = task_spans(log.select("queue_id", "process_step", *EVENT_FIELDS))
    req = req.select("queue_id", "calendar_year", "calendar_month", "lineage_id", "process_id",
                     "start_step_id", "requested_by")
    procs = processes.select("process_id", "process_name")
    joined = spans.join(req, "queue_id", "inner").join(procs, "process_id", "inner")
    lone = F.col("events") == 1
    end_date = F.when(lone, F.lit(None)).otherwise(F.col("last.process_date"))
    return joined.select(
        "calendar_year", "calendar_month", "lineage_id", "process_id", "queue_id",
        "start_step_id", "process_name",
        F.col("process_step").alias("etl_task"),
        F.col("first.process_date").alias("process_start_date"),
        end_date.alias("process_end_date"),
        task_status_name(F.col("last.status_id")).alias("process_status"),
        F.col("first.rows_affected").alias("source_rows"),
        F.col("last.rows_affected").alias("target_rows"),
        F.col("last.description").alias("description"),
        F.col("requested_by").alias("user_name"),
        F.date_format("first.process_date", "dd MMM yyyy").alias("process_date"),
        F.date_format("first.process_date", "HH:mm:ss").alias("process_start_time"),
        F.date_format(end_date, "HH:mm:ss").alias("process_end_time"),
        F.col("last.description").alias("last_description"),
        F.col("first.description").alias("start_description"),
        F.col("first.log_id").alias("start_log_id"),
    )


def process_log(run_log: DataFrame, requests: DataFrame, processes: DataFrame,
                process_id: int | None, start_step_id: int | None,
                calendar_year: int | None = None,
                calendar_month: int | None = None) -> DataFrame:
    """Load-status rows of the runs of one process and start step.

    Both NULL gives every row; exactly one NULL gives no rows, as the log viewer
    does.
    """
    if process_id is None and start_step_id is None:
        return load_status(run_log, requests, processes, calendar_year, calendar_month)
    if process_id is None or start_step_id is None:
        return load_status(run_log, requests, processes, calendar_year,
                           calendar_month).where(F.lit(False))
    runs = requests.where((F.col("process_id") == F.lit(process_id))
                          & (F.col("start_step_id") == F.lit(start_step_id)))
    return load_status(run_log, runs, processes, calendar_year, calendar_month)


def latest_run(run_log: DataFrame, requests: DataFrame, processes: DataFrame) -> DataFrame:
    """Load-status rows of the highest queue_id in the log, in start order."""
    newest = run_log.select(F.max("queue_id")).scalar()
    log = run_log.where(F.col("queue_id") == newest)
    req = requests.where(F.col("queue_id") == newest)
    return load_status(log, req, processes).orderBy("start_log_id")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 to a zone-free time, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", ntz(EPOCH), ts)
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def task_durations(status: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Seconds per task: whole-second boundaries crossed from start to end."""
    seconds = (epoch_seconds(F.col("process_end_date"))
               - epoch_seconds(F.col("process_start_date")))
    return status.select(
        "queue_id", "etl_task", "process_id", "process_start_date", "process_end_date",
        seconds.cast("long").alias("duration_seconds"), *extra)


def reconcile_counts(status: DataFrame) -> DataFrame:
    """Flag tasks whose source and target row counts differ."""
    differs = ~F.col("source_rows").eqNullSafe(F.col("target_rows"))
    return status.select(
        "queue_id", "etl_task", "process_status", "source_rows", "target_rows",
        F.when(differs, "Failed").otherwise("Success").alias("reconcile_status"),
    )


def task_outcomes(run_log: DataFrame) -> DataFrame:
    """Per run and task: the last event's status folded to 1-4, with that event's log_id."""
    last = F.max(F.struct("log_id", "status_id"))
    return (run_log.groupBy("queue_id", "process_step").agg(last.alias("last"))
            .select("queue_id", "process_step",
                    F.col("last.log_id").alias("last_log_id"),
                    F.col("last.status_id").alias("last_status_id"),
                    task_outcome(F.col("last.status_id")).alias("outcome")))


def run_verdict(run_log: DataFrame) -> DataFrame:
    """One verdict per run: the highest task outcome, so one failed task fails the run."""
    outcomes = task_outcomes(run_log.select("queue_id", "process_step", "log_id", "status_id"))
    return outcomes.groupBy("queue_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("outcome") == 4).alias("failed_tasks"),
        F.count_if(F.col("outcome") == 1).alias("open_tasks"),
        F.max("outcome").cast("smallint").alias("run_status"),
    )


def restart_pending_tasks(run_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Tasks of stopped or failed runs whose last event is not Finished."""
    runs = requests.where(F.col("request_status").isin(3, 4)).select(
        "queue_id", "process_id", "start_step_id")
    log = run_log.select("queue_id", "process_step", "log_id", "status_id").join(
        runs.select("queue_id"), "queue_id", "left_semi")
    pending = task_outcomes(log).where(F.col("last_status_id") != 2)
    return pending.join(runs, "queue_id", "inner").select(
        "queue_id", "process_step", "process_id", "start_step_id",
        F.col("last_status_id").cast("smallint"), "last_log_id")


def open_tasks_of_stopped_runs(run_log: DataFrame, requests: DataFrame) -> DataFrame:
    """(queue_id, process_step) of stopped runs whose last event says Started."""
    stopped = requests.where(F.col("request_status") == 3).select("queue_id")
    log = run_log.select("queue_id", "process_step", "log_id", "status_id").join(
        stopped, "queue_id", "left_semi")
    return task_outcomes(log).where(F.col("last_status_id") == 1).select(
        "queue_id", "process_step")


def stopped_events(open_tasks: DataFrame, above_log_id: Column,
                   closing_time: Column) -> DataFrame:
    """Stopped events for the given open tasks, with new log ids above ``above_log_id``.

    ``monotonically_increasing_id`` gives distinct ids without moving rows; the
    events are written once and read back, so a recomputed task cannot hand out
    a different set of ids to readers.
    """
    return open_tasks.select(
        "queue_id", "process_step",
        F.lit(3).cast("smallint").alias("status_id"),
        F.lit(0).cast("long").alias("rows_affected"),
        F.concat(F.col("process_step"), F.lit(" Stopped. ")).alias("description"),
        (above_log_id + F.lit(1) + F.monotonically_increasing_id()).cast("long").alias("log_id"),
        closing_time.cast("timestamp_ntz").alias("process_date"),
    )


def orphan_log_events(run_log: DataFrame, requests: DataFrame, processes: DataFrame) -> DataFrame:
    """Events that status reports drop: no request, or a request naming an unknown process."""
    req = requests.select("queue_id", "process_id")
    known = processes.select("process_id").distinct().withColumn("__known", F.lit(True))
    req = req.join(known, "process_id", "left").select(
        "queue_id", F.coalesce("__known", F.lit(False)).alias("__has_process"),
        F.lit(True).alias("__has_request"))
    tagged = run_log.select("log_id", "queue_id").join(req, "queue_id", "left")
    reason = (F.when(F.col("__has_request").isNull(), "no_request")
              .when(~F.col("__has_process"), "no_process"))
    return tagged.select("log_id", "queue_id", reason.alias("reason")).where(
        F.col("reason").isNotNull())


LOG_CONTENT = ("queue_id", "process_step", "process_date", "status_id", "rows_affected",
               "description")


def duplicate_log_events(run_log: DataFrame) -> DataFrame:
    """Events equal to an earlier one in every column but log_id.

    Copies are found by a partial aggregation on the content (so a huge group of
    copies is reduced map-side), then the groups with copies are joined back.
    """
    groups = (run_log.groupBy(*LOG_CONTENT)
              .agg(F.min("log_id").alias("kept_log_id"), F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > 1).drop("__n"))
    return (run_log.join(groups, list(LOG_CONTENT), "inner")
            .where(F.col("log_id") != F.col("kept_log_id"))
            .select("log_id", "kept_log_id", "queue_id", "process_step"))


def task_attempts(run_log: DataFrame) -> DataFrame:
    """Every attempt of every task, with its own start and end.

    An event written twice counts once.  In time order, a start and the end right after it are an
    attempt; a start followed by another start, or by nothing, stays open, and an end
    without a start before it is an attempt of its own.
    """
    task = ["queue_id", "process_step"]
    events = run_log.groupBy(*LOG_CONTENT).agg(F.min("log_id").alias("log_id"))
    seen = with_neighbours(events, task, ["process_date", "log_id"],
                           ["status_id", "process_date", "rows_affected"])
    starts = F.col("status_id") == 1
    ended = F.when(~starts, F.struct("status_id", "process_date", "rows_affected")).when(
        F.col("after.status_id") != 1, F.struct("after.status_id", "after.process_date", "after.rows_affected"))
    attempts = seen.where(starts | F.coalesce(F.col("before.status_id") != 1, F.lit(True))).select(
        *task, "place", F.when(starts, F.col("process_date")).alias("started_at"), ended.alias("end"),
        F.lit(1).cast("long").alias("one"))
    numbered = exclusive_prefix(attempts, task, "place", "one", "earlier", "sum")
    seconds = epoch_seconds(F.col("end.process_date")) - epoch_seconds(F.col("started_at"))
    return numbered.select(
        *task, (F.coalesce("earlier", F.lit(0)) + 1).cast("int").alias("attempt_no"), "started_at",
        F.col("end.process_date").alias("ended_at"), F.col("end.status_id").alias("end_status_id"),
        F.col("end.rows_affected").alias("rows_affected"), seconds.alias("duration_seconds"))


def late_log_events(run_log: DataFrame) -> DataFrame:
    """Events written after an event of the same run that happened later."""
    log = run_log.select("log_id", "queue_id", "process_date")
    prior = running_max_before(log, ["queue_id"], "log_id", "process_date", "prior_max_date")
    return prior.where(F.col("prior_max_date") > F.col("process_date")).select(
        "log_id", "queue_id", "process_date", "prior_max_date",
        F.floor(F.timestamp_diff("MICROSECOND", F.col("process_date"), F.col("prior_max_date"))
                / F.lit(1_000_000)).cast("long").alias("lag_seconds"))


def decode_codes(run_log: DataFrame) -> DataFrame:
    """Label each event's status code."""
    return run_log.select("log_id", "status_id", status_name(F.col("status_id"))
                          .alias("status_name"))


def daily_load_volume(status: DataFrame) -> DataFrame:
    """Rows loaded per process and day by finished tasks."""
    done = status.where((F.col("process_status") == "Finished")
                        & F.col("process_end_date").isNotNull())
    return done.groupBy("process_id", F.to_date("process_end_date").alias("load_date")).agg(
        F.count(F.lit(1)).alias("tasks"), F.sum("target_rows").cast("long").alias("rows_loaded"))


def task_duration_percentiles(durations: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each task's duration.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a task that ran a great many times costs no more memory.
    """
    timed = durations.where(F.col("duration_seconds").isNotNull())
    return timed.groupBy("etl_task").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("duration_seconds", 0.5, accuracy).cast("double").alias("p50_seconds"),
        F.percentile_approx("duration_seconds", 0.95, accuracy).cast("double").alias("p95_seconds"),
    )


def approx_distinct_tasks(run_log: DataFrame, requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tasks per process and month of event time (HyperLogLog++)."""
    log = run_log.select("queue_id", "process_step", "process_date").join(
        requests.select("queue_id", "process_id"), "queue_id", "inner")
    return log.groupBy(
        "process_id", F.year("process_date").alias("year"), F.month("process_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("events"),
          F.approx_count_distinct("process_step", rsd).cast("double").alias("distinct_tasks"))


def slow_task_outliers(status: DataFrame, min_runs: int = 5, factor: int = 3) -> DataFrame:
    """Finished task runs slower than ``factor`` times the task's median duration.

    The median is the lower middle element of the sorted durations (1-based
    position ceil(n/2)), which is ``percentile_disc(0.5)``.  That aggregate keeps
    a count per distinct duration and merges partial maps, so its memory follows
    the number of distinct durations of a task, not its number of runs.  The
    durations are written once, as both the medians and the comparison read them.
    """
    finished = materialize(task_durations(status, ["process_status"]).where(
        (F.col("process_status") == "Finished") & F.col("duration_seconds").isNotNull())
        .select("queue_id", "etl_task", "duration_seconds"), "durations")
    per_task = finished.groupBy("etl_task").agg(
        F.count(F.lit(1)).alias("runs"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_seconds)")
        .cast("long").alias("median_seconds"),
    ).where(F.col("runs") >= min_runs)
    return finished.join(per_task, "etl_task", "inner").where(
        F.col("duration_seconds") > F.lit(factor) * F.col("median_seconds")
    ).select("queue_id", "etl_task", "duration_seconds", "median_seconds", "runs")


def busiest_runs(run_log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` runs with the most events; ties go to the lower queue_id."""
    from pyspark.sql import Window

    per_run = run_log.groupBy("queue_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("process_step").alias("tasks"))
    rank = F.row_number().over(Window.orderBy(F.col("events").desc(), F.col("queue_id")))
    return per_run.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top).select(
        "rank", "queue_id", "events", "tasks")


def split_for_archive(run_log: DataFrame, row_limit: int, now: Column,
                      expiry_years: int) -> DataFrame:
    """Tag each event 'log' (the newest ``row_limit`` by log_id) or 'archive'.

    The cutoff is the ``row_limit``-th highest log_id, found by distributed
    selection (:func:`kth_largest`) rather than by gathering the newest rows in
    one task.
    Archived events older than ``now - expiry_years`` are removed.
    """
    cutoff = kth_largest(run_log, "log_id", row_limit)
    in_log = cutoff.isNull() | (F.col("log_id") >= cutoff)
    expired = F.col("process_date") < F.timestamp_add("YEAR", F.lit(-expiry_years), now)
    tagged = run_log.withColumn("location", F.when(in_log, "log").otherwise("archive"))
    return tagged.where((F.col("location") == "log") | ~expired).withColumn(
        "archive_year",
        F.when(F.col("location") == "archive", F.year("process_date")).cast("int"))


def run_durations(status: DataFrame) -> DataFrame:
    """Per run: its tasks, first start, last end, wall-clock and summed task seconds.

    Wall seconds run from the earliest task start to the latest task end (NULL
    while no task has ended); busy seconds add up the tasks' own durations, so
    busy above wall means tasks overlapped.
    """
    seconds = epoch_seconds(F.col("process_end_date")) - epoch_seconds(F.col("process_start_date"))
    per_run = status.groupBy("queue_id", "process_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("process_status") == "Failed").alias("failed_tasks"),
        F.min("process_start_date").alias("run_start"),
        F.max("process_end_date").alias("run_end"),
        F.sum(seconds).cast("long").alias("busy_seconds"))
    wall = epoch_seconds(F.col("run_end")) - epoch_seconds(F.col("run_start"))
    return per_run.withColumn("wall_seconds", wall.cast("long"))


def overlapping_loads(loads: DataFrame) -> DataFrame:
    """The loads that overlap a load of the same target by another run, each once.

    ``loads`` has ``target_table``, ``queue_id``, ``start`` and ``end``.  A load overlaps
    if, of the other runs' loads that start before its end, the latest end is
    after its start.  Two running maxima find that end: the latest of all, and
    the latest of those beaten by another run's, for when the first is the load's own.
    """
    def moment(time: str, after: int) -> Column:
        return F.timestamp_diff("MICROSECOND", ntz(EPOCH), F.col(time)) * 2 + after

    # A load asks at its end and counts from its start; asking comes first at equal times.
    sides = F.array(F.struct(moment("end", 0).alias("at"), F.lit(True).alias("asks")),
                    F.struct(moment("start", 1).alias("at"), F.lit(False).alias("asks")))
    points = loads.select("*", F.inline(sides)).withColumn(
        "held", F.when(~F.col("asks"), F.struct("end", "queue_id")))
    first = materialize(running_max_before(points, ["target_table"], "at", "held", "latest"), "load-ends")
    other_run = F.col("held.queue_id") != F.col("latest.queue_id")
    beaten = first.withColumn("beaten", F.when(other_run, F.least("held", "latest")["end"]))
    second = running_max_before(beaten, ["target_table"], "at", "beaten", "next_latest")
    other_end = F.when(F.col("latest.queue_id") != F.col("queue_id"), F.col("latest.end")).otherwise(
        F.col("next_latest"))
    return second.where(F.col("asks") & (other_end > F.col("start"))).select(*loads.columns)


def target_freshness(status: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per target table of the data flows: its loads, the last finished one, and overlapping loads.

    ``tasks`` are the tasks of the process definitions; a load is a status row
    of a process and task that fill the target.
    """
    flows = tasks.where((F.col("task_kind") == "DataFlow") & F.col("target_name").isNotNull()).select(
        "process_id", F.col("task_name").alias("etl_task"),
        F.col("target_name").alias("target_table")).distinct()
    loads = materialize(status.join(flows, ["process_id", "etl_task"]).select(
        "target_table", "queue_id", F.col("process_start_date").alias("start"),
        F.col("process_end_date").alias("end"), "process_status", "target_rows", "start_log_id"), "loads")
    finished = (F.col("process_status") == "Finished") & F.col("end").isNotNull()
    totals = loads.groupBy("target_table").agg(
        F.count(F.lit(1)).alias("loads"),
        F.max(F.when(finished, F.struct("end", "queue_id", "start_log_id", "target_rows"))).alias("last"))
    overlaps = overlapping_loads(loads.select("target_table", "queue_id", "start", "end").dropna()).groupBy(
        "target_table").agg(F.count(F.lit(1)).alias("overlapping_loads"))
    return flows.select("target_table").distinct().join(totals, "target_table", "left").join(
        overlaps, "target_table", "left").select(
        "target_table", F.coalesce("loads", F.lit(0)).alias("loads"),
        F.col("last.end").alias("last_loaded_at"), F.col("last.queue_id").alias("last_queue_id"),
        F.col("last.target_rows").cast("long").alias("last_rows"),
        F.coalesce("overlapping_loads", F.lit(0)).alias("overlapping_loads"))
