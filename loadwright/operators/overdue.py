"""Tasks that started and then reported nothing for 24 hours.

The log is folded into one short row per task and calendar day.  Of several starts
on one day only the last can be overdue, since each earlier one has another start
within 24 hours.  And what follows a start within 24 hours lies on its own day or
is the next day's first event.  So three times per day decide, all of them a
``min`` or ``max``: events may come in any order, and a task with a large share of
the log is summed up before it is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.history import stopped_events
from loadwright.operators.sinks import TableStore

PATIENCE = dt.timedelta(hours=24)
STARTED = 1


def task_days(log: DataFrame) -> DataFrame:
    """Per task and day: its last start, last other event, and the first event of the day after.

    Works on a batch and on a stream.  Events without a run, task or time are left out;
    an event without a status counts as a report.
    """
    day = F.unix_date(F.col("process_date").cast("date"))
    seen = log.dropna(subset=["queue_id", "process_step", "process_date"]).select(
        "queue_id", "process_step", "process_date", "log_id",
        F.col("status_id").eqNullSafe(STARTED).alias("starts"),
        # Each event also counts for the day before it.
        F.posexplode(F.array(day, day - 1)).alias("ahead", "day"))
    own, time = F.col("ahead") == 0, F.col("process_date")
    return seen.groupBy("queue_id", "process_step", "day").agg(
        F.max(F.when(own & F.col("starts"), time)).alias("last_start"),
        F.max(F.when(own & ~F.col("starts"), time)).alias("last_report"),
        F.min(F.when(~own, time)).alias("next_event"),
        F.max("log_id").alias("last_log_id"))


def overdue_starts(days: DataFrame) -> DataFrame:
    """The starts after which 24 hours of the log went by without any event of the task."""
    latest = days.select(F.max(F.greatest("last_start", "last_report"))).scalar()
    closed = F.col("last_start") + F.lit(PATIENCE)
    silent = (F.coalesce(F.col("last_report") < F.col("last_start"), F.lit(True))
              & F.coalesce(F.col("next_event") > closed, F.lit(True)))
    return days.where((closed <= latest) & silent).select(
        "queue_id", "process_step", F.col("last_start").alias("started_at"),
        closed.alias("closed_at"))


def update_stops(store: TableStore, name: str, days: DataFrame) -> None:
    """Make table ``name`` hold one Stopped event per overdue start; those still due stay as they are.

    New ones get log ids above those of the log so far, which the log may reach later:
    join the two by task and time, not by id.
    """
    keys = ["queue_id", "process_step", "process_date"]
    due = overdue_starts(days).withColumnRenamed("closed_at", "process_date").select(*keys)
    last_id = days.select("last_log_id")
    if not store.exists(name):
        above = last_id.select(F.max("last_log_id")).scalar()
        store.overwrite(name, stopped_events(due, above, F.col("process_date")))
        return
    stops = store.read(name)
    above = last_id.union(stops.select("log_id")).select(F.max("last_log_id")).scalar()
    fresh = stopped_events(due.join(stops, keys, "left_anti"), above, F.col("process_date"))
    store.overwrite(name, stops.join(due, keys, "left_semi").unionByName(fresh))
