"""Run-history report jobs: each reads the control tables of a source folder.

Every job takes ``(spark, source_root)`` and returns a DataFrame; report
parameters are keyword arguments whose defaults are the usual report settings.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.times import ntz
from loadwright.operators import catalog, history, requests as reqops
from loadwright.operators.sinks import TableStore
from loadwright.session import shared_dir, warehouse_dir
from loadwright.sources.tables import SourceTables, param_query_source


def _status(spark: SparkSession, root: str, **filters) -> DataFrame:
    t = SourceTables(spark, root)
    return history.load_status(t("run_log"), t("requests"), t("processes"), **filters)


def load_status(spark: SparkSession, root: str, calendar_year: int | None = None,
                calendar_month: int | None = None, queue_id: int | None = None) -> DataFrame:
    """One status row per run and task (NULL filters mean no filter)."""
    return _status(spark, root, calendar_year=calendar_year, calendar_month=calendar_month,
                   queue_id=queue_id)


def process_log(spark: SparkSession, root: str, process_id: int | None = 1010,
                start_step_id: int | None = 110, calendar_year: int | None = None,
                calendar_month: int | None = None) -> DataFrame:
    """Load-status rows for the runs of one process and start step."""
    t = SourceTables(spark, root)
    return history.process_log(t("run_log"), t("requests"), t("processes"), process_id,
                               start_step_id, calendar_year, calendar_month)


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Load-status rows of the most recent run in the log, in start order."""
    t = SourceTables(spark, root)
    return history.latest_run(t("run_log"), t("requests"), t("processes"))


def task_durations(spark: SparkSession, root: str) -> DataFrame:
    return history.task_durations(_status(spark, root)).orderBy(
        F.col("duration_seconds").desc_nulls_last())


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    return history.reconcile_counts(_status(spark, root))


def daily_load_volume(spark: SparkSession, root: str) -> DataFrame:
    return history.daily_load_volume(_status(spark, root))


def task_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return history.task_duration_percentiles(history.task_durations(_status(spark, root)))


def slow_task_outliers(spark: SparkSession, root: str) -> DataFrame:
    status = _status(spark, root)
    return history.slow_task_outliers(status)


def run_verdict(spark: SparkSession, root: str) -> DataFrame:
    return history.run_verdict(SourceTables(spark, root)("run_log"))


def restart_pending_tasks(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return history.restart_pending_tasks(t("run_log"), t("requests"))


def orphan_log_events(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return history.orphan_log_events(t("run_log"), t("requests"), t("processes"))


def duplicate_log_events(spark: SparkSession, root: str) -> DataFrame:
    return history.duplicate_log_events(SourceTables(spark, root)("run_log"))


def late_log_events(spark: SparkSession, root: str) -> DataFrame:
    return history.late_log_events(SourceTables(spark, root)("run_log"))


def task_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Every attempt of every task, retries and open attempts included."""
    return history.task_attempts(SourceTables(spark, root)("run_log"))


def decode_codes(spark: SparkSession, root: str) -> DataFrame:
    return history.decode_codes(SourceTables(spark, root)("run_log"))


def approx_distinct_tasks(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return history.approx_distinct_tasks(t("run_log"), t("requests"))


def busiest_runs(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    return history.busiest_runs(SourceTables(spark, root)("run_log"), top)


def process_steps(spark: SparkSession, root: str) -> DataFrame:
    return catalog.process_steps(SourceTables(spark, root)("processes"))


def stage_entry_steps(spark: SparkSession, root: str) -> DataFrame:
    return catalog.stage_entry_steps(process_steps(spark, root))


def process_status(spark: SparkSession, root: str, year: int = 2022, month: int = 3) -> DataFrame:
    t = SourceTables(spark, root)
    entries = catalog.stage_entry_steps(catalog.process_steps(t("processes")))
    return catalog.process_status(t("requests"), entries, year, month)


def process_history(spark: SparkSession, root: str, calendar_year: int | None = None,
                    calendar_month: int | None = None,
                    process_id: int | None = None) -> DataFrame:
    t = SourceTables(spark, root)
    entries = catalog.stage_entry_steps(catalog.process_steps(t("processes")))
    return catalog.process_history(t("requests"), entries, calendar_year, calendar_month,
                                   process_id)


def request_options(spark: SparkSession, root: str) -> DataFrame:
    return catalog.request_options(SourceTables(spark, root)("requests"))


def effective_steps(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return catalog.effective_steps(t("requests"), catalog.process_steps(t("processes")))


def monthly_process_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reqops.monthly_process_scorecard(SourceTables(spark, root)("requests"))


def requester_activity(spark: SparkSession, root: str) -> DataFrame:
    return reqops.requester_activity(SourceTables(spark, root)("requests"))


def duplicate_active_requests(spark: SparkSession, root: str) -> DataFrame:
    return reqops.duplicate_active_requests(SourceTables(spark, root)("requests"))


def lineage_normalize(spark: SparkSession, root: str) -> DataFrame:
    return reqops.lineage_normalize(SourceTables(spark, root)("requests"))


PERIOD_EVENTS_SQL = """
SELECT l.log_id, l.queue_id, l.process_step, l.process_date, l.status_id, l.rows_affected,
       l.description
FROM run_log l
LEFT SEMI JOIN requests r
  ON r.queue_id = l.queue_id
 AND r.calendar_year = CAST(:calendar_year AS SMALLINT)
 AND r.calendar_month = CAST(:calendar_month AS SMALLINT)
"""


def param_period_extract(spark: SparkSession, root: str, calendar_year: int = 2022,
                         calendar_month: int = 3) -> DataFrame:
    """Log events of one period's runs; the period is bound as smallint parameters."""
    t = SourceTables(spark, root)
    t("run_log").createOrReplaceTempView("run_log")
    t("requests").createOrReplaceTempView("requests")
    args = {"calendar_year": int(calendar_year), "calendar_month": int(calendar_month)}
    return param_query_source(spark, PERIOD_EVENTS_SQL, args)


def request_admission(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Admit all requests as submissions into the queue of ``warehouse``, or a new one without it.

    Accepted rows are appended to the ``request_queue`` table and rejected ones,
    with their reasons, to ``request_rejects``.  A request that one of the tables
    holds already is not submitted again.  Returns the decision per submission.
    """
    t = SourceTables(spark, root)
    store = TableStore(spark, warehouse or f"{shared_dir(spark)}/admission-{uuid.uuid4().hex}")
    submitted, queue = t("requests"), None
    for table in ("request_queue", "request_rejects"):
        if store.exists(table):
            held = store.read(table)
            submitted = submitted.join(held.select("queue_id"), "queue_id", "left_anti")
            queue = held if table == "request_queue" else queue
    submitted = store.staged(submitted, "submitted")
    decisions = store.staged(reqops.request_admission(submitted, t("processes"), queue), "admission")
    reqs = submitted.drop("calendar_month")
    store.append("request_queue", reqs.join(
        decisions.where("accepted").select("queue_id", "calendar_month"), "queue_id", "inner"))
    store.append("request_rejects", reqs.join(
        decisions.where(~F.col("accepted")).select("queue_id", "calendar_month", "reason"),
        "queue_id", "inner"))
    return decisions


def request_status_refresh(spark: SparkSession, root: str,
                           warehouse: str | None = None) -> DataFrame:
    """Set each request's status from its logged outcomes; rewrite the queue table."""
    t = SourceTables(spark, root)
    store = TableStore(spark, warehouse_dir(spark, root, warehouse))
    changes = store.staged(reqops.request_status_refresh(t("requests"), t("run_log")),
                           "status-refresh")
    queue = t("requests")
    refreshed = queue.join(changes.select("queue_id", "new_status"), "queue_id", "left").select(
        *[F.col("new_status").alias("request_status") if c == "request_status" else F.col(c)
          for c in queue.columns])
    store.overwrite("requests", refreshed)
    return changes


def close_open_tasks(spark: SparkSession, root: str, warehouse: str | None = None,
                     closing_time: dt.datetime | None = None) -> DataFrame:
    """Append a Stopped event for every still-open task of a stopped run.

    The engine's own log table ``run_log`` in the warehouse receives the events;
    the source log and that table together are the log that is checked, so a
    second run finds nothing open and adds nothing.  Returns the closing events
    the warehouse log holds for the source's stopped runs.
    """
    t = SourceTables(spark, root)
    store = TableStore(spark, warehouse_dir(spark, root, warehouse))
    log = t("run_log")
    if store.exists("run_log"):
        log = log.unionByName(store.read("run_log").select(*log.columns))
    when = ntz(closing_time) if closing_time else F.localtimestamp()
    open_tasks = history.open_tasks_of_stopped_runs(log, t("requests"))
    events = history.stopped_events(open_tasks, log.select(F.max("log_id")).scalar(), when)
    store.append("run_log", events.select(*history_log_columns()))
    stopped = t("requests").where(F.col("request_status") == 3).select("queue_id")
    closing = store.read("run_log").where(
        (F.col("status_id") == 3) & (F.col("rows_affected") == 0)
        & (F.col("description") == F.concat(F.col("process_step"), F.lit(" Stopped. "))))
    return closing.join(stopped, "queue_id", "left_semi").select(
        "queue_id", "process_step", "status_id", "rows_affected", "description", "log_id",
        "process_date")


def history_log_columns() -> list[str]:
    return ["log_id", "queue_id", "process_step", "process_date", "status_id", "rows_affected",
            "description"]


def archive_log(spark: SparkSession, root: str, warehouse: str | None = None,
                row_limit: int = 1_000_000, expiry_years: int = 10,
                now: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Keep the newest ``row_limit`` events in the log and archive the rest by year.

    Archived events older than ``expiry_years`` before ``now`` are dropped.  The
    archive, partitioned by ``archive_year``, keeps what earlier runs moved there and
    takes an event once; the kept events are written as ``run_log_kept``, as the source
    folder is never changed.  The result lists every surviving event with its place.
    """
    t = SourceTables(spark, root)
    store = TableStore(spark, warehouse_dir(spark, root, warehouse))
    tagged = store.staged(history.split_for_archive(t("run_log"), row_limit, ntz(now),
                                                    expiry_years), "archive-split")
    cols = history_log_columns()
    moved = tagged.where(F.col("location") == "archive").select(*cols, "archive_year")
    if store.exists("run_log_archive"):
        archived = store.read("run_log_archive", moved.schema)
        moved = moved.join(archived.select("log_id"), "log_id", "left_anti").select(*moved.columns)
        expired = F.col("process_date") < F.timestamp_add("YEAR", F.lit(-expiry_years), ntz(now))
        if not archived.where(expired).isEmpty():
            store.overwrite("run_log_archive", archived.where(~expired), partition_by=["archive_year"])
    store.append("run_log_archive", store.staged(moved, "archived"), partition_by=["archive_year"])
    store.overwrite("run_log_kept", tagged.where(F.col("location") == "log").select(*cols),
                    stage=False)
    return tagged.select(*cols, "location", "archive_year")


def process_run(spark: SparkSession, root: str) -> DataFrame:
    """Every run's effective steps and tasks in order, against what its log records."""
    t = SourceTables(spark, root)
    return catalog.process_run(t("requests"), t("processes"), t("run_log"))


def run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Wall-clock and summed task time of every run."""
    return history.run_durations(_status(spark, root))


REPORT_COLUMNS = ["queue_id", "etl_task", "process_status", "source_rows", "target_rows",
                  "process_date", "process_start_time", "process_end_time", "description"]


def run_report_export(spark: SparkSession, root: str, warehouse: str | None = None,
                      calendar_year: int = 2022, calendar_month: int = 3) -> DataFrame:
    """Write one month's load status as a tab-delimited file with a header and CRLF ends.

    Rows come in start order; a field holding a tab, a quote, CR or LF is quoted
    with inner quotes doubled, and NULL is empty.  Returns the file's lines,
    numbered from 1 (the header).
    """
    from loadwright.operators.sinks import delimited_lines, delimited_sink

    status = _status(spark, root, calendar_year=calendar_year, calendar_month=calendar_month)
    lines = delimited_lines(status, REPORT_COLUMNS, ["start_log_id"])
    report = lines.select("line_no", "line")
    folder = f"{warehouse_dir(spark, root, warehouse)}/reports/load_status_" \
             f"{calendar_year:04d}{calendar_month:02d}"
    return delimited_sink(report, folder)


BACKFILL_QUEUE = "ctl.RequestQueue"


def missing_period_backfill(spark: SparkSession, root: str, warehouse: str | None = None,
                            requested_by: str = "backfill", now: dt.datetime | None = None) -> DataFrame:
    """Queue a run for every period that a process never finished; returns the decision per gap.

    The queue is the ``ctl.RequestQueue`` table of the warehouse.  The first call fills it with the
    source's requests; accepted runs are appended, so that the next call finds them waiting.
    """
    t = SourceTables(spark, root)
    store = TableStore(spark, warehouse_dir(spark, root, warehouse))
    if not store.exists(BACKFILL_QUEUE):
        store.append(BACKFILL_QUEUE, t("requests"))
    queue = store.read(BACKFILL_QUEUE, t("requests").schema)
    decisions = store.staged(reqops.missing_periods(queue, t("processes")), "backfill")
    last = queue.select(F.coalesce(F.max("queue_id"), F.lit(0))).scalar()
    when = ntz(now) if now else F.localtimestamp()
    issued = {"queue_id": last + 1 + F.monotonically_increasing_id(), "lineage_id": F.expr("uuid()"),
              "request_status": F.lit(0), "requested_by": F.lit(requested_by),
              "requested_date": when, "scheduled_date": when, "process_option": F.lit(None)}
    store.append(BACKFILL_QUEUE, decisions.where("accepted").select(*[
        issued.get(f.name, F.col(f.name) if f.name in decisions.columns else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in queue.schema]))
    return decisions


def target_table_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Last load of every target table, and how many of its loads overlapped another run's."""
    return history.target_freshness(
        _status(spark, root), catalog.step_tasks(SourceTables(spark, root)("processes")))
