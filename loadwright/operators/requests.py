"""Request-queue analytics and bulk changes to the queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.catalog import process_steps
from loadwright.operators.history import run_verdict

GUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def effective_month(month: Column) -> Column:
    """Calendar month with 0 read as 1."""
    return F.when(month == 0, F.lit(1)).otherwise(month).cast("smallint")


def monthly_process_scorecard(requests: DataFrame) -> DataFrame:
    """Per process and period: runs by outcome and the success rate."""
    status = F.col("request_status")
    per = requests.groupBy(
        "process_id", "calendar_year",
        effective_month(F.col("calendar_month")).alias("calendar_month"),
    ).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(status == 2).alias("finished"),
        F.count_if(status == 4).alias("failed"),
        F.count_if(status == 3).alias("stopped"),
        F.count_if(status.isin(0, 1)).alias("open"),
    )
    ended = F.col("finished") + F.col("failed") + F.col("stopped")
    return per.withColumn(
        "success_rate",
        F.when(ended == 0, F.lit(None)).otherwise(F.col("finished") / ended).cast("double"))


WHITE_SPACE = " \t\r\n\x0b\x0c"


def requester_activity(requests: DataFrame) -> DataFrame:
    """Requests per requester, names trimmed and lower-cased."""
    who = F.lower(F.btrim(F.col("requested_by"), F.lit(WHITE_SPACE)))
    return requests.groupBy(who.alias("requester")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("process_id").alias("processes"),
        F.min("requested_date").alias("first_requested"),
        F.max("requested_date").alias("last_requested"),
    )


def duplicate_active_requests(requests: DataFrame) -> DataFrame:
    """Active requests repeating an earlier active one for the same process, step and period.

    The kept (lowest) queue_id per group comes from a partial aggregation, so a
    hot group is reduced before the shuffle; the join back then pairs each
    request with its group's one summary row.
    """
    active = requests.where(F.col("request_status").isin(0, 1)).withColumn(
        "__month", effective_month(F.col("calendar_month")))
    keys = ["process_id", "start_step_id", "calendar_year", "__month"]
    kept = active.groupBy(*keys).agg(F.min("queue_id").alias("kept_queue_id"),
                                     F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return active.join(kept, keys, "inner").where(
        F.col("queue_id") != F.col("kept_queue_id")).select(
        "queue_id", "kept_queue_id", "process_id", "start_step_id")


def normalize_guid(text: Column) -> Column:
    """Trim, drop one pair of enclosing braces and lower-case a GUID."""
    t = F.btrim(text, F.lit(WHITE_SPACE))
    unbraced = F.when(t.startswith("{") & t.endswith("}") & (F.length(t) >= 2),
                      t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)
    return F.lower(unbraced)


def lineage_normalize(requests: DataFrame) -> DataFrame:
    """Normalised lineage GUID per request, its validity, and whether runs share it."""
    norm = requests.select("queue_id", normalize_guid(F.col("lineage_id")).alias("lineage_norm"))
    counts = norm.groupBy("lineage_norm").agg(F.count(F.lit(1)).alias("__n"))
    return norm.join(counts, "lineage_norm", "left").select(
        "queue_id", "lineage_norm",
        F.coalesce(F.col("lineage_norm").rlike(GUID_PATTERN), F.lit(False)).alias("valid"),
        F.coalesce(F.col("__n") > 1, F.lit(False)).alias("shared"),
    )


def request_admission(requests: DataFrame, processes: DataFrame,
                      queue: DataFrame | None = None) -> DataFrame:
    """Admit submissions in queue_id order into a queue, empty unless ``queue`` is given.

    Active entries already in the queue count as earlier submissions.  A missing
    start step means the first step of the process.

    A submission is rejected as 'unknown_process' when no process document has
    its id, else as 'duplicate_active' when an earlier known submission of the
    same process, start step and period is active (status 0 or 1).  The earliest
    active queue_id per group is found by aggregation, never by ranking a whole
    group in one task.
    """
    known = processes.where(F.col("kind") == 0).select("process_id").distinct().withColumn(
        "__known", F.lit(True))
    entry = process_steps(processes).groupBy("process_id").agg(F.min("step_id").alias("__entry"))

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.join(entry, "process_id", "left").select(
            "queue_id", "process_id", F.coalesce("start_step_id", "__entry").alias("start_step_id"),
            "calendar_year", "request_status",
            effective_month(F.col("calendar_month")).alias("calendar_month"))

    subs = grouped(requests).join(known, "process_id", "left")
    keys = ["process_id", "start_step_id", "calendar_year", "calendar_month"]
    first_active = (subs.where(F.col("__known") & F.col("request_status").isin(0, 1))
                    .groupBy(*keys).agg(F.min("queue_id").alias("__first_active")))
    tagged = subs.join(first_active, keys, "left").withColumn("__queued", F.lit(None).cast("boolean"))
    if queue is not None:
        queued = grouped(queue.where(F.col("request_status").isin(0, 1))).select(*keys).distinct()
        tagged = tagged.drop("__queued").join(queued.withColumn("__queued", F.lit(True)), keys, "left")
    reason = (F.when(F.col("__known").isNull(), F.lit("unknown_process"))
              .when(F.coalesce("__queued", F.col("__first_active") < F.col("queue_id")),
                    F.lit("duplicate_active")))
    return tagged.select("queue_id", "calendar_month", reason.alias("reason")).select(
        "queue_id", "calendar_month", F.col("reason").isNull().alias("accepted"), "reason")


def request_status_refresh(requests: DataFrame, run_log: DataFrame) -> DataFrame:
    """New request status from the logged task outcomes of each run."""
    verdict = run_verdict(run_log)
    joined = requests.select("queue_id", "request_status").join(verdict, "queue_id", "left")
    new = (F.when(F.col("tasks").isNull(), F.col("request_status"))
           .when(F.col("failed_tasks") > 0, F.lit(4))
           .when(F.col("open_tasks") > 0, F.lit(1))
           .otherwise(F.lit(2))).cast("smallint")
    return joined.select(
        "queue_id", F.col("request_status").alias("old_status"), new.alias("new_status"),
    ).withColumn("changed", F.col("old_status") != F.col("new_status"))


def missing_periods(requests: DataFrame, processes: DataFrame) -> DataFrame:
    """Each process's periods without a finished run, and whether a new run may be queued.

    The periods are those that any request names.  A gap is submitted for the
    process's first step and rejected as 'duplicate_active' while a request for
    the same process, step and period waits or runs.
    """
    month = effective_month(F.col("calendar_month")).alias("calendar_month")
    entry = process_steps(processes).groupBy("process_id").agg(F.min("step_id").alias("start_step_id"))
    # One entry per calendar month, so the list stays short however many requests there are.
    periods = requests.select(F.struct("calendar_year", month).alias("p")).distinct().select(
        F.collect_list("p")).scalar()
    runs = requests.select("process_id", "start_step_id", "calendar_year", month, "request_status")
    period = ["process_id", "calendar_year", "calendar_month"]
    finished = runs.where(F.col("request_status") == 2).select(*period)
    active = runs.where(F.col("request_status").isin(0, 1)).join(
        entry.withColumnRenamed("start_step_id", "__entry"), "process_id").select(
        *period, F.coalesce("start_step_id", "__entry").alias("start_step_id")).distinct()
    gaps = entry.withColumn("periods", periods).select(
        "process_id", "start_step_id", F.inline("periods")).join(finished, period, "left_anti")
    return gaps.join(active.withColumn("__active", F.lit(True)), [*period, "start_step_id"], "left").select(
        *period, "start_step_id", F.col("__active").isNull().alias("accepted"),
        F.when(F.col("__active"), "duplicate_active").alias("reason"))
