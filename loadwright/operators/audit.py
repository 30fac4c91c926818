"""Load metrics and audit records: counts, verdicts, log events and first errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.operators.requests import WHITE_SPACE

TASK_NAME_WIDTH = 255
MESSAGE_WIDTH = 500
#: What precedes the readable part of a task error's message.
DESCRIPTION = "Description:"


def file_counts(lines: DataFrame, parsed: DataFrame, target_table: str) -> DataFrame:
    """Per file: expected rows (0 for files), data lines, good and bad rows, verdict.

    Every file among ``lines`` gets a row, even one with no data lines.
    """
    files = lines.select("file_name").distinct()
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("reason").isNull()).alias("good_rows"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_rows"),
    )
    counts = files.join(per_file, "file_name", "left").select(
        "file_name", F.lit(target_table).alias("target_table"),
        F.lit(0).cast("long").alias("source_rows"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("data_lines", "good_rows", "bad_rows")],
    )
    return counts.withColumn("status_id", load_verdict(F.col("bad_rows"))).withColumn(
        "status_name", F.when(F.col("status_id") == 4, "Failed").otherwise("Finished"))


def load_verdict(bad_rows: Column) -> Column:
    """A flow with any bad row is Failed (4); otherwise Finished (2)."""
    return F.when(bad_rows > 0, F.lit(4)).otherwise(F.lit(2)).cast("smallint")


def task_name(*parts: Column) -> Column:
    """Task name as logged: the parts joined, cut to 255 characters."""
    return F.substring(F.concat(*parts), 1, TASK_NAME_WIDTH)


def event_description(task: Column, status: Column, rows: Column) -> Column:
    """Default log text for an event of ``task`` with ``status`` and ``rows``."""
    return (F.when(status == 1, F.concat(task, F.lit(" Started. ")))
            .when(status == 2, F.concat(task, F.lit(" Finished. ")))
            .when(status == 3, F.concat(task, F.lit(" Stopped. ")))
            .otherwise(F.concat(task, F.lit(" Failed. Estimated Rows("),
                                rows.cast("string"), F.lit(")"))))


def audit_events(tasks: DataFrame, queue_id: int, above_log_id: Column | int,
                 load_time: Column) -> DataFrame:
    """Start and end events for each task row.

    ``tasks`` has ``process_step``, ``source_rows``, ``good_rows`` and
    ``status_id`` (the verdict).  Each task gets two new log ids above
    ``above_log_id``, the end event's one more than the start's.  Ids come from
    ``monotonically_increasing_id`` (distinct without moving rows), so callers
    write the events once and read them back rather than recomputing them.
    """
    base = above_log_id if isinstance(above_log_id, Column) else F.lit(above_log_id)
    numbered = tasks.select("process_step", "source_rows", "good_rows", "status_id").withColumn(
        "__k", F.monotonically_increasing_id())
    start_id = base + F.lit(1) + F.col("__k") * 2
    step = F.col("process_step")
    start = F.struct(
        F.lit(1).cast("smallint").alias("status_id"),
        F.col("source_rows").cast("long").alias("rows_affected"),
        event_description(step, F.lit(1), F.col("source_rows")).alias("description"),
        start_id.cast("long").alias("log_id"))
    end = F.struct(
        F.col("status_id").cast("smallint").alias("status_id"),
        F.col("good_rows").cast("long").alias("rows_affected"),
        event_description(step, F.col("status_id"), F.col("good_rows")).alias("description"),
        (start_id + 1).cast("long").alias("log_id"))
    events = numbered.select(step, F.explode(F.array(start, end)).alias("e"))
    return events.select(
        F.lit(queue_id).cast("long").alias("queue_id"), "process_step", "e.status_id",
        "e.rows_affected", "e.description", "e.log_id",
        load_time.cast("timestamp_ntz").alias("process_date"))


def clean_error_message(message: Column) -> Column:
    """Start at the first 'Description:' if present, drop double quotes, keep 500 chars."""
    at = F.instr(message, "Description:")
    tail = F.when(at > 0, message.substr(at, F.length(message))).otherwise(message)
    return F.substring(F.replace(tail, F.lit('"'), F.lit("")), 1, MESSAGE_WIDTH)


def first_errors(task_errors: DataFrame) -> DataFrame:
    """First error per run and task (earliest time, then lowest id), message cleaned."""
    first = F.min(F.struct("error_time", "error_id", "message"))
    return task_errors.groupBy("queue_id", "process_step").agg(first.alias("e")).select(
        "queue_id", "process_step", F.col("e.error_id").alias("error_id"),
        F.col("e.error_time").alias("error_time"),
        clean_error_message(F.col("e.message")).alias("message"))


def counted(df: DataFrame, name: str, bad: Column | None = None):
    """``df`` with an observation that counts its rows (and ``bad`` rows) as they pass.

    The counts are filled in by whatever action consumes the returned
    DataFrame, such as the write of a load, so no second pass is needed.
    Returns (observed DataFrame, Observation); read ``observation.get``
    after the action.
    """
    from pyspark.sql import Observation

    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("rows")]
    if bad is not None:
        metrics.append(F.count_if(bad).alias("bad_rows"))
    return df.observe(obs, *metrics), obs


def error_pattern(message: Column) -> Column:
    """A message without what differs between occurrences: ``?`` for quoted text, ``#`` for numbers.

    Text up to the first ``Description:`` is dropped, as are white space at the ends.
    """
    at = F.instr(message, DESCRIPTION)
    told = F.when(at > 0, message.substr(at + len(DESCRIPTION), F.length(message))).otherwise(message)
    general = F.regexp_replace(F.regexp_replace(told, '"[^"]*"', "?"), "[0-9]+", "#")
    return F.btrim(general, F.lit(WHITE_SPACE))


def error_patterns(task_errors: DataFrame) -> DataFrame:
    """Errors per message pattern, with the runs and tasks hit and when; NULL messages are one group."""
    return task_errors.groupBy(error_pattern(F.col("message")).alias("pattern")).agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("queue_id").alias("runs"),
        F.count_distinct("process_step").alias("tasks"),
        F.min("error_time").alias("first_seen"), F.max("error_time").alias("last_seen"))
