"""SQL task jobs: statement batches with bound variables, and parameterised routines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.times import ntz, ntz_text
from loadwright.operators import audit, conform
from loadwright.operators.hierarchy import resolve_roots
from loadwright.operators.sql import Statement, bind_from_query, run_batch
from loadwright.plans.feeds import FAMILIES, LOG_COLUMNS, FeedRun


def log_summary_batch(out_dir: str) -> list[Statement]:
    """Statements summarising one month of the run log into two Parquet folders."""
    return [
        Statement("StatusCounts", f"""
            INSERT OVERWRITE DIRECTORY '{out_dir}/status_counts' USING parquet
            SELECT status_id, count(*) AS events, sum(rows_affected) AS rows_affected
            FROM run_log
            WHERE year(process_date) = :year AND month(process_date) = :month
            GROUP BY status_id"""),
        Statement("TaskCounts", f"""
            INSERT OVERWRITE DIRECTORY '{out_dir}/task_counts' USING parquet
            SELECT process_step, count(*) AS events, count(DISTINCT queue_id) AS runs
            FROM run_log
            WHERE year(process_date) = :year AND month(process_date) = :month
            GROUP BY process_step"""),
        Statement("CheckPeriod", """
            SELECT count(*) FROM run_log
            WHERE year(process_date) = :year AND month(process_date) = :month"""),
    ]


def sql_batch_run(spark: SparkSession, root: str, warehouse: str | None = None,
                  year: int = 2022, month: int = 3, parallel: bool = True,
                  run_id: int = 1) -> DataFrame:
    """Run the log summary batch with bound year and month, logging each statement.

    Statements run concurrently when ``parallel`` (each gets the arguments
    itself, so nothing is shared through session state).  Each becomes a task
    with a start and an end event in the run log.  Returns one row per
    statement: task, status, times, error, and the log ids written.
    """
    run = FeedRun(spark, root, warehouse, run_id)
    run.tables("run_log").createOrReplaceTempView("run_log")
    results = run_batch(spark, log_summary_batch(f"{run.store.root}/sql_batch"),
                        {"year": year, "month": month}, parallel=parallel)
    summary = spark.createDataFrame(
        [(r["task"], r["status_id"], r["started"], r["ended"], r["error"]) for r in results],
        "task string, status_id smallint, started timestamp_ntz, ended timestamp_ntz, "
        "error string")
    tasks = summary.select(F.col("task").alias("process_step"),
                           F.lit(0).cast("long").alias("source_rows"),
                           F.lit(0).cast("long").alias("good_rows"), "status_id")
    events = run.store.staged(audit.audit_events(tasks, run_id, run.log_above().scalar(),
                                                 ntz(run.load_time)), "sql-batch-events")
    run.append_events(events.select(*LOG_COLUMNS))
    ids = events.groupBy("process_step").agg(F.min("log_id").alias("start_log_id"),
                                             F.max("log_id").alias("end_log_id"))
    return summary.join(ids, summary["task"] == ids["process_step"], "left").drop("process_step")


VALID_CATEGORIES_SQL = """
SELECT category_id, nullif(parent_id, CASE WHEN category_id = :root_id THEN parent_id END) AS parent_id
FROM account_categories
WHERE valid_from <= CAST(:as_of AS TIMESTAMP_NTZ)
"""

ROOT_CATEGORY_SQL = """
SELECT p.category_id
FROM account_categories p JOIN account_categories c ON c.parent_id = p.category_id
WHERE p.parent_id IS NULL
GROUP BY p.category_id
ORDER BY count(*) DESC, p.category_id
LIMIT 1
"""


def sql_routine_call(spark: SparkSession, root: str, warehouse: str | None = None,
                     root_id: int | None = None,
                     as_of: dt.datetime = dt.datetime(2024, 12, 31)) -> DataFrame:
    """Call the category-subtree routine for one category and date.

    Like a bill of materials for a product and date: every category under
    ``root_id`` that is valid on ``as_of``, with its depth, however deep it lies.
    Statements with bound parameters select the categories; their tree is then
    resolved by pointer jumping, in which a cycle never reaches the root.  Without
    ``root_id`` the root category with the most children is bound from a one-row query.
    """
    run = FeedRun(spark, root, warehouse)
    cats = conform.good_rows(run.parse_staged(FAMILIES["acccat"]))
    first = cats.groupBy("category_id").agg(
        F.min(F.struct("file_name", "line_no", "parent_id", "valid_from")).alias("r")).select(
        "category_id", "r.parent_id", "r.valid_from")
    first.createOrReplaceTempView("account_categories")
    if root_id is None:
        root_id = bind_from_query(spark, ROOT_CATEGORY_SQL, {"root_id": "int32"})["root_id"]
    valid = spark.sql(VALID_CATEGORIES_SQL, args={"root_id": root_id, "as_of": ntz_text(as_of)})
    return subtree(valid, root_id).join(first.select("category_id", "parent_id"), "category_id").select(
        "category_id", "parent_id", "depth")


def subtree(nodes: DataFrame, root_id: int) -> DataFrame:
    """``category_id`` and ``depth`` of everything below ``root_id``, which must have no parent."""
    return resolve_roots(nodes, "category_id", "parent_id").where(
        (F.col("root_id") == root_id) & ~F.col("in_cycle")).select(
        F.col("id").alias("category_id"), "depth")
