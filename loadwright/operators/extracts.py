"""Incremental extracts: each load of a source takes the rows changed since the load before it.

Loaded rows and the marks that their loads leave lie in one table, written by one job
and partitioned by the target that each data flow fills.  The next call reads the marks
from there, so that a load which broke off is made up for and none is done twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.times import ntz
from loadwright.operators.history import EPOCH
from loadwright.operators.ordered import exclusive_prefix
from loadwright.operators.sinks import TableStore

INCREMENTS = "ext.Increment"


def flow_loads(status: DataFrame, tasks: DataFrame) -> DataFrame:
    """The finished loads of every source: status rows of a process and task that is a data flow."""
    flows = tasks.where((F.col("task_kind") == "DataFlow") & F.col("source_name").isNotNull()).groupBy(
        "process_id", F.col("task_name").alias("etl_task"), "source_name").agg(
        F.min("target_name").alias("target_table"))
    done = (F.col("process_status") == "Finished") & F.col("process_end_date").isNotNull()
    return status.where(done).join(flows, ["process_id", "etl_task"]).select(
        "source_name", "target_table", "queue_id", "etl_task", F.col("process_start_date").alias("taken_at"),
        "start_log_id")


def assign_loads(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Add the load that takes each row: the first of its source that starts when the row has changed.

    Loads at one time count in the order of their runs, then of their log ids.  The added
    columns (those of ``loads`` but ``source_name`` and ``start_log_id``) are NULL for rows that still wait.
    """
    def before(time: str, loading: int):
        # Ascending from the latest time to the earliest; at equal times, loads come first.
        return -2 * F.timestamp_diff("MICROSECOND", ntz(EPOCH), F.col(time)) - loading

    load = F.struct(before("taken_at", 1).alias("at"), (-F.col("queue_id")).alias("run"),
                    (-F.col("start_log_id")).alias("log"), "target_table", "queue_id", "etl_task", "taken_at")
    points = rows.select("source_name", before("changed_at", 0).alias("at"), F.struct(*rows.columns).alias("row"))
    marks = loads.select("source_name", before("taken_at", 1).alias("at"), load.alias("load"))
    # The greatest load among those that come before a row is the one nearest to it.
    found = exclusive_prefix(points.unionByName(marks, allowMissingColumns=True), ["source_name"], "at", "load", "by")
    return found.where("row IS NOT NULL").select(
        "row.*", "by.target_table", "by.queue_id", "by.etl_task", "by.taken_at")


def load_increments(store: TableStore, rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Do the loads that were not done yet, and return all loaded rows.

    ``rows`` has ``row_id``, ``source_name`` and ``changed_at``.  A row that turned up late, changed before
    its source's mark, goes with the source's next load.  Sources without new rows leave a mark too.
    """
    waiting, new = rows, loads
    if store.exists(INCREMENTS):
        taken = store.read(INCREMENTS)
        marks = taken.where("row_id IS NULL").groupBy("source_name").agg(F.max("taken_at").alias("mark"))
        new = loads.join(marks, "source_name", "left").where("mark IS NULL OR taken_at > mark").drop("mark")
        waiting = rows.join(taken.select("row_id"), "row_id", "left_anti").select(*rows.columns)
    new = store.staged(new, "loads")
    assigned = assign_loads(waiting, new).where("queue_id IS NOT NULL")
    last = new.groupBy("source_name").agg(F.max(F.struct("taken_at", "queue_id", "start_log_id", "etl_task",
                                                         "target_table")).alias("last")).select(
        "source_name", "last.target_table", "last.queue_id", "last.etl_task", "last.taken_at")
    batch = store.staged(assigned.unionByName(last, allowMissingColumns=True), "increment")
    store.append(INCREMENTS, batch, partition_by=["target_table"])
    return store.read(INCREMENTS).where("row_id IS NOT NULL")
