"""Jobs over source tables: incremental loads, account history and bills of materials.

Each takes ``(spark, source_root)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.times import ntz
from loadwright.operators import accounts, catalog, extracts, structures
from loadwright.operators.history import load_status
from loadwright.operators.sinks import TableStore
from loadwright.session import warehouse_dir
from loadwright.sources.tables import SourceTables


def _increments(spark: SparkSession, root: str, warehouse: str | None) -> tuple[DataFrame, DataFrame]:
    """The data flows of all processes, and every row that their loads have taken."""
    t = SourceTables(spark, root)
    store = TableStore(spark, warehouse_dir(spark, root, warehouse))
    tasks = store.staged(catalog.step_tasks(t("processes")), "tasks")
    loads = extracts.flow_loads(load_status(t("run_log"), t("requests"), t("processes")), tasks)
    return tasks, extracts.load_increments(store, t("source_rows"), loads)


def source_incremental_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load what the sources changed between the log's loads; one row per source row, with its load."""
    rows = SourceTables(spark, root)("source_rows").select("row_id", "source_name")
    _, taken = _increments(spark, root, warehouse)
    return rows.join(taken.select("row_id", "queue_id", "etl_task", "taken_at"), "row_id", "left")


def data_flow_volumes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rows that each data flow brought into its target over all its loads, flows without rows included."""
    tasks, taken = _increments(spark, root, warehouse)
    flows = tasks.where(F.col("task_kind") == "DataFlow").groupBy("source_name", "task_name").agg(
        F.min("target_name").alias("target_table"))
    filled = taken.groupBy("source_name", F.col("etl_task").alias("task_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("queue_id").alias("loads"), F.sum("amount").alias("amount"))
    return flows.join(filled, ["source_name", "task_name"], "left").select(
        "source_name", "task_name", "target_table", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("loads", F.lit(0)).alias("loads"), "amount")


def account_history_load(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge all account changes into the warehouse history; returns the history."""
    store = TableStore(spark, warehouse_dir(spark, root, warehouse))
    history = accounts.merge_changes(store, SourceTables(spark, root)("source_rows"))
    return history.select("source_name", "account", "amount", "valid_from", "valid_to")


def bill_of_materials(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2024, 12, 31),
                      product_id: int | None = None) -> DataFrame:
    """Total quantity of every component in every product (or one) on a date, all levels down."""
    totals = structures.total_quantities(SourceTables(spark, root)("bom_lines"), ntz(as_of))
    return totals if product_id is None else totals.where(F.col("product_id") == product_id)
