"""Code sets of the run log and the process catalog, as literal maps.

The maps are tiny and fixed, so they are inlined as ``CASE`` expressions and
never joined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request and log status codes and their names; 5 and 6 occur only in reports.
STATUS_NAMES = {
    0: "Queued",
    1: "Started",
    2: "Finished",
    3: "Stopped",
    4: "Failed",
    5: "NotRunning",
    6: "NA",
}

# Process stages (step type ids) and their names.
STAGE_NAMES = {1: "Staging", 2: "Warehouse", 3: "ReportMart"}

# Kinds of catalog documents.
DOCUMENT_KINDS = {0: "Process", 1: "GlobalConfig", 2: "XSD"}

STARTED, FINISHED, STOPPED, FAILED = 1, 2, 3, 4
NOT_RUNNING, NOT_AVAILABLE = 5, 6


def label(code: Column, names: dict[int, str]) -> Column:
    """Name of ``code`` in ``names``; NULL for a code not in the map."""
    expr = None
    for key, name in names.items():
        expr = (F.when(code == key, F.lit(name)) if expr is None
                else expr.when(code == key, F.lit(name)))
    return expr


def status_name(code: Column) -> Column:
    return label(code, STATUS_NAMES)


def task_status_name(last_status: Column) -> Column:
    """Status text of a task from its last event: unknown codes count as Failed."""
    return (F.when(last_status == STARTED, "Started")
            .when(last_status == FINISHED, "Finished")
            .when(last_status == STOPPED, "Stopped")
            .otherwise("Failed"))


def task_outcome(last_status: Column) -> Column:
    """Outcome code of a task: 1, 2 or 3 as logged, anything else 4."""
    return F.when(last_status.isin(STARTED, FINISHED, STOPPED), last_status).otherwise(
        F.lit(FAILED)).cast("smallint")
