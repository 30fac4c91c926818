"""Sending a table to every task only when its size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few numbers each that may be sent to every task.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``rows`` rows; else joins shuffle it.

    The table is counted, so it should be a written one.
    """
    return F.broadcast(table) if table.count() <= rows else table
