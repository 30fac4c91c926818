"""Keyed changes to tables that have no UPDATE or MERGE: set-based rewrites.

Each change is a join of the current rows with the incoming batch on the key,
followed by a staged rewrite of the table (see :mod:`loadwright.operators.sinks`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.ordered import consecutive_ids
from loadwright.operators.sinks import TableStore


def replace_by_key(store: TableStore, table: str, batch: DataFrame,
                   keys: Sequence[str]) -> DataFrame:
    """Replace whole rows by key and add new ones; applying a batch twice changes nothing."""
    keys = list(keys)
    current = store.read(table)
    kept = current.join(batch.select(*keys).distinct(), keys, "left_anti")
    return store.overwrite(table, kept.unionByName(batch.select(*current.columns)))


def identity_append(store: TableStore, table: str, rows: DataFrame, identity: str) -> DataFrame:
    """Append rows, letting the table issue identity values.

    Incoming identity values are ignored; new values continue from the table's
    highest (1 for an empty table), consecutively and each once.
    """
    current = store.read(table)
    start = current.select(F.coalesce(F.max(identity), F.lit(0)) + F.lit(1)).scalar()
    incoming = rows.drop(identity) if identity in rows.columns else rows
    order = [c for c in incoming.columns]
    numbered = consecutive_ids(incoming, order, start, identity)
    store.append(table, numbered.select(*current.columns))
    return store.read(table, current.schema)


def delete_by_key(current: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``current`` whose key is not among ``keys`` (blank keys delete nothing)."""
    on = list(on)
    wanted = keys.select(*on).dropna()
    return current.join(wanted, on, "left_anti")


def update_where(store: TableStore, table: str, assignments: dict, where) -> DataFrame:
    """``UPDATE table SET col = expr, ... WHERE where`` as one projection and a rewrite.

    Every assignment is computed from the old row (one ``select`` of
    ``when(where, new).otherwise(old)``), so assignments do not see each other;
    rows where ``where`` is NULL are left as they are.
    """
    current = store.read(table)
    hit = F.coalesce(where, F.lit(False))
    new = current.select(*[
        F.when(hit, assignments[c]).otherwise(F.col(c)).cast(current.schema[c].dataType).alias(c)
        if c in assignments else F.col(c) for c in current.columns])
    return store.overwrite(table, new)
