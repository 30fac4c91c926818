"""The warehouse history of accounts: which amount was valid from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.ordered import with_neighbours
from loadwright.operators.sinks import TableStore

ACCOUNT = ["source_name", "account"]
CHANGES, HISTORY, REJECTS = "dwh.AccountChange", "dwh.AccountHistory", "dwh.AccountHistory_rejects"
#: Both tables are kept in so many parts, and a load rewrites only those of the accounts it changes.
PARTS = 64


def amount_spans(changes: DataFrame) -> DataFrame:
    """One row per account and unbroken span with the same amount; NULL is an amount like others.

    ``changes`` has one row per account and time.
    """
    columns = [*changes.columns]
    seen = with_neighbours(changes, ACCOUNT, ["changed_at"], ["amount"])
    begins = seen.where(F.col("before").isNull() | ~F.col("before.amount").eqNullSafe(F.col("amount")))
    spans = with_neighbours(begins.select(*columns), ACCOUNT, ["changed_at"], ["changed_at"])
    return spans.select(*[c for c in columns if c not in ("changed_at", "row_id")],
                        F.col("changed_at").alias("valid_from"), F.col("after.changed_at").alias("valid_to"))


def merge_changes(store: TableStore, rows: DataFrame) -> DataFrame:
    """Merge changed amounts, late ones too, into the history table; returns the whole history.

    Of several changes of an account at one time, the one with the highest ``row_id`` counts.  Rows
    without an account are appended to a table of their own.  All changes are kept beside the
    history, so batches may come in any order, and merging one again changes nothing.
    """
    new = rows.where("account IS NOT NULL").select(
        *ACCOUNT, "changed_at", "amount", "row_id", F.pmod(F.xxhash64(*ACCOUNT), F.lit(PARTS)).alias("part"))
    aside = rows.where("account IS NULL")
    if store.exists(REJECTS):
        aside = aside.join(store.read(REJECTS, rows.schema).select("row_id"), "row_id", "left_anti").select(
            *rows.columns)
    store.append(REJECTS, store.staged(aside, "no-account"))
    if store.exists(CHANGES):
        held = store.read(CHANGES, new.schema)
        new = new.unionByName(held.join(new.select("part").distinct(), "part", "left_semi").select(*new.columns))
    latest = new.groupBy(*ACCOUNT, "changed_at", "part").agg(F.max(F.struct("row_id", "amount")).alias("last"))
    merged = store.staged(latest.select(*ACCOUNT, "changed_at", "last.amount", "last.row_id", "part"), "changes")
    spans = store.staged(amount_spans(merged), "spans")
    store.replace_parts(CHANGES, merged, ["part"])
    return store.replace_parts(HISTORY, spans, ["part"]).drop("part")
