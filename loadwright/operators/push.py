"""Batched pushes of rows to an outside service, one outcome per row.

Rows are partitioned so that all changes to one item stay in one task, in
order, while different items spread over many tasks; each task sends its rows
in chunks through a caller-supplied ``sender``.  A chunk whose send raises is
retried once after a pause; if it fails again every row of the chunk gets an
error outcome and the task carries on.  Spark may rerun a task, so delivery is
at least once: the row key travels with each row, and the outcomes are written
once before anything reads them.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTCOME_SCHEMA = ("change_id long, list_name string, chunk long, attempt int, "
                  "error_code string, error_text string")
FAILED_CODE = "0x00000001"
# A chunk id is the sending task's partition shifted left by this, plus its count there.
CHUNK_BITS = 32
# In Spark's increasing ids the partition stands above this many bits.
TASK_BITS = 33

# A sender takes (list name, chunk of rows) and returns one (code, text) per row.
Sender = Callable[[str, pd.DataFrame], list[tuple[str, str | None]]]


def _send_chunk(sender: Sender, list_name: str, chunk: pd.DataFrame, n: int,
                retry_pause: float) -> pd.DataFrame:
    attempt, results, error = 1, None, None
    while attempt <= 2 and results is None:
        try:
            results = sender(list_name, chunk)
        except Exception as exc:
            error = str(exc)
            if attempt == 1:
                time.sleep(retry_pause)
            attempt += 1
    if results is None:
        results = [(FAILED_CODE, error)] * len(chunk)
    return pd.DataFrame({
        "change_id": chunk["change_id"].astype("int64").to_numpy(),
        "list_name": list_name,
        "chunk": n,
        "attempt": min(attempt, 2),
        "error_code": [r[0] for r in results],
        "error_text": [r[1] for r in results],
    })


def _send_partition(sender: Sender, chunk_size: int, retry_pause: float):
    """Per task: stream the sorted rows, sending each full chunk as soon as it fills.

    Rows arrive sorted by list, so only the last list of a batch can still
    grow; at most one partial chunk of it is carried into the next batch, and
    memory stays at one batch plus one chunk whatever the partition size.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        base = (ctx.partitionId() if ctx is not None else 0) << CHUNK_BITS
        sent: dict[str, int] = {}

        def send_all(frame: pd.DataFrame, keep_tail: bool):
            """Send the full chunks of ``frame``; return (outcomes, rows left over)."""
            outcomes, tail = [], None
            groups = list(frame.groupby("list_name", sort=False))
            for gi, (name, group) in enumerate(groups):
                hold = keep_tail and gi == len(groups) - 1
                upto = len(group) // chunk_size * chunk_size if hold else len(group)
                for start in range(0, upto, chunk_size):
                    n = sent.get(name, 0)
                    sent[name] = n + 1
                    outcomes.append(_send_chunk(sender, name,
                                                group.iloc[start:start + chunk_size],
                                                base + n, retry_pause))
                if hold and upto < len(group):
                    tail = group.iloc[upto:]
            return outcomes, tail

        pending: pd.DataFrame | None = None
        for batch in batches:
            frame = batch if pending is None else pd.concat([pending, batch], ignore_index=True)
            outcomes, pending = send_all(frame, keep_tail=True)
            yield from outcomes
        if pending is not None and not pending.empty:
            outcomes, _ = send_all(pending, keep_tail=False)
            yield from outcomes
    return run


def _ordered_by_item(rows: DataFrame, partitions: int | None) -> DataFrame:
    """All changes of one item in one task, in the order in which they were made."""
    item_key = F.coalesce(F.col("item_id"), -F.col("change_id"))
    # Without a fixed count, small partitions merge, so that most chunks are full.
    keys = ["list_name", item_key]
    spread = rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    return spread.sortWithinPartitions("list_name", "changed_at", "change_id")


def dry_run(rows: DataFrame, code: Column, text: Column, chunk_size: int = 200) -> DataFrame:
    """The outcomes of a push in which the service answers ``code`` and ``text`` to each row.

    Nothing is sent, so rows only get the number of the chunk they would travel in.
    """
    place = F.monotonically_increasing_id()
    in_task = F.shiftright(place, TASK_BITS)
    chunk = F.shiftleft(in_task, CHUNK_BITS) + F.floor((place - F.shiftleft(in_task, TASK_BITS)) / chunk_size)
    return _ordered_by_item(rows, None).select(
        "change_id", "list_name", chunk.cast("long").alias("chunk"), F.lit(1).alias("attempt"),
        code.alias("error_code"), text.alias("error_text"))


def batched_push(rows: DataFrame, sender: Sender, chunk_size: int = 200,
                 retry_pause: float = 1.0, partitions: int | None = None) -> DataFrame:
    """Send ``rows`` (with ``change_id``, ``list_name``, ``item_id``, ``changed_at``)."""
    return _ordered_by_item(rows, partitions).mapInPandas(
        _send_partition(sender, chunk_size, retry_pause), OUTCOME_SCHEMA)
