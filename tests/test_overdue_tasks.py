"""Overdue tasks: a log that arrives in any order gives the same closed starts, each closed once."""

import datetime as dt
import os
import random
import uuid

from loadwright.operators.sinks import TableStore
from loadwright.session import shared_dir
from loadwright.streaming.log_streams import overdue_task_watch

SCHEMA = ("log_id long, queue_id long, process_step string, process_date timestamp_ntz, "
          "status_id smallint, rows_affected long, description string")
DAY = dt.timedelta(hours=24)


def silent_starts(events):
    """The rule read event by event."""
    latest = max(e[3] for e in events)
    return {(q, task, at, at + DAY) for _, q, task, at, status, *_ in events if status == 1 and at + DAY <= latest
            and not any(e[1:3] == (q, task) and at <= e[3] <= at + DAY and (e[4] != 1 or e[3] != at)
                        for e in events)}


def test_closed_starts_in_any_order(spark):
    """Events made up for this test, on whole hours so that many lie exactly 24 hours apart."""
    rng = random.Random(5)
    first = dt.datetime(2024, 2, 27)
    events = [(i, rng.randrange(9), rng.choice(["Load", "load"]), first + dt.timedelta(hours=rng.randrange(400)),
               rng.choice([1, 1, 1, 2, 4, None]), 0, None) for i in range(300)]
    rng.shuffle(events)
    folder = f"{shared_dir(spark)}/overdue-{uuid.uuid4().hex}"
    store = TableStore(spark, os.path.join(folder, "warehouse"))
    stops, seen = [], 0
    for upto in (150, 300, 300):
        if upto > seen:
            (spark.createDataFrame(events[seen:upto], SCHEMA).repartition(3)
             .write.mode("append").parquet(f"{folder}/run_log.parquet"))
        seen = upto
        found = overdue_task_watch(spark, folder, store.root, files_per_batch=2).collect()
        assert sorted(map(tuple, found)) == sorted(silent_starts(events[:upto]))
        stops.append({(r.queue_id, r.process_step, r.process_date): r.log_id
                      for r in store.read("overdue_task_stops").collect()})
        assert sorted(stops[-1]) == sorted((q, task, closed) for q, task, _, closed in map(tuple, found))
        assert len(set(stops[-1].values())) == len(found)
    assert stops[1] == stops[2]  # a restart closes nothing twice
    assert silent_starts(events[:150]) - silent_starts(events)  # late events took some back
