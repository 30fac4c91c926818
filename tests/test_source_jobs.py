"""Bills of materials, incremental loads, account history and value drift."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from loadwright.functions.times import ntz
from loadwright.operators import accounts, drift, extracts, structures
from loadwright.operators.sinks import TableStore
from loadwright.plans import feeds

DAY = dt.datetime(2024, 1, 1)
LINES = "assembly_id long, component_id long, quantity int, valid_from timestamp_ntz, valid_to timestamp_ntz"


def structure(spark, lines, as_of=DAY):
    rows = [(*line[:3], *(line[3] if len(line) > 3 else (DAY, None))) for line in lines]
    found = structures.total_quantities(spark.createDataFrame(rows, LINES), ntz(as_of))
    return {(r[0], r[1]): None if r["in_cycle"] else int(r[2]) for r in found.collect()}


def walked(lines):
    """Quantities by walking every path; for structures without cycles."""
    below = defaultdict(list)
    for a, b, q in lines:
        below[a].append((b, q))
    totals = Counter()

    def walk(product, part, quantity):
        for b, q in below[part]:
            totals[product, b] += quantity * q
            walk(product, b, quantity * q)

    for a in below.keys() - {b for _, b, _ in lines}:
        walk(a, a, 1)
    return dict(totals)


def test_quantities_follow_all_paths(spark):
    # Bolt 9 stands in three assemblies, and part 3 twice in part 2.
    lines = [(1, 2, 2), (1, 4, 1), (2, 3, 5), (2, 3, 1), (2, 9, 4), (3, 9, 7), (4, 9, 1), (5, 4, 3)]
    assert structure(spark, lines) == walked(lines)
    assert walked(lines)[1, 9] == 2 * 4 + 12 * 7 + 1


def test_deep_structure(spark):
    lines = [(i, i + 1, 2 if i % 10 == 0 else 1) for i in range(150)]
    found = structure(spark, lines)
    assert len(found) == 150 and found[0, 150] == 2 ** 15


def test_cycles_are_reported_and_leave_others_alone(spark):
    lines = [(1, 2, 1), (2, 3, 1), (3, 4, 1), (4, 2, 1), (4, 5, 1), (6, 5, 2), (7, 8, 1), (8, 7, 1)]
    assert structure(spark, lines) == {(1, 2): None, (1, 3): None, (1, 4): None, (6, 5): 2,
                                       (7, 7): None, (8, 8): None}


def test_only_valid_lines_count(spark):
    later = (dt.datetime(2024, 1, 2), None)
    over = (dt.datetime(2023, 1, 1), DAY)
    assert structure(spark, [(1, 2, 1), (1, 3, 1, later), (1, 4, 1, over)]) == {(1, 2): 1}


def hour(n):
    return DAY + dt.timedelta(hours=n)


ROWS = "row_id long, source_name string, account string, amount decimal(18,2), changed_at timestamp_ntz"
LOADS = ("source_name string, target_table string, queue_id long, etl_task string, taken_at timestamp_ntz, "
         "start_log_id long")


def test_second_load_takes_only_new_and_late_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))

    def load(rows, loads):
        rows = spark.createDataFrame([(i, s, None, None, hour(h)) for i, s, h in rows], ROWS)
        loads = spark.createDataFrame([(s, f"t.{s}", q, "Load", hour(h), q) for s, q, h in loads], LOADS)
        return {r["row_id"]: r["queue_id"] for r in extracts.load_increments(store, rows, loads).collect()}

    rows = [(1, "a", 1), (2, "a", 2), (3, "a", 5), (4, "b", 1), (5, "c", 1)]
    assert load(rows, [("a", 10, 2), ("a", 11, 4), ("b", 12, 3)]) == {1: 10, 2: 10, 4: 12}
    # Row 6 was changed before the mark of its source but turned up after it.
    more = [*rows, (6, "a", 1)]
    loads = [("a", 10, 2), ("a", 11, 4), ("b", 12, 3), ("a", 13, 6), ("b", 14, 7)]
    assert load(more, loads) == {1: 10, 2: 10, 4: 12, 3: 13, 6: 13}
    assert load(more, loads) == {1: 10, 2: 10, 4: 12, 3: 13, 6: 13}
    assert store.read(extracts.INCREMENTS).count() == 5 + 4  # rows, and the marks of two calls and two sources


def test_history_is_the_same_in_any_batches(spark, tmp_path):
    rows = [(i, "s", f"k{i % 3}" if i % 7 else None, None if i % 5 == 0 else Decimal(i // 6), hour(i * 11 % 17))
            for i in range(40)]
    whole = accounts.merge_changes(TableStore(spark, f"{tmp_path}/a"), spark.createDataFrame(rows, ROWS))
    store = TableStore(spark, f"{tmp_path}/b")
    for part in (rows[1::2], rows[::2], rows[5:9]):
        parts = accounts.merge_changes(store, spark.createDataFrame(part, ROWS))
    assert sorted(map(repr, whole.collect())) == sorted(map(repr, parts.collect()))
    assert store.read(accounts.REJECTS).count() == 6
    assert whole.where("valid_to IS NULL").count() == 3


def test_drift_between_files(spark):
    def file(name, amounts):
        return [(name, str(i % 40), None if i % 4 == 0 else "m", float(x)) for i, x in enumerate(amounts)]

    rows = file("a", range(2000)) + file("b", range(1000, 3000)) + file("c", [1500] * 100)
    frame = spark.createDataFrame(rows, "file_name string, account string, memo string, amount double")
    a, b, c = drift.compare_files(drift.file_summaries(frame)).orderBy("file_name").collect()
    assert a["previous_file"] is None and a["amount_drift"] is None
    assert (a["row_count"], a["null_memos"]) == (2000, 500) and abs(a["accounts"] - 40) < 2
    assert b["previous_file"] == "a" and abs(b["amount_drift"] - 0.5) < 0.03
    assert abs(c["amount_drift"] - 0.75) < 0.03


def test_a_failed_run_stays_failed(spark, small_root, tmp_path):
    feeds.journal_feed_load(spark, small_root, warehouse=str(tmp_path))
    feeds.journal_mart_load(spark, small_root, warehouse=str(tmp_path))
    feeds.journal_mart_load(spark, small_root, warehouse=str(tmp_path), run_id=2)
    status = spark.read.parquet(f"{tmp_path}/run_status").collect()
    assert {r["queue_id"]: r["status_id"] for r in status} == {1: 4, 2: 2}
