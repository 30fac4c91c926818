"""Loads into target tables: truncate, delete-and-load, keyed changes, identity."""

import os
import uuid

from pyspark.sql import functions as F

from loadwright.operators import changes, entities, sinks
from loadwright.operators.sinks import TableStore
from loadwright.session import shared_dir


def store(spark):
    return TableStore(spark, os.path.join(shared_dir(spark), "t-" + uuid.uuid4().hex))


def test_truncate_load_twice_gives_same_table(spark):
    s = store(spark)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    sinks.truncate_load(s, "stg.T", rows)
    sinks.truncate_load(s, "stg.T", rows)
    assert sorted(s.read("stg.T").collect()) == sorted(rows.collect())


def test_delete_load_keeps_rows_where_predicate_is_null(spark):
    s = store(spark)
    old = spark.createDataFrame([(1, 2021), (2, 2022), (3, None)], "id int, y int")
    sinks.truncate_load(s, "T", old)
    new = spark.createDataFrame([(4, 2022), (5, 2023)], "id int, y int")
    out = sinks.delete_load(s, "T", new, F.col("y") == 2022)
    assert sorted(r["id"] for r in out.collect()) == [1, 3, 4, 5]


def test_map_by_name_fails_on_unknown_source_column(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert sinks.map_by_name(df, ["B", "A", "C"]).columns == ["B", "A", "C"]
    try:
        sinks.map_by_name(df, ["A"])
    except ValueError as e:
        assert "b" in str(e)
    else:
        raise AssertionError("expected a failure naming the column")


def test_replace_by_key_is_idempotent(spark):
    s = store(spark)
    sinks.truncate_load(s, "P", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    batch = spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string")
    changes.replace_by_key(s, "P", batch, ["k"])
    out = changes.replace_by_key(s, "P", batch, ["k"])
    assert sorted(out.collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_identity_append_ignores_incoming_ids(spark):
    s = store(spark)
    s.overwrite("A", spark.createDataFrame([], "audit_id long, name string"))
    rows = spark.createDataFrame([(99, "x"), (99, "y"), (None, "z")], "audit_id long, name string")
    out = changes.identity_append(s, "A", rows, "audit_id")
    assert sorted(r["audit_id"] for r in out.collect()) == [1, 2, 3]
    out = changes.identity_append(s, "A", rows, "audit_id")
    assert sorted(r["audit_id"] for r in out.collect()) == [1, 2, 3, 4, 5, 6]


def test_insert_if_absent_existing_and_first_win(spark):
    import datetime as dt
    t = dt.datetime(2022, 1, 1)
    sch = "table_name string, partition_key string, row_key string, timestamp timestamp_ntz"
    stored = spark.createDataFrame([("T", "p", "1", t)], sch)
    batch = spark.createDataFrame([("T", "p", "1", t), ("T", "p", "2", t + dt.timedelta(1)),
                                   ("T", "p", "2", t)], sch)
    new = entities.insert_if_absent(stored, batch).collect()
    assert [(r["row_key"], r["timestamp"]) for r in new] == [("2", t)]
    again = entities.insert_if_absent(stored.unionByName(spark.createDataFrame(new, sch)), batch)
    assert again.count() == 0


ITEM = "list_name string, item map<string,string>"
CHANGE = "change_id long, list_name string, command string, item_id long, " \
         "changed_at timestamp_ntz, fields map<string,string>"
FIELD = "list_name string, name string, display_name string, type string, read_only boolean, " \
        "hidden boolean, in_view boolean, max_length int, choices array<string>"


def test_counted_rows_arrive_with_the_write(spark):
    from loadwright.operators.audit import counted

    s = store(spark)
    rows, seen = counted(spark.range(25).withColumn("bad", F.col("id") % 5 == 0), "t",
                         bad=F.col("bad"))
    sinks.truncate_load(s, "C", rows)
    assert seen.get == {"rows": 25, "bad_rows": 5}


def test_update_where_sees_old_values(spark):
    s = store(spark)
    sinks.truncate_load(s, "U", spark.createDataFrame(
        [(1, 10, 1), (2, 20, 2), (3, None, 3)], "k int, a int, b int"))
    out = changes.update_where(s, "U", {"a": F.col("b"), "b": F.col("a")}, F.col("a") > 5)
    assert sorted(out.collect()) == [(1, 1, 10), (2, 2, 20), (3, None, 3)]
