"""Jobs that add to tables keep what earlier runs left there.  All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadwright.operators import entities, requests as reqops
from loadwright.plans import feeds, history
from loadwright.plans.sql_tasks import subtree
from loadwright.session import read_table
from loadwright.streaming import log_streams


def write_log(spark, folder, ids):
    rows = [(i, 1, "Load", dt.datetime(2020, 1, 1), 2, 0, "x") for i in ids]
    spark.createDataFrame(rows, "log_id long, queue_id long, process_step string, process_date timestamp_ntz, "
                                "status_id smallint, rows_affected long, description string"
                          ).write.parquet(f"{folder}/run_log.parquet")


def test_archive_keeps_earlier_events(spark, tmp_path):
    write_log(spark, tmp_path / "first", range(10))
    write_log(spark, tmp_path / "later", range(7, 20))
    shared = str(tmp_path / "warehouse")
    for folder, expected in (("first", 7), ("first", 7), ("later", 17)):
        history.archive_log(spark, str(tmp_path / folder), shared, row_limit=3).count()
        archived = spark.read.parquet(f"{shared}/run_log_archive")
        assert sorted(r.log_id for r in archived.collect()) == list(range(expected))


def test_admission_sees_the_queue(spark, small_root, tmp_path):
    shared = str(tmp_path / "warehouse")
    first = history.request_admission(spark, small_root, shared).count()
    queue = spark.read.parquet(f"{shared}/request_queue")
    before = queue.count()
    assert first and history.request_admission(spark, small_root, shared).count() == 0
    assert spark.read.parquet(f"{shared}/request_queue").count() == before
    active = queue.where("request_status IN (0, 1)").limit(1)
    again = active.selectExpr("* EXCEPT (queue_id)", "queue_id + 1000000000 AS queue_id")
    decision = reqops.request_admission(again, read_table(spark, small_root, "processes"), queue).first()
    assert (decision.accepted, decision.reason) == (False, "duplicate_active")


def test_deep_tree_and_cycle(spark):
    rows = [(1, None)] + [(i, i - 1) for i in range(2, 151)] + [(900, 901), (901, 900)]
    found = subtree(spark.createDataFrame(rows, "category_id int, parent_id int"), 1).collect()
    assert sorted((r.category_id, r.depth) for r in found) == [(i, i - 1) for i in range(1, 151)]


def test_entity_values_and_profile(spark, small_root):
    one = spark.sql("SELECT map('a', named_struct('type', CAST(NULL AS STRING), 'value', 'NaN'), "
                    "'b', named_struct('type', CAST(NULL AS STRING), 'value', '1.5')) AS props")
    row = one.select(entities.property_value("a", "double").alias("a"),
                     entities.property_value("b", "double").alias("b")).first()
    assert (row.a, row.b) == (None, 1.5)
    table = read_table(spark, small_root, "entities")
    carriers = {}
    for r in table.selectExpr("table_name", "map_keys(props) AS names").collect():
        for name in set(r.names or ()):
            carriers[r.table_name, name] = carriers.get((r.table_name, name), 0) + 1
    assert carriers == {(r.table_name, r.property): r.entities for r in entities.property_profile(table).collect()}


def test_names_lose_all_white_space(spark):
    guid = "{0A0A0A0A-0A0A-0A0A-0A0A-0A0A0A0A0A0A}"
    rows = spark.createDataFrame([(f"\t{guid}\r\n",)], "g string")
    found = rows.select(reqops.normalize_guid(F.col("g"))).first()[0]
    assert found == guid.strip("{}").lower()


def test_stream_logs_after_a_batch_load_and_failed_runs_are_marked(spark, small_root, tmp_path):
    shared = str(tmp_path / "warehouse")
    feeds.journal_feed_load(spark, small_root, warehouse=shared)
    log = spark.read.parquet(f"{shared}/run_log")
    before = log.count()
    files = log.select("process_step").distinct().count()
    status = spark.read.parquet(f"{shared}/run_status").first().status_id
    assert before == 2 * files and status == (4 if log.where("status_id = 4").count() else 2)
    log_streams.feed_stream_ingest(spark, small_root, warehouse=shared)
    assert spark.read.parquet(f"{shared}/run_log").count() == 2 * before
