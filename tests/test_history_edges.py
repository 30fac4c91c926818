"""Run-history rules on small made-up logs."""

import datetime as dt
from loadwright.operators import history

T0 = dt.datetime(2022, 3, 1, 10, 0, 0)

LOG = "log_id long, queue_id long, process_step string, process_date timestamp_ntz, " \
      "status_id smallint, rows_affected long, description string"
REQ = "queue_id long, calendar_month smallint, calendar_year smallint, process_id int, " \
      "start_step_id int, process_option string, request_status smallint, lineage_id string, " \
      "requested_by string, requested_date timestamp_ntz, scheduled_date timestamp_ntz"
PROC = "process_id int, process_name string, definition string, kind smallint"


def at(s):
    return T0 + dt.timedelta(seconds=s)


def tables(spark):
    log = spark.createDataFrame([
        (1, 10, "lone", at(0), 1, 100, "lone Started. "),
        (2, 10, "retry", at(1), 1, 5, "retry Started. "),
        (3, 10, "retry", at(2), 4, 5, "retry Failed. Estimated Rows(5)"),
        (4, 10, "retry", at(3), 2, 7, "retry Finished. "),
        (5, 11, "orphan", at(0), 2, 1, "no request"),
    ], LOG)
    req = spark.createDataFrame([
        (10, 3, 2022, 1010, 110, None, 2, "g", "u", T0, T0),
    ], REQ)
    proc = spark.createDataFrame([(1010, "P", "<ProcessMetaData/>", 0)], PROC)
    return log, req, proc


def test_lone_event_and_last_status(spark):
    rows = {r["etl_task"]: r for r in history.load_status(*tables(spark)).collect()}
    assert set(rows) == {"lone", "retry"}
    lone = rows["lone"]
    assert lone["process_end_date"] is None and lone["process_end_time"] is None
    assert lone["source_rows"] == lone["target_rows"] == 100
    assert rows["retry"]["process_status"] == "Finished"
    assert rows["retry"]["process_date"] == "01 Mar 2022"
    assert rows["retry"]["start_log_id"] == 2


def test_process_log_with_one_null_argument_is_empty(spark):
    assert history.process_log(*tables(spark), 1010, None).count() == 0
    assert history.process_log(*tables(spark), None, None).count() == 2
    assert history.process_log(*tables(spark), 1010, 110).count() == 2


def test_durations_count_second_boundaries(spark):
    log = spark.createDataFrame([
        (1, 10, "t", dt.datetime(2022, 1, 1, 0, 0, 0, 900000), 1, 0, "t Started. "),
        (2, 10, "t", dt.datetime(2022, 1, 1, 0, 0, 1, 100000), 2, 0, "t Finished. "),
    ], LOG)
    _, req, proc = tables(spark)
    d = history.task_durations(history.load_status(log, req, proc)).first()
    assert d["duration_seconds"] == 1


STEPS = ('<ProcessMetaData><Process ID="1" Name="P">'
         '<Step ID="10" Name="a" TypeID="1" TypeName="Staging"/>'
         '<Step ID="20" Name="b" TypeID="1" TypeName="Staging"/>'
         '<Step ID="30" Name="c" TypeID="1" TypeName="Staging"/>'
         '<Step ID="210" Name="d" TypeID="2"/>'
         '<Step ID="310" Name="e" TypeName="WareHouse"/>'
         '</Process></ProcessMetaData>')


def test_close_open_tasks_twice_adds_nothing(spark):
    log, req, _ = tables(spark)
    stopped = req.withColumn("request_status", req["request_status"] * 0 + 3)
    first = history.open_tasks_of_stopped_runs(log, stopped)
    assert sorted(r["process_step"] for r in first.collect()) == ["lone"]
    import pyspark.sql.functions as F
    events = history.stopped_events(first, log.select(F.max("log_id")).scalar(), F.lit(at(9)))
    again = history.open_tasks_of_stopped_runs(log.unionByName(events.select(*log.columns)),
                                               stopped)
    assert again.count() == 0


def test_archive_split_keeps_newest_and_expires_old(spark, small_root):
    from loadwright.functions.times import ntz
    from loadwright.session import read_table

    log = read_table(spark, small_root, "run_log")
    ids = sorted((r["log_id"] for r in log.select("log_id").collect()), reverse=True)
    now = dt.datetime(2030, 1, 1)
    out = history.split_for_archive(log, 100, ntz(now), expiry_years=10).collect()
    kept = sorted(r["log_id"] for r in out if r["location"] == "log")
    assert kept == sorted(ids[:100])
    archived = [r for r in out if r["location"] == "archive"]
    assert all(r["process_date"] >= dt.datetime(2020, 1, 1) for r in archived)
    assert all(r["archive_year"] == r["process_date"].year for r in archived)
    old = log.where(log["process_date"] < dt.datetime(2020, 1, 1)).select("log_id").collect()
    assert {r["log_id"] for r in old}.isdisjoint({r["log_id"] for r in archived})
