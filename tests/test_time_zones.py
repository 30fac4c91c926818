"""Results do not depend on the session time zone: all times are zone-free."""

import pytest

from loadwright.plans import entities, history


@pytest.mark.parametrize("job", [history.task_durations, history.run_durations,
                                 history.archive_log, entities.entity_export_load])
def test_same_rows_in_any_session_zone(spark, small_root, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(map(repr, job(spark, small_root).collect()))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = sorted(map(repr, job(spark, small_root).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
