"""The command line finds every job and runs one."""

import os
import uuid

from loadwright.__main__ import main
from loadwright.session import remove_copies, shared_dir


def test_runs_a_job(spark, small_root, capsys):
    main(["busiest_runs", small_root, "--show", "2"])
    out = capsys.readouterr().out
    assert "queue_id" in out and "only showing top 2 rows" in out


def test_removes_the_copies_of_a_job(spark, small_root, tmp_path):
    """The loaded table and the written result stay; what was staged on the way goes."""
    remove_copies(spark)
    warehouse = f"{shared_dir(spark)}/cli-{uuid.uuid4().hex}"
    out = str(tmp_path / "result")
    main(["journal_feed_load", small_root, "--warehouse", warehouse, "--output", out])
    folder = warehouse.removeprefix("file:")
    assert os.listdir(f"{folder}/_staging") == []
    assert spark.read.parquet(out).count() > 0 and spark.read.parquet(f"{warehouse}/run_log").count() > 0
    assert remove_copies(spark) == 0
