"""The month report is written as a CRLF text file whose lines match the result."""

import glob
import os
import uuid

from loadwright.operators.sinks import delimited_field
from loadwright.plans import history
from loadwright.session import shared_dir


def test_file_holds_the_lines_in_order(spark, small_root):
    wh = os.path.join(shared_dir(spark), "report-" + uuid.uuid4().hex)
    rows = sorted(history.run_report_export(spark, small_root, wh).collect())
    folder = os.path.join(wh.replace("file:", ""), "reports", "load_status_202203")
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(folder + "/part-*")))
    text = data.decode("utf-8")
    assert text.endswith("\r\n")
    lines = text[:-2].split("\r\n")
    assert lines == [r["line"] for r in rows]
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    assert lines[0].split("\t")[0] == "queue_id"


def test_field_quoting(spark):
    df = spark.createDataFrame([("a\tb",), ('say "hi"',), ("plain",), (None,), ("x\r\ny",)],
                               "v string")
    got = [r[0] for r in df.select(delimited_field(df["v"], "\t")).collect()]
    assert got == ['"a\tb"', '"say ""hi"""', "plain", "", '"x\r\ny"']
