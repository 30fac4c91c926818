"""Raw feed files read from a folder keep their file names and line numbers."""

import os
import tempfile

from loadwright.operators import conform
from loadwright.operators.conform import FeedFormat, TargetColumn
from loadwright.sources.delimited import read_lines
from pyspark.sql import functions as F


def test_lines_numbered_per_file_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="feed-files-")
    # Made-up feed files; the large one spans several input splits.
    big = [f"{i},row {i}" for i in range(1, 20001)]
    small = ["id,name", "1,a", "", "2,b"]
    for name, lines in (("big.csv", big), ("small.csv", small)):
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\r\n".join(lines) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_lines(spark, folder, "*.csv")
        rows = {(os.path.basename(r["file_name"]), r["line_no"]): r["line"] for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == len(big) + len(small)
    for i, text in enumerate(big, 1):
        assert rows[("big.csv", i)] == text
    for i, text in enumerate(small, 1):
        assert rows[("small.csv", i)] == text


def test_read_lines_feed_the_parser(spark):
    folder = tempfile.mkdtemp(prefix="feed-files-")
    with open(os.path.join(folder, "x.csv"), "w") as f:
        f.write("ID,Name\n1,a\n2,\nx,b\n")
    cols = [TargetColumn("ID", 1, "int", nullable=False), TargetColumn("Name", 2, "varchar", 5)]
    parsed = conform.parse_lines(read_lines(spark, folder), cols, FeedFormat(","),
                                 F.lit(None).cast("timestamp_ntz"))
    got = sorted((r["line_no"], r["reason"]) for r in parsed.collect())
    assert got == [(2, None), (3, None), (4, "conversion")]


def test_code_page_and_utf16_files(spark):
    folder = tempfile.mkdtemp(prefix="feed-files-")
    # Made-up lines with characters outside ASCII.
    lines = ["id,name", "1,Café Nord", "2,Škoda"]
    with open(os.path.join(folder, "a.csv"), "wb") as f:
        f.write("\r\n".join(lines[:2]).encode("cp1252") + b"\r\n")
    got = read_lines(spark, folder, "a.csv", encoding="cp1252").collect()
    assert sorted((r["line_no"], r["line"]) for r in got) == [(1, "id,name"), (2, "1,Café Nord")]
    with open(os.path.join(folder, "b.csv"), "wb") as f:
        f.write("\r\n".join(lines).encode("utf-16"))
    got = read_lines(spark, folder, "b.csv", encoding="utf-16").collect()
    assert sorted((r["line_no"], r["line"]) for r in got) == list(enumerate(lines, 1))
