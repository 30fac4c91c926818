"""Workbook sources: one named sheet, first row as header, from many workbooks.

Files are read with the ``binaryFile`` source and each workbook is opened in
its own task (``mapInPandas``), so many workbooks load in parallel.  Opening a
workbook is a small helper over ``zipfile`` and ``xml.etree``: it reads the
sheet's cells as text, shared strings and inline strings alike.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
CELL_SCHEMA = "file_name string, row_no long, cells array<string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def sheet_rows(content: bytes, sheet: str) -> list[tuple[int, list[str | None]]]:
    """(row number, cell texts) of the named sheet of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ET.fromstring(z.read("xl/workbook.xml"))
        rel_id = None
        for s in book.iter(f"{{{NS['m']}}}sheet"):
            if s.get("name") == sheet:
                rel_id = s.get(f"{{{NS['r']}}}id")
        if rel_id is None:
            raise ValueError(f"the workbook has no sheet named {sheet}")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.iter(f"{{{NS['p']}}}Relationship")
                      if r.get("Id") == rel_id)
        path = target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{{{NS['m']}}}si")]
        root = ET.fromstring(z.read(path))
    out = []
    for row in root.iter(f"{{{NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.iter(f"{{{NS['m']}}}c"):
            kind = c.get("t")
            v = c.find("m:v", NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                is_node = c.find("m:is", NS)
                value = _text(is_node) if is_node is not None else None
            else:
                value = v.text if v is not None else None
            cells[_column_index(c.get("r"))] = value
        width = max(cells) + 1 if cells else 0
        out.append((int(row.get("r")), [cells.get(i) for i in range(width)]))
    return out


def _open_workbooks(sheet: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(bytes(content), sheet)
                yield pd.DataFrame({"file_name": [path] * len(rows),
                                    "row_no": [r for r, _ in rows],
                                    "cells": [c for _, c in rows]})
    return run


def sheet_cells(spark: SparkSession, paths: str, sheet: str) -> DataFrame:
    """Every row of ``sheet`` in the workbooks at ``paths`` (a folder or glob)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(paths)
    spread = files.select("path", "content").repartition(
        max(1, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path")
    return spread.mapInPandas(_open_workbooks(sheet), CELL_SCHEMA)


def workbook_source(spark: SparkSession, paths: str, sheet: str) -> DataFrame:
    """One table from the named sheet of many workbooks, the first row as header.

    Columns are the header names found across the workbooks (a header absent
    from a workbook gives NULL there), plus ``file_name`` and ``row_no``.  The
    opened cells are written to the shared folder once, so each workbook
    is parsed a single time.
    """
    from loadwright.session import materialize

    cells = materialize(sheet_cells(spark, paths, sheet), "workbook-cells")
    first = cells.groupBy("file_name").agg(F.min("row_no").alias("__header_row"))
    headers = cells.join(first, (cells["file_name"] == first["file_name"])
                         & (cells["row_no"] == first["__header_row"]), "left_semi").select(
        "file_name", F.col("cells").alias("__header"))
    body = cells.join(first, "file_name").where(F.col("row_no") > F.col("__header_row")).join(
        headers, "file_name").select(
        "file_name", "row_no",
        "cells", "__header")
    names = sorted({n for r in headers.select(F.explode("__header").alias("n")).distinct()
                   .collect() for n in [r["n"]] if n})
    return body.select("file_name", "row_no",
                       *[F.try_element_at("cells", F.nullif(F.array_position("__header", F.lit(n)), F.lit(0))
                                          .cast("int")).alias(n) for n in names])
