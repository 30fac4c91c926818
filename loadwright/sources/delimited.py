"""Delimited feed files read as raw lines: (file_name, line_no, line).

The text source splits large files into byte ranges read by different tasks,
so a file's lines are numbered without gathering the file in one task: each
split numbers its own lines in read order, and is shifted by the number of
lines in the earlier splits of the same file (a table with one row per split).
The resulting lines feed :func:`loadwright.operators.conform.parse_lines`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


LINE_SCHEMA = "file_name string, line_no long, line string"


def _decode_files(encoding: str):
    import pandas as pd

    breaks = re.compile(r"\r\n|\n|\r")

    def run(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                text = bytes(content).decode(encoding)
                lines = breaks.split(text)
                if lines and lines[-1] == "":
                    lines.pop()
                yield pd.DataFrame({"file_name": [path] * len(lines),
                                    "line_no": range(1, len(lines) + 1), "line": lines})
    return run


@F.udf(ArrayType(StringType()), useArrow=False)
def _split_records(content, encoding):
    """The records of one file: ended by CRLF outside double quotes; None if it does not decode."""
    try:
        text = bytes(content).decode(encoding).removeprefix("\ufeff")
    except (UnicodeDecodeError, LookupError):
        return None
    records, start = [], 0
    for found in re.finditer(r'"[^"]*(?:"|\Z)|\r\n', text):
        if found.group() == "\r\n":
            records.append(text[start:found.start()])
            start = found.end()
    return [*records, text[start:]]


def file_records(files: DataFrame, default_encoding: str = "windows-1252") -> DataFrame:
    """The records of whole files, as (file_name, line_no, line) with records numbered from 1.

    ``files`` has ``file_name``, ``encoding`` (NULL means the default) and the
    binary ``content``.  Line ends inside double quotes belong to their record,
    and a quote that is never closed takes the rest of the file.  A file that
    does not decode gives one row numbered 0 with a NULL line.
    """
    records = _split_records("content", F.coalesce("encoding", F.lit(default_encoding)))
    return files.select("file_name", F.posexplode_outer(records).alias("at", "line")).select(
        "file_name", F.coalesce(F.col("at") + 1, F.lit(0)).cast("long").alias("line_no"), "line")


def read_lines(spark: SparkSession, path: str, glob: str | None = None,
               encoding: str = "utf-8") -> DataFrame:
    """Every line of the text files at ``path`` with its file and 1-based line number.

    ``path`` may be a folder (every file in it, which is how a folder source
    fills the file name) or a glob; ``glob`` filters file names.  Lines may end
    in LF, CRLF or CR; the ending is not part of the line.  The read is
    written once to the shared folder so both numbering passes see the same
    rows.

    Files in another ``encoding`` (a code page such as ``cp1252``, or
    ``utf-16``) cannot be split by byte ranges; each is decoded whole in its
    own task.
    """
    from loadwright.session import materialize

    if encoding.lower().replace("_", "-") not in ("utf-8", "utf8"):
        files = spark.read.format("binaryFile")
        if glob:
            files = files.option("pathGlobFilter", glob)
        found = files.load(path).select("path", "content")
        parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
        return found.repartition(parts, "path").mapInPandas(_decode_files(encoding), LINE_SCHEMA)

    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"),
        F.col("value").alias("line"))
    raw = materialize(raw, "raw-lines")
    inside = Window.partitionBy("file_name", "__block").orderBy("__seq")
    local = raw.withColumn("__n", F.row_number().over(inside))
    sizes = raw.groupBy("file_name", "__block").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select("file_name", "__block",
                           F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__off"))
    return local.join(offsets, ["file_name", "__block"]).select(
        "file_name", (F.col("__off") + F.col("__n")).cast("long").alias("line_no"), "line")
