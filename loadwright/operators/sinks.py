"""Target tables and the ways of loading them.

Targets are Parquet tables under a warehouse folder; a name such as
``stg.JournalLine`` lives at ``<warehouse>/stg/JournalLine``.  Plain Parquet has
no ``DELETE``, ``UPDATE`` or ``MERGE``, so changes are written as *rewrites*: the
new contents are staged first, completely, and only then replace the table.  A
failed load therefore never leaves a half-cleared target behind, although the
final replace itself is not atomic on object stores.  One writer per table is
assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import written_copy


class TableStore:
    """Named Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def exists(self, name: str) -> bool:
        fs, p = self._fs_path(self.path(name))
        return bool(fs.exists(p))

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def _stage_path(self, label: str) -> str:
        return f"{self.root}/_staging/{label}-{uuid.uuid4().hex}"

    def staged(self, df: DataFrame, label: str = "stage", path: str | None = None) -> DataFrame:
        """Write ``df`` to a fresh staging folder and return the staged copy.

        This cuts the lineage to the sources, so a later overwrite of a table
        that ``df`` was read from is safe, and the staged rows are fixed even if
        the plan holds nondeterministic values.
        """
        return written_copy(df, path or self._stage_path(label))

    def overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
                  stage: bool = True) -> DataFrame:
        """Replace the table's contents with ``df``; return the table as read back.

        With ``stage`` the new contents are first written completely to a
        staging folder made by this call, which is removed once the table holds
        them.
        """
        stage_path = self._stage_path(name) if stage else None
        rows = self.staged(df, name, stage_path) if stage else df
        writer = rows.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        if stage_path:
            fs, p = self._fs_path(stage_path)
            fs.delete(p, True)
        return self.read(name, rows.schema)

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name, df.schema)

    def replace_parts(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Replace only the partitions that ``df`` has rows for; ``df`` must not read the table itself."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
        return self.read(name, df.schema)


def check_single_writer(targets: Sequence[str]) -> None:
    """Refuse a set of loads that writes one target twice."""
    seen: set[str] = set()
    for t in targets:
        key = t.lower()
        if key in seen:
            raise ValueError(f"two loads in one set write the target {t}")
        seen.add(key)


def append_load(store: TableStore, target: str, rows: DataFrame) -> DataFrame:
    """Append rows to a target (the rows already fit its schema)."""
    return store.append(target, rows)


def truncate_load(store: TableStore, target: str, rows: DataFrame) -> DataFrame:
    """Empty the target, then load: staged, then written over the old contents."""
    return store.overwrite(target, rows)


def delete_load(store: TableStore, target: str, rows: DataFrame,
                delete_when: Column | None) -> DataFrame:
    """Delete the rows matching ``delete_when`` (all when None), then load ``rows``.

    Rows where the predicate is NULL stay; new rows need not match it.  The
    survivors and the new rows are staged before the table is replaced.
    """
    if delete_when is None:
        return truncate_load(store, target, rows)
    if store.exists(target):
        current = store.read(target)
        survivors = current.where(~F.coalesce(delete_when, F.lit(False)))
        result = survivors.unionByName(rows.select(*current.columns))
    else:
        result = rows
    return store.overwrite(target, result)


def map_by_name(source: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Fit ``source`` to a target by name, without regard to case.

    Every source column must match a target column, or the load fails naming
    it; the result has the target's columns in target order.  Target columns
    with no source column are left unmapped (NULL).
    """
    lookup = {c.lower(): c for c in source.columns}
    targets = {t.lower() for t in target_columns}
    for c in source.columns:
        if c.lower() not in targets:
            raise ValueError(f"source column {c} has no target column")
    return source.select(*[
        (F.col(f"`{lookup[t.lower()]}`") if t.lower() in lookup else F.lit(None)).alias(t)
        for t in target_columns
    ])


def map_to_target(source: DataFrame, target_columns: Sequence[str]) -> DataFrame:
    """Fit ``source`` to a target whose every column must exist in the source."""
    lookup = {c.lower(): c for c in source.columns}
    for t in target_columns:
        if t.lower() not in lookup:
            raise ValueError(f"target column {t} has no source column")
    return source.select(*[F.col(f"`{lookup[t.lower()]}`").alias(t) for t in target_columns])


def delimited_field(value: Column, sep: str, quote: str = '"') -> Column:
    """A value as delimited text: NULL is empty; a value holding the separator, the
    quote, CR or LF is enclosed in quotes with inner quotes doubled."""
    text = value.cast("string")
    specials = "[" + "".join("\\" + c if c in "\\^]-[" else c for c in sep + quote) + "\\r\\n]"
    quoted = F.concat(F.lit(quote), F.replace(text, F.lit(quote), F.lit(quote * 2)), F.lit(quote))
    return F.coalesce(F.when(text.rlike(specials), quoted).otherwise(text), F.lit(""))


def delimited_lines(rows: DataFrame, columns: Sequence[str], order_cols: Sequence[str],
                    sep: str = "\t", header: bool = True) -> DataFrame:
    """``columns`` of ``rows`` as numbered text lines (``line_no``, ``line``), header first.

    Lines are numbered in ``order_cols`` order by range partitions plus
    per-partition offsets (no global window); the header, when wanted, is line 1.
    """
    from loadwright.operators.ordered import consecutive_ids

    cols = list(columns)
    body = rows.select(*[F.col(c) for c in order_cols],
                       F.concat_ws(sep, *[delimited_field(F.col(c), sep) for c in cols])
                       .alias("line"))
    start = 2 if header else 1
    numbered = consecutive_ids(body, list(order_cols), start, "line_no").select("line_no", "line")
    if not header:
        return numbered
    head = rows.sparkSession.createDataFrame(
        [(1, sep.join(cols))], "line_no long, line string")
    return head.unionByName(numbered)


def delimited_sink(lines: DataFrame, path: str, line_sep: str = "\r\n") -> DataFrame:
    """Write numbered lines as a delimited text file (ordered parts); return them read back.

    The rows are range-partitioned and sorted by ``line_no``, so the part files
    hold the lines in order, each ended by ``line_sep``.
    """
    parts = max(1, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = lines.repartitionByRange(parts, "line_no").sortWithinPartitions("line_no")
    ordered.select("line").write.mode("overwrite").option("lineSep", line_sep).text(path)
    staged_path = path.rstrip("/") + "_lines"
    ordered.write.mode("overwrite").parquet(staged_path)
    return lines.sparkSession.read.parquet(staged_path)
