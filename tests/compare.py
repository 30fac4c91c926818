"""Helpers to compare a Spark result with expected SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ("processes", "requests", "run_log", "task_errors", "target_columns",
                 "landing_lines", "list_fields", "list_items", "list_changes", "push_outcomes",
                 "entities", "source_rows")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, bool):
        return bool(v)
    return v


def normalized(rows, cols) -> list[tuple]:
    out = []
    for r in rows:
        values = r.asDict() if hasattr(r, "asDict") else dict(zip(cols, r))
        out.append(tuple(_norm(values[c]) for c in cols))
    return out


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False) -> int:
    cols, expected = duckdb_rows(root, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized(spark_df.collect(), cols)
    want = normalized(expected, cols)
    if not ordered:
        got = sorted(got, key=repr)
        want = sorted(want, key=repr)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")
    return len(got)
