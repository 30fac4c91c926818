"""Parameterised Spark SQL: typed variables, single-row binding, statement batches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import Row

# Declared variable types and the Python value each binds as.
VARIABLE_TYPES = {
    "char": str, "string": str,
    "sbyte": int, "byte": int, "int16": int, "int32": int, "int64": int, "uint32": int,
    "uint64": Decimal,
    "single": float, "double": float,
    "boolean": bool,
    "datetime": dt.datetime,
}


def typed_variable(data_type: str, value: Any) -> Any:
    """Convert a declared variable to its type; a failed conversion is an error."""
    kind = VARIABLE_TYPES.get(data_type.lower())
    if kind is None:
        raise ValueError(f"unknown variable type {data_type}")
    if value is None:
        return None
    if kind is bool and isinstance(value, str):
        low = value.strip().lower()
        if low not in ("true", "false", "1", "0"):
            raise ValueError(f"{value!r} is not a boolean")
        return low in ("true", "1")
    if kind is dt.datetime and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return kind(value)


def bind_from_query(spark: SparkSession, sql: str, variables: Mapping[str, str],
                    args: Mapping[str, Any] | None = None) -> dict[str, Any]:
    """Run a single-row query and bind its columns, by position, to typed variables.

    Only the first row is fetched (``limit(1)``), so the driver receives one
    row whatever the query's size; a query with no row is an error.
    """
    rows = spark.sql(sql, args=dict(args or {})).limit(1).collect()
    if not rows:
        raise ValueError("the binding query returned no row")
    row = rows[0]
    names = list(variables)
    if len(row) < len(names):
        raise ValueError("the binding query returned fewer columns than variables")
    return {n: typed_variable(variables[n], row[i]) for i, n in enumerate(names)}


QUERY_WORDS = ("SELECT", "WITH", "VALUES", "FROM", "TABLE")


@dataclass(frozen=True)
class Statement:
    name: str
    sql: str


def run_batch(spark: SparkSession, statements: Sequence[Statement],
              args: Mapping[str, Any] | None = None, parallel: bool = False,
              max_workers: int = 4) -> list[Row]:
    """Run named statements with bound arguments, in order or concurrently.

    Result sets are discarded.  Returns one record per statement: name,
    status (2 Finished or 4 Failed), start and end times and the error text.
    Parallel statements share the session, so arguments are passed to each
    call rather than set as session variables.
    """
    bound = dict(args or {})

    def run(st: Statement) -> Row:
        start = dt.datetime.now()
        error = None
        try:
            df = spark.sql(st.sql, args=bound)
            if st.sql.lstrip().upper().startswith(QUERY_WORDS):
                df.write.format("noop").mode("overwrite").save()
            status = 2
        except Exception as exc:
            status, error = 4, str(exc)
        return Row(task=st.name, status_id=status, started=start, ended=dt.datetime.now(),
                   error=error)

    if parallel:
        with ThreadPoolExecutor(max_workers=max_workers) as pool:
            return list(pool.map(run, statements))
    return [run(st) for st in statements]
