"""Table, query and parameterised-query sources.

``table_scan`` reads a whole table; ``query_source`` uses any Spark SQL SELECT
as the source (this is how users filter, join and aggregate before a load), and
``param_query_source`` binds typed values to named markers instead of splicing
text into the statement.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loadwright.session import read_table


class SourceTables:
    """The Parquet tables of one source folder, registered lazily as temp views."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def register(self, *names: str) -> None:
        for n in names:
            self(n).createOrReplaceTempView(n)


def table_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows and columns of a table."""
    return read_table(spark, root, name)


def query_source(spark: SparkSession, sql: str) -> DataFrame:
    """Any SELECT as a source; views it names must be registered first."""
    return spark.sql(sql)


def param_query_source(spark: SparkSession, sql: str, args: Mapping[str, Any]) -> DataFrame:
    """A SELECT with ``:name`` markers bound to typed values (never spliced as text)."""
    return spark.sql(sql, args=dict(args))
