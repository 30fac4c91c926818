"""Keyed upserts of micro-batch results into a Parquet table, bucket by bucket.

A streaming aggregation in ``update`` mode emits, for every key it touched,
the key's full current state.  ``upsert_by_key`` replaces those keys' rows in
the table.  Rows are partitioned by a range of an ordered column (the run id
for log tables, so new events land in the newest ranges) and, inside a range,
by a few hash buckets of the key.  Only the partitions a batch touches are
rewritten, through dynamic partition overwrite of staged rows, so the work of
a batch follows its own size rather than the table's (the touched partitions
are found by a semi join on the partition columns, which prunes the read).
Replaying a batch after a failure writes the same rows again, so the sink is
idempotent and the query is exactly-once end to end with its checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "bucket"
RANGE = "key_range"


def bucket_of(keys: Sequence[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def range_of(col: str, width: int):
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def upsert_by_key(batch: DataFrame, table_path: str, keys: Sequence[str],
                  range_col: str, range_width: int = 4096, buckets: int = 8,
                  staging_root: str | None = None) -> None:
    """Replace rows of ``table_path`` whose key appears in ``batch``; add the rest.

    ``range_col`` must be one of ``keys`` (so a key always maps to one range).
    """
    spark = batch.sparkSession
    keys = list(keys)
    parts = [RANGE, BUCKET]
    incoming = batch.withColumn(RANGE, range_of(range_col, range_width)).withColumn(
        BUCKET, bucket_of(keys, buckets))
    if _exists(spark, table_path):
        current = spark.read.parquet(table_path)
        touched = incoming.select(*parts).distinct()
        affected = current.join(touched, parts, "left_semi")
        kept = affected.join(incoming.select(*keys), keys, "left_anti")
        merged = kept.unionByName(incoming.select(*current.columns))
    else:
        merged = incoming
    stage = f"{staging_root or table_path + '_staging'}/{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(stage)
    staged = spark.read.schema(merged.schema).parquet(stage)
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(table_path))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(stage)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).drop(RANGE, BUCKET)
