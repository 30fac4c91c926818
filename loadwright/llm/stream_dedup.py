"""Exact deduplication of documents as a stream, with keyed state on disk.

Texts are equal when they are the same after every run of ASCII white space
becomes one space.  A streaming aggregation keeps, for each SHA-256 digest
ever seen, the smallest document id, where that document's text lies (file and
row), and how many documents had the digest.  The state lives in RocksDB on
the executors' disks and never expires, so a copy is found however late it
arrives.  Digests with more than one document are then compared by their full
texts, so two texts that merely share a digest stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.broadcasts import broadcast_if_small

_STATE = "spark.sql.streaming.stateStore."
#: State on disk; without files allocated in advance, which would fill the disk with many partitions.
_STATE_SETTINGS = {
    _STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state."
                              "RocksDBStateStoreProvider",
    _STATE + "rocksdb.allowFAllocate": "false"}
#: Repeated digests that may be sent to every task (about 200 bytes each); more are joined by shuffle.
BROADCAST_DIGESTS = 250_000


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _first_id(key: Column) -> Column:
    """Orders ids ascending with nulls last."""
    return F.struct(key.isNull().alias("missing"), key.alias("id"))


def update_digests(stream: DataFrame, folder: str, key: str = "doc_id", text: str = "text") -> None:
    """Take all documents that have arrived into the digest table under ``folder``.

    ``stream`` is a streaming read of document files.  Calling it again with
    the same folder continues from its checkpoint: files taken before are not
    read again.  Each micro-batch overwrites its own part, so a repeated batch
    changes nothing.
    """
    spark = stream.sparkSession
    seen = (stream.select(F.sha2(normalised(F.col(text)), 256).alias("text_sha256"),
                          F.struct(_first_id(F.col(key)).alias("first"),
                                   F.col("_metadata.file_name").alias("file"),
                                   F.col("_metadata.row_index").alias("row")).alias("kept"))
            .groupBy("text_sha256")
            .agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("group_size")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/digests/batch={batch_id}")

    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (seen.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{folder}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The latest state of each digest: ``kept`` (first id, file, row) and ``group_size``."""
    return (spark.read.parquet(f"{folder}/digests").groupBy("text_sha256")
            .agg(F.max_by("kept", "group_size").alias("kept"),
                 F.max("group_size").alias("group_size")))


def exact_copies(documents: DataFrame, digests: DataFrame, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per document: key, keep_id, group_size, kept, text_sha256.

    ``documents`` is a read of the files that ``digests`` has taken in.  Which id
    stays is the state's answer: the smallest of the group, a null only if the group
    has no other; if that id occurs several times, each of those rows counts as
    kept.  Where a digest repeats, texts are compared in full: those that equal the
    row at the stored position get the stored id, and any other text with that
    digest forms a group of its own.  Null and empty texts are equal.  Other columns
    are ignored.
    """
    rows = documents.select(F.col(key).alias("id"), normalised(F.col(text)).alias("words"),
                            F.struct(F.col("_metadata.file_name").alias("file"),
                                     F.col("_metadata.row_index").alias("row")).alias("place"))
    rows = rows.withColumn("text_sha256", F.sha2("words", 256))
    repeated = broadcast_if_small(digests.where("group_size > 1").select(
        "text_sha256", F.col("kept.first.id").alias("stored_id"),
        F.struct("kept.file", "kept.row").alias("stored_place")), BROADCAST_DIGESTS)
    second = F.xxhash64("words").alias("second")
    compared = (rows.join(repeated, "text_sha256").groupBy("text_sha256", "words", "stored_id")
                .agg(F.bool_or(F.col("place") == F.col("stored_place")).alias("holds_stored"),
                     F.min(_first_id(F.col("id"))).alias("first"),
                     F.count(F.lit(1)).alias("group_size"))
                .select("text_sha256", second, "group_size",
                        F.when(F.col("holds_stored"), F.col("stored_id"))
                        .otherwise(F.col("first.id")).alias("keep_id")))
    return (rows.select("id", "text_sha256", second)
            .join(compared, ["text_sha256", "second"], "left")
            .select(F.col("id").alias(key),
                    F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id")))
                    .alias("kept"), "text_sha256"))
