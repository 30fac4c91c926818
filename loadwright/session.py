"""Session helpers: building a session, reading source tables, finding shared storage.

Every job reads its inputs as Parquet tables named ``<root>/<name>.parquet`` and
writes its targets below a shared folder.  The shared folder is the cluster's
``spark.checkpoint.dir``; only a local session without one gets a fresh folder
of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_SHARED_DIRS: dict[int, str] = {}
#: Folders of intermediate copies that this process has written and not yet removed.
_COPIES: list[str] = []


def build_session(app_name: str = "loadwright", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for load-and-audit work.

    AQE coalesces the many small shuffle partitions that small audit tables
    produce and splits skewed join partitions (one backfill run can hold a large
    share of the log).  Times are zone-free, so the session zone is pinned to UTC.
    Streaming state lives in RocksDB, so per-task state can outgrow memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, for checkpoints and written tables.

    It is the session's checkpoint directory.  When none is configured and the
    session runs in local mode, a new private folder is created and set as the
    checkpoint directory; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = id(sc)
    if key not in _LOCAL_SHARED_DIRS:
        _LOCAL_SHARED_DIRS[key] = tempfile.mkdtemp(prefix="loadwright-")
    sc.setCheckpointDir(_LOCAL_SHARED_DIRS[key])
    return sc.getCheckpointDir().rstrip("/")


def warehouse_dir(spark: SparkSession, source_root: str, warehouse: str | None = None) -> str:
    """Root folder of the target tables loaded from ``source_root``.

    An explicit ``warehouse`` wins.  Otherwise each source folder gets its own
    warehouse below the shared folder, so loads from different sources never
    write into each other's targets.
    """
    if warehouse:
        return warehouse.rstrip("/")
    name = os.path.basename(source_root.rstrip("/")) or "source"
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:10]
    return os.path.join(shared_dir(spark), "warehouse", f"{name}-{tag}")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once to a new Parquet folder in the shared folder and read it back.

    This cuts the lineage like ``checkpoint`` does, but computes ``df`` a single
    time (a reliable checkpoint of an unpersisted plan computes it twice), and
    the copy survives the loss of any executor.
    """
    return written_copy(df, f"{shared_dir(df.sparkSession)}/materialized/{label}-{uuid.uuid4().hex}")


def written_copy(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back; :func:`remove_copies` removes it."""
    df.write.mode("errorifexists").parquet(path)
    _COPIES.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_copies(spark: SparkSession) -> int:
    """Remove all intermediate copies that this process has written; returns their number.

    Results are computed when they are read and may still need the copies, so
    call this only once every result has been written or collected.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _COPIES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_COPIES.pop())
        removed += bool(path.getFileSystem(conf).delete(path, True))
    return removed
