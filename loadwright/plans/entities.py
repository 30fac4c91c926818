"""Entity-store jobs: typed loads of exported entities, profiles, scans, encoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators import audit, conform, entities as ent
from loadwright.operators.sinks import TableStore, truncate_load
from loadwright.plans.lists import _log_load
from loadwright.session import warehouse_dir
from loadwright.sources.tables import SourceTables

KEY_COLUMNS = {"partitionkey": "partition_key", "rowkey": "row_key"}


def _device_rows(t: SourceTables, table: str, target: str) -> DataFrame:
    """Entities of ``table``, each key once (latest timestamp), typed into ``target``.

    Target columns match property names without regard to case.  The spellings
    of these columns are read from all entities first, without a shuffle of entities.
    """
    stored = t("entities").where(F.col("table_name") == table)
    rows = ent.latest_per_key(stored)
    columns = conform.target_schema(t("target_columns"), target)
    spelled = stored.select(F.explode(F.map_keys("props")).alias("name")).where(
        F.lower("name").isin([c.name.lower() for c in columns])).distinct()
    names = [r["name"] for r in spelled.collect()]
    by_lower: dict[str, list[str]] = {}
    for n in sorted(names):
        by_lower.setdefault(n.lower(), []).append(n)
    out = []
    for c in columns:
        key = c.name.lower()
        if key in KEY_COLUMNS:
            out.append(F.col(KEY_COLUMNS[key]).alias(KEY_COLUMNS[key]))
        elif key in by_lower:
            variants = [ent.property_value(n, c.spark_type) for n in by_lower[key]]
            value = variants[0] if len(variants) == 1 else F.coalesce(*variants)
            out.append(value.alias(conform.snake_case(c.name)))
        else:
            out.append(F.lit(None).cast(c.spark_type).alias(conform.snake_case(c.name)))
    return rows.select(*out)


def entity_export_load(spark: SparkSession, root: str, warehouse: str | None = None,
                       table: str = "DeviceReadings", target: str = "dbo.DeviceReading",
                       run_id: int = 1, load_time: dt.datetime | None = None) -> DataFrame:
    """Load one entity table into a typed target, each entity once; logs the load."""
    t = SourceTables(spark, root)
    store = TableStore(spark, warehouse_dir(spark, root, warehouse))
    rows, seen = audit.counted(_device_rows(t, table, target), f"load-{table}")
    loaded = truncate_load(store, target, rows)
    _log_load(spark, t, store, f"Load_{table}", seen.get["rows"], run_id, load_time)
    return loaded


def entity_partition_scan(spark: SparkSession, root: str, table: str = "DeviceReadings",
                          partition_key: str = "alarm") -> DataFrame:
    """Entities of one table and partition key, each row key once."""
    rows = SourceTables(spark, root)("entities").where(
        (F.col("table_name") == table) & (F.col("partition_key") == partition_key))
    latest = ent.latest_per_key(rows)
    return latest.select("partition_key", "row_key", "timestamp",
                         F.size("props").alias("property_count"))


def entity_property_profile(spark: SparkSession, root: str) -> DataFrame:
    return ent.property_profile(SourceTables(spark, root)("entities"))


# Properties of a device reading: (column, property name, declared type).
DEVICE_READING_PROPERTIES = [
    ("device_id", "DeviceId", "Edm.Guid"),
    ("reading", "Reading", "Edm.Double"),
    ("counter", "Counter", "Edm.Int64"),
    ("healthy", "Healthy", "Edm.Boolean"),
    ("read_at", "ReadAt", "Edm.DateTime"),
    ("note", "Note", "Edm.String"),
]


def entity_encode(spark: SparkSession, root: str, table: str = "DeviceReadings",
                  target: str = "dbo.DeviceReading") -> DataFrame:
    """Typed device-reading rows turned back into entities for the entity store."""
    rows = _device_rows(SourceTables(spark, root), table, target)
    return ent.entity_encode(rows, ["partition_key", "row_key"], DEVICE_READING_PROPERTIES)
