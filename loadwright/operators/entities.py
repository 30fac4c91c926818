"""Key/property entities: exported property bags to typed rows, and back.

An entity has a table name, a partition key, a row key, a service timestamp
and ``props: map<string, struct<type, value>>``.  The schema is profiled over
all entities (never taken from one sample) and typing follows each property's
declared type.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.functions.text import plain_double, xml_escape
from loadwright.functions.times import ntz
from loadwright.operators.requests import GUID_PATTERN

EPOCH = dt.datetime(1970, 1, 1)
KEY = ["table_name", "partition_key", "row_key"]
ZONE_SUFFIX = r"(Z|z|[+-]\d{2}:?\d{2})$"


def latest_per_key(entities: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """One row per key: the one with the latest timestamp (ties: any one).

    ``max_by`` is a partial aggregation, so a key written many times is folded
    before the shuffle.
    """
    keys = list(keys)
    others = [c for c in entities.columns if c not in keys]
    latest = entities.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col("timestamp")).alias("__r"))
    return latest.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in others])


def utc_time(text: Column) -> Column:
    """ISO-8601 text to a zone-free UTC time; text without a zone is read as UTC."""
    t = F.trim(text)
    zoned = F.when(t.rlike(ZONE_SUFFIX), t).otherwise(F.concat(t, F.lit("Z")))
    instant = F.try_to_timestamp(zoned)
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           ntz(EPOCH))


def typed_property(prop: Column) -> dict[str, Column]:
    """Candidate typed values of a ``struct<type, value>`` property, by declared type."""
    v = prop["value"]
    s = F.trim(v)
    d = s.try_cast("double")
    finite = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    low = F.lower(s)
    guid = F.lower(s)
    return {
        "Edm.Int32": F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("int")),
        "Edm.Int64": F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("bigint")),
        "Edm.Double": F.when(finite, d),
        "Edm.Boolean": F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False)),
        "Edm.DateTime": utc_time(v),
        "Edm.Guid": F.when(guid.rlike(GUID_PATTERN), guid),
        "Edm.String": v,
        "Edm.Binary": F.try_to_binary(v, F.lit("base64")),
    }


NATURAL_TYPES = {"Edm.Int32": "int", "Edm.Int64": "bigint", "Edm.Double": "double",
                 "Edm.Boolean": "boolean", "Edm.DateTime": "timestamp_ntz", "Edm.Guid": "string",
                 "Edm.String": "string", "Edm.Binary": "binary"}
NUMERIC = ("int", "bigint", "smallint", "double", "float")


def _fits(natural: str, target: str) -> bool:
    """Whether a value of Spark type ``natural`` may be fitted to ``target``."""
    if target == "string" or natural == target:
        return True
    return natural in NUMERIC and (target in NUMERIC or target.startswith("decimal"))


def property_value(name: str, spark_type: str) -> Column:
    """Property ``name`` typed by its declared type, then fitted to ``spark_type``.

    A missing property, a NULL value or text that does not convert gives NULL,
    as does a declared type that cannot hold the target's kind of value.
    """
    prop = F.col("props").getItem(name)
    ptype = prop["type"]
    cands = typed_property(prop)
    plain = prop["value"].try_cast(spark_type)
    if spark_type in ("double", "float"):  # NaN and infinities count as text that does not convert
        plain = F.when(F.abs(plain) < F.lit(float("inf")), plain)
    out = F.when(ptype.isNull() | (ptype == "Edm.String"), plain)
    for t, value in cands.items():
        if t == "Edm.String":
            continue
        fitted = value.try_cast(spark_type) if _fits(NATURAL_TYPES[t], spark_type) else F.lit(
            None).cast(spark_type)
        out = out.when(ptype == t, fitted)
    return out


def typed_rows(entities: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Typed columns from (output column, property name, Spark type) triples.

    Property names match without regard to case, resolved against the names
    that actually occur (profiled from all rows by the caller).
    """
    return entities.select(*[property_value(p, t).alias(c) for c, p, t in columns])


def property_profile(entities: DataFrame) -> DataFrame:
    """Every property name with its declared types, and the rows that carry it or hold NULL."""
    # Of a name that a row holds twice, the first copy counts, as in a map lookup.
    names = F.array_distinct(F.map_keys("props"))
    props = entities.select("table_name", F.explode(F.transform(
        names, lambda n: F.struct(n.alias("property"), F.col("props")[n].alias("p")))).alias("e")
    ).select("table_name", "e.*")
    return props.groupBy("table_name", "property").agg(
        F.array_sort(F.collect_set(F.coalesce(F.col("p.type"), F.lit("untyped")))).alias("types"),
        F.count(F.lit(1)).alias("entities"),
        F.count_if(F.col("p.value").isNull()).alias("null_values"),
    )


def insert_if_absent(store: DataFrame, batch: DataFrame, keys: Sequence[str] = KEY,
                     order_col: str = "timestamp") -> DataFrame:
    """New entities of ``batch``: keys not already stored, earliest arrival per key.

    Existing entities win and conflicts are ignored, so applying the same batch
    again yields no rows.
    """
    keys = list(keys)
    others = [c for c in batch.columns if c not in keys]
    first = batch.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_col)).alias("__r"))
    first = first.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in others])
    return first.join(store.select(*keys), keys, "left_anti")


def entity_encode(rows: DataFrame, keys: Sequence[str],
                  properties: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Typed rows to entities: ``props`` of (type, value) per (column, property, type).

    NULL and empty values become typed nulls; times drop fractions; booleans
    are ``true``/``false``; doubles are their shortest plain decimal; text is
    XML-escaped.
    """
    entries = []
    for col, name, etype in properties:
        c = F.col(col)
        if etype == "Edm.DateTime":
            v = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
        elif etype == "Edm.Boolean":
            v = F.when(c, F.lit("true")).when(~c, F.lit("false"))
        elif etype == "Edm.Double":
            v = plain_double(c)
        elif etype in ("Edm.Int32", "Edm.Int64"):
            v = c.cast("long").cast("string")
        elif etype == "Edm.String":
            v = xml_escape(c.cast("string"))
        elif etype == "Edm.Binary":
            v = F.base64(c)
        else:
            v = c.cast("string")
        v = F.when(v != "", v)
        entries.append(F.struct(F.lit(name).alias("k"), F.struct(
            F.lit(etype).alias("type"), v.alias("value")).alias("v")))
    return rows.select(*keys, F.map_from_entries(F.array(*entries)).alias("props"))


def merge_into_store(store, table: str, batch: DataFrame) -> DataFrame:
    """Append the batch's new entities to a stored entity table; returns the merged store.

    Stored rows carry ``source`` ('store' for rows already there, 'batch' for
    rows this merge added).  Running the same batch again appends nothing.
    """
    current = store.read(table)
    new = insert_if_absent(current.drop("source"), batch).withColumn("source", F.lit("batch"))
    store.append(table, store.staged(new.select(*current.columns), "entity-batch"))
    return store.read(table, current.schema)
