"""Mixing sources to target weights along a training run.

Every source gets a share of the words by weight, at most ``MAX_PASSES`` times
its own size; what a small source cannot give goes to the others by weight.
Within a source, documents come in a fixed random order, again and again, until
the target is met; one that is longer than what is left is passed over.  A source's weight may change over the run, linearly from
``start`` to ``end``: its share of words taken by time t is the integral of that
schedule, and inverting it gives each document copy its position between 0 and
1.  Sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.broadcasts import broadcast_if_small
from loadwright.session import materialize

MAX_PASSES = 3
#: Parts of a source whose running totals are added up before those of single documents.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def ranked_sources(sizes: DataFrame) -> DataFrame:
    """Default weights and schedules: 1, 2, 3 repeating over sources by name, nulls last.

    Sources of weight 1 fade out over the run, those of weight 3 fade in.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    ranked = sizes.withColumn("weight", ((rank - 1) % 3 + 1).cast("double"))
    return ranked.withColumns({"start": F.lit(2.0) - F.col("weight") / 2,
                               "end": F.col("weight") / 2})


def capped_targets(sources: DataFrame) -> DataFrame:
    """Add ``target``: the words to take of each source (columns source_size and weight).

    All sources share the sum of sizes by weight; one that would exceed its cap
    stops there and the rest share the excess.  With sources in order of cap by weight,
    that is one level for all that come after the last capped one.
    """
    cap = F.col("source_size") * F.lit(float(MAX_PASSES))
    order = Window.orderBy(cap / F.col("weight"), "source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = sources.withColumn("level", left / weights).withColumn(
        "free", F.col("level") * F.col("weight") <= cap)
    level = F.min(F.when(F.col("free"), F.struct(cap / F.col("weight"), "source", "level"))
                  ).over(everything)["level"]
    return levels.withColumn("target", F.least(cap, level * F.col("weight"))).drop("level", "free")


def _with_ends(rows: DataFrame) -> DataFrame:
    """Add ``ends``: the size of all rows of the group up to each row, by bucket, order and row."""
    earlier = Window.partitionBy("group").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    buckets = rows.groupBy("group", "bucket").agg(F.sum("size").alias("held")).select(
        "group", "bucket", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("passed"))
    inside = Window.partitionBy("group", "bucket").orderBy("order", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("within", F.sum("size").over(inside)).join(buckets, ["group", "bucket"])
            .withColumn("ends", F.col("passed") + F.col("within")).drop("passed", "within"))


def _more_that_fit(placed: DataFrame) -> DataFrame:
    """``row`` and ``more``: the demand met by further copies that fit what is left of the targets.

    Copies go on in order, pass by pass, and each is taken unless it is longer than
    what is left.  A round takes all up to the first that is too long by then; in
    random order, few rounds are needed until none fits.
    """
    copies = placed.where((F.col("size") > 0) & (F.size("demand") < MAX_PASSES)).select(
        "group", "row", "order", "size", "bucket",
        F.explode(F.sequence(F.size("demand"), F.lit(MAX_PASSES - 1))).alias("pass"))
    copies = copies.withColumn("bucket", F.col("pass") * BUCKETS + F.col("bucket")).drop("pass")
    met = placed.groupBy("group").agg(F.max("target").alias("target"),
                                      F.sum(F.size("demand") * F.col("size")).alias("met"))
    taken = placed.where("false").select("row", F.col("size").alias("end"))
    while not (met := materialize(met.where("met + 1 <= target"), "met")).isEmpty():
        tried = materialize(_with_ends(copies.join(broadcast_if_small(met), "group")
                                       .where("met + size <= target")), "tried")
        fitting = tried.where("met + ends <= target").withColumn("end", F.col("met") + F.col("ends"))
        taken = taken.union(fitting.select("row", "end"))
        met = fitting.groupBy("group").agg(F.max("target").alias("target"), F.max("end").alias("met"))
        copies = tried.where("met + ends > target").drop("target", "met", "ends")
    return taken.groupBy("row").agg(F.sort_array(F.collect_list("end")).alias("more"))


def mixing_plan(documents: DataFrame, key: str = "doc_id", source: str = "source",
                text: str = "text", weigh=ranked_sources) -> DataFrame:
    """One row per document: key, source, text_hash, size, source_size, target, taken, positions.

    ``taken`` is the number of words that the mix takes of a document, repeats
    counted, and ``positions`` has one place between 0 and 1 for each copy taken.
    Only whole documents are taken: copies in order as long as any fits the target, and then
    one more if that comes closer to it.  So a source misses its target by half of the shortest
    document that could be repeated at most.  ``weigh`` adds weight, start and end to the
    table of source sizes.
    Null sources form one source, null and empty texts have size 0 and are taken once.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))  # null-free group name
    rows = materialize(documents.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
        F.xxhash64(text).alias("text_hash"), word_count(F.col(text)).alias("size"))
        .withColumn("group", named).withColumn("row", F.monotonically_increasing_id())
        .withColumn("order", F.xxhash64("key", "text_hash", "size"))
        .withColumn("bucket", F.pmod("order", F.lit(BUCKETS))), "sizes")
    sizes = rows.groupBy("group", "source").agg(F.sum("size").alias("source_size"))
    targets = materialize(capped_targets(weigh(sizes)).drop("source"), "targets")
    placed = _with_ends(rows).join(broadcast_if_small(targets), "group")
    passes = F.array(*[F.col("ends") + i * F.col("source_size") for i in range(MAX_PASSES)])
    demand = F.when(F.col("size") == 0, F.slice(passes, 1, 1)).otherwise(
        F.filter(passes, lambda x: x <= F.col("target")))
    placed = materialize(placed.withColumn("demand", demand), "placed")
    more = materialize(_more_that_fit(placed), "more")
    placed = placed.join(broadcast_if_small(more), "row", "left").withColumn(
        "demand", F.concat("demand", F.coalesce("more", F.array().cast("array<long>"))))
    left = materialize(placed.groupBy("group").agg(
        (F.max("target") - F.sum(F.size("demand") * F.col("size"))).alias("left")), "left")
    gap = F.abs(F.col("size") - F.col("left"))
    fillers = (placed.where(F.size("demand") < MAX_PASSES)
               .join(broadcast_if_small(left), "group").where(gap < F.col("left")).groupBy("group")
               .agg(F.min(F.struct(gap, "order", "row")).alias("best"))
               .select("best.row", F.lit(True).alias("fills")))
    demand = F.when(F.col("fills"), F.array_append("demand", F.col("target"))).otherwise(
        F.col("demand"))
    positions = F.transform(demand, lambda x: _position(
        F.when(F.col("target") > 0, F.least(x / F.col("target"), F.lit(1.0))).otherwise(0.0)))
    return placed.join(fillers, "row", "left").withColumn("positions", positions).select(
        F.col("key").alias(key), F.col("source").alias(source), "text_hash", "size", "source_size",
        "target", (F.size("positions") * F.col("size")).cast("long").alias("taken"), "positions")


def _position(share: Column) -> Column:
    """The time by which a source has given ``share`` of its words, inverting the integral of its
    schedule: start * t + (end - start) * t**2 / 2 = share * (start + end) / 2."""
    start, end = F.col("start"), F.col("end")
    area = share * (start + end)
    # This form of the quadratic's root also holds where start equals end.
    return F.when(area > 0, area / (start + F.sqrt(start * start + (end - start) * area))).otherwise(0.0)


def mixed_documents(documents: DataFrame, key: str = "doc_id", source: str = "source",
                    text: str = "text", weigh=ranked_sources) -> DataFrame:
    """The documents of the mix with all their columns, once per copy taken, in training order.

    Rows that agree in key, source and text are taken equally often.
    """
    plan = mixing_plan(documents, key, source, text, weigh).select(
        F.col(key).alias("plan_key"), F.col(source).alias("plan_source"),
        F.col("text_hash").alias("plan_hash"), F.col("positions").alias("plan_positions"))
    plan = plan.where(F.size("plan_positions") > 0).dropDuplicates(
        ["plan_key", "plan_source", "plan_hash"])
    joined = documents.join(plan, (F.xxhash64(text) == F.col("plan_hash"))
                            & F.col(key).eqNullSafe(F.col("plan_key"))
                            & F.col(source).cast("string").eqNullSafe(F.col("plan_source")))
    return (joined.withColumn("plan_position", F.explode("plan_positions"))
            .orderBy("plan_position", "plan_hash").select(*[documents[c] for c in documents.columns]))
