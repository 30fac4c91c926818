"""Bills of materials: what a product is made of, all levels down.

A component may stand in many assemblies, so structures are graphs, not trees, and a
quantity is the sum over all paths of the quantities multiplied along each.
Paths are joined end to end, so their length doubles in every step and a product of 150 levels
needs eight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.session import materialize

#: Quantities grow with every level; one that has more digits becomes NULL.
QUANTITY = "decimal(38,0)"


def _joined(first: DataFrame, then: DataFrame) -> DataFrame:
    """All pairs that a path of ``first`` and one of ``then`` connect."""
    after = then.select(F.col("assembly_id").alias("component_id"), F.col("component_id").alias("below"),
                        F.col("quantity").alias("each"))
    return first.join(after, "component_id").select(
        "assembly_id", F.col("below").alias("component_id"), F.try_multiply("quantity", "each").cast(
            QUANTITY).alias("quantity"))


def _summed(paths: DataFrame) -> DataFrame:
    return paths.groupBy("assembly_id", "component_id").agg(
        F.when(F.count("quantity") == F.count(F.lit(1)), F.try_sum("quantity")).cast(QUANTITY).alias("quantity"))


def _reachable(lines: DataFrame) -> DataFrame:
    """All pairs of an assembly and something in it, at any depth; cycles do no harm."""
    pairs, known = materialize(lines.select("assembly_id", "component_id").distinct(), "bom-pairs"), -1
    while (count := pairs.count()) > known:
        known = count
        after = pairs.toDF("component_id", "below")
        longer = pairs.join(after, "component_id").select("assembly_id", F.col("below").alias("component_id"))
        pairs = materialize(pairs.union(longer).distinct(), "bom-pairs")
    return pairs


def total_quantities(lines: DataFrame, as_of: Column) -> DataFrame:
    """``product_id``, ``component_id``, ``quantity`` and ``in_cycle`` for all products on a date.

    ``lines`` has ``assembly_id``, ``component_id``, ``quantity``, ``valid_from`` and ``valid_to`` (exclusive; NULL:
    still valid).  A product is an assembly that is no component itself.  A component listed
    twice in an assembly counts twice.  A product whose structure holds a cycle has no quantities:
    it gets one row for each component on the cycle, with ``in_cycle`` true.  Members of a cycle
    that no product leads to are reported as their own products.
    """
    valid = lines.where((F.col("valid_from") <= as_of) & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of)))
    # ``exact`` holds the paths of one length, ``upto`` all that are no longer.
    exact = upto = materialize(_summed(valid.select(
        "assembly_id", "component_id", F.col("quantity").cast(QUANTITY))), "bom")
    direct, cyclic = upto, upto.select("component_id").limit(0)
    while not exact.isEmpty():
        looping = upto.where("assembly_id = component_id").select("component_id")
        if not looping.isEmpty():
            # Paths end where a cycle begins, or they would never end.
            cyclic = materialize(cyclic.union(looping).distinct(), "bom-cycles")
            members = cyclic.withColumnRenamed("component_id", "assembly_id")
            exact, upto = [materialize(paths.join(members, "assembly_id", "left_anti"), "bom")
                           for paths in (exact, upto)]
        upto, exact = (materialize(_summed(upto.unionByName(_joined(exact, upto))), "bom"),
                       materialize(_summed(_joined(exact, exact)), "bom"))
    products = direct.select("assembly_id").distinct().join(
        direct.select(F.col("component_id").alias("assembly_id")), "assembly_id", "left_anti")
    # All assemblies that lead to a cycle, and the lines between them.
    broken = materialize(upto.join(cyclic, "component_id", "left_semi").select("assembly_id").union(
        cyclic).distinct(), "bom-broken")
    whole = upto.join(products, "assembly_id", "left_semi").join(broken, "assembly_id", "left_anti").select(
        F.col("assembly_id").alias("product_id"), "component_id", "quantity", F.lit(False).alias("in_cycle"))
    within = _reachable(direct.join(broken, "assembly_id", "left_semi").join(
        broken.withColumnRenamed("assembly_id", "component_id"), "component_id", "left_semi"))
    members = within.where("assembly_id = component_id").select("component_id")
    led = within.join(products, "assembly_id", "left_semi").join(members, "component_id", "left_semi").select(
        "assembly_id", "component_id")
    orphaned = members.join(led, "component_id", "left_anti").select(
        F.col("component_id").alias("assembly_id"), "component_id")
    return whole.union(led.union(orphaned).select(
        "assembly_id", "component_id", F.lit(None).cast(QUANTITY), F.lit(True)))
