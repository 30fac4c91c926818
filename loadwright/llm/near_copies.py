"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact verification.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of ``SIMILARITY`` or more; linked documents form components.

1. Every text becomes a hash of its shingle set and a signature of 128 minima.
   Texts with the same set are one node from here on, however many there are.
2. Nodes whose signatures agree in one of 32 bands of 4 minima share a bucket.
3. Each bucket's members are compared with its most central member only.  In a
   family of copies that one is close to the original, so this links nearly all
   of them with as many comparisons as members.
4. In buckets whose members are still apart, those outside the largest part are compared
   with all others, in blocks of bounded size that return only the links found.
5. Comparisons take the signatures in batches of 32 minima and stop as soon as
   the posterior probability of reaching the similarity falls below ``MISS``.
   Pairs that survive all batches are verified on their full shingle sets.

A pair of exactly the required similarity shares no band with a chance of 5 in a
million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from loadwright.llm.broadcasts import broadcast_if_small
from loadwright.llm.components import connected_components
from loadwright.llm.shingles import shingle_hashes, shingle_sets
from loadwright.llm.textwords import give_back_memory, mix, text_slices
from loadwright.session import materialize

SIMILARITY = 0.75
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
BATCH = 32
#: Chance of dropping a pair that does reach the similarity, at each batch of minima.
MISS = 1e-5
#: Members of a bucket that are compared with each other in one task.
BLOCK = 512

_FACTORS = np.random.default_rng(0xB0B).integers(0, 1 << 64, HASHES, dtype=np.uint64) | np.uint64(1)


def fewest_matches(similarity: float = SIMILARITY, miss: float = MISS) -> np.ndarray:
    """For each number of batches compared, the fewest equal minima with which a pair goes on.

    With a uniform prior, the similarity after m of n matches has the density of
    s**m * (1 - s)**(n - m); a pair stops when less than ``miss`` of it lies
    at or above the required similarity.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    needed = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        density = m * np.log(s) + (n - m) * np.log1p(-s)
        density = np.exp(density - density.max(axis=1, keepdims=True))
        reaches = density[:, s >= similarity].sum(axis=1) / density.sum(axis=1)
        needed.append(int(np.argmax(reaches >= miss)))
    return np.array(needed)


_NEEDED = fewest_matches()


def _survivors(a: np.ndarray, b: np.ndarray, done: int = 0,
               matches: np.ndarray | None = None) -> np.ndarray:
    """Indices of the signature pairs (rows of ``a`` and ``b``) that no batch of minima rules out."""
    alive = np.arange(len(a))
    matches = np.zeros(len(a), dtype=np.int64) if matches is None else matches
    for batch in range(done, HASHES // BATCH):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + (a[alive, part] == b[alive, part]).sum(axis=1)
        going = matches >= _NEEDED[batch]
        alive, matches = alive[going], matches[going]
    return alive


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, HASHES)


def _set_hash(shingles: np.ndarray) -> int:
    """One 63-bit number for a set of shingles."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0] >> 1)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, starts in text_slices(batch.column(1)):
            hashes, offsets = shingle_hashes(data, starts)
            count = len(starts) - 1
            full = np.flatnonzero(np.diff(offsets))
            minima = np.empty((len(full), HASHES), dtype=np.uint32)
            for h, factor in enumerate(_FACTORS if len(full) else ()):
                minima[:, h] = np.minimum.reduceat(hashes * factor, offsets[full]) >> np.uint64(32)
            sets = [np.unique(hashes[offsets[i]:offsets[i + 1]]) for i in range(count)]
            signatures = dict(zip(full.tolist(), minima, strict=True))
            yield pa.record_batch({
                "key": batch.column(0).slice(first, count),
                "text_hash": batch.column(2).slice(first, count),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "node": pa.array([_set_hash(s) if len(s) else None for s in sets], pa.int64()),
                "signature": pa.array([signatures[i].tobytes() if i in signatures else None
                                       for i in range(count)], pa.binary())})


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """``band``, ``bucket`` and ``node`` of every bucket that holds different nodes."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.struct(
        b.alias("band"), F.xxhash64(b, F.substring(
            F.col("signature"), b * (4 * ROWS) + 1, F.lit(4 * ROWS))).alias("bucket")))
    entries = sketches.where("node IS NOT NULL").select("node", F.inline(bands))
    shared = materialize(entries.groupBy("bucket").agg(
        F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
        .select("bucket"), "buckets")
    return materialize(entries.join(broadcast_if_small(shared), "bucket").distinct(), "members")


def _node_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(0)))
        yield pa.record_batch({
            "node": pa.array([_set_hash(s) for s in sets], pa.int64()),
            "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))})


@arrow_udf(BooleanType())
def _may_be_similar(a: pa.Array, b: pa.Array) -> pa.Array:
    result = np.zeros(len(a), dtype=bool)
    if len(a):
        result[_survivors(_signatures(a), _signatures(b))] = True
    return pa.array(result)


def _compare_block(group: pa.Table) -> pa.Table:
    """Links that join different parts among a block of bucket members.

    Only pairs that survive the signatures and still lie in different parts are
    compared on their full sets, so a block gives fewer links than it has members.
    """
    signatures, own = _signatures(group["signature"]), group["own"].to_numpy()
    nodes, parts = group["node"].to_numpy(), group["part"].to_numpy()
    band, low, high, percent = (group[c][0].as_py() for c in ("band", "low", "high", "percent"))
    lists = group["shingles"].combine_chunks()
    shingles, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    begins = np.append(0, ends[:-1])
    joined: dict[int, int] = {}

    def root(part: int) -> int:
        while part in joined:
            part = joined[part]
        return part

    links = []
    rows, columns = np.flatnonzero(own == low), np.flatnonzero(own == high)
    for at in range(0, len(rows), 64):
        some = rows[at:at + 64]
        matches = (signatures[some, None, :BATCH] == signatures[None, columns, :BATCH]).sum(axis=2)
        apart = (parts[some, None] != parts[None, columns]) & (
            (low != high) | (some[:, None] < columns[None]))
        i, j = np.nonzero((matches >= _NEEDED[0]) & apart)
        alive = _survivors(signatures[some[i]], signatures[columns[j]], 1, matches[i, j])
        a, b = some[i[alive]], columns[j[alive]]
        # Members that meet in several buckets are compared in the first of them.
        same = (signatures[a] == signatures[b]).reshape(-1, BANDS, ROWS).all(axis=2)
        first = same.argmax(axis=1) == band if len(a) else np.zeros(0, dtype=bool)
        for x, y in zip(a[first].tolist(), b[first].tolist(), strict=True):
            p, q = root(int(parts[x])), root(int(parts[y]))
            if p != q:
                one, other = shingles[begins[x]:ends[x]], shingles[begins[y]:ends[y]]
                shared = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * shared >= percent * (len(one) + len(other) - shared):
                    joined[p] = q
                    links.append((nodes[x], nodes[y]))
    give_back_memory()
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                     "b": pa.array([y for _, y in links], pa.int64())})


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .withColumn("shared", shared)
            .where(100 * F.col("shared") >= round(100 * similarity) * (
                F.size("shingles_a") + F.size("shingles_b") - F.col("shared")))
            .select("a", "b"))


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each node with the most central other member of each of its buckets, that one as ``b``."""
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    weights = members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("weight"))
    centres = members.join(weights, "node").groupBy("bucket").agg(
        F.max(F.struct("weight", "node")).alias("centre"))
    return (members.join(centres, "bucket").where(F.col("node") != F.col("centre.node"))
            .groupBy(F.col("node").alias("a"), F.col("centre.node").alias("b"))
            .agg(F.max("centre.weight").alias("weight")))


def near_copy_links(documents: DataFrame, sketches: DataFrame, text: str,
                    similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between nodes that join every component of linked documents."""
    members = _bucket_members(sketches)
    nodes = members.select("node").distinct()
    # One document stands for each node: its text gives the full set.
    chosen = materialize(sketches.join(nodes, "node").groupBy("node").agg(
        F.min(F.struct("text_hash", "signature")).alias("one")).select("node", "one.*"), "nodes")
    texts = documents.select(F.col(text).cast("string").alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    wanted = (texts.join(broadcast_if_small(chosen.select("text_hash")), "text_hash")
              .dropDuplicates(["text_hash"]).select("text"))
    sets = materialize(wanted.mapInArrow(_node_sets, "node long, shingles array<long>"), "sets")
    signatures = chosen.select("node", "signature")
    near = (_central_pairs(members)
            .join(signatures.select(F.col("node").alias("a"), F.col("signature").alias("s")), "a")
            .join(signatures.select(F.col("node").alias("b"), F.col("signature").alias("t")), "b")
            .where(_may_be_similar("s", "t")).select("a", "b", "weight"))
    near = materialize(near, "central")
    links = materialize(_verified(near, sets, similarity).join(near, ["a", "b"]), "links")
    # The part of a node: the most central node that it is linked to, and that one's in turn.
    centre = links.groupBy(F.col("a").alias("node")).agg(F.max_by("b", "weight").alias("centre"))
    above = centre.select(F.col("node").alias("centre"), F.col("centre").alias("above"))
    parts = centre.join(above, "centre", "left").select(
        "node", F.coalesce("above", "centre").alias("part"))
    placed = members.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    # Members outside a bucket's largest part are compared with all others, those inside it with them only.
    sizes = placed.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("size")).groupBy("bucket").agg(
        F.sum("size").alias("members"), F.max(F.struct("size", "part")).alias("main")).where(
        F.col("members") > F.col("main.size"))
    split = sizes.select("bucket", F.col("main.part").alias("main"),
                         F.ceil((F.col("members") - F.col("main.size")) / BLOCK).cast("int").alias("strays"),
                         F.ceil(F.col("main.size") / BLOCK).cast("int").alias("mains"))
    inside = F.col("part") == F.col("main")
    own = F.when(inside, F.col("strays") + F.pmod(F.xxhash64("node"), F.col("mains"))).otherwise(
        F.pmod(F.xxhash64("node"), F.col("strays")))
    last = F.when(inside, F.col("strays")).otherwise(F.col("strays") + F.col("mains")) - 1
    blocks = (placed.join(split, "bucket").join(signatures, "node").join(sets, "node")
              .withColumn("percent", F.lit(round(100 * similarity)))
              .withColumn("own", own.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
              .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    return links.select("a", "b").unionByName(
        blocks.groupBy("bucket", "low", "high").applyInArrow(_compare_block, "a long, b long"))


def near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text",
                similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: key, n_shingles, component_id, kept.

    ``component_id`` is the smallest key that links lead to, and the document of
    that key stays.  Null and empty texts have no shingles and are linked with
    nothing, not even each other.  ``similarity`` is at least ``SIMILARITY``.  Texts of fewer than five words are compared as
    one shingle.  A null key is never a component's id unless it has no other.
    """
    return _judged(documents, key, text, similarity).select(
        F.col("key").alias(key), "n_shingles", "component_id", "kept")


def _judged(documents: DataFrame, key: str, text: str, similarity: float) -> DataFrame:
    """The rows of :func:`near_copies` with the hash of each text; the key is named ``key``."""
    if similarity < SIMILARITY:
        raise ValueError(f"the bands find copies from a similarity of {SIMILARITY} on, not {similarity}")
    sketches = materialize(documents.select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
        F.xxhash64(F.col(text).cast("string")).alias("text_hash"))
        .mapInArrow(_sketches, f"key {documents.schema[key].dataType.simpleString()}, text_hash long, "
                               "n_shingles long, node long, signature binary"), "sketches")
    roots = connected_components(near_copy_links(documents, sketches, text, similarity))
    first = sketches.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("first"))
    placed = first.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = placed.join(placed.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    component = F.coalesce("component_id", "key")
    return sketches.join(named.select("node", "component_id"), "node", "left").select(
        "key", "text_hash", "n_shingles", component.alias("component_id"),
        F.col("key").eqNullSafe(component).alias("kept"))


def without_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text",
                        similarity: float = SIMILARITY) -> DataFrame:
    """The documents that stay, with all their columns.

    Rows that share key and text stay or go together, also those without a key.
    """
    dropped = materialize(_judged(documents, key, text, similarity).where("NOT kept").select(
        "key", "text_hash").distinct(), "dropped")
    return documents.alias("d").join(broadcast_if_small(dropped).alias("x"), (
        F.xxhash64(F.col(f"d.`{text}`").cast("string")) == F.col("x.text_hash"))
        & F.col(f"d.`{key}`").eqNullSafe(F.col("x.key")), "left_anti")
