"""Finding benchmark items inside documents by MinHash containment search.

A document contains an item when it has at least ``CONTAINMENT`` of the item's
five-word shingles.  Items are short and documents may be very long, so whole
documents are useless for MinHash: the similarity would vanish.  Instead the
items are partitioned by size, and for each size class the documents are cut
into overlapping windows of twice that size.  An item and the window that holds
it then always have a similarity of about 1/6 or more, so at least one of 64
minima agrees but for a chance below one in 100,000.  Every item so found is
verified by counting its shingles in the whole document.

The items are the stated query set: they go to every task in blocks of bounded
size, and each block meets all documents where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from loadwright.llm.shingles import shingle_hashes, shingle_sets
from loadwright.llm.textwords import text_slices

CONTAINMENT = 0.75
HASHES = 64
#: Items that meet the documents at once; their minima take 1 KB each.
BLOCK_ITEMS = 20_000

_FACTORS = np.random.default_rng(0xC0DE).integers(
    0, 1 << 64, HASHES, dtype=np.uint64) | np.uint64(1)


class ItemIndex:
    """The shingle sets of a block of items and, for each size class and hash, their minima."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self.sets = sets
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        level = np.array([max(len(s) - 1, 0).bit_length() for s in sets])
        for size in np.unique(level):
            members = np.flatnonzero(level == size)
            minima = np.array([(np.outer(_FACTORS, sets[i])).min(axis=1) for i in members])
            order = np.argsort(minima, axis=0)
            self.classes[int(size)] = [(minima[order[:, h], h], members[order[:, h]])
                                       for h in range(HASHES)]

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (document, item) whose minima agree in some window."""
        found: set[tuple[int, int]] = set()
        if not len(hashes) or not self.classes:
            return found
        lengths = np.diff(offsets)
        smallest = min(self.classes)
        for h, factor in enumerate(_FACTORS):
            scaled, sizes = hashes * factor, lengths
            starts = offsets[:-1]
            level, width = smallest, 1 << smallest
            while True:
                # Minima of the blocks of each document at this level, from those one level below.
                blocks = -(-sizes // width)
                before = np.cumsum(blocks) - blocks
                document = np.repeat(np.arange(len(blocks)), blocks)
                inner = np.arange(len(document)) - before[document]
                scaled = np.minimum.reduceat(scaled, starts[document] + inner * width)
                if level in self.classes:
                    window = scaled.copy()
                    pair = document[1:] == document[:-1]
                    window[:-1][pair] = np.minimum(scaled[:-1], scaled[1:])[pair]
                    values, members = self.classes[level][h]
                    first = np.searchsorted(values, window, side="left")
                    hit = np.flatnonzero(values[np.minimum(first, len(values) - 1)] == window)
                    for w in hit:
                        last = np.searchsorted(values, window[w], side="right")
                        found.update((int(document[w]), int(i)) for i in members[first[w]:last])
                if level >= max(self.classes):
                    break
                sizes, starts, level, width = blocks, before, level + 1, 2
        return found


def _matcher(keys: list, index: ItemIndex, containment: float, kind: ArrayType):
    @arrow_udf(kind)
    def matches(texts: pa.Array) -> pa.Array:
        result: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, data, starts in text_slices(texts):
            hashes, offsets = shingle_hashes(data, starts)
            for document, item in sorted(index.candidates(hashes, offsets)):
                wanted = index.sets[item]
                shared = int(np.isin(wanted, hashes[offsets[document]:offsets[document + 1]]).sum())
                if shared >= containment * len(wanted):
                    result[first + document].append({"item": keys[item], "shared": shared,
                                                     "containment": shared / len(wanted)})
        return pa.array(result, to_arrow_type(kind))
    return matches


def contained_items(documents: DataFrame, items: DataFrame, text: str = "text",
                    item_key: str = "item_id", item_text: str = "text",
                    containment: float = CONTAINMENT, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """All rows and columns of ``documents`` with ``matches``: the items each contains.

    A match has the item's key, the number of its shingles found and their share
    (a column named matches is replaced).  An item of fewer than five words is
    found only in a document of just those words; items and documents without
    words match nothing.  Repeated items each match.  Without items the list is empty.
    """
    kind = ArrayType(StructType([StructField("item", items.schema[item_key].dataType),
                                 StructField("shared", LongType()),
                                 StructField("containment", DoubleType())]))
    chosen = items.select(F.col(item_key).alias("key"), F.col(item_text).cast("string").alias("text"))
    parts = max(1, -(-chosen.count() // block_items))
    lists = [F.array().cast(kind)]
    for part in range(parts):
        block = chosen.where(F.pmod(F.xxhash64("key", "text"), F.lit(parts)) == part).toArrow()
        found = [(key, s) for key, s in zip(block["key"].to_pylist(), shingle_sets(block["text"]),
                                            strict=True) if len(s)]
        if found:
            keys, sets = zip(*found, strict=True)
            match = _matcher(keys, ItemIndex(sets), containment, kind)
            lists.append(match(F.col(text).cast("string")))
    return documents.withColumn("matches", F.concat(*lists))
