"""Token ids of documents in bit-packed blocks that can be read at any position.

Format.  A folder of Parquet files, one row per block:

* ``shard``, ``block``: the blocks of a shard in order; shards ascend by key
* ``first``: number of ids in the shard before this block
* ``bits``: width of an id, the fewest bits that hold every id of the vocabulary
* ``keys``, ``ends``: the documents in the block, and where each one's ids end
* ``packed``: all ids of the block, ``bits`` bits each, lowest bit first

A block holds whole documents: as many as fit into ``BLOCK_IDS`` ids, or one
longer document.  Every document ends with the end id.  As Parquet keeps the range of
``first`` for each row group, a reader can go straight to the block of a
position, and as the width is fixed, to any id within it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loadwright.llm.wordpieces import encode_column, load_tokenizer

BLOCK_IDS = 1 << 18


def pack(values: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive fields of ``bits`` bits."""
    if bits == 16:
        return values.astype("<u2").tobytes()
    fields = np.unpackbits(values.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1,
                           bitorder="little")[:, :bits]
    return np.packbits(fields, bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, first: int, count: int) -> np.ndarray:
    """``count`` ids from the ``first`` on, reading only the bytes that hold them."""
    if bits == 16:
        return np.frombuffer(packed, dtype="<u2", offset=2 * first, count=count).astype(np.uint32)
    begin, end = first * bits, (first + count) * bits
    held = np.frombuffer(packed, dtype=np.uint8)[begin // 8:-(-end // 8)]
    fields = np.unpackbits(held, bitorder="little")[begin % 8:begin % 8 + end - begin]
    padded = np.zeros((count, 32), dtype=np.uint8)
    padded[:, :bits] = fields.reshape(count, bits)
    return np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel()


def _packer(tokenizer_file: str, end_id: int, bits: int, schema: pa.Schema):
    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        keys, parts, held = [], [], 0

        def row() -> pa.RecordBatch:
            packed = pack(np.concatenate(parts), bits)
            ends = np.cumsum([len(p) for p in parts])
            return pa.record_batch([[shard], [block], [first], [bits], [keys], [ends], [packed]],
                                   schema=schema)

        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(),
                                encode_column(batch.column(1), tokenizer_file), strict=True):
                if parts and held + len(ids) + 1 > BLOCK_IDS:
                    yield row()
                    block, first, keys, parts, held = block + 1, first + held, [], [], 0
                keys.append(key)
                parts.append(np.append(ids, np.uint32(end_id)))
                held += len(ids) + 1
        if parts:
            yield row()
    return pack_blocks


def write_token_blocks(documents: DataFrame, path: str, tokenizer_file: str, end_id: int,
                       key: str = "doc_id", text: str = "text",
                       order: Sequence[Column] | None = None) -> None:
    """Encode every whole text and write the ids to a new folder ``path``, ascending by ``key``
    or by the columns of ``order``.

    A null text counts as empty and gives just the end id; null keys come
    first.  Documents with equal keys follow each other in an order that
    depends only on their texts.  An empty table gives a folder without blocks.
    """
    vocabulary = load_tokenizer(tokenizer_file).get_vocab_size(with_added_tokens=True)
    bits = max(vocabulary - 1, end_id, 1).bit_length()
    kind = documents.select(key).schema[0].dataType
    order = [F.col(key)] if order is None else order
    chosen = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                              F.struct(*order).alias("place"))
    in_order = ["place", F.xxhash64("text")]
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()),
                        ("bits", pa.int32()), ("keys", pa.list_(to_arrow_type(kind))),
                        ("ends", pa.list_(pa.int64())), ("packed", pa.binary())])
    (chosen.repartitionByRange(parts, *in_order).sortWithinPartitions(*in_order)
     .select("key", "text").mapInArrow(_packer(tokenizer_file, end_id, bits, schema),
                 f"shard int, block int, first long, bits int, keys array<{kind.simpleString()}>, "
                 "ends array<long>, packed binary")
     .write.mode("errorifexists").parquet(path))


def _read_documents(schema: pa.Schema):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                ids = unpack(b["packed"], b["bits"], 0, b["ends"][-1])
                ends = np.array(b["ends"])
                begins = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[i:j].astype("<u4").tobytes())
                        for i, j in zip(begins, ends, strict=True)]
                yield pa.record_batch([b["keys"], b["start"] + begins, ends - begins, sums],
                                      schema=schema)
    return read


def block_starts(blocks: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids before each block over all shards."""
    sizes = blocks.groupBy("shard").agg(
        F.max(F.col("first") + F.element_at("ends", -1)).alias("size"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(shards, "shard").withColumn("start", F.col("before") + F.col("first"))


def read_token_index(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per document of written blocks: its key, start, number of ids and their crc32."""
    blocks = spark.read.parquet(path)
    kind = blocks.schema["keys"].dataType.elementType
    schema = pa.schema([(key, to_arrow_type(kind)), ("start", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_crc32", pa.int64())])
    return block_starts(blocks).select("start", "bits", "keys", "ends", "packed").mapInArrow(
        _read_documents(schema),
        f"`{key}` {kind.simpleString()}, start long, n_tokens long, ids_crc32 long")


def read_ids(spark: SparkSession, path: str, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of all written ids, from the blocks that hold them."""
    blocks = block_starts(spark.read.parquet(path))
    held = blocks.where((F.col("start") < start + count)
                        & (F.col("start") + F.element_at("ends", -1) > start))
    parts = []
    for b in held.orderBy("start").select("start", "bits", "ends", "packed").collect():
        first = max(start - b["start"], 0)
        parts.append(unpack(b["packed"], b["bits"], first,
                            min(start + count - b["start"], b["ends"][-1]) - first))
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)
