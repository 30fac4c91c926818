"""Token counts of documents, counting the pieces of each distinct pre-token once.

The tokenizer's pre-tokens are taken word by word.  One pass gathers the
distinct words of all texts, and each is encoded once to learn how many pieces
it has.  A second pass joins those counts to the word frequencies of each
document and sums them; the documents' ids are never made.

Few words make up most of every text, so the join is split by frequency: the
counts of at most ``common_words`` frequent words go to every task, which adds
them up on the spot, and only the rare words of a document are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.textwords import AS_WRITTEN, text_bytes, text_slices, word_hashes, word_spans
from loadwright.llm.wordpieces import ids, load_tokenizer
from loadwright.session import materialize

#: Bound of the table sent to every task: 12 bytes for each word.
COMMON_WORDS = 1 << 18


def _word_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each slice of texts, and how many of its texts hold each."""
    for batch in batches:
        for _, data, starts in text_slices(batch.column(0), 4 << 20):
            at, ends, before = word_spans(data, starts)
            hashes = word_hashes(data, at, AS_WRITTEN)
            text_of = np.repeat(np.arange(len(starts) - 1), np.diff(before))
            order = np.lexsort((text_of, hashes))
            sorted_hashes, sorted_texts = hashes[order], text_of[order]
            new_word = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[:len(order)]
            new_text = new_word | np.append(True, sorted_texts[1:] != sorted_texts[:-1])[:len(order)]
            first = np.flatnonzero(new_word)
            if len(first):
                raw = data.tobytes()
                words = [raw[at[i]:ends[i]] for i in order[first]]
                yield pa.record_batch({
                    "word": sorted_hashes[first].view(np.int64),
                    "piece": pa.array(words, pa.binary()).cast(pa.string()),
                    "texts": np.add.reduceat(new_text.astype(np.int64), first)})


def _piece_counter(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            sizes = [len(x) for x in ids(tokenizer, batch.column("piece").to_pylist())]
            yield pa.record_batch({"word": batch.column("word"), "texts": batch.column("texts"),
                                   "tokens": pa.array(sizes, pa.int32())})
    return count


def _common_threshold(pieces: DataFrame, common_words: int) -> int:
    """The smallest number of texts, by powers of two, that at most ``common_words`` words reach."""
    sizes = {r["power"]: r["words"] for r in pieces.groupBy(
        F.floor(F.log2("texts") * 4).cast("int").alias("power")).agg(
        F.count(F.lit(1)).alias("words")).collect()}
    total, power = 0, max(sizes, default=0) + 1
    while power > 0 and total + sizes.get(power - 1, 0) <= common_words:
        power -= 1
        total += sizes.get(power, 0)
    return power


def _document_rows(common: np.ndarray, tokens: np.ndarray):
    """For each text one row with its common words' tokens, and one for each of its rare words."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            keys = batch.column(0)
            for first, data, starts in text_slices(batch.column(1), 2 << 20):
                count = len(starts) - 1
                at, _, before = word_spans(data, starts)
                hashes = word_hashes(data, at, AS_WRITTEN).view(np.int64)
                text_of = np.repeat(np.arange(count), np.diff(before))
                place = np.minimum(np.searchsorted(common, hashes), max(len(common) - 1, 0))
                is_common = common[place] == hashes if len(common) else np.zeros(len(hashes), bool)
                known = np.bincount(text_of[is_common], tokens[place[is_common]], count) \
                    if len(common) else np.zeros(count)
                yield pa.record_batch({
                    "row": row + np.arange(count), "rare": pa.repeat(False, count),
                    "word": row + np.arange(count), "times": pa.nulls(count, pa.int64()),
                    "key": keys.slice(first, count), "n_bytes": np.diff(starts),
                    "tokens": known.astype(np.int64)})
                rare_texts, rare = text_of[~is_common], hashes[~is_common]
                order = np.lexsort((rare, rare_texts))
                rare_texts, rare = rare_texts[order], rare[order]
                new = np.append(True, (rare[1:] != rare[:-1])
                                | (rare_texts[1:] != rare_texts[:-1]))[:len(rare)]
                begins = np.flatnonzero(new)
                n = len(begins)
                yield pa.record_batch({
                    "row": row + rare_texts[begins], "rare": pa.repeat(True, n),
                    "word": rare[begins], "times": np.diff(np.append(begins, len(rare))),
                    "key": pa.nulls(n, keys.type), "n_bytes": pa.nulls(n, pa.int64()),
                    "tokens": pa.nulls(n, pa.int64())})
                row += count
    return rows


def token_counts(documents: DataFrame, tokenizer_file: str, key: str = "doc_id",
                 text: str = "text", common_words: int = COMMON_WORDS) -> DataFrame:
    """One row per document: its key, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts equal the tokenizer's own ids of the whole text, without special
    tokens added around it.  A null text counts as empty: 0 bytes, 0 tokens.
    Rows with equal or null keys stay rows of their own; other columns are not
    read.  The tokenizer's pieces must not span white space (ValueError else).
    """
    load_tokenizer(tokenizer_file)
    words = documents.select(F.col(text).cast("string")).mapInArrow(
        _word_texts, "word long, piece string, texts long")
    pieces = materialize(
        words.groupBy("word", "piece").agg(F.sum("texts").alias("texts"))
        .mapInArrow(_piece_counter(tokenizer_file), "word long, texts long, tokens int"), "pieces")
    power = _common_threshold(pieces, common_words)
    is_common = F.floor(F.log2("texts") * 4) >= power
    common = pieces.where(is_common).select("word", "tokens").toPandas().sort_values("word")
    rows = documents.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        _document_rows(common["word"].to_numpy(np.int64), common["tokens"].to_numpy(np.int64)),
        f"row long, rare boolean, word long, times long, "
        f"key {documents.schema[key].dataType.simpleString()}, n_bytes long, tokens long")
    rare = pieces.where(~is_common).select("word", F.lit(True).alias("rare"),
                                           F.col("tokens").alias("pieces"))
    return (rows.join(rare, ["rare", "word"], "left").groupBy("row")
            .agg(F.max("key").alias(key), F.max("n_bytes").alias("n_bytes"),
                 F.sum(F.coalesce(F.col("times") * F.col("pieces"), "tokens")).alias("n_tokens"))
            .drop("row"))
