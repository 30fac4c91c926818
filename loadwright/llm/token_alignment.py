"""Aligning the tokens of two tokenizers over whole texts.

A text's tokens of both kinds cover the same bytes.  Written as incidence
matrices of tokens and bytes, A and B, the product of A and B transposed says
how many bytes two tokens share.  Positions where tokens of both kinds end cut
the text into groups, the smallest stretches that both cover with whole tokens;
the product of the token-group matrices links every two tokens that share one.

Both tokenizers split a text before a space that follows a letter, digit or mark, whatever
stands around it.  So a text is cut there into chunks, each distinct chunk is encoded
and aligned once, and a document's result is put together from its chunks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from loadwright.llm.broadcasts import broadcast_if_small
from loadwright.llm.csr import Csr, summed
from loadwright.llm.textwords import text_slices, word_hashes
from loadwright.session import materialize

#: What one Python worker remembers of chunks before it starts afresh, in entries of a few bytes.
REMEMBERED = 1 << 26
_SPACE = 0x20
_MARK = "▁"
_CHUNK_VALUES = np.random.default_rng(0xA11).integers(1, 1 << 64, 256, dtype=np.uint64)
#: First bytes of the characters beyond ASCII among which Unicode has white space.
_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
#: What is known of each chunk besides its links and groups.
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Encodes chunks with one tokenizer and knows the bytes of each id."""

    def __init__(self, entries: list[bytes], encode) -> None:
        self.encode = encode
        self.bytes = Csr(np.concatenate([[0], np.cumsum([len(e) for e in entries])]),
                         np.frombuffer(b"".join(entries), dtype=np.uint8))
        self.digits = np.array([str(i) for i in range(len(entries))], dtype="S").view(
            np.uint8).reshape(len(entries), -1)

    def __len__(self) -> int:
        return len(self.digits)


def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary (``tokenizers``), which takes each chunk with its space."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    of = _byte_characters()
    entries = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        entries[i] = bytes(of[c] for c in token) if all(c in of for c in token) else token.encode()

    def encode(chunks: list[str]) -> list[list[int]]:
        return [x.ids for at in range(0, len(chunks), 4096) for x in tokenizer.encode_batch_fast(
            chunks[at:at + 4096], add_special_tokens=False)]
    return Vocabulary(entries, encode)


def pieces(path: str) -> Vocabulary:
    """A ``sentencepiece`` vocabulary, which puts the space before each chunk itself."""
    model = SentencePieceProcessor(model_file=path)
    entries = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if _MARK in piece.lstrip(_MARK):
            raise ValueError(f"{path}: piece {piece!r} spans words, so they cannot be encoded alone")
        entries.append(bytes.fromhex(piece[3:5]) if model.is_byte(i) else
                       piece.replace(_MARK, " ").encode())
    return Vocabulary(entries, lambda chunks: model.encode([c[1:] for c in chunks], num_threads=1))


def _chunk_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where chunks begin in texts that each begin with a space."""
    at = np.flatnonzero(data == _SPACE)
    at = at[(at > 2) & (at < len(data) - 1)]
    one, two, three = data[at - 1], data[at - 2], data[at - 3]
    lead = np.where(two >= 0xC0, two, np.where(three >= 0xC0, three, 0xF0))
    blank = np.where(one < 0x80, (one == _SPACE) | (one >= 0x09) & (one <= 0x0D),
                     np.isin(lead, _SPACE_LEADS))
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[at[~blank]] = True
    # The last space of a text stays with the word before it.
    begins[starts - 1] = False
    begins[starts] = True
    return np.flatnonzero(begins[:-1])


def _align(a: Vocabulary, b: Vocabulary, chunks: list[str]) -> tuple[np.ndarray, Csr, Csr]:
    """For each chunk its counts, linked id pairs with their number of links, and groups as text.

    The counts of a chunk whose tokens do not give its bytes are -1.
    """
    raw = [c.encode() for c in chunks]
    kept, sides = np.ones(len(chunks), dtype=bool), []
    for side in (a, b):
        encoded = side.encode(chunks)
        sizes = np.fromiter(map(len, encoded), np.int64)
        ids = np.fromiter(chain.from_iterable(encoded), np.int64)
        found = side.bytes.rows(ids)
        joined = found.columns.tobytes()
        at = found.begins[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        kept &= [joined[i:j] == r for i, j, r in zip(at, at[1:], raw, strict=False)]
        sides.append((ids, np.repeat(np.arange(len(chunks)), sizes), np.diff(found.begins)))
    (a_ids, a_of, a_sizes), (b_ids, b_of, b_sizes) = [
        [column[kept[of]] for column in (ids, of, sizes)] for ids, of, sizes in sides]
    a_ends, b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)
    n = int(a_ends[-1]) if len(a_ends) else 0
    ones = np.ones(n, dtype=np.int64)
    by_byte = Csr(np.concatenate([[0], a_ends]).astype(np.int64), np.arange(n), ones)
    of_byte = Csr(np.arange(n + 1), np.repeat(np.arange(len(b_ids)), b_sizes), ones)
    overlaps = by_byte @ of_byte

    ends_both = np.zeros(n + 1, dtype=bool)
    ends_both[b_ends] = True
    cuts = a_ends[ends_both[a_ends]]
    a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    in_group = Csr(np.arange(len(a_ids) + 1), a_group, np.ones(len(a_ids), np.int64))
    of_group = Csr(np.searchsorted(b_group, np.arange(len(cuts) + 1)), np.arange(len(b_ids)),
                   np.ones(len(b_ids), np.int64))
    links = in_group @ of_group
    from_a = np.repeat(np.arange(len(a_ids)), np.diff(links.begins))
    pairs = summed(a_of[from_a], a_ids[from_a] * len(b) + b_ids[links.columns], links.values, len(chunks))

    counts = np.stack([np.bincount(x, minlength=len(chunks)) for x in (
        a_of, b_of, b_of[np.searchsorted(b_ends, cuts)], a_of[from_a],
        np.repeat(a_of, np.diff(overlaps.begins)))], axis=1)
    counts[~kept] = -1
    return counts, pairs, _group_text(
        a.digits[a_ids], b.digits[b_ids], a_group, b_group, a_of, b_of, len(chunks))


def _group_text(a_digits, b_digits, a_group, b_group, a_of, b_of, chunks: int) -> Csr:
    """Each chunk's groups as bytes ``a1,a2|b1;``: ids in order, ``|`` between the two kinds."""
    place = np.concatenate([2 * a_group, 2 * b_group + 1])
    order = np.argsort(place, kind="stable")
    width = max(a_digits.shape[1], b_digits.shape[1])
    text = np.zeros((len(order), width + 1), dtype=np.uint8)
    text[:len(a_digits), :a_digits.shape[1]] = a_digits
    text[len(a_digits):, :b_digits.shape[1]] = b_digits
    text, place = text[order], place[order]
    last = np.diff(place, append=-1) != 0
    text[:, width] = np.where(~last, ord(","), np.where(place % 2, ord(";"), ord("|")))
    sizes = np.bincount(np.concatenate([a_of, b_of])[order], np.count_nonzero(text, axis=1), chunks)
    return Csr(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), text[text != 0])


class Aligner:
    """Aligns whole texts and remembers the chunks seen."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self.a, self.b = byte_level(a_path), pieces(b_path)
        self._forget()

    def _forget(self) -> None:
        none = np.zeros(1, np.int64)
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.counts = np.zeros((0, len(COUNTS)), np.int32)
        self.pair_type = np.int32 if len(self.a) * len(self.b) < 1 << 31 else np.int64
        self.pairs = Csr(none, np.zeros(0, self.pair_type), np.zeros(0, np.int32))
        self.text = Csr(none, np.zeros(0, np.uint8))

    def _learn(self, hashes: np.ndarray, chunks: list[str]) -> None:
        counts, pairs, text = _align(self.a, self.b, chunks)
        known = np.concatenate([self.known, hashes])
        place = np.concatenate([self.place, len(self.counts) + np.arange(len(hashes))])
        order = np.argsort(known, kind="stable")
        self.known, self.place = known[order], place[order]
        self.counts = np.concatenate([self.counts, counts.astype(np.int32)])
        self.pairs = Csr(pairs.begins, pairs.columns.astype(self.pair_type),
                         pairs.values.astype(np.int32)).below(self.pairs)
        self.text = text.below(self.text)

    def align(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, Csr, list[bytes]]:
        """Counts, id pairs with their links, and groups of each text; all empty where the tokens
        of one kind do not give the text's bytes."""
        texts = len(starts) - 1
        full = np.flatnonzero(np.diff(starts))
        data = np.insert(data, starts[full], _SPACE)
        starts = np.concatenate([starts[full] + np.arange(len(full)), [len(data)]])
        at = _chunk_starts(data, starts) if len(full) else np.zeros(0, np.int64)
        distinct, first, which = np.unique(word_hashes(data, at, _CHUNK_VALUES),
                                           return_index=True, return_inverse=True)
        if len(self.text.columns) + 4 * len(self.pairs.columns) > REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if new.any():
            raw, ends = data.tobytes(), np.append(at[1:], len(data))
            self._learn(distinct[new], [raw[at[i]:ends[i]].decode() for i in first[new]])
        place = self.place[np.searchsorted(self.known, distinct)][which]
        text_of = full[np.searchsorted(starts, at, side="right") - 1]
        bad = np.zeros(texts, dtype=bool)
        bad[text_of[self.counts[place, 0] < 0]] = True
        place, text_of = place[~bad[text_of]], text_of[~bad[text_of]]
        counts = np.stack([np.bincount(text_of, self.counts[place, i], texts)
                           for i in range(len(COUNTS))], axis=1).astype(np.int64)
        pairs = self.pairs.rows(place)
        pairs = summed(np.repeat(text_of, np.diff(pairs.begins)), pairs.columns, pairs.values, texts)
        groups = self.text.rows(place)
        ends = groups.begins[np.searchsorted(text_of, np.arange(texts + 1))]
        written = groups.columns.tobytes()
        return counts, pairs, [written[i:max(i, j - 1)] for i, j in zip(ends, ends[1:], strict=False)]


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner for each Python worker, so that what it remembers serves later tasks too."""
    return Aligner(a_path, b_path)


def align_tokens(documents: DataFrame, a_path: str, b_path: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The aligned tokens of every whole text, one row per document with its key.

    ``a_path`` names a byte-level vocabulary of ``tokenizers``, ``b_path`` one of ``sentencepiece``;
    strings of special tokens are plain text to both.  Columns:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (token pairs that share a group), ``n_overlaps``
      (token pairs that share bytes)
    * ``groups``: ids in order, as in ``a1,a2|b1;a3|b2,b3``
    * ``pairs``, ``links``: each linked pair of ids as ``a * (size of B's vocabulary) + b``, and its links

    Null and empty texts, and texts whose tokens do not give back their bytes, have no tokens.
    """
    kind = documents.schema[key].dataType
    schema = pa.schema([("key", to_arrow_type(kind)), *[(c, pa.int64()) for c in COUNTS],
                        ("groups", pa.string()), ("pairs", pa.list_(pa.int64())),
                        ("links", pa.list_(pa.int32()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in text_slices(batch.column(1)):
                counts, pairs, groups = aligner(a_path, b_path).align(data, starts)
                ends = pairs.begins.astype(np.int32)
                yield pa.record_batch([
                    batch.column(0).slice(first, len(groups)), *counts.T, pa.array(groups, pa.string()),
                    pa.ListArray.from_arrays(ends, pairs.columns),
                    pa.ListArray.from_arrays(ends, pairs.values.astype(np.int32))], schema=schema)

    counted = ", ".join(f"{c} long" for c in COUNTS)
    return documents.select(F.col(key).alias("key"), F.col(text).cast("string")).mapInArrow(
        align, f"key {kind.simpleString()}, {counted}, groups string, pairs array<long>, links array<int>"
    ).withColumnRenamed("key", key)


def rate_links(aligned: DataFrame, b_size: int) -> DataFrame:
    """Rows of :func:`align_tokens` with how well the corpus supports their links.

    A pair's count is the number of documents that link it.  ``n_best`` is the number of links whose
    count is the highest of their A id, ``count_sum`` the sum of the counts of all links.  The
    columns ``pairs``, ``links`` and ``groups`` are left out.
    """
    rows = materialize(aligned.drop("groups").withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = materialize(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("documents")).withColumn("a", F.floor(F.col("pair") / b_size)), "pairs")
    rated = counts.join(counts.groupBy("a").agg(F.max("documents").alias("most")), "a").select(
        "pair", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))
    rated = materialize(rated, "rated")
    sums = (rows.select("row", F.inline(F.arrays_zip("pairs", "links")))
            .join(broadcast_if_small(rated), F.col("pairs") == F.col("pair"))
            .groupBy("row").agg(F.sum(F.col("links") * F.col("best")).alias("n_best"),
                                F.sum(F.col("links") * F.col("documents")).alias("count_sum")))
    return rows.drop("pairs", "links").join(sums, "row", "left").drop("row").fillna(
        0, ["n_best", "count_sum"])


def vocabulary_size(path: str) -> int:
    """Number of ids of a ``sentencepiece`` vocabulary."""
    return SentencePieceProcessor(model_file=path).get_piece_size()
