"""Encoding texts with a public tokenizer, one distinct word at a time.

For a tokenizer whose pieces never span white space, the ids of a text are the
ids of its words, one after the other.  So each distinct word is encoded once
and looked up for every other occurrence, which is several times faster than
encoding whole texts and gives the same ids.  Special strings inside a word
become their special ids, as in the tokenizer's default.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loadwright.llm.textwords import AS_WRITTEN, text_slices, word_hashes, word_spans

#: Words that one Python worker remembers before it starts afresh (about 30 bytes each).
REMEMBERED_WORDS = 1 << 21
_PROBE = ("Ab", "c.d,", "<x", "7é", "'s")


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in ``path``, checked to encode each word on its own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    one_by_one = [i for word in _PROBE for i in ids(tokenizer, [word])[0]]
    for space in (" ", "\n", "\t\r\n  ", "\x0b\x0c"):
        if ids(tokenizer, [space + space.join(_PROBE) + space])[0] != one_by_one:
            raise ValueError(f"{path}: its pieces span white space, so words cannot be encoded alone")
    return tokenizer


def ids(tokenizer: Tokenizer, texts: list[str], at_once: int = 4096) -> list[list[int]]:
    """The ids of each text; few at once, as the tokenizer's results are large objects."""
    return [x.ids for first in range(0, len(texts), at_once) for x in tokenizer.encode_batch_fast(
        texts[first:first + at_once], add_special_tokens=False)]


class WordEncoder:
    """Encodes texts and remembers the ids of the words seen."""

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.begins = np.zeros(0, dtype=np.int32)
        self.sizes = np.zeros(0, dtype=np.int32)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        new = ids(self.tokenizer, words)
        sizes = np.fromiter(map(len, new), dtype=np.int64, count=len(new))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(
            (i for word in new for i in word), dtype=np.uint32, count=int(sizes.sum()))])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.begins = np.concatenate([self.begins, begins.astype(np.int32)])[order]
        self.sizes = np.concatenate([self.sizes, sizes.astype(np.int32)])[order]

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids before each text."""
        at, ends, before = word_spans(data, starts)
        distinct, first, which = np.unique(word_hashes(data, at, AS_WRITTEN),
                                           return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if len(self.known) + int(new.sum()) > REMEMBERED_WORDS:
            self._forget()
            new[:] = True
        if new.any():
            raw = data.tobytes()
            self._learn(distinct[new], [raw[at[i]:ends[i]].decode() for i in first[new]])
        place = np.searchsorted(self.known, distinct)[which]
        sizes = self.sizes[place]
        total = np.concatenate([[0], np.cumsum(sizes)])
        pick = np.arange(total[-1]) + np.repeat(self.begins[place] - total[:-1], sizes)
        return self.ids[pick], total[before]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, so that what it remembers serves later tasks too."""
    return WordEncoder(path)


def encode_column(column: pa.Array, path: str):
    """Yield the ids of each text of a column in turn."""
    encoder = word_encoder(path)
    for _, data, starts in text_slices(column, 2 << 20):
        all_ids, before = encoder.encode(data, starts)
        for i in range(len(starts) - 1):
            yield all_ids[before[i]:before[i + 1]]
