"""Word shingles of whole texts as 64-bit hashes.

A text's shingles are its runs of five consecutive words, A-Z lower-cased; a
text of one to four words has one shingle, the whole sequence; a text without
words (or null) has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from loadwright.llm.textwords import LOWER_CASED, mix, text_slices, word_hashes, word_spans

SHINGLE_WORDS = 5

_PLACES = np.random.default_rng(0x5417).integers(
    0, 1 << 64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles in text order, repeats included, and where each text's begin."""
    at, _, before = word_spans(data, starts)
    words = word_hashes(data, at, LOWER_CASED)
    counts = np.diff(before)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    runs = np.zeros(len(words), dtype=np.uint64)
    for place in range(SHINGLE_WORDS):
        runs += padded[place:place + len(words)] * _PLACES[place]
    # Texts of fewer words than a shingle: the whole sequence, and nothing of the next text.
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = counts[short].astype(np.uint64)
    for place in range(SHINGLE_WORDS - 1):
        whole += padded[before[short] + place] * _PLACES[place] * (place < counts[short])
    runs[before[short]] = whole
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    kept = np.arange(offsets[-1]) + np.repeat(before[:-1] - offsets[:-1], sizes)
    return mix(runs[kept]), offsets


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column."""
    for _, data, starts in text_slices(column):
        hashes, offsets = shingle_hashes(data, starts)
        for i in range(len(starts) - 1):
            yield np.unique(hashes[offsets[i]:offsets[i + 1]])
