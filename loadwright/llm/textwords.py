"""Words of whole texts as byte spans and 64-bit hashes, computed with numpy on Arrow batches.

Words are the runs of bytes other than ASCII white space (space, tab to carriage
return).  Everything works on the UTF-8 bytes of a batch at once: a word's hash
is a polynomial over its bytes modulo 2**64, read off one running product, so
no Python object is made per word.  Two different words share a hash with a
chance of about one in 2**64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text is taken alone.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACES = [0x20, *range(0x09, 0x0E)]


def give_back_memory() -> None:
    """Return freed memory to the system; Python workers live on, and would hold it beside the next stage."""
    pa.default_memory_pool().release_unused()
    getattr(ctypes.CDLL(None), "malloc_trim", int)(0)


def _byte_values(fold_case: bool) -> np.ndarray:
    """A random number for each byte: 0 for white space, one for both cases if ``fold_case``."""
    values = np.random.default_rng(0x5EED).integers(1, 1 << 64, 256, dtype=np.uint64)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACES] = 0
    return values


#: Byte values for words as written, and with A-Z taken as a-z.
AS_WRITTEN, LOWER_CASED = _byte_values(False), _byte_values(True)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, length: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ... modulo 2**64, at least ``length`` of them."""
    known = _POWERS.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if len(known) <= 2 * SLICE_BYTES + 1:
            _POWERS[base] = known
    return known


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null: empty), and where each text starts, with the end."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of texts of at most ``limit`` bytes together, or one longer text.

    Yields the index of the first text, the bytes and the starts of each run.
    """
    data, starts = text_bytes(column)
    first = 0
    while first < len(starts) - 1:
        last = int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1
        last = max(last, first + 1)
        part = starts[first:last + 1]
        yield first, data[part[0]:part[-1]], part - part[0]
        first = last
    give_back_memory()


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and the number of words before each text."""
    word = LOWER_CASED[data] != 0
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = starts[:-1][starts[:-1] < len(data)]
    begins[inner] = word[inner]
    at = np.flatnonzero(begins)
    last = word.copy()
    last[:-1] &= ~word[1:] | begins[1:]
    return at, np.flatnonzero(last) + 1, np.searchsorted(at, starts)


def word_hashes(data: np.ndarray, at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each word that begins at ``at``."""
    if not len(at):
        return np.zeros(0, dtype=np.uint64)
    terms = values[data]
    terms *= _powers(_BASE, len(data))[:len(data)]
    return mix(np.add.reduceat(terms, at) * _powers(_BASE_INVERSE, len(data))[at])
