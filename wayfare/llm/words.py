"""Hashes of white-space separated words, computed over whole Arrow buffers.

A word is a run of UTF-8 bytes other than space and the control characters
9 to 13. All texts of a slice of rows are hashed together with numpy, so no
Python code runs per word or per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers can be inverted modulo 2**64
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
_SLICE_BYTES = 1 << 21
_WITHOUT_PUNCTUATION = np.array([i if i > 127 or chr(i).isalnum() else 32 for i in range(256)], dtype=np.uint8)


@dataclass
class WordSlice:
    """The words of consecutive rows: ``hashes[bounds[i]:bounds[i + 1]]`` are
    those of row ``first_row + i``; ``starts`` and ``ends`` are byte positions
    in ``data``."""

    first_row: int
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> int:
        return len(self.bounds) - 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible finalizer)."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers of ``base`` from 0 to ``n``, modulo 2**64."""
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    with np.errstate(over="ignore"):
        return np.cumprod(out, dtype=np.uint64)


def word_slices(texts: pa.Array, plain: bool = False, slice_bytes: int = _SLICE_BYTES) -> Iterator[WordSlice]:
    """Hash the words of a string column, a few megabytes at a time; a null
    text has no words. One long text makes one slice. ``plain`` ignores case
    and ASCII punctuation."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if plain:
        texts = pc.utf8_lower(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    if plain:
        data = _WITHOUT_PUNCTUATION[data]
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield _hash_slice(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


def _hash_slice(row: int, data: np.ndarray, offsets: np.ndarray) -> WordSlice:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    # Neighbouring texts touch in the buffer: a text's first byte starts a word.
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    with np.errstate(over="ignore"):
        weights = powers(BASE, len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * weights[:-1], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    return WordSlice(row, data, hashes, starts, ends, np.searchsorted(starts, offsets))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive words; runs may cross
    from one row to the next, callers drop those."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    with np.errstate(over="ignore"):
        sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * powers(BASE, len(hashes))[:-1], out=sums[1:])
        return mix((sums[length:] - sums[:-length]) * powers(INVERSE, n)[:n])
