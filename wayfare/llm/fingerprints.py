"""Fingerprints of texts that tell how much two texts have in common.

A text's prefixes are hashed as polynomials modulo a prime. The difference of
two prefix hashes is the hash of the span between them, so any two spans are
compared at once, whatever their length, and the longest stretch that two
places share is found by binary search.

A fingerprint is the hash of the whole text and, of the hashes of all spans of
12 code points, the 128 smallest different ones. These are a random sample of
the text's spans, and the same sample wherever texts agree: the share they have
in common estimates the share of the texts. Spans also begin before the text,
in padding, so that a text has as many spans as code points.

Equal texts have equal fingerprints. A null text is an empty one; two empty
texts are alike, and an empty one is unlike all others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfare.llm.words import mix

SPAN = 12
KEPT = 128
_PRIME = np.uint64(2**31 - 1)
_BITS = np.uint64(31)
# Two bases make 62-bit hashes out of residues whose products fit 64 bits.
_BASES = (1_000_003_931, 1_618_033_989)
_PAD = "\ud800" * (SPAN - 1)  # a lone surrogate is in no text
_SLICE_CHARS = 1 << 18


def _folded(values: np.ndarray) -> np.ndarray:
    """Smaller values with the same residues; the prime is one less than a
    power of two, so its multiples fold away. Works in place."""
    high = values >> _BITS
    values &= _PRIME
    values += high
    return values


def _residues(values: np.ndarray) -> np.ndarray:
    """Values modulo the prime. Works in place."""
    values = _folded(_folded(_folded(values)))
    values[values == _PRIME] = 0
    return values


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    out, done = np.ones(n, dtype=np.uint64), 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = _residues(out[:step] * np.uint64(pow(base, done, int(_PRIME))))
        done += step
    return out


class PrefixHashes:
    """Hashes of all prefixes of a sequence of code points."""

    def __init__(self, codes: np.ndarray):
        size = 1 << int(len(codes)).bit_length()
        self.sums, self.inverses = [], []
        for base in _BASES:
            sums = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum(_folded((codes + np.uint64(1)) * _powers(base, size)[:len(codes)]), out=sums[1:])
            self.sums.append(_folded(_folded(sums)))
            self.inverses.append(_powers(pow(base, -1, int(_PRIME)), size))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each span, which does not depend on where it lies."""
        first, second = (_residues((sums[ends] + _PRIME * np.uint64(2) - sums[starts]) * inverses[starts])
                         for sums, inverses in zip(self.sums, self.inverses))
        return first << _BITS | second

    def all_spans(self, length: int) -> np.ndarray:
        """The hash, under the first base, of the span at every place."""
        sums = self.sums[0]
        values = sums[length:] - sums[:-length]
        values += _PRIME * np.uint64(2)
        values *= self.inverses[0][:len(values)]
        return _residues(values)

    def common_extension(self, one: np.ndarray, other: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many code points from each place in ``one`` on equal those from
        the place in ``other`` on, up to ``limit``."""
        low, high = np.zeros_like(limit), limit
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.spans(one, one + middle) == self.spans(other, other + middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def smallest_values(values: np.ndarray, n: int = KEPT) -> np.ndarray:
    """The ``n`` smallest different values, in order."""
    low = values
    if len(values) > 4 * n:
        # Hashes are spread evenly: about 2 n lie below this share of their range.
        low = values[values < np.uint64(2**64 // len(values) * 2 * n)]
    low = np.sort(low)
    low = low[np.append(True, low[1:] != low[:-1])[:len(low)]]
    if len(low) < n and len(values) > 4 * n:
        low = np.unique(values)
    return low[:n]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of two texts that they have in common, 0 to 1, from their
    fingerprints' samples."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    both = np.sort(np.concatenate([one, other]))
    again = np.append(False, both[1:] == both[:-1])
    if max(len(one), len(other)) == KEPT:
        # Only the smallest values of both texts together are a fair sample.
        again = again[:np.searchsorted(np.cumsum(~again), KEPT, side="right")]
    shared = int(np.count_nonzero(again))
    return 2 * shared / len(again)


def compare_slice(rows: list[Sequence[str]]) -> list[tuple[list[str], list[float], list[int]]]:
    """Per row of texts: their fingerprints, and how alike the first is to each
    of the others and how many code points they begin with in common."""
    numbers: dict[str, int] = {}  # a text that several rows hold is hashed once
    places = np.array([[numbers.setdefault(text, len(numbers)) for text in row] for row in rows])
    texts = list(numbers)
    codes = np.frombuffer("".join(_PAD + text for text in texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    lengths = np.array([len(text) for text in texts])
    ends = np.cumsum(lengths + SPAN - 1)
    starts = ends - lengths
    hashes = PrefixHashes(codes)
    wholes = hashes.spans(starts, ends).tolist()
    values = mix(hashes.all_spans(SPAN))
    samples = [(smallest_values(values[max(start - SPAN + 1, 0):end - SPAN + 1]) >> np.uint64(32)).astype(">u4")
               for start, end in zip(starts.tolist(), ends.tolist())]
    prints = [f"{whole:016x}{sample.tobytes().hex()}" for whole, sample in zip(wholes, samples)]
    firsts, others = np.repeat(places[:, 0], places.shape[1] - 1), places[:, 1:].ravel()
    common = hashes.common_extension(starts[firsts], starts[others], np.minimum(lengths[firsts], lengths[others]))
    alike = [likeness(samples[a], samples[b]) for a, b in zip(firsts.tolist(), others.tolist())]
    shape = (len(rows), places.shape[1] - 1)
    return list(zip([[prints[i] for i in row] for row in places.tolist()],
                    np.reshape(alike, shape).tolist(), common.reshape(shape).tolist()))


def compare_texts(rows: DataFrame, text: str, others: Sequence[str]) -> DataFrame:
    """Compare column ``text`` with each column of ``others``.

    The texts give way to ``fingerprints`` (that of ``text`` first),
    ``likeness`` and ``common_start``, arrays in the order of ``others``.
    """
    texts = [text, *others]
    kept = [c for c in rows.columns if c not in texts]
    added = pa.schema([("fingerprints", pa.list_(pa.string())), ("likeness", pa.list_(pa.float64())), ("common_start", pa.list_(pa.int64()))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)).fill_null("").to_pylist() for c in texts]
            sizes = np.cumsum([sum(map(len, row)) for row in zip(*columns)])
            first = 0
            while first < batch.num_rows:
                before = sizes[first - 1] if first else 0
                last = max(int(np.searchsorted(sizes, before + _SLICE_CHARS)), first + 1)
                found = compare_slice(list(zip(*(c[first:last] for c in columns))))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(part.schema.get_field_index(c)) for c in kept),
                     *(pa.array(values, field.type) for values, field in zip(zip(*found), added))], [*kept, *added.names])
                first = last

    kinds = dict(rows.dtypes)
    schema = [f"`{c}` {kinds[c]}" for c in kept] + ["fingerprints array<string>", "likeness array<double>", "common_start array<long>"]
    return rows.mapInArrow(compare, ", ".join(schema))
