"""Vectorised access to document text inside tasks.

Texts arrive as Arrow columns, so a whole batch is one UTF-8 byte buffer plus
document offsets.  Words, lines and fixed-length byte strings are found with
NumPy on that buffer and compared through 64-bit hashes; no per-document or
per-word Python objects are made.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_U = np.uint64


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (splitmix64's finaliser)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x = x * _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix64(np.arange(1, 257, dtype=_U) * _U(_BASE))
    if fold_case:
        values[65:91] = values[97:123]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_powers = np.ones(1, _U)
_inverses = np.ones(1, _U)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the hash base and of its inverse modulo 2**64, grown as needed."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, BATCH_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        _powers = np.full(size, _BASE, _U)
        _inverses = np.full(size, inverse, _U)
        _powers[0] = _inverses[0] = 1
        np.cumprod(_powers, out=_powers)
        np.cumprod(_inverses, out=_inverses)
    return _powers, _inverses


class Prefixes:
    """Polynomial prefix hashes of a byte buffer: the hash of any span in constant time."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        powers, self._inverse = _power_tables(len(data))
        self.sums = np.zeros(len(data) + 1, _U)
        np.cumsum(_VALUES[fold_case][data] * powers[:len(data)], out=self.sums[1:])

    def spans(self, starts, ends) -> np.ndarray:
        """64-bit hashes of ``data[start:end]``; equal bytes give equal hashes."""
        return (self.sums[ends] - self.sums[starts]) * self._inverse[starts]


_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_103_515_245
_PRIME_VALUES = {fold: values % _U(_PRIME) for fold, values in _VALUES.items()}
#: Bytes whose spans are hashed together, which bounds the tables and sums needed.
SPAN_BYTES = 1 << 20
_prime_powers = (np.ones(1, _U), np.ones(1, _U))


def _prime_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the second base and of its inverse modulo the prime, grown by doubling."""
    global _prime_powers
    while len(_prime_powers[0]) <= n:
        bases = _PRIME_BASE, pow(_PRIME_BASE, -1, _PRIME)
        _prime_powers = tuple(np.concatenate([table, table * _U(pow(base, len(table), _PRIME)) % _U(_PRIME)])
                              for base, table in zip(bases, _prime_powers))
    return _prime_powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hashes of consecutive, separate spans ``data[start:end]``; equal bytes give equal hashes.

    Hashes modulo a power of two alone confuse texts of certain regular patterns, whatever
    their base; a second one modulo a prime, mixed in, tells these apart.
    """
    out = np.empty(len(starts), _U)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SPAN_BYTES, "right")))
        low = starts[at]
        own, begin, end = data[low:ends[stop - 1]], starts[at:stop] - low, ends[at:stop] - low
        powers, inverses = _prime_tables(len(own))
        terms = _PRIME_VALUES[fold_case][own] * powers[:len(own)]
        sums = np.zeros(len(own) + 1, _U)
        np.cumsum((terms & _U(_PRIME)) + (terms >> _U(31)), out=sums[1:])
        second = (sums[end] - sums[begin]) % _U(_PRIME) * inverses[begin] % _U(_PRIME)
        out[at:stop] = Prefixes(own, fold_case).spans(begin, end) + mix64(second)
        at = stop
    return out


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is False for the given inclusive byte ranges and True elsewhere."""
    table = np.ones(256, bool)
    for low, high in spans:
        table[low:high + 1] = False
    return table


#: Words are runs without ASCII white space.
WORD = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


class Texts:
    """The texts of one batch: ``data`` holds their bytes, text i is ``data[bounds[i]:bounds[i+1]]``."""

    def __init__(self, batch: pa.RecordBatch | pa.Table, column: str = "text"):
        self.batch = batch
        values = batch.column(column)
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks() if values.num_chunks != 1 else values.chunk(0)
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1] \
            if len(values) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        self.count = len(values)

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of maximal runs of member bytes; runs end with their text."""
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = member[self.data]
        edge = inside[1:] != inside[:-1]
        starts = np.flatnonzero(edge & inside[1:])
        ends = np.flatnonzero(edge & inside[:-1])
        cuts = np.unique(self.bounds[1:-1])
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        if len(cuts):
            starts = np.sort(np.concatenate([starts, cuts]))
            ends = np.sort(np.concatenate([ends, cuts]))
        return starts, ends

    def words(self, member: np.ndarray = WORD, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and for each text the index of its first word (with a final total)."""
        starts, ends = self.runs(member)
        hashes = mix64(span_hashes(self.data, starts, ends, fold_case))
        return hashes, np.searchsorted(starts, self.bounds)


def texts_of(batches: Iterable[pa.RecordBatch], column: str = "text",
             max_bytes: int = BATCH_BYTES) -> Iterator[Texts]:
    """Cut Arrow batches so that each holds at most ``max_bytes`` of text (or one text)."""
    for batch in batches:
        bounds = Texts(batch, column).bounds
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1
            stop = max(start + 1, min(stop, batch.num_rows))
            yield Texts(batch.slice(start, stop - start), column)
            start = stop


def order_of(keys: np.ndarray) -> np.ndarray:
    """Indices that sort 64-bit hashes: the index rides in the low bits, so values are sorted, not indices."""
    bits = max(1, int(len(keys)).bit_length())
    low = _U((1 << bits) - 1)
    packed = np.sort((keys & ~low) | np.arange(len(keys), dtype=_U))
    order = (packed & low).astype(np.int64)
    ranked = keys[order]
    return order if (ranked[1:] >= ranked[:-1]).all() else np.argsort(keys, kind="stable")


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys, and for each input key its index among them."""
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    order = order_of(keys)
    ranked = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    index = np.empty(len(keys), np.int64)
    index[order] = np.cumsum(first) - 1
    return ranked[first], index


def document_texts(documents: DataFrame, *more: Column) -> DataFrame:
    """``doc_id`` and ``text`` alone (and ``more``), with NULL texts as empty ones."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *more)


def per_document(total: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of an item-level array over each document, given first-item indices with a final total."""
    sums = np.concatenate([[0], np.cumsum(total)])
    return (sums[first[1:]] - sums[first[:-1]]).astype(np.int64)
