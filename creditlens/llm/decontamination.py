"""Find benchmark passages in training texts with a full-text index per shard.

Every shard of texts is indexed once as a Burrows-Wheeler transform with wavelet
ranks, and all benchmark phrases are searched backwards in it together.  Sampled
suffix positions turn matches into word positions, and overlapping matches merge
into spans.  Words that take part in no benchmark word pair cannot be part of a
phrase, so the index holds only the runs in between; results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.text import ALPHANUMERIC, Texts, distinct, mix64, texts_of

PHRASE_WORDS = 13
#: Benchmark text searched for in one go; larger benchmarks are searched in several.
PHRASE_BYTES = 16 << 20
SAMPLE_EVERY = 8
_FILTER_BITS = 20
_U = np.uint64


class WordIndex:
    """Full-text index of a sequence of small integers (0 is reserved for its end)."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)
        n = len(symbols)
        suffixes = self._suffix_order(symbols)
        last = symbols[suffixes - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = max(1, int(symbols.max()).bit_length())
        self.ones, current = [], last
        for level in range(self.levels - 1, -1, -1):
            bit = (current >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            current = np.concatenate([current[bit == 0], current[bit == 1]])
        self.last = last
        self.sampled = suffixes % SAMPLE_EVERY == 0
        self.positions = np.where(self.sampled, suffixes, 0)
        self.size = n

    @staticmethod
    def _suffix_order(symbols: np.ndarray) -> np.ndarray:
        """Suffix array by doubling the compared length until all ranks differ."""
        n, step = len(symbols), 1
        _, rank = distinct(symbols.astype(_U))
        while True:
            ahead = np.zeros(n, np.int64)
            ahead[:n - step] = rank[step:] + 1
            kinds, rank = distinct(rank.astype(_U) * _U(n + 1) + ahead.astype(_U))
            if len(kinds) == n or step >= n:
                break
            step *= 2
        order = np.empty(n, np.int64)
        order[rank] = np.arange(n)
        return order

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for level, ones in enumerate(self.ones):
            bit = (symbol >> (self.levels - 1 - level)) & 1
            one = ones[at]
            at = np.where(bit == 1, self.size - ones[-1] + one, at - one)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before the given row."""
        return self._down(symbol, at) - self._down(symbol, np.zeros_like(at))

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases (one per row): phrase numbers and positions."""
        known = (phrases < len(self.before) - 1).all(axis=1)
        which = np.flatnonzero(known)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size, np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[which, column]
            low = self.before[symbol] + self.rank(symbol, low)
            high = self.before[symbol] + self.rank(symbol, high)
            alive = high > low
            which, low, high = which[alive], low[alive], high[alive]
        counts = high - low
        which = np.repeat(which, counts)
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(len(which)) \
            if len(counts) else low
        found = np.zeros(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            done = self.sampled[rows]
            found[open_[done]] = self.positions[rows[done]] + steps
            open_, rows, steps = open_[~done], rows[~done], steps + 1
            rows = self.before[self.last[rows]] + self.rank(self.last[rows], rows)
        return which, found


class _Phrases:
    """All windows of a set of items, ready to be searched."""

    def __init__(self, ids: list[str | None], texts: list[str]):
        words, first = Texts(pa.table({"text": pa.array(texts, pa.string())})).words(ALPHANUMERIC)
        self.ids = ids
        self.vocabulary, index = distinct(words)
        windows: dict[int, list[tuple[int, int]]] = {}
        for item, (start, stop) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            length = min(PHRASE_WORDS, stop - start)
            for at in range(start, stop - length + 1) if length else ():
                windows.setdefault(length, []).append((item, at))
        #: Per window length: distinct phrases (word numbers from 2 on), and the items that hold each.
        self.by_length = []
        for length, places in sorted(windows.items()):
            items, starts = np.array(places).T
            rows, which = np.unique(index[starts[:, None] + np.arange(length)] + 2, axis=0, return_inverse=True)
            holders = [set() for _ in rows]
            for phrase, item in zip(which.reshape(-1).tolist(), items.tolist()):
                holders[phrase].add(item)
            self.by_length.append((rows, [sorted(h) for h in holders]))
        self.shortest = min(windows, default=0)
        near = self._links(words)[np.diff(np.searchsorted(first[1:], np.arange(len(words)), "right"), append=1) == 0]
        self.links = np.unique(near if self.shortest > 1 else words)
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.links & _U((1 << _FILTER_BITS) - 1)] = True

    @staticmethod
    def _links(words: np.ndarray) -> np.ndarray:
        return mix64(words * _U(0x9E3779B97F4A7C15) + np.append(words[1:], _U(0)))

    def runs(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word ranges that could hold a phrase: neighbours all linked as in some item."""
        links = self._links(words) if self.shortest > 1 else words
        linked = self.filter[links & _U((1 << _FILTER_BITS) - 1)]
        some = np.flatnonzero(linked)
        at = np.minimum(np.searchsorted(self.links, links[some]), len(self.links) - 1)
        linked[some[self.links[at] != links[some]]] = False
        ends = first[1:][np.diff(first) > 0]
        reach = 1 if self.shortest > 1 else 0
        if reach:
            linked[ends - 1] = False
            edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]]).astype(np.int8)))
        else:
            starts_here = np.zeros(len(words) + 1, bool)
            starts_here[first] = True
            padded = np.concatenate([[False], linked, [False]])
            starts = np.flatnonzero(padded[1:-1] & (~padded[:-2] | starts_here[:-1]))
            stops = np.flatnonzero(padded[1:-1] & (~padded[2:] | starts_here[1:])) + 1
            return starts, stops
        starts, stops = edges[::2], edges[1::2] + reach
        long = stops - starts >= self.shortest
        return starts[long], stops[long]


def _occurrences(phrases: _Phrases, words: np.ndarray, first: np.ndarray) -> Iterator[tuple]:
    """Per window length: matched phrase holders and the word positions where matches start."""
    if not phrases.by_length or not len(words):
        return
    starts, stops = phrases.runs(words, first)
    if not len(starts):
        return
    sizes = stops - starts + 1  # each run ends with a separator
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    origin = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
    inside = np.ones(offsets[-1], bool)
    inside[offsets[1:] - 1] = False
    symbols = np.ones(offsets[-1], np.int64)
    symbols[inside] = np.searchsorted(phrases.vocabulary, words[origin[inside]]) + 2
    index = WordIndex(symbols)
    for rows, holders in phrases.by_length:
        which, at = index.find(rows)
        yield rows.shape[1], holders, which, origin[at]


def _marker(phrases: _Phrases):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            words, first = texts.words(ALPHANUMERIC)
            change = np.zeros(len(words) + 1, np.int64)
            items = [set(x or ()) for x in texts.batch["items"].to_pylist()]
            for doc, spans in enumerate(texts.batch["spans"].to_pylist()):
                for start, stop in spans or ():
                    change[first[doc] + start] += 1
                    change[first[doc] + stop] -= 1
            for length, holders, which, at in _occurrences(phrases, words, first):
                np.add.at(change, at, 1)
                np.add.at(change, at + length, -1)
                docs = np.searchsorted(first, at, "right") - 1
                pairs = np.unique(np.stack([docs, which]), axis=1).T.tolist() if len(at) else ()
                for doc, phrase in pairs:
                    items[doc].update(phrases.ids[i] for i in holders[phrase] if phrases.ids[i] is not None)
            hit = np.cumsum(change[:-1]) > 0
            spans = [None] * texts.count
            touched = np.unique(np.searchsorted(first, np.flatnonzero(hit), "right") - 1)
            for doc in touched.tolist():
                own = np.concatenate([[False], hit[first[doc]:first[doc + 1]], [False]])
                spans[doc] = np.flatnonzero(own[1:] != own[:-1]).reshape(-1, 2).tolist()
            kept = {n: texts.batch[n] for n in texts.batch.schema.names}
            yield pa.RecordBatch.from_pydict(kept | {
                "n_words": pa.array(np.diff(first), pa.int64()),
                "spans": pa.array(spans, pa.list_(pa.list_(pa.int64()))),
                "items": pa.array([sorted(i) or None for i in items], pa.list_(pa.string()))})
    return mark


def mark_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, merged ``spans`` of benchmark words and the ``items`` they come from.

    A phrase is 13 consecutive words of an item, or all words of a shorter one.
    ``spans`` are ``[first word, end)`` pairs; ``items`` are distinct item ids as text.
    Both are NULL for clean rows.  NULL texts have no words; items without words or id
    mark nothing or are left out of ``items``.  Columns of these names are replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PHRASE_BYTES
    rest = [c for c in documents.columns if c.lower() not in ("text", "n_words", "spans", "items")]
    marked = documents.select(*(F.col(f"`{c}`") for c in rest), "text", F.lit(0).cast("long").alias("n_words"),
                              F.lit(None).cast("array<array<bigint>>").alias("spans"),
                              F.lit(None).cast("array<string>").alias("items"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        marked = marked.mapInArrow(_marker(_Phrases([r.id for r in rows], [r.text for r in rows])), marked.schema)
    return marked


def n_hit() -> Column:
    """Words inside the merged spans."""
    return F.aggregate(F.coalesce("spans", F.array().cast("array<array<bigint>>")), F.lit(0).cast("long"),
                       lambda total, span: total + span[1] - span[0])


def is_contaminated() -> Column:
    """A text is contaminated when benchmark passages make up a twentieth of its words or more."""
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))
