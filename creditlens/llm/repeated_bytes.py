"""Remove long byte strings that occur earlier in the corpus, by suffix sorting.

Every ``LENGTH``-byte string is named by one anchor, the smallest-hashed
``ANCHOR``-byte string in it, so equal strings have equal anchors at equal distances.
Neighbouring strings with one anchor form a segment.

1. Segments that equal an earlier one of their block, byte by byte, are repeated; a
   passage copied many times thus leaves each block once.  The others meet by anchor
   and hash: one that equals an earlier segment is repeated as a whole; one whose anchor
   has no other surroundings is new.
2. For the rest, mostly around edits of near copies, the strings themselves are
   suffix-sorted among those with the same anchor and distance.  Two suffixes compare
   in logarithmic time: binary search over polynomial prefix hashes finds their common
   extension, and the byte after it decides.  Merging runs level by level sorts all
   groups at once.  Neighbours that seem equal are compared byte by byte.

All matches are judged on the input, and none crosses a text's end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditlens.llm import exchange
from creditlens.llm.text import Prefixes, Texts, document_texts, mix64
from creditlens.session import reliable_checkpoint

LENGTH = 100
ANCHOR = 32
_GRAMS = LENGTH - ANCHOR + 1  # anchors to choose from, and so the most strings of a segment
_CONTEXT = LENGTH + _GRAMS - 1
_PIECE = 1 << 17
#: Smaller blocks than elsewhere, as every byte of a block is hashed and kept in view.
BLOCK_BYTES = 4 << 20
_U = np.uint64
_PLACE = _U((1 << 21) - 1)
NEW, MIXED, REPEATED = 0, 1, 2


def _window_minima(values: np.ndarray) -> np.ndarray:
    """Minimum of every ``_GRAMS`` neighbouring values."""
    width = 1
    while 2 * width <= _GRAMS:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = _GRAMS - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


class _Segments:
    """Runs of string starts with a common anchor, for one batch of texts."""

    def __init__(self, texts: Texts):
        self.data, bounds = texts.data, texts.bounds
        prefixes = Prefixes(self.data)
        n = max(len(self.data) - LENGTH + 1, 0)
        anchor = np.zeros(n, np.int64)
        for start in range(0, n, _PIECE):
            stop = min(start + _PIECE, n)
            grams = np.arange(start, stop + _GRAMS - 1)
            hashed = mix64(prefixes.spans(grams, grams + ANCHOR))
            # the place rides in the low bits: among equal hashes the first one is taken
            least = _window_minima((hashed & ~_PLACE) | (grams - start).astype(_U))
            anchor[start:stop] = (least & _PLACE).astype(np.int64) + start
        valid = np.zeros(n + 1, np.int64)
        long = np.diff(bounds) >= LENGTH
        np.add.at(valid, bounds[:-1][long], 1)
        np.add.at(valid, bounds[1:][long] - LENGTH + 1, -1)
        valid = np.cumsum(valid)[:n] > 0
        change = np.ones(n, bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | ~valid[:-1]
        change[np.minimum(bounds[:-1][long], max(n - 1, 0))] = True
        self.start = np.flatnonzero(change & valid)
        ends = np.flatnonzero(valid & np.append((change | ~valid)[1:], True)) + 1
        self.count = ends - self.start
        self.anchor = anchor[self.start]
        self.text = np.searchsorted(bounds, self.start, "right") - 1
        # hashed once more: anchors have small hashes, and keys must spread over all buckets
        self.key = mix64(mix64(prefixes.spans(self.anchor, self.anchor + ANCHOR)) + _U(1))
        whole = prefixes.spans(self.start, self.start + self.count + LENGTH - 1)
        self.kind = mix64(whole ^ mix64((self.count * LENGTH + self.anchor - self.start).astype(_U)))
        self.place = self.anchor - bounds[self.text]


def _block_segments(block: pa.Table) -> Iterator[tuple[Texts, _Segments]]:
    for texts in exchange.block_texts(block):
        yield texts, _Segments(texts)


def _first_in_block(parts: list[tuple[Texts, _Segments]]) -> tuple[np.ndarray, np.ndarray]:
    """Which segments equal no earlier one of their block, and which of these only share its hash.

    Equal hashes are verified byte by byte.
    """
    key, kind, start, count, before = (np.concatenate(c) for c in zip(*(
        (s.key, s.kind, s.start, s.count, s.anchor - s.start) for _, s in parts)))
    sizes = [len(s.key) for _, s in parts]
    start = start + np.repeat(np.cumsum([0, *(len(s.data) for _, s in parts)])[:-1], sizes)
    order = np.argsort(np.concatenate([t.batch["doc_id"].to_numpy()[s.text] for t, s in parts]), kind="stable")
    name = key ^ mix64(kind)
    order = order[np.argsort(name[order], kind="stable")]
    new = np.append(True, name[order][1:] != name[order][:-1])[:len(order)]
    later, leader = order[~new], order[new][np.cumsum(new) - 1][~new]
    windows = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([*(s.data for _, s in parts), np.zeros(_CONTEXT, np.uint8)]), _CONTEXT)
    clash = np.zeros(len(key), bool)
    for at in range(0, len(later), 1 << 14):
        x, y = later[at:at + (1 << 14)], leader[at:at + (1 << 14)]
        differ = (windows[start[x]] != windows[start[y]]) & (np.arange(_CONTEXT) < (count[x] + LENGTH - 1)[:, None])
        clash[x] = differ.any(axis=1) | (count[x] != count[y]) | (before[x] != before[y])
    first = clash.copy()
    first[order[new]] = True
    return first, clash


def _segment_questions(block: pa.Table) -> exchange.Columns:
    parts = list(_block_segments(block))
    first, clash = _first_in_block(parts)
    columns = [np.concatenate(c)[first] for c in zip(*(
        (s.key, s.kind, t.batch["doc_id"].to_numpy()[s.text], s.place.astype(np.uint32)) for t, s in parts))]
    columns[1] += clash[first]  # another kind at the same anchor: their strings are compared one by one
    order = np.argsort(columns[0], kind="stable")
    return {n: c[order] for n, c in zip(("key", "kind", "doc_id", "place"), columns)}


def _segment_answers(keys: np.ndarray, columns: exchange.Columns):
    groups = exchange.Groups(keys)
    several = np.flatnonzero(groups.spread(groups.reduce(np.add, np.ones(len(keys), np.int64))) > 1)
    order = several[np.lexsort((columns["place"][several], columns["doc_id"][several],
                                columns["kind"][several], keys[several]))]
    ranked, kind = keys[order], columns["kind"][order]
    other_key = np.append(True, ranked[1:] != ranked[:-1])[:len(order)]
    first = other_key | np.append(True, kind[1:] != kind[:-1])[:len(order)]
    state = np.zeros(len(keys), np.uint8)
    if len(order):
        kinds = np.add.reduceat(first.astype(np.int64), np.flatnonzero(other_key))[np.cumsum(other_key) - 1]
        state[order] = np.where(~first, REPEATED, np.where(kinds > 1, MIXED, NEW))
    return {"state": state}, {}


def _states(block: pa.Table, found: exchange.Columns) -> Iterator[tuple[Texts, _Segments, np.ndarray]]:
    """Segments in text order with their answered states."""
    parts = list(_block_segments(block))
    first = np.flatnonzero(_first_in_block(parts)[0])
    keys = np.concatenate([s.key for _, s in parts])
    state = np.full(len(keys), REPEATED, np.uint8)
    if len(keys):
        state[first[np.argsort(keys[first], kind="stable")]] = found["state"]
    at = 0
    for texts, segments in parts:
        yield texts, segments, state[at:at + len(segments.key)]
        at += len(segments.key)


def _contexts(block: pa.Table, found: exchange.Columns) -> pa.Table:
    """The surroundings of segments whose strings must be compared one by one."""
    parts = []
    for texts, s, state in _states(block, found):
        mixed = np.flatnonzero(state == MIXED)
        padded = np.concatenate([s.data, np.zeros(_CONTEXT, np.uint8)])
        bytes_ = padded[s.start[mixed][:, None] + np.arange(_CONTEXT)]
        parts.append((s.key[mixed], texts.batch["doc_id"].to_numpy()[s.text[mixed]], s.place[mixed].astype(np.uint32),
                      s.count[mixed].astype(np.uint8), (s.anchor - s.start)[mixed].astype(np.uint8),
                      bytes_.reshape(-1)))
    columns = [np.concatenate(c) for c in zip(*parts)]
    order = np.argsort(columns[0], kind="stable")
    columns = [c[order] for c in columns[:-1]] + [columns[-1].reshape(-1, _CONTEXT)[order]]
    payload = exchange.pack_columns(dict(zip(
        ("key", "doc_id", "place", "count", "before", "context"),
        [*columns[:-1], np.ascontiguousarray(columns[-1]).view(f"S{_CONTEXT}").reshape(-1)])))
    wrapped = exchange.pack_table(pa.table({"columns": pa.array([payload], pa.binary())}), "lz4")
    return pa.table({"block": block["block"][:1], "payload": pa.array([wrapped], pa.binary())})


class SuffixOrder:
    """Suffixes of a byte text compared on their first ``LENGTH`` bytes through prefix hashes."""

    def __init__(self, data: np.ndarray):
        self.data, self.prefixes = data, Prefixes(data)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Length of the common extension, up to ``LENGTH``, by binary search."""
        low, high = np.zeros(len(x), np.int64), np.full(len(x), LENGTH, np.int64)
        for _ in range(LENGTH.bit_length()):
            middle = (low + high + 1) // 2
            same = self.prefixes.spans(x, x + middle) == self.prefixes.spans(y, y + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
            high = np.maximum(low, high)
        return low

    def before(self, x: np.ndarray, y: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        length = self.common(x, y)
        at = np.minimum(length, LENGTH - 1)
        return np.where(length == LENGTH, or_equal, self.data[x + at] < self.data[y + at])

    def sort(self, suffixes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Merge sort of consecutive groups of suffixes: the order of their indices."""
        first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        size = np.repeat(sizes, sizes)
        order, width = np.arange(len(suffixes)), 1
        while width < sizes.max(initial=0):
            open_ = np.flatnonzero(size > width)
            index = open_ - first[open_]
            run = index // width
            other = run ^ 1
            low = np.minimum(other * width, size[open_])
            high = np.minimum(low + width, size[open_])
            start, left_run = low.copy(), other < run
            own = suffixes[order[open_]]
            searching = np.flatnonzero(high > low)
            while len(searching):
                middle = (low[searching] + high[searching]) // 2
                theirs = suffixes[order[first[open_[searching]] + middle]]
                # equal suffixes keep their order: those of the left run come first
                smaller = self.before(theirs, own[searching], left_run[searching])
                low[searching] = np.where(smaller, middle + 1, low[searching])
                high[searching] = np.where(smaller, high[searching], middle)
                searching = searching[high[searching] > low[searching]]
            target = first[open_] + np.minimum(run, other) * width + index - run * width + low - start
            moved = order.copy()
            moved[target] = order[open_]
            order, width = moved, 2 * width
        return order


def _string_answers(keys: np.ndarray, columns: exchange.Columns):
    """Which strings of each segment occur earlier, as packed bits."""
    repeated = np.zeros((len(keys), _GRAMS), bool)
    if len(keys):
        rank = np.empty(len(keys), np.int64)
        rank[np.lexsort((columns["place"], columns["doc_id"]))] = np.arange(len(keys))
        by_key = np.argsort(keys, kind="stable")
        new_key = np.append(True, keys[by_key][1:] != keys[by_key][:-1])
        cuts = np.append(np.flatnonzero(new_key), len(keys))
        batch = 0
        while batch < len(cuts) - 1:  # some anchors at a time bound the memory
            stop = max(batch + 1, int(np.searchsorted(cuts, cuts[batch] + 5_000, "right")) - 1)
            rows = by_key[cuts[batch]:cuts[stop]]
            _mark_repeated(keys[rows], {n: c[rows] for n, c in columns.items()}, rank[rows], rows, repeated)
            batch = stop
    return {"repeated": np.packbits(repeated, axis=1).reshape(-1).view(f"V{-(-_GRAMS // 8)}").reshape(-1)}, {}


def _mark_repeated(keys, columns, rank, rows, repeated) -> None:
    count, before = columns["count"].astype(np.int64), columns["before"].astype(np.int64)
    segment = np.repeat(np.arange(len(keys)), count)
    offset = np.arange(len(segment)) - np.repeat(np.cumsum(count) - count, count)
    name = mix64(keys[segment] + (before[segment] - offset).astype(_U))
    groups = exchange.Groups(name)
    alike = groups.spread(groups.reduce(np.add, np.ones(len(name), np.int64))) > 1
    segment, offset, name = segment[alike], offset[alike], name[alike]
    if not len(segment):
        return
    order = np.argsort(name, kind="stable")
    segment, offset, name = segment[order], offset[order], name[order]
    new = np.append(True, name[1:] != name[:-1])
    sizes = np.diff(np.append(np.flatnonzero(new), len(name)))
    text = np.frombuffer(np.ascontiguousarray(columns["context"]).tobytes(), np.uint8)
    suffixes = segment * _CONTEXT + offset
    suffix_order = SuffixOrder(text)
    order = suffix_order.sort(suffixes, sizes)
    ranked = suffixes[order]
    same = np.flatnonzero(~new[1:])
    same = same[suffix_order.prefixes.spans(ranked[same], ranked[same] + LENGTH)
                == suffix_order.prefixes.spans(ranked[same + 1], ranked[same + 1] + LENGTH)]
    for at in range(0, len(same), 1 << 16):
        pair = same[at:at + (1 << 16)]
        places = np.arange(LENGTH)
        differ = (text[ranked[pair][:, None] + places] != text[ranked[pair + 1][:, None] + places]).any(axis=1)
        same[at:at + (1 << 16)][differ] = -1
    equal = np.zeros(len(ranked), bool)
    equal[same[same >= 0] + 1] = True
    starts = np.flatnonzero(~equal)
    own = rank[segment[order]]
    earliest = np.minimum.reduceat(own, starts)[np.cumsum(~equal) - 1]
    later = order[own > earliest]
    repeated[rows[segment[later]], offset[later]] = True


def _removed(block: pa.Table, states: exchange.Columns, strings: exchange.Columns) -> pa.Table:
    parts = list(_states(block, states))
    keys = np.concatenate([s.key[state == MIXED] for _, s, state in parts])
    flags = np.zeros((len(keys), _GRAMS), bool)
    if len(keys):
        packed = np.frombuffer(strings["repeated"].tobytes(), np.uint8).reshape(len(keys), -1)
        flags[np.argsort(keys, kind="stable")] = np.unpackbits(packed, axis=1)[:, :_GRAMS].astype(bool)
    at, out = 0, []
    for texts, s, state in parts:
        change = np.zeros(len(s.data) + 1, np.int64)
        whole = state == REPEATED
        np.add.at(change, s.start[whole], 1)
        np.add.at(change, (s.start + s.count)[whole] + LENGTH - 1, -1)
        mixed = np.flatnonzero(state == MIXED)
        row, offset = np.nonzero(flags[at:at + len(mixed)])
        at += len(mixed)
        np.add.at(change, s.start[mixed[row]] + offset, 1)
        np.add.at(change, s.start[mixed[row]] + offset + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        begins[inner] = gone[inner]
        kept = np.concatenate([[0], np.cumsum(~gone)])[texts.bounds]
        spans = np.concatenate([[0], np.cumsum(begins)])[texts.bounds]
        rest = pa.LargeBinaryArray.from_buffers(pa.large_binary(), texts.count, [
            None, pa.py_buffer(kept.astype(np.int64).tobytes()), pa.py_buffer(s.data[~gone].tobytes())])
        out.append(pa.table({"doc_id": texts.batch["doc_id"], "n_bytes": np.diff(texts.bounds),
                             "n_spans": np.diff(spans), "kept": rest.cast(pa.binary())}))
    return pa.concat_tables(out)


def remove_repeated_bytes(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_spans, kept``: each text's bytes without those of earlier strings.

    A byte goes if any ``LENGTH``-byte string over it starts earlier too: in a text of
    smaller ``doc_id``, or before in the same text.  NULL texts are empty.  ``kept`` is
    binary, as a cut may fall inside a character; ``n_spans`` counts the removed runs.
    """
    blocks = exchange.pack_documents(document_texts(documents), BLOCK_BYTES)
    buckets = exchange.bucket_count(blocks)
    states = reliable_checkpoint(exchange.ask(blocks, _segment_questions, _segment_answers, buckets))
    contexts = exchange.with_answers(blocks, states, _contexts, "block long, payload binary")
    strings = exchange.ask(contexts, lambda t: exchange.unpack_columns(t["columns"][0].as_buffer()),
                           _string_answers, buckets)
    return exchange.with_answers(blocks, [states, strings], _removed,
                                 "doc_id long, n_bytes long, n_spans long, kept binary")
