"""Near-duplicate classes: a Jaccard join on word shingles by T-occurrence search.

Two texts link when their shingle sets have a Jaccard similarity of at least
``PERCENT``.  The search is exact:

1. Every distinct shingle is counted over the corpus.  A linked text shares at least
   ``PERCENT`` of its shingles, so texts with fewer shared ones are finished.
2. Equal sets collapse to their smallest id.
3. Linked sets share one of their rarest shingles (the prefix of each set); sets meet
   in the group named by the smallest id that holds such a shingle.
4. Inside a group, inverted lists are searched for sets that occur often enough:
   DivideSkip merges the short lists with a heap and probes the long ones by binary
   search.  A set already connected to the group's first one needs no search, as every
   other set looks for it.
5. Groups beyond ``GROUP_BYTES`` are dealt into chunks that share the first set; what
   stays unconnected to it in its chunk is searched for in all other chunks.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm import exchange
from creditlens.llm.components import connected_components
from creditlens.llm.text import distinct, document_texts, mix64, order_of
from creditlens.session import reliable_checkpoint

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingle bytes of the sets searched together.
GROUP_BYTES = 8 << 20
#: Groups of more sets keep their inverted lists as arrays.
LISTED_SETS = 48
#: Weight of a heap step against a binary probe when lists are divided.
PROBE_WEIGHT = 0.0085
_U = np.uint64


class _Sets:
    """Distinct shingles of each text of a block (rows in ascending ``doc_id`` order)."""

    def __init__(self, block: pa.Table):
        block = block.sort_by("doc_id")
        self.ids = block["doc_id"].to_numpy()
        keys, sizes = [], []
        for texts in exchange.block_texts(block):
            part, size = _text_shingles(*texts.words())
            keys.append(part)
            sizes.append(size)
        self.keys, self.sizes = np.concatenate(keys), np.concatenate(sizes)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix64(self.keys))])
        #: One hash per set, whatever the order of its shingles.
        self.whole = mix64(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(_U)) | _U(1)
        self.filled = self.sizes > 0


def _text_shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes text by text, and how many each text has."""
    counts = np.diff(first)
    shingles = np.zeros(len(words), _U)
    owner = np.repeat(np.arange(len(counts)), counts)
    left = first[1:][owner] - np.arange(len(words))  # words from here to the text's end
    length = np.minimum(counts, SHINGLE_WORDS)[owner]
    for step in range(SHINGLE_WORDS):
        more = np.zeros(len(words), _U)
        more[:max(len(words) - step, 0)] = words[step:]
        shingles = np.where(step < length, mix64(shingles * _U(0x9E3779B97F4A7C15) + more + _U(1)), shingles)
    kept = left >= length
    shingles, owner = shingles[kept] & ~_U(1), owner[kept]
    unique, index = distinct(mix64(shingles ^ mix64(owner.astype(_U) + _U(1))))
    sample = np.zeros(len(unique), np.int64)
    sample[index] = np.arange(len(index))
    sample.sort()
    return shingles[sample], np.bincount(owner[sample], minlength=len(counts))


def _questions(block: pa.Table) -> exchange.Columns:
    sets = _Sets(block)
    shared = exchange.Groups(sets.keys)
    count = shared.reduce(np.add, np.ones(len(sets.keys), np.uint32))
    whole = exchange.Groups(sets.whole[sets.filled])
    smallest = whole.reduce(np.minimum, sets.ids[sets.filled])
    keys = np.concatenate([shared.keys, whole.keys])
    order = order_of(keys)
    return {"key": keys[order], "texts": np.concatenate([count, np.zeros(len(smallest), np.uint32)])[order],
            "smallest": np.concatenate([np.zeros(len(count), np.int64), smallest])[order]}


def _answers(keys: np.ndarray, columns: exchange.Columns):
    groups = exchange.Groups(keys)
    return {"texts": groups.spread(groups.reduce(np.add, columns["texts"])),
            "smallest": groups.spread(groups.reduce(np.minimum, columns["smallest"]))}, {}


def _candidates(block: pa.Table, found: exchange.Columns) -> pa.Table:
    """Per text its set size, its equal of smallest id, and for possible links its shared shingles, rarest first."""
    sets = _Sets(block)
    asked = np.unique(np.concatenate([sets.keys, sets.whole[sets.filled]]))
    texts = found["texts"][np.searchsorted(asked, sets.keys)] if len(asked) else sets.keys
    same = sets.ids.copy()
    same[sets.filled] = found["smallest"][np.searchsorted(asked, sets.whole[sets.filled])] if len(asked) else 0
    shared = texts > 1
    n_shared = np.concatenate([[0], np.cumsum(shared)])
    n_shared = n_shared[sets.first[1:]] - n_shared[sets.first[:-1]]
    open_ = sets.filled & (same == sets.ids) & (100 * n_shared >= PERCENT * sets.sizes)
    prefixes, keys = [None] * len(sets.ids), [None] * len(sets.ids)
    for i in np.flatnonzero(open_).tolist():
        span = slice(sets.first[i], sets.first[i + 1])
        own, frequency = sets.keys[span], texts[span]
        order = np.lexsort((own, frequency))
        own, frequency = own[order], frequency[order]
        alone = int((frequency == 1).sum())
        prefix = len(own) - math.ceil(len(own) * PERCENT / 100) + 1
        prefixes[i] = own[alone:prefix].astype(np.int64)
        keys[i] = own[alone:].tobytes()
    return pa.table({"doc_id": sets.ids, "n_shingles": sets.sizes.astype(np.int64), "same_as": same,
                     "prefix": pa.array(prefixes, pa.list_(pa.int64())), "keys": pa.array(keys, pa.binary())})


class _Forest:
    """Union-find over row numbers."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, x: int, y: int) -> None:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)


def occurrences(lists: list[list[int]] | list[np.ndarray], least: int) -> Iterator[tuple[int, int]]:
    """Members of at least ``least`` of the sorted lists, with how many hold them (DivideSkip).

    Arrays are merged and probed for all members at once, which pays for long lists.
    """
    lists = sorted(lists, key=len)
    if len(lists) < least:
        return
    n_long = min(least - 1, int(least / (PROBE_WEIGHT * math.log2(len(lists[-1]) + 1) + 1)))
    short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
    if isinstance(lists[0], np.ndarray):
        members, seen = np.unique(np.concatenate(short), return_counts=True)
        for left, one in zip(range(n_long, 0, -1), long):
            if left % 16 == 0 or left == n_long:  # drop members that the remaining lists cannot save
                members, seen = members[seen + left >= least], seen[seen + left >= least]
            at = np.searchsorted(one, members)
            seen += one[np.minimum(at, len(one) - 1)] == members
        found = seen >= least
        yield from zip(members[found].tolist(), seen[found].tolist())
        return
    member, seen = -1, 0
    for value in [*heapq.merge(*short), -1] if len(short) > 1 else [*short[0], -1]:
        if value == member:
            seen += 1
            continue
        if member >= 0 and seen >= least - n_long:
            total = seen
            for one in long:
                at = bisect_left(one, member)
                total += at < len(one) and one[at] == member
            if total >= least:
                yield member, total
        member, seen = value, 1


def search_group(sizes: np.ndarray, keys: list[np.ndarray], probes: list[int] | None) -> _Forest:
    """Connect linked sets.  ``probes`` are searched for in all sets; None means every set that needs it."""
    forest = _Forest(len(keys))
    flat = np.concatenate(keys)
    owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
    _, index = distinct(flat)
    order = np.argsort(index, kind="stable")
    cuts = np.concatenate([[0], np.cumsum(np.bincount(index))]).tolist()
    holders = owner[order] if len(keys) > LISTED_SETS else owner[order].tolist()
    starts = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).tolist()
    built: dict[int, list[int]] = {}
    for i in range(len(keys)) if probes is None else probes:
        if probes is None and i and forest.root(i) == 0:
            continue
        lists = []
        for k in index[starts[i]:starts[i + 1]].tolist():
            if cuts[k + 1] - cuts[k] > 1:
                if k not in built:
                    built[k] = holders[cuts[k]:cuts[k + 1]]
                lists.append(built[k])
        size = int(sizes[i])
        for j, overlap in occurrences(lists, -(-PERCENT * size // 100)):
            if 100 * overlap >= PERCENT * (size + int(sizes[j]) - overlap):
                forest.join(i, j)
    return forest


def _search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each (group, chunk) of a partition sorted by them; the first set leads."""

    def links(held: list[tuple]) -> pa.RecordBatch:
        held.sort(key=lambda r: r[0])
        ids = [r[0] for r in held]
        keys = [np.frombuffer(r[2], _U) for r in held]
        probes = [i for i, r in enumerate(held) if r[3]] if any(r[3] is not None for r in held) else None
        forest = search_group(np.array([r[1] for r in held]), keys, probes)
        roots = [forest.root(i) for i in range(len(ids))]
        return pa.RecordBatch.from_pydict({
            "a": pa.array(ids, pa.int64()), "b": pa.array([ids[r] for r in roots], pa.int64()),
            "apart": pa.array([r != 0 for r in roots], pa.bool_()), "group": pa.array([at[0]] * len(ids), pa.int64())})

    at, held = None, []
    for batch in rows:
        columns = [batch[n].to_pylist() for n in ("group", "chunk", "doc_id", "n_shingles", "keys", "probe")]
        for group, chunk, *row in zip(*columns):
            if at != (group, chunk):
                if len(held) > 1:
                    yield links(held)
                at, held = (group, chunk), []
            held.append(tuple(row))
    if len(held) > 1:
        yield links(held)


def _searched(sets: DataFrame, places: DataFrame) -> DataFrame:
    placed = sets.select("doc_id", "n_shingles", "keys").join(places, "doc_id")
    return reliable_checkpoint(placed.repartition("group", "chunk").sortWithinPartitions("group", "chunk").mapInArrow(
        _search, "a long, b long, apart boolean, group long"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Texts of fewer
    than five words are one shingle; empty and NULL texts have none and stay alone.
    """
    blocks = exchange.pack_documents(document_texts(documents))
    answers = exchange.ask(blocks, _questions, _answers, exchange.bucket_count(blocks))
    sets = reliable_checkpoint(exchange.with_answers(
        blocks, answers, _candidates,
        "doc_id long, n_shingles long, same_as long, prefix array<long>, keys binary"))

    searched = sets.where("keys is not null")
    rare = searched.select("doc_id", F.explode("prefix").alias("shingle"))
    named = rare.groupBy("shingle").agg(F.min("doc_id").alias("group"), F.count("*").alias("n")).where("n > 1")
    members = rare.join(named, "shingle").select("doc_id", "group").distinct().join(
        searched.select("doc_id", F.length("keys").alias("bytes")), "doc_id")
    groups = members.groupBy("group").agg(F.min("doc_id").alias("leader"), (
        F.ceil(F.sum("bytes") / GROUP_BYTES)).cast("int").alias("chunks"))
    places = reliable_checkpoint(members.join(groups, "group").select(
        "doc_id", "group", "chunks", F.explode(F.when(
            F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), F.col("chunks") - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")))).alias("chunk")))
    found = _searched(searched, places.select("doc_id", "group", "chunk", F.lit(None).cast("boolean").alias("probe")))
    links = found.select("a", "b")

    parted = places.where("chunks > 1")
    apart = found.where("apart").select(F.col("a").alias("doc_id"), "group").join(
        parted.select("group", "chunks").distinct(), "group")
    if not apart.isEmpty():
        everywhere = apart.select("doc_id", "group", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"))
        again = parted.select("doc_id", "group", "chunk", F.lit(False).alias("probe")).union(
            everywhere.withColumn("probe", F.lit(True))).groupBy("doc_id", "group", "chunk").agg(
            F.max("probe").alias("probe"))
        links = links.union(_searched(searched, again).select("a", "b"))

    components = connected_components(links)
    return sets.select("doc_id", "n_shingles", "same_as").join(
        components, F.col("same_as") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "same_as").alias("component_id"))
