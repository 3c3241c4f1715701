"""Near-duplicate classes of SimHash fingerprints, found with Golay-code keys.

A fingerprint has 64 bits; bit k is set when it is set in more than half of the text's
shingle hashes.  Fingerprints link when at most four bits differ.

The binary Golay code puts every 23-bit word within three bits of exactly one of 4,096
codewords.  Decoding a segment and all segments one bit away gives it up to six codeword
numbers, and segments that differ in two bits or fewer have one in common: the codeword
of the segment halfway.  Three segments (23, 23 and 18 bits) share four errors in one of
two ways:

* no segment has more than two.  Halfway between the fingerprints lies one that differs
  from each in two segments at most, by one bit each; its three codewords are a key of both.
* one segment has three or four.  Of the other two, one is equal and the other differs in
  one bit at most; a key holds the first as it is and a codeword of the second.

So linked fingerprints always meet under some key, and every meeting is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.components import connected_components
from creditlens.llm.joined_words import JoinedWords
from creditlens.llm.text import WORD, document_texts, texts_of
from creditlens.session import reliable_checkpoint

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_ERRORS = 4
#: First bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Fingerprints under one key that one task compares.
GROUP_SIZE = 1 << 16
#: Smaller groups are compared pair by pair, many at a time.
SMALL_GROUP = 12
#: Shingles counted at once; their number must fit 16 bits.
_SLICE = 60_000
_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
_NO_KEY = -1
_U = np.uint64


def _remainders(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials over GF(2) by the code's generator: zero for codewords."""
    values = values.copy()
    for bit in range(22, 10, -1):
        values ^= np.where(values >> bit & 1, _GENERATOR << (bit - 11), 0)
    return values


def _error_patterns() -> np.ndarray:
    """The lightest error that leaves each remainder; three bits always suffice."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    errors = np.zeros(1 << 11, np.int64)
    errors[_remainders(patterns)] = patterns
    return errors


_HIGH = _remainders(np.arange(1 << 12, dtype=np.int64) << 11)
_ERRORS = _error_patterns()


def codeword_number(words: np.ndarray) -> np.ndarray:
    """Which of the 4,096 codewords lies nearest to each 23-bit word (its upper 12 bits name it)."""
    return (words ^ _ERRORS[_HIGH[words >> 11] ^ (words & 0x7FF)]) >> 11


def nearby_codewords(words: np.ndarray, width: int) -> np.ndarray:
    """Per word its own codeword and up to five of words one bit away, padded with -1."""
    own = codeword_number(words)
    moved = np.sort(codeword_number(words[:, None] ^ (1 << np.arange(width))), axis=1)
    moved[:, 1:][moved[:, 1:] == moved[:, :-1]] = _NO_KEY
    moved[moved == own[:, None]] = _NO_KEY
    moved = -np.sort(-moved, axis=1)[:, :5]
    return np.column_stack([own, moved])


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys: fingerprints with at most four different bits share a key."""
    parts = [(prints >> _U(start)).astype(np.int64) & ((1 << width) - 1) for start, width in SEGMENTS]
    near = [nearby_codewords(part, width) for part, (_, width) in zip(parts, SEGMENTS)]
    columns = []
    for i in range(6):
        for j in range(6):
            for k in range(6):
                if not (i and j and k):
                    a, b, c = near[0][:, i], near[1][:, j], near[2][:, k]
                    columns.append(np.where((a | b | c) < 0, _NO_KEY, a << 24 | b << 12 | c))
    for kind, (equal, other) in enumerate([(x, y) for x in range(3) for y in range(3) if x != y], 1):
        for i in range(6):
            code = near[other][:, i]
            columns.append(np.where(code < 0, _NO_KEY, kind << 36 | parts[equal] << 12 | code))
    keys = np.column_stack(columns)
    row, column = np.nonzero(keys != _NO_KEY)
    return row, keys[row, column]


def fingerprints(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as long) of every row; texts without words have fingerprint 0."""
    lanes = _U(0x0001000100010001)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            words = JoinedWords(texts, WORD)
            spelled = words.data.tobytes()
            n_words = np.diff(words.first)
            n = np.where(n_words > SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
            owner = np.repeat(np.arange(texts.count), n)
            start = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + words.first[owner]
            stop = start + np.minimum(n_words, SHINGLE_WORDS)[owner] - 1
            ones = np.zeros((texts.count, 64), np.int64)
            for at in range(0, len(owner), _SLICE):
                own = owner[at:at + _SLICE]
                spans = zip(words.starts[start[at:at + _SLICE]].tolist(), words.ends[stop[at:at + _SLICE]].tolist())
                values = np.fromiter((xxhash.xxh64_intdigest(spelled[a:b], HASH_SEED) for a, b in spans), _U, len(own))
                firsts = np.flatnonzero(np.diff(own, prepend=-1))
                for bit in range(16):  # four counters of 16 bits ride in one sum
                    sums = np.add.reduceat(values >> _U(bit) & lanes, firsts)
                    ones[own[firsts], bit::16] += sums.view("<u2").reshape(-1, 4)
            prints = np.packbits(2 * ones > n[:, None], axis=1, bitorder="little").view("<i8").reshape(-1)
            yield pa.RecordBatch.from_pydict({"doc_id": texts.batch["doc_id"], "fingerprint": pa.array(prints, pa.int64())})

    return document_texts(documents).mapInArrow(hashed, "doc_id long, fingerprint long")


def _keyed(prints: DataFrame) -> DataFrame:
    """One row per key of each fingerprint."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for at in range(0, len(values), 4096):
                own = values[at:at + 4096]
                row, key = fingerprint_keys(own.view(_U))
                yield pa.RecordBatch.from_pydict({"key": pa.array(key), "fingerprint": pa.array(own[row])})

    return prints.mapInArrow(keys, "key long, fingerprint long")


def _near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(_U)) <= MAX_ERRORS


def spanning_links(prints: np.ndarray, probe: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links ``a, b`` (positions) that connect what is linked, and each position's distance class from the first.

    Only pairs with a member of ``probe`` are compared.  Members reached already are not
    searched for again, so a dense group costs its size times the number of its outliers.
    """
    left = np.arange(len(prints))
    a, b = [], []
    with_first = np.zeros(len(prints), bool)
    while len(left):
        edge, left, lead = left[:1], left[1:], left[0]
        with_first[edge] = lead == 0
        while len(edge) and len(left):
            now, edge = edge[:64], edge[64:]
            close = _near(prints[now][:, None], prints[left]) & (probe[now][:, None] | probe[left])
            found = close.any(axis=0)
            a.append(now[close[:, found].argmax(axis=0)])
            b.append(left[found])
            with_first[left[found]] = lead == 0
            edge = np.concatenate([edge, left[found]])
            left = left[~found]
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b]), with_first


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each (key, chunk), in a partition sorted by these and fingerprint.

    Fingerprints of a divided key that are not connected to its first one are reported as
    links to themselves, under their key.
    """
    names = ("key", "chunk", "fingerprint", "probe")

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        key, chunk, prints, probe = rows
        start = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (chunk[1:] != chunk[:-1]))[:len(key)])
        size = np.diff(np.append(start, len(key)))
        group = np.repeat(np.arange(len(start)), size)
        plain = ((size <= SMALL_GROUP) & (chunk[start] < 0))[group]
        a, b = [], []
        for step in range(1, SMALL_GROUP):
            i = np.flatnonzero((group[step:] == group[:-step]) & plain[step:])
            i = i[_near(prints[i], prints[i + step])]
            a.append(prints[i])
            b.append(prints[i + step])
        pairs = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=0)
        found = [(pairs[:, 0], pairs[:, 1], np.full(len(pairs), _NO_KEY))]
        for g in np.flatnonzero(~plain[start]).tolist():
            own = slice(start[g], start[g] + size[g])
            i, j, with_first = spanning_links(prints[own], probe[own])
            found.append((prints[own][i], prints[own][j], np.full(len(i), _NO_KEY)))
            if chunk[start[g]] >= 0:
                apart = prints[own][~with_first]
                found.append((apart, apart, np.full(len(apart), key[start[g]])))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["a", "b", "key"])

    held = None
    for batch in batches:
        rows = [batch[name].to_numpy(zero_copy_only=False) for name in names]
        rows = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
        open_ = (rows[0] == rows[0][-1:]) & (rows[1] == rows[1][-1:])  # the last group may go on
        cut = len(open_) - int(open_.sum())
        if cut:
            yield links([r[:cut] for r in rows])
        held = [r[cut:] for r in rows]
    if held is not None and len(held[0]):
        yield links(held)


def _met(rows: DataFrame) -> DataFrame:
    return reliable_checkpoint(rows.select("key", "chunk", "fingerprint", "probe").repartition("key", "chunk")
                               .sortWithinPartitions("key", "chunk", "fingerprint")
                               .mapInArrow(_meet, "a long, b long, key long"))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """``a, b``: links that connect all distinct fingerprints of ``prints`` within four bits of each other.

    Keys of more than ``GROUP_SIZE`` fingerprints are divided into chunks that all hold the
    smallest one.  What stays apart from it is then compared with all chunks.
    """
    # about a hundred rows come of one: spread them first
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = _keyed(prints.repartition(partitions, "fingerprint"))
    crowded = reliable_checkpoint(keyed.groupBy("key").agg(
        F.count("*").alias("n"), F.min("fingerprint").alias("lead")).where(F.col("n") > GROUP_SIZE).withColumn(
        "chunks", F.ceil(F.col("n") / GROUP_SIZE).cast("int")))
    if crowded.isEmpty():
        return _met(keyed.select("*", F.lit(-1).alias("chunk"), F.lit(True).alias("probe"))).select("a", "b")

    everywhere = F.sequence(F.lit(0), F.col("chunks") - 1)
    own = F.array(F.pmod(F.xxhash64("fingerprint"), "chunks").cast("int"))
    placed = keyed.join(crowded.drop("n"), "key", "left").withColumn("chunk", F.explode(
        F.when(F.col("chunks").isNull(), F.array(F.lit(-1)))
        .when(F.col("fingerprint") == F.col("lead"), everywhere).otherwise(own)))
    found = _met(placed.withColumn("probe", F.lit(True)))
    apart = found.where(F.col("key") != _NO_KEY).select("key", F.col("a").alias("fingerprint")).join(
        crowded, "key").select("key", "fingerprint", F.explode(everywhere).alias("chunk"), F.lit(True).alias("probe"))
    again = placed.where("chunk >= 0").select("key", "fingerprint", "chunk", F.lit(False).alias("probe")).union(
        apart).groupBy("key", "fingerprint", "chunk").agg(F.max("probe").alias("probe"))
    again = again.join(apart.select("key").distinct(), "key", "left_semi")
    return found.union(_met(again)).select("a", "b").where("a <> b")


def fingerprint_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents`` (``doc_id, text``).

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest ``doc_id``
    reachable over links, itself included.  Texts with fewer than four words are one
    shingle; NULL, empty and blank texts have fingerprint 0 and link like any other.
    Repeated rows keep one result each, and other columns are ignored.  A NULL ``doc_id``
    is kept, and names a class only where no other row can.
    """
    prints = reliable_checkpoint(fingerprints(documents))
    first = reliable_checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    parts = connected_components(link_fingerprints(first.select("fingerprint")))
    linked = first.join(parts, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "first")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    named = linked.join(least, "component").select("fingerprint", "least")
    classes = first.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
