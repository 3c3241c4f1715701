"""Token-id files: frequency-ranked ids in byte-aligned variable-length code.

Frequent tokens get small numbers, so most take one byte.  Two-bit lengths are kept
apart from the data bytes, four to a control byte; a decoder looks each control
byte up in a table of byte positions and gathers four numbers at once.

Files hold documents in ascending ``doc_id`` order, in chunks that decode alone.
They are Parquet files of binary columns, so any file system that Spark writes to
serves, and a lost task's half-written file is discarded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditlens.llm.text import Texts, distinct, document_texts, mix64, span_hashes, texts_of
from creditlens.session import new_work_dir

END_ID = 0
#: Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 3_000_000
_U = np.uint64

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3
_TAKEN = _LENGTHS.sum(axis=1) + 4
_STARTS = np.cumsum(_LENGTHS + 1, axis=1) - _LENGTHS - 1
_GATHER = (_STARTS[:, :, None] + np.arange(4)).reshape(256, 16)
_PRESENT = (np.arange(4) <= _LENGTHS[:, :, None]).reshape(256, 16)


def encode_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    values = np.ascontiguousarray(values, "<u4")
    length = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[:len(values)] = length
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= length[:, None]]
    return control.tobytes(), data.tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that :func:`encode_numbers` was given."""
    control = np.frombuffer(control, np.uint8)
    data = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(16, np.uint8)])
    taken = _TAKEN[control]
    start = np.cumsum(taken) - taken
    if len(control):
        start = np.minimum(start, len(data) - 16)
    found = data[start[:, None] + _GATHER[control]] * _PRESENT[control]
    return found.astype(np.uint8).view("<u4").reshape(-1)[:count]


def _bytes_where(*spans: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in spans:
        table[low:high + 1] = True
    return table


_PRINTABLE = _bytes_where((0x21, 0x7E))
_BLANK = _bytes_where((0x20, 0x20), (0x0A, 0x0A))
#: Lead bytes of characters that can be Unicode white space.
_DOUBTFUL = _bytes_where((0x00, 0x20), (0x7F, 0x7F), (0xC2, 0xC2), (0xE1, 0xE3))
_LATIN = 0xC3


class WordEncoder:
    """Token ids of whole texts from a tokenizer file, each distinct word being tokenized once per worker.

    A byte-level tokenizer never joins what stands before a single blank between two
    visible characters with what follows, so texts are cut there.
    """

    _made: dict[str, "WordEncoder"] = {}

    @classmethod
    def of(cls, content: str) -> "WordEncoder":
        key = str(hash(content))
        if key not in cls._made:
            cls._made = {key: cls(content)}
        return cls._made[key]

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(self.size)])
        self._forget()

    def _forget(self) -> None:
        self.known, self.start, self.length = np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0

    def _plain(self, piece: bytes) -> bool:
        """A blank, then visible characters only: such pieces can be tokenized side by side."""
        codes = np.frombuffer(piece, np.uint8)
        return (len(codes) > 1 and codes[0] == 0x20 and not _DOUBTFUL[codes[1:]].any()
                and bool(_PRINTABLE[codes[-1]] or codes[-2] == _LATIN) and bool(_PRINTABLE[codes[1]] or codes[1] == _LATIN))

    def _tokenize(self, pieces: list[bytes]) -> list[np.ndarray]:
        found: list = [None] * len(pieces)
        plain = [i for i, p in enumerate(pieces) if self._plain(p)]
        groups = [plain[i:i + 256] for i in range(0, len(plain), 256)]
        texts = [b"".join(pieces[i] for i in g).decode() for g in groups]
        for group, one in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(one.ids, np.uint32)
            cuts = np.flatnonzero(self.spaced[ids])
            if len(cuts) == len(group):
                for i, part in zip(group, np.split(ids, cuts[1:])):
                    found[i] = part
        rest = [i for i, f in enumerate(found) if f is None]
        for i, one in zip(rest, self.tokenizer.encode_batch_fast([pieces[i].decode() for i in rest],
                                                                add_special_tokens=False)):
            found[i] = np.array(one.ids, np.uint32)
        return found

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        if len(self.known) + len(keys) > REMEMBERED_WORDS and len(self.known):
            self._forget()
        found = self._tokenize(pieces)
        lengths = np.array([len(f) for f in found], np.int32)
        flat = np.concatenate(found)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(flat)] = flat
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(flat)
        at = np.searchsorted(self.known, keys)
        self.known, self.start, self.length = (
            np.insert(a, at, b) for a, b in ((self.known, keys), (self.start, starts), (self.length, lengths)))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch, each text followed by the end id, and how many each text has."""
        data, bounds = texts.data, texts.bounds
        if not len(data):
            return np.full(texts.count, END_ID, np.uint32), np.ones(texts.count, np.int64)
        visible_before = _PRINTABLE[data]
        visible_before[1:] |= data[:-1] == _LATIN
        visible_after = _PRINTABLE[data] | (data == _LATIN)
        cut = np.zeros(len(data), bool)
        cut[1:-1] = _BLANK[data[1:-1]] & visible_before[:-2] & visible_after[2:]
        inner = bounds[:-1][np.diff(bounds) > 0]
        cut[inner] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        keys, index = distinct(mix64(span_hashes(data, starts, ends) + (ends - starts).astype(_U)))
        sample = np.empty(len(keys), np.int64)
        sample[index] = np.arange(len(index))
        at = np.minimum(np.searchsorted(self.known, keys), max(len(self.known) - 1, 0))
        new = self.known[at] != keys if len(self.known) else np.ones(len(keys), bool)
        if new.any():
            if len(self.known) + int(new.sum()) > REMEMBERED_WORDS:
                self._forget()
                new[:] = True
            raw = data.tobytes()
            self._learn(keys[new], [raw[a:b] for a, b in zip(starts[sample[new]].tolist(), ends[sample[new]].tolist())])
            at = np.searchsorted(self.known, keys)
        piece = at[index]
        lengths = self.length[piece].astype(np.int64)
        first = np.searchsorted(starts, bounds)
        sums = np.concatenate([[0], np.cumsum(lengths)])
        counts = sums[first[1:]] - sums[first[:-1]] + 1
        source = np.repeat(self.start[piece] - sums[:-1], lengths) + np.arange(sums[-1])
        out = np.full(sums[-1] + texts.count, END_ID, np.uint32)
        inside = np.ones(len(out), bool)
        inside[np.cumsum(counts) - 1] = False
        out[inside] = self.ids[source]
        return out, counts


_CHUNK = ("part int, before long, n_ids long, doc_ids array<bigint>, lengths array<bigint>, control binary, data binary")


def encode_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """All texts' token ids in ascending ``doc_id`` order (then by text), in chunks that decode alone.

    ``tokenizer`` is the content of a byte-level tokenizer file.  NULL texts are empty.  The
    chunks are kept, compressed, in the shared checkpoint folder; each task adds one row of
    ``used`` ids and how often it met them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = WordEncoder.of(tokenizer), TaskContext.get().partitionId(), 0
        total = np.zeros(encoder.size, np.int64)
        for texts in texts_of(batches):
            ids, counts = encoder.encode(texts)
            total += np.bincount(ids, minlength=encoder.size)
            yield _chunk(part, before, texts.batch["doc_id"], counts, ids, None, None)
            before += len(ids)
        used = np.flatnonzero(total)
        yield _chunk(part, before, [], np.zeros(0, np.int64), np.zeros(0, np.uint32), used, total[used])

    ordered = document_texts(documents).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    folder = new_work_dir(documents.sparkSession, "token-ids")
    ordered.mapInArrow(encode, f"{_CHUNK}, used array<bigint>, times array<bigint>").write.option(
        "compression", "zstd").parquet(folder)
    return documents.sparkSession.read.parquet(folder)


def _chunk(part: int, before: int, doc_ids, lengths: np.ndarray, ids: np.ndarray, *counts) -> pa.RecordBatch:
    control, data = encode_numbers(ids)
    lists = [pa.array([None if values is None else pa.array(values, pa.int64())], pa.list_(pa.int64()))
             for values in (doc_ids, lengths, *counts)]
    return pa.RecordBatch.from_arrays(
        [pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()), *lists[:2],
         pa.array([control], pa.binary()), pa.array([data], pa.binary()), *lists[2:]],
        ["part", "before", "n_ids", "doc_ids", "lengths", "control", "data", "used", "times"][:7 + len(counts)])


def token_ranks(encoded: DataFrame, tokenizer: str) -> np.ndarray:
    """Token ids from the most to the least frequent over all texts (at most the vocabulary's size)."""
    rows = encoded.where("used is not null").select(F.explode(F.arrays_zip("used", "times")).alias("one")).groupBy(
        "one.used").agg(F.sum("one.times").alias("n"))
    counted = {r.used: r.n for r in rows.collect()}
    size = WordEncoder.of(tokenizer).size
    return np.array(sorted(range(size), key=lambda i: (-counted.get(i, 0), i)), np.uint32)


def write_token_files(encoded: DataFrame, ranks: np.ndarray, folder: str) -> None:
    """Write encoded documents into ``folder``, which must not exist, with ids replaced by their ranks."""
    rank_of = np.empty(len(ranks), np.uint32)
    rank_of[ranks] = np.arange(len(ranks), dtype=np.uint32)

    def renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch[n][i] for n in batch.schema.names}
                ids = decode_numbers(row["control"].as_buffer(), row["data"].as_buffer(), row["n_ids"].as_py())
                yield _chunk(row["part"].as_py(), row["before"].as_py(), row["doc_ids"].values,
                             row["lengths"].values.to_numpy(), rank_of[ids])

    encoded.where("used is null").drop("used", "times").mapInArrow(renumber, _CHUNK).write.option(
        "compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str, ranks: np.ndarray) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the files.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as
    little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch[n][i] for n in batch.schema.names}
                ids = ranks[decode_numbers(row["control"].as_buffer(), row["data"].as_buffer(), row["n_ids"].as_py())]
                lengths = row["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                raw = memoryview(ids.astype("<u4").tobytes())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row["doc_ids"].values, "start": ends - lengths + row["first"].as_py(), "n_tokens": lengths,
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * (e - n):4 * e])
                                           for e, n in zip(ends.tolist(), lengths.tolist())], pa.int64())})

    chunks = spark.read.parquet(folder)
    # one row per written partition, so one window over them all stays small
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("offset"))
    return chunks.join(F.broadcast(parts), "part").withColumn("first", F.col("offset") + F.col("before")).select(
        "first", "n_ids", "doc_ids", "lengths", "control", "data").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
