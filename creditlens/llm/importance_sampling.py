"""Importance resampling: draw the documents that look most like a target collection.

Every document is described by hashed counts of its words and word pairs.  A bucket's
gain is the log ratio of its share in the target to its share in the documents; a
document weighs the mean gain of its features.  Gumbel noise, fixed by seed and
``doc_id``, turns "highest scores" into a draw without replacement in proportion to the
weights.

Buckets are CRC-32 values of the features' bytes.  Each distinct feature of a slice is
hashed once: features of equal length form a matrix of bytes, and all their checksums
advance together, one column at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.joined_words import JoinedWords
from creditlens.llm.text import ALPHANUMERIC, distinct, document_texts, mix64, per_document, texts_of
from creditlens.operators.ranking import ordered_positions
from creditlens.session import reliable_checkpoint

BUCKETS = 10_000
MIN_WORDS = 20
#: Words whose features are hashed together.
SLICE_WORDS = 1 << 18
#: Longer features are rare, so that columns would hold a byte or two: they are hashed one by one.
COLUMN_BYTES = 256
_CRC_POLYNOMIAL = 0xEDB88320


def _crc_steps() -> np.ndarray:
    """What each value of the low byte adds to a CRC-32 shifted by one byte."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(_CRC_POLYNOMIAL), step >> 1)
    return step


_STEPS = _crc_steps()


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every ``data[start:end]``, length by length."""
    sizes = ends - starts
    out = np.zeros(len(sizes), np.uint32)
    order = np.argsort(sizes, kind="stable")
    lengths, cuts = np.unique(sizes[order], return_index=True)
    for length, rows in zip(lengths.tolist(), np.split(order, cuts[1:])):
        if length > COLUMN_BYTES:
            out[rows] = [zlib.crc32(data[a:a + length]) for a in starts[rows].tolist()]
        elif length:
            matrix = np.lib.stride_tricks.sliding_window_view(data, length)[starts[rows]]
            crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
            for column in np.ascontiguousarray(matrix.T):
                crc = _STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
            out[rows] = ~crc
    return out


def _feature_buckets(words: JoinedWords) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slice by slice, each word's bucket and that of the pair it starts (-1: none)."""
    count = len(words.starts)
    last = np.zeros(count + 1, bool)
    last[words.first[1:] - 1] = True  # index -1, for leading empty texts, is the spare one
    for at in range(0, count, SLICE_WORDS):
        stop = min(at + SLICE_WORDS, count)
        ahead = min(stop + 1, count)  # the last pair needs one more word
        starts, ends = words.starts[at:ahead], words.ends[at:ahead]
        word = words.spelled(at, ahead).dictionary_encode().indices.to_numpy().astype(np.int64)
        some = np.zeros(word.max() + 1, np.int64)
        some[word] = np.arange(len(word))
        single = crc32_of_spans(words.data, starts[some], ends[some]) % BUCKETS

        paired = np.flatnonzero(~last[at:stop])
        kinds, pair = distinct(mix64((word[paired] * len(some) + word[paired + 1]).astype(np.uint64)))
        some = np.zeros(len(kinds), np.int64)
        some[pair] = paired
        double = np.full(stop - at, -1, np.int64)
        double[paired] = (crc32_of_spans(words.data, starts[some], ends[some + 1]) % BUCKETS)[pair]
        yield single[word[:stop - at]].astype(np.int64), double


def bucket_counts(documents: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for texts in texts_of(batches):
            for single, double in _feature_buckets(JoinedWords(texts, ALPHANUMERIC)):
                total += np.bincount(single, minlength=BUCKETS) + np.bincount(double + 1, minlength=BUCKETS + 1)[1:]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in document_texts(documents).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares in the target and in the documents."""
    of_all, of_target = float(counts.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * of_all / ((s + 1.0) * of_target)))
                     for s, t in zip(counts.tolist(), target.tolist())], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_features, weight``: the floored mean gain of each text's features (0 without any)."""

    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        more = np.append(gains, 0)  # bucket -1: no pair starts here
        for texts in texts_of(batches):
            words = JoinedWords(texts, ALPHANUMERIC)
            n = np.maximum(2 * np.diff(words.first) - 1, 0)
            parts = [more[single] + more[double] for single, double in _feature_buckets(words)]
            total = per_document(np.concatenate([np.zeros(0, np.int64), *parts]), words.first)
            yield pa.RecordBatch.from_pydict({
                "doc_id": texts.batch["doc_id"], "n_features": pa.array(n, pa.int64()),
                "weight": pa.array(total // np.maximum(n, 1), pa.int64())})

    return document_texts(documents).mapInArrow(weights, "doc_id long, n_features long, weight long")


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Score every row of ``documents`` (``doc_id, text``) and draw ``percent`` of those with 20 words or more.

    ``target`` needs a ``text`` column.  Returns ``doc_id, n_features, weight, score, rank``;
    ``rank`` numbers the drawn rows from the highest score (ties: smaller ``doc_id``) and is
    NULL for all others.  Texts that are NULL, empty or without words have no features and
    weight 0; repeated rows are drawn separately; other columns are ignored; a NULL
    ``doc_id`` takes the noise of an empty one.  An empty target gives the same gain to
    equally frequent features.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target.select(F.lit(0).alias("doc_id"), "text")))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                                      256), 1, 8), 16, 10).cast("long")
    scored = reliable_checkpoint(weigh(documents, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))))
    eligible = F.col("n_features") >= 2 * MIN_WORDS - 1
    drawn = scored.where(eligible).count() * percent // 100
    ranked = ordered_positions(scored, [eligible.desc(), F.col("score").desc(), F.col("doc_id").asc()], position_col="rank")
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long"))
