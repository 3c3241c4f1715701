"""Keep texts whose lines read as content, by a linear-chain conditional random field.

Each line is described by a few shares (symbols, capitals, digits, ...).  The field
weighs them, and how labels follow each other; Viterbi decoding marks every line as
content or boilerplate, and the share of words on content lines decides.

The field is trained on documents with a quality label, whose lines all take their
document's label.  Training uses at most ``TRAINING_DOCUMENTS`` documents, picked by
hash; decoding and all other figures cover every text as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.text import WORD, Texts, distinct, document_texts, mix64, per_document, span_hashes, texts_of

#: Bound on the labelled documents that the field is trained on.
TRAINING_DOCUMENTS = 1500
#: Longer line sequences are trained on in pieces.
CHAIN_LINES = 64
CONTENT_SHARE = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
_U = np.uint64


def _members(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


_SYMBOL = _members("#*$%&|<>")
_CAPITAL = _members("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _members("0123456789")
_MARK = _members("!?:;=_/\\{}[]()@^~+")
_NEW_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_SHARE_STEPS = np.array([0.02, 0.05, 0.1, 0.2, 0.4])


class _Lines:
    """Words and lines of one batch, and the features of each line that has a word."""

    def __init__(self, texts: Texts):
        data, bounds = texts.data, texts.bounds
        self.texts = texts
        starts, ends = texts.runs(WORD)
        self.words = mix64(span_hashes(data, starts, ends))
        self.first_word = np.searchsorted(starts, bounds)
        self.sum = lambda member: np.concatenate([[0], np.cumsum(member[data], dtype=np.int64)])
        characters = self.sum(_NEW_CHARACTER)
        self.word_characters = per_document(characters[ends] - characters[starts], self.first_word)
        symbols = self.sum(_SYMBOL)
        self.symbols = symbols[bounds[1:]] - symbols[bounds[:-1]]

        breaks = np.flatnonzero(data == 0x0A)
        begin = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], breaks + 1]))
        begin = begin[begin < len(data)]
        # a line ends at its break, or where its text ends
        text_end = bounds[np.searchsorted(bounds, begin, "right")] if len(begin) else begin
        next_break = np.append(breaks, len(data))[np.searchsorted(breaks, begin)]
        end = np.minimum(next_break, text_end)
        first = np.searchsorted(starts, begin)
        n_words = np.searchsorted(starts, end) - first
        filled = n_words > 0
        self.begin, self.end, self.n_words = begin[filled], end[filled], n_words[filled]
        self.first_line = np.searchsorted(self.begin, bounds)
        owner = np.searchsorted(bounds, self.begin, "right") - 1
        name = mix64(span_hashes(data, self.begin, self.end) + mix64((self.end - self.begin).astype(_U))
                     + mix64(owner.astype(_U) + _U(7)))
        kinds, index = distinct(name)
        sample = np.full(len(kinds), len(name), np.int64)
        np.minimum.at(sample, index, np.arange(len(name)))
        self.repeated = sample[index] < np.arange(len(name))
        self.features = self._features(characters, symbols)

    def _features(self, characters: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        def within(sums):
            return sums[self.end] - sums[self.begin]

        length = np.maximum(within(characters), 1)
        columns = [np.ones(len(length)), self.repeated]
        for sums in (symbols, self.sum(_CAPITAL), self.sum(_DIGIT), self.sum(_MARK)):
            columns.extend((within(sums) / length)[:, None].T > _SHARE_STEPS[:, None])
        columns += [self.n_words < 4, self.n_words > 12, length / self.n_words > 10]
        return np.stack(columns, axis=1).astype(np.float32) if len(length) else np.zeros((0, 25), np.float32)

    def repeated_words(self) -> np.ndarray:
        """Per text, words inside ``REPEAT_WORDS``-word windows that it holds twice or more."""
        n = len(self.words)
        if n < REPEAT_WORDS:
            return np.zeros(self.texts.count, np.int64)
        owner = np.repeat(np.arange(self.texts.count), np.diff(self.first_word))
        last = n - REPEAT_WORDS + 1
        window = mix64(owner[:last].astype(_U) + _U(1))
        for step in range(REPEAT_WORDS):
            window = mix64(window * _U(0x9E3779B97F4A7C15) + self.words[step:step + last])
        valid = np.flatnonzero(owner[:last] == owner[REPEAT_WORDS - 1:])
        _, index = distinct(window[valid])
        again = valid[np.bincount(index)[index] > 1] if len(valid) else valid
        covered = np.zeros(n, bool)
        for step in range(REPEAT_WORDS):
            covered[again + step] = True
        return per_document(covered, self.first_word)


@dataclass
class LineField:
    """Weights of a two-label chain: label 1 is content, label 0 boilerplate."""

    weights: np.ndarray
    follow: np.ndarray  # score of each label after each label

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Viterbi labels of all chains at once; chain i is ``features[first[i]:first[i+1]]``."""
        score = features @ self.weights
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        start, lengths = first[:-1][order], lengths[order]
        came = np.zeros((len(score), 2), bool)
        best = np.zeros((len(order), 2))
        for step in range(int(lengths.max(initial=0))):
            n = int(np.searchsorted(-lengths, -step, "left"))
            at = start[:n] + step
            if step:
                paths = best[:n, :, None] + self.follow
                came[at] = paths[:, 1] >= paths[:, 0]  # ties are content
                best[:n] = paths.max(axis=1)
            best[:n, 1] += score[at]
        labels = np.zeros(len(score), bool)
        current = best[:, 1] >= best[:, 0]
        for step in range(int(lengths.max(initial=0)) - 1, -1, -1):
            n = int(np.searchsorted(-lengths, -step, "left"))
            at = start[:n] + step
            labels[at] = current[:n]
            current[:n] = came[at, current[:n].astype(int)]
        return labels


def fit_field(features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 100,
              rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Maximum conditional likelihood by gradient ascent; gradients come from the forward-backward algorithm."""
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    if not len(features):
        return field
    lengths = np.diff(first)
    steps, chains = int(lengths.max()), len(lengths)
    place = np.repeat(np.arange(chains), lengths), np.arange(len(features)) - np.repeat(first[:-1], lengths)
    inside = np.zeros((chains, steps), bool)
    inside[place] = True
    label = np.zeros((chains, steps), int)
    label[place] = labels
    pairs = inside[:, 1:]
    seen = np.array([[(pairs & (label[:, :-1] == a) & (label[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    seen_features = features.T @ labels
    speed = [np.zeros_like(field.weights), np.zeros_like(field.follow)]
    for _ in range(rounds):
        score = np.zeros((chains, steps, 2))
        score[(*place, 1)] = features @ field.weights
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, steps):
            forward[:, t] = score[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + field.follow, axis=1)
        for t in range(steps - 2, -1, -1):
            ahead = np.logaddexp.reduce((score[:, t + 1] + backward[:, t + 1])[:, None, :] + field.follow, axis=2)
            backward[:, t] = np.where(inside[:, t + 1, None], ahead, 0)
        total = np.logaddexp.reduce(forward[:, 0] + backward[:, 0], axis=1)
        chance = np.exp(forward[..., 1] + backward[..., 1] - total[:, None])[place]
        joint = np.exp(forward[:, :-1, :, None] + field.follow + (score + backward)[:, 1:, None, :]
                       - total[:, None, None, None]) * pairs[..., None, None]
        gradients = [(seen_features - features.T @ chance) / len(features) - decay * field.weights,
                     (seen - joint.sum(axis=(0, 1))) / len(features) - decay * field.follow]
        for i, (value, gradient) in enumerate(zip((field.weights, field.follow), gradients)):
            speed[i] = 0.9 * speed[i] + gradient
            value += rate * 10 * speed[i] / 2
    return field


def train_line_field(documents: DataFrame, labels: DataFrame) -> LineField:
    """Train on at most ``TRAINING_DOCUMENTS`` documents labelled in ``labels`` (``doc_id, quality``).

    Without labelled documents the field is neutral and calls every line content.
    """
    known = labels.where("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            lines = _Lines(texts)
            yield pa.RecordBatch.from_pydict({
                "doc_id": texts.batch["doc_id"], "quality": texts.batch["quality"].cast(pa.int32()),
                "lines": pa.array([lines.features[a:b].astype(np.uint8).tobytes() for a, b in
                                   zip(lines.first_line[:-1], lines.first_line[1:])], pa.binary())})

    # at most TRAINING_DOCUMENTS ids are broadcast
    rows = document_texts(documents).join(F.broadcast(chosen), "doc_id").mapInArrow(
        describe, "doc_id long, quality int, lines binary").collect()
    features, lengths, quality = [], [], []
    for row in sorted(rows, key=lambda r: r.doc_id):
        own = np.frombuffer(row.lines, np.uint8).reshape(-1, 25)
        for at in range(0, len(own), CHAIN_LINES):
            features.append(own[at:at + CHAIN_LINES])
            lengths.append(len(features[-1]))
            quality.append(row.quality)
    if not features:
        return fit_field(np.zeros((0, 25)), np.zeros(1, int), np.zeros(0))
    first = np.concatenate([[0], np.cumsum(lengths)])
    return fit_field(np.concatenate(features).astype(np.float64), first, np.repeat(np.array(quality) > 0, lengths))


def judge_texts(documents: DataFrame, field: LineField) -> DataFrame:
    """``documents`` with word and line counts, ``base_failed``, ``content_share`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words or mostly repeated ones;
    they are not kept.  Of the rest, those with at least ``CONTENT_SHARE`` of their words on
    content lines are.  NULL texts have no words; all columns of ``documents`` remain, but
    for those whose names the results take.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share", "base_failed", "kept")
    rest = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in added]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            lines = _Lines(texts)
            words, again = np.diff(lines.first_word).astype(np.int64), lines.repeated_words()
            content = field.decode(lines.features, lines.first_line)
            share = per_document(lines.n_words * content, lines.first_line) / np.maximum(words, 1)
            failed = (words < MIN_WORDS) | (100 * again > MAX_REPEATED_PERCENT * words)
            columns = {n: texts.batch[n] for n in texts.batch.schema.names}
            results = (words, lines.word_characters, lines.symbols, per_document(lines.repeated, lines.first_line),
                       again, share, failed, ~failed & (share >= CONTENT_SHARE))
            yield pa.RecordBatch.from_pydict(columns | dict(zip(added, map(pa.array, results))))

    plain = documents.select(*rest)
    schema = T.StructType(list(plain.schema.fields))
    for name, kind in zip(added, ("long",) * 5 + ("double", "boolean", "boolean")):
        schema = schema.add(name, kind)
    return plain.mapInArrow(judge, schema)
