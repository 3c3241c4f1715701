"""Score texts with a bigram language model smoothed by deleted interpolation.

The probability of a token is a mixture of three maximum-likelihood estimates:
its share after the previous token, its share of all tokens and a uniform share.
Training documents are parted once more: counts come from most of them, and the
mixture weights, one triple per octave of the context's frequency, maximise the
likelihood of the tuning part by expectation-maximisation.  The final estimates
count all training documents.

All counts are exact over the corpus.  Words are compared through 64-bit hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm import exchange
from creditlens.llm.text import distinct, document_texts, mix64
from creditlens.session import reliable_checkpoint

FIT, TUNE, UNSEEN = 0, 1, 2
#: One training document in so many tunes the mixture weights.
TUNE_EVERY = 16
CONTEXT_BUCKETS = 48
_END = mix64(np.array([0x0E0D], np.uint64))[0]
_U = np.uint64


class _Events:
    """All token events of a block: each text's words, then one end token."""

    def __init__(self, block: pa.Table):
        words, lengths = [], []
        for texts in exchange.block_texts(block):
            hashes, first = texts.words()
            ends = first[1:] + np.arange(texts.count)
            tokens = np.full(len(hashes) + texts.count, _END, _U)
            inside = np.ones(len(tokens), bool)
            inside[ends] = False
            tokens[inside] = hashes
            words.append(tokens)
            lengths.append(np.diff(first) + 1)
        tokens = np.concatenate(words)
        self.lengths = np.concatenate(lengths)
        self.first = np.concatenate([[0], np.cumsum(self.lengths)])
        pairs = mix64(np.concatenate([[_END], tokens[:-1]]) * _U(0x9E3779B97F4A7C15) + tokens)
        self.keys, index = distinct(np.concatenate([tokens & ~_U(1), pairs | _U(1)]))
        self.token, self.pair = index[:len(tokens)], index[len(tokens):]
        # the token before the first one is an end token, like the last one
        self.context = np.concatenate([self.token[-1:], self.token[:-1]])

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen documents."""
        events = np.repeat(chosen, self.lengths)
        index = np.concatenate([self.token[events], self.pair[events]])
        return np.bincount(index, minlength=len(self.keys)).astype(np.uint32)


def _questions(block: pa.Table) -> exchange.Columns:
    events, part = _Events(block), block["part"].to_numpy()
    return {"key": events.keys, "fit": events.counts(part == FIT), "tune": events.counts(part == TUNE)}


def _answers(keys: np.ndarray, columns: exchange.Columns):
    groups = exchange.Groups(keys)
    fit = groups.reduce(np.add, columns["fit"].astype(np.int64))
    every = fit + groups.reduce(np.add, columns["tune"].astype(np.int64))
    word = (groups.keys & _U(1)) == 0
    facts = {"fit_tokens": int(fit[word].sum()), "fit_types": int((fit[word] > 0).sum()),
             "tokens": int(every[word].sum()), "types": int((every[word] > 0).sum())}
    return {"fit": groups.spread(fit), "every": groups.spread(every)}, facts


def _context_bucket(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(count + 1.0)), CONTEXT_BUCKETS - 1).astype(np.int32)


def _tuning_events(block: pa.Table, found: exchange.Columns) -> pa.Table:
    events, count = _Events(block), found["fit"]
    columns = [count[events.context], count[events.pair], count[events.token]]
    signature = np.zeros(len(events.token), _U)
    for column in columns:
        signature = mix64(signature * _U(31) + column.astype(_U))
    kinds, index = distinct(signature)
    sample = np.empty(len(kinds), np.int64)
    sample[index] = np.arange(len(index))
    names = ("context_count", "pair_count", "word_count")
    return pa.table({**{n: c[sample] for n, c in zip(names, columns)}, "events": np.bincount(index)})


def mixture_weights(events: DataFrame, tokens: int, types: int,
                    rounds: int = 40, tolerance: float = 1e-3) -> np.ndarray:
    """EM for the (pair, word, uniform) weights of every context-frequency bucket.

    ``events`` holds held-out events by ``context_count``, ``pair_count`` and
    ``word_count`` in the fitted counts, and how many ``events`` look like that.
    Buckets without held-out events keep even weights; unseen contexts have no
    pair share to weigh.
    """
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    bucket = F.least(F.ceil(F.log2(F.col("context_count") + 1.0)), F.lit(CONTEXT_BUCKETS - 1)).cast("int")
    shares = reliable_checkpoint(events.groupBy("context_count", "pair_count", "word_count").agg(
        F.sum("events").alias("events")).select(
        bucket.alias("bucket"), "events",
        (F.col("pair_count") / F.greatest("context_count", F.lit(1))).alias("p0"),
        (F.col("word_count") / F.lit(max(tokens, 1))).alias("p1"), F.lit(1 / (types + 1)).alias("p2")))
    for _ in range(rounds):
        parts = [F.element_at(F.array(*map(F.lit, weights[:, k].tolist())), F.col("bucket") + 1) * F.col(f"p{k}")
                 for k in range(3)]
        sums = shares.select("bucket", "events", *(p.alias(f"m{k}") for k, p in enumerate(parts))).groupBy(
            "bucket").agg(F.sum("events").alias("n"), *(
                F.sum(F.col("events") * F.col(f"m{k}") / (F.col("m0") + F.col("m1") + F.col("m2"))).alias(f"s{k}")
                for k in range(3))).collect()
        change = 0.0
        for row in sums:
            new = np.array([row.s0, row.s1, row.s2]) / row.n
            change = max(change, float(np.abs(new - weights[row.bucket]).max()))
            weights[row.bucket] = new
        if change < tolerance:
            break
    # no event may get probability zero: keep a trace of the uniform share
    weights = np.maximum(weights, [0, 0, 1e-6])
    return weights / weights.sum(axis=1, keepdims=True)


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model learned from the ``training`` ones.

    ``documents`` needs ``doc_id`` and ``text`` (NULL counts as empty: its only token
    is the end); ``training`` is a condition on its columns.  Returns one row per row:
    ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, where
    ``base_score`` is an add-one unigram score for comparison.
    """
    part = F.when(~F.coalesce(training, F.lit(False)), UNSEEN).when(
        F.pmod(F.xxhash64("doc_id"), F.lit(TUNE_EVERY)) == 0, TUNE).otherwise(FIT)
    parted = documents.withColumn("_part", part)
    packed = [exchange.pack_documents(document_texts(rows, F.col("_part").alias("part")))
              .withColumn("block", F.col("block") * 2 + tune).withColumn("tune", F.lit(bool(tune)))
              for tune, rows in ((0, parted.where(F.col("_part") != TUNE)), (1, parted.where(F.col("_part") == TUNE)))]
    blocks = packed[0].union(packed[1])
    answers = reliable_checkpoint(exchange.ask(blocks, _questions, _answers, exchange.bucket_count(blocks)))
    facts = {"fit_tokens": 0, "fit_types": 0, "tokens": 0, "types": 0} | exchange.total_facts(answers)

    tuning = blocks.where("tune")
    events = exchange.with_answers(
        tuning, answers.join(F.broadcast(tuning.select("block")), "block", "left_semi"), _tuning_events,
        "context_count long, pair_count long, word_count long, events long")
    weights = mixture_weights(events, facts["fit_tokens"], facts["fit_types"])
    tokens, types = facts["tokens"], facts["types"]

    def score(block: pa.Table, found: exchange.Columns) -> pa.Table:
        events, count = _Events(block), found["every"].astype(np.float64)
        context, word = count[events.context], count[events.token]
        mixture = weights[_context_bucket(context)]
        chance = (mixture[:, 0] * count[events.pair] / np.maximum(context, 1)
                  + mixture[:, 1] * word / max(tokens, 1) + mixture[:, 2] / (types + 1))
        base = np.log10((word + 1) / (tokens + types + 1))
        at = events.first[:-1]
        return pa.table({
            "doc_id": block["doc_id"], "held_out": pa.array(block["part"].to_numpy() == UNSEEN),
            "n_tokens": events.lengths.astype(np.int64),
            "n_known": np.add.reduceat((word > 0).astype(np.int64), at),
            "train_tokens": np.full(len(at), tokens, np.int64),
            "base_score": np.add.reduceat(base, at), "score": np.add.reduceat(np.log10(chance), at)})

    return exchange.with_answers(
        blocks, answers, score, "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double")

