"""Ranked lexical search: the best documents for each of a set of query texts, by exact integer scores.

A document is a vector of impacts over the query terms, and its score the inner product
with the query's term weights.  Every task orders its documents by vector length and goes
through them in buckets, longest first, keeping the best scores so far for each query:

* the product of two vectors' lengths bounds their inner product (Cauchy-Schwarz), so once
  that falls below a query's worst kept score, all further buckets are skipped;
* inside a bucket, rare terms are added up first; the highest impact of each remaining term
  and the length of the remaining query bound what a document can still gain;
* survivors are scored again in integers.

Queries go through in blocks of bounded size, each in one pass over the documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from creditlens.llm.joined_words import JoinedWords
from creditlens.llm.text import ALPHANUMERIC, Texts, document_texts, texts_of
from creditlens.operators.ranking import ordered_positions
from creditlens.session import reliable_checkpoint

TOP = 20
#: Query text that is sent to all tasks at once.
QUERY_BYTES = 4 << 20
#: Documents that a task orders by length at a time, and those of one bucket.
ORDERED_DOCUMENTS = 16_384
BUCKET_DOCUMENTS = 1_024
#: Groups in which the tasks' best documents are compared before the final ranking.
MERGE_GROUPS = 64
#: Bounds are rounded sums; this share is more than their error.
_SLACK = 1 - 1e-9


class _Queries:
    """Term counts of one block of queries over their common vocabulary."""

    def __init__(self, texts: list[str]):
        words = JoinedWords(Texts(pa.table({"text": pa.array(texts, pa.string())})), ALPHANUMERIC)
        coded = words.spelled(0, len(words.starts)).dictionary_encode()
        self.vocabulary = coded.dictionary
        terms = coded.indices.to_numpy().tolist()
        self.counts = [Counter(terms[a:b]) for a, b in zip(words.first.tolist(), words.first[1:].tolist())]


def term_vectors(documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: how often each text has which terms of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in texts_of(batches):
            words = JoinedWords(texts, ALPHANUMERIC)
            coded = words.spelled(0, len(words.starts)).dictionary_encode()
            known = pc.fill_null(pc.index_in(coded.dictionary, value_set=vocabulary), -1).to_numpy()
            term = known[coded.indices.to_numpy()].astype(np.int64)
            n_terms = np.diff(words.first)
            place = np.repeat(np.arange(texts.count) * len(vocabulary), n_terms) + term
            place, times = np.unique(place[term >= 0], return_counts=True)
            cuts = pa.array(np.searchsorted(place, np.arange(texts.count + 1) * len(vocabulary)), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(values, pa.int32()))
                     for values in (place % max(len(vocabulary), 1), times)]
            yield pa.RecordBatch.from_arrays([texts.batch["doc_id"], pa.array(n_terms, pa.int64()), *lists],
                                             ["doc_id", "n_terms", "terms", "counts"])

    return document_texts(documents).mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def document_frequencies(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    out = np.zeros(n_terms, np.int64)
    for term, n in vectors.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


class _Query:
    """One query's weighted terms, heaviest first, and its best documents so far."""

    def __init__(self, number: int, counts: Counter, weights: np.ndarray):
        terms = np.array(sorted(counts, key=lambda t: (-weights[t], t)), np.int64)
        times = np.array([counts[t] for t in terms.tolist()], np.int64)
        self.number, self.terms, self.weights = number, terms, times * weights[terms]
        # a term's weight is shared evenly between the lengths of query and document
        squares = times * times * weights[terms]
        self.lengths = np.sqrt(np.append(np.cumsum(squares[::-1])[::-1], 0))
        self.scores, self.ids, self.least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, ids: np.ndarray, scores: np.ndarray, top: int) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:top]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == top:
            self.least = max(1, int(self.scores[-1]))


class _Bucket:
    """Documents of similar length with their impacts, by document and by term."""

    def __init__(self, ids, lengths, sizes, terms, impacts, n_terms: int):
        self.ids, self.lengths, self.terms, self.impacts = ids, lengths, terms, impacts
        self.starts = np.cumsum(sizes) - sizes
        self.sizes = sizes
        order = np.argsort(terms, kind="stable")
        self.holder = np.repeat(np.arange(len(ids)), sizes)[order]
        self.by_term = impacts[order]
        self.cuts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        held = np.flatnonzero(np.diff(self.cuts))
        self.highest = np.zeros(n_terms, np.int64)
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.by_term, self.cuts[held])

    def search(self, query: _Query, spread: np.ndarray, top: int) -> None:
        """Offer the query every document that may belong to its best; ``spread`` is all zeros, and is left so."""
        least = query.least * _SLACK
        gains = (query.weights * self.highest[query.terms]).astype(np.float64)
        rest = np.append(np.cumsum(gains[::-1])[::-1], 0)
        used = int(np.argmax(rest < least))
        found = np.zeros(len(self.ids))
        for term, weight in zip(query.terms[:used].tolist(), query.weights[:used].tolist()):
            own = slice(self.cuts[term], self.cuts[term + 1])
            found[self.holder[own]] += weight * self.by_term[own]
        near = np.flatnonzero(found + np.minimum(rest[used], query.lengths[used] * self.lengths) >= least)
        if len(near):
            sizes = self.sizes[near]
            first = np.cumsum(sizes) - sizes
            entries = np.arange(sizes.sum()) + np.repeat(self.starts[near] - first, sizes)
            spread[query.terms] = query.weights
            scores = np.add.reduceat(spread[self.terms[entries]] * self.impacts[entries], first)
            spread[query.terms] = 0
            kept = scores >= query.least
            query.add(self.ids[near[kept]], scores[kept], top)


def _best_documents(vectors: DataFrame, queries: _Queries, weights: np.ndarray, n_documents: int, n_words: int,
                    top: int) -> DataFrame:
    """``query, doc_id, score``: the best documents that each task has for each query."""
    counts, n_terms = queries.counts, len(weights)

    def buckets(table: pa.Table) -> Iterator[_Bucket]:
        sizes = pc.list_value_length(table["terms"]).to_numpy().astype(np.int64)
        terms = pc.list_flatten(table["terms"]).to_numpy()
        times = pc.list_flatten(table["counts"]).to_numpy().astype(np.int64)
        # Python's integers: this product can exceed 64 bits
        share = np.array([75 + 25 * n * n_documents // n_words for n in table["n_terms"].to_pylist()], np.int64)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        impacts = 1_000_000_000 * times // (1000 * times + 12 * share[owner])
        lengths = np.sqrt(np.bincount(owner, weights[terms] * impacts.astype(np.float64) ** 2, len(sizes)))
        starts, ids = np.cumsum(sizes) - sizes, table["doc_id"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        for at in range(0, len(order), BUCKET_DOCUMENTS):
            rows = order[at:at + BUCKET_DOCUMENTS]
            own = sizes[rows]
            entries = np.arange(own.sum()) + np.repeat(starts[rows] - (np.cumsum(own) - own), own)
            yield _Bucket(ids[rows], lengths[rows], own, terms[entries], impacts[entries], n_terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_queries = [_Query(i, c, weights) for i, c in enumerate(counts)]
        spread = np.zeros(n_terms, np.int64)
        held, n_held = [], 0

        def go() -> None:
            open_ = all_queries
            for bucket in buckets(pa.Table.from_batches(held)):
                open_ = [q for q in open_ if q.lengths[0] * bucket.lengths[0] >= q.least * _SLACK]
                for query in open_:
                    bucket.search(query, spread, top)

        for batch in batches:
            held.append(batch)
            n_held += batch.num_rows
            if n_held >= ORDERED_DOCUMENTS:
                go()
                held, n_held = [], 0
        if n_held:
            go()
        for query in all_queries:
            if len(query.ids):
                yield pa.RecordBatch.from_pydict({"query": pa.repeat(pa.scalar(query.number, pa.int64()), len(query.ids)),
                                                  "doc_id": pa.array(query.ids), "score": pa.array(query.scores)})

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def _ranked(rows: DataFrame, groups: list[str], top: int) -> DataFrame:
    order = W.partitionBy(*groups).orderBy(F.col("score").desc(), F.col("doc_id").asc())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` documents of each item, best first (ties: smaller ``doc_id``).

    ``documents`` has ``doc_id, text`` and ``items`` has ``item_id, text``; other columns are
    ignored.  Documents score above 0 or are left out, so items without words, or with words
    that no document has, get no rows, like NULL and empty texts on either side.  Exact
    copies of an item count once; repeated documents are ranked one by one.  Documents
    without ``doc_id`` count in the statistics but cannot be found.
    """
    spark = documents.sparkSession
    queries = items.select("item_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    queries = reliable_checkpoint(ordered_positions(
        queries, [F.col("item_id").asc(), F.col("text").asc()], running={"_bytes": F.octet_length("text").cast("long")},
        position_col="_place").withColumn("_block", F.floor(F.col("_bytes") / QUERY_BYTES)))
    none = F.lit(0).cast("long")
    results = queries.where(F.lit(False)).select("item_id", F.lit(0).alias("rank"), none.alias("doc_id"), none.alias("score"))
    for (block,) in queries.select("_block").distinct().orderBy("_block").collect():
        own = queries.where(F.col("_block") == block).orderBy("_place").select("_place", "item_id", "text").collect()
        sought = _Queries([r.text for r in own])
        vectors = reliable_checkpoint(term_vectors(documents, sought.vocabulary))
        n_documents, n_words = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        if not n_documents or not len(sought.vocabulary):
            continue
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1)))
                            for n in document_frequencies(vectors, len(sought.vocabulary)).tolist()], np.int64)
        best = _best_documents(vectors.where("doc_id is not null"), sought, weights, n_documents, n_words, top)
        best = _ranked(best.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))), ["query", "_group"], top)
        best = reliable_checkpoint(_ranked(best, ["query"], top))
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(own)],
                                      queries.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
        results = results.union(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return results
