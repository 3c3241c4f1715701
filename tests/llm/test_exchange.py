"""Questions to the whole corpus: direct and relayed messages give the same answers."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditlens.llm import exchange
from creditlens.llm.text import document_texts


def count_words(blocks, buckets):
    """How often every word of a text occurs in all texts, and the number of different words."""

    def words_of(block):
        return np.concatenate([t.words()[0] for t in exchange.block_texts(block)])

    def questions(block):
        groups = exchange.Groups(words_of(block))
        return {"key": groups.keys, "n": groups.reduce(np.add, np.ones(len(words_of(block)), np.int64))}

    def answers(keys, columns):
        groups = exchange.Groups(keys)
        return {"n": groups.spread(groups.reduce(np.add, columns["n"]))}, {"kinds": len(groups.keys)}

    def use(block, found):
        asked = np.unique(words_of(block))
        n, at = [], 0
        for texts in exchange.block_texts(block):
            words, first = texts.words()
            times = found["n"][np.searchsorted(asked, words)] if found else words
            n += [times[a:b].tolist() for a, b in zip(first, first[1:])]
        return pa.table({"doc_id": block["doc_id"], "n": pa.array(n, pa.list_(pa.int64()))})

    answered = exchange.ask(blocks, questions, answers, buckets).checkpoint()
    found = exchange.with_answers(blocks, answered, use, "doc_id long, n array<bigint>")
    return answered, {r.doc_id: r.n for r in found.collect()}


@pytest.mark.parametrize("fan, buckets", [(1024, 1), (1024, 7), (4, 5), (4, 23), (2, 40)])
def test_answers_do_not_depend_on_the_way(made_up_documents, texts, monkeypatch, fan, buckets):
    monkeypatch.setattr(exchange, "FAN", fan)
    blocks = exchange.pack_documents(document_texts(made_up_documents), 3000)
    assert blocks.count() > 8
    answered, found = count_words(blocks, buckets)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for i, t in texts.items()}
    counts = Counter(w for ws in words.values() for w in ws)
    assert found == {i: [counts[w] for w in ws] for i, ws in words.items()}
    assert exchange.total_facts(answered) == {"kinds": len(counts)}


def test_messages_grow_with_the_text(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN", 16)
    written = []
    for n in (200, 400):
        docs = spark.range(n).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(
            F.sequence(F.lit(0), F.lit(99)), lambda i: F.xxhash64("id", i).cast("string"))).alias("text")).repartition(4)
        blocks = exchange.pack_documents(docs, 10_000)
        counted = spark.sparkContext.accumulator(0)
        message = exchange._message
        monkeypatch.setattr(exchange, "_message", lambda *a, **k: counted.add(1) or message(*a, **k))
        count_words(blocks, n // 8)
        monkeypatch.setattr(exchange, "_message", message)
        written.append(counted.value)
    assert 0 < written[1] <= 2.5 * written[0]  # four times as many without relays
