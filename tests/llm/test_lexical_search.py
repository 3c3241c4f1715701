"""Ranked search against scoring every document in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from creditlens.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected_ranks(rows, items, top):
    counts = [(i, Counter(terms(t))) for i, t in rows]
    holders = Counter(t for _, c in counts for t in c)
    n_documents, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, own in counts:
            m = 75 + 25 * own.total() * n_documents // n_words
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holders[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_search_finds_the_best_documents(spark, made_up_documents, texts, no_documents, monkeypatch, small):
    if small:  # many buckets, several blocks of queries
        monkeypatch.setattr(lexical_search, "BUCKET_DOCUMENTS", 3)
        monkeypatch.setattr(lexical_search, "ORDERED_DOCUMENTS", 20)
        monkeypatch.setattr(lexical_search, "QUERY_BYTES", 600)
    rng = random.Random(4)
    words = sorted({w for t in texts.values() for w in terms(t)})
    items = [(f"i{k}", " ".join(rng.choices(words, k=rng.choice([1, 5, 30])))) for k in range(12)]
    items += [("copy", "w1 W1, w1 same words"), ("copy", "w1 W1, w1 same words"), ("none", "nowhere"), ("empty", ""), ("null", None)]
    table = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, score int")
    found = lexical_search.search_documents(made_up_documents, table, 5)
    assert sorted(map(tuple, found.collect())) == expected_ranks(list(texts.items()), items, 5)
    assert lexical_search.search_documents(no_documents, table).count() == 0
    assert lexical_search.search_documents(made_up_documents, table.limit(0)).count() == 0
