"""Importance resampling and SimHash classes against plain Python versions."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import xxhash

from creditlens.llm import importance_sampling, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def features(text):
    words = ALPHANUMERIC.findall(lower(text))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def bucket(feature):
    return zlib.crc32(feature.encode()) % 10000


def expected_draw(rows, target, percent):
    counts = collections.Counter(bucket(f) for _, t in rows for f in features(t or ""))
    wanted = collections.Counter(bucket(f) for t in target for f in features(t or ""))
    total, target_total = sum(counts.values()), sum(wanted.values())
    out, eligible = [], []
    for doc_id, text in rows:
        own = features(text or "")
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (total + 10000) / ((counts[b] + 1) * (target_total + 10000))))
                 for b in map(bucket, own)]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(own), weight, score, None])
        if len(own) >= 39:
            eligible.append(out[-1])
    eligible.sort(key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, out))


@pytest.mark.parametrize("slice_words", [importance_sampling.SLICE_WORDS, 7])
def test_draw_like_target(spark, made_up_documents, texts, no_documents, monkeypatch, slice_words):
    monkeypatch.setattr(importance_sampling, "SLICE_WORDS", slice_words)  # the small value cuts texts into slices
    aim = ["w1 w2 w3 w4", "Été7 w8", None, "", "w1 w2 " + "long" * 100]
    target = spark.createDataFrame([(t,) for t in aim], "text string")
    found = importance_sampling.draw_like_target(made_up_documents, target, percent=40).collect()
    assert sorted(map(tuple, found)) == expected_draw(list(texts.items()), aim, 40)
    assert importance_sampling.draw_like_target(no_documents, target).count() == 0
    assert importance_sampling.draw_like_target(made_up_documents, target.limit(0)).count() == len(texts)


def test_checksums_of_spans():
    data = np.frombuffer(random.Random(3).randbytes(5000), np.uint8)
    starts = np.array([0, 5, 5, 100, 4000, 17, 2])
    ends = np.array([1, 5, 4999, 110, 5000, 27, 258])
    expected = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert importance_sampling.crc32_of_spans(data, starts, ends).tolist() == expected


def fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def classes(prints):
    """Smallest id reachable over pairs of at most four different bits."""
    least = {i: i for i in prints}
    while True:
        new = {i: min(least[j] for j, q in prints.items() if (p ^ q).bit_count() <= 4) for i, p in prints.items()}
        if new == least:
            return least
        least = new


def test_fingerprint_classes(made_up_documents, texts, no_documents):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.fingerprint_classes(made_up_documents).collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    expected = classes(prints)
    assert found == {i: (f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert len(set(expected.values())) < len(expected) - 10
    assert simhash.fingerprint_classes(no_documents).count() == 0


def test_near_fingerprints_share_a_key():
    rng = random.Random(1)
    keys = lambda p: set(simhash.fingerprint_keys(np.array([p], np.uint64))[1].tolist())
    for trial in range(3000):
        a = rng.choice([rng.getrandbits(64), 0, (1 << 64) - 1, rng.getrandbits(20) << 30])
        b = a
        for bit in rng.sample(range(*rng.choice([(0, 64), (0, 23), (23, 46), (46, 64), (20, 50)])), 4):
            b ^= 1 << bit
        assert keys(a) & keys(b), (a, b)


@pytest.mark.parametrize("group_size", [simhash.GROUP_SIZE, 20])
def test_crowded_keys(spark, monkeypatch, group_size):
    monkeypatch.setattr(simhash, "GROUP_SIZE", group_size)  # the small value divides keys into chunks
    rng = random.Random(2)
    prints = {0}
    for base in (0, 0x7F << 40, rng.getrandbits(63)):
        for _ in range(150):
            prints.add(base ^ sum(1 << b for b in set(rng.choices(range(0, 60, 3), k=rng.choice([1, 3, 6, 8])))))
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long").repartition(3)
    links = simhash.link_fingerprints(rows).collect()
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    least = {p: p for p in prints}
    for _ in prints:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    assert least == classes({p: p for p in prints})
