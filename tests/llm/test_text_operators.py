"""Operators on whole texts against plain Python versions."""

import collections
import math
import os
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditlens.llm import decontamination, interpolated_lm, line_quality, ngram_join, repeated_bytes, token_files
from creditlens.llm import text as text_tools
from creditlens.llm.text import ALPHANUMERIC, Texts, document_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_language_model_beats_its_base_on_unseen_texts(made_up_documents, texts, no_documents, blocks):
    training = F.col("doc_id") % 5 != 0
    rows = interpolated_lm.score_texts(made_up_documents, training).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    tokens = {i: WORD.findall(lower(t)) + ["\0"] for i, t in texts.items()}
    counts = collections.Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total, kinds = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 5 == 0, len(own), total)
        assert r.n_known == sum(w in counts for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own))
        assert r.score < 0
    unseen = [r for r in rows if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert interpolated_lm.score_texts(no_documents, training).count() == 0
    alone = interpolated_lm.score_texts(made_up_documents.limit(3), F.lit(None).cast("boolean")).collect()
    assert all(r.held_out and r.train_tokens == 0 and math.isfinite(r.score) for r in alone)


def shingles(text):
    words = WORD.findall(lower(text))
    return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def classes(sets):
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: root(i) for i in sets}


@pytest.mark.parametrize("group_bytes", [ngram_join.GROUP_BYTES, 2000])
def test_near_duplicate_classes(made_up_documents, texts, no_documents, monkeypatch, blocks, group_bytes):
    monkeypatch.setattr(ngram_join, "GROUP_BYTES", group_bytes)  # the small value deals groups into chunks
    sets = {i: shingles(t) for i, t in texts.items()}
    expected = classes(sets)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_classes(made_up_documents).collect()}
    assert found == {i: (len(s), expected[i]) for i, s in sets.items()}
    assert len(set(expected.values())) < len(expected) - 10
    assert ngram_join.near_duplicate_classes(no_documents).count() == 0


@pytest.mark.parametrize("alone", [["two words"], ["a b c"], ["x " * 300_000, "a b c"], ["", None]])
def test_near_duplicate_classes_of_few_words(spark, alone):
    rows = spark.createDataFrame(list(enumerate(alone)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicate_classes(rows).collect()}
    assert found == {i: (len(shingles(t or "")), i) for i, t in enumerate(alone)}


def test_many_near_copies_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_BYTES", 4000)
    base = [f"t{i}" for i in range(60)]
    rows = [(k, " ".join(base[:k % 50] + [f"edit{k}"] + base[k % 50 + 1:])) for k in range(80)]
    rows += [(1000 + k, " ".join(base[:30] + [f"other{k}-{i // 10}" for i in range(30)])) for k in range(20)]
    sets = {i: shingles(t) for i, t in rows}
    found = ngram_join.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == classes(sets)


def test_occurrences_match_plain_counts():
    rng = np.random.default_rng(1)
    lists = [sorted(set(rng.integers(0, 50, rng.integers(1, 45)).tolist())) for _ in range(30)]
    counts = collections.Counter(x for one in lists for x in one)
    for least in range(1, 31):
        expected = {x: n for x, n in counts.items() if n >= least}
        assert dict(ngram_join.occurrences(lists, least)) == expected
        assert dict(ngram_join.occurrences([np.array(one) for one in lists], least)) == expected


def test_many_similar_but_unlinked_sets_take_seconds():
    rng = np.random.default_rng(2)
    shared = np.arange(40, dtype=np.uint64)
    keys = [np.sort(np.concatenate([rng.choice(shared, 30, replace=False), np.arange(20, dtype=np.uint64) + np.uint64(100 + 20 * i)]))
            for i in range(800)]
    start = time.process_time()
    forest = ngram_join.search_group(np.full(800, 50), keys, None)
    assert time.process_time() - start < 5
    assert len({forest.root(i) for i in range(800)}) == 800


def test_repeated_bytes_are_removed(made_up_documents, texts, no_documents, blocks):
    found = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(made_up_documents).collect()}
    seen, removed = set(), 0
    for i in sorted(texts):
        data = texts[i].encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - repeated_bytes.LENGTH + 1):
            piece = data[at:at + repeated_bytes.LENGTH]
            if piece in seen:
                gone[at:at + repeated_bytes.LENGTH] = True
            seen.add(piece)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert (found[i].n_bytes, found[i].n_spans, bytes(found[i].kept)) == (len(data), runs, kept)
        removed += int(gone.sum())
    assert removed > 1000 and len(found) == len(texts)
    assert repeated_bytes.remove_repeated_bytes(no_documents).count() == 0


def _segments_of(*texts):
    batch = Texts(pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), "text": pa.array(texts, pa.string())}))
    return batch, repeated_bytes._Segments(batch)


def test_copies_leave_their_block_once():
    text = " ".join(f"word{i}" for i in range(40))
    one, copies = _segments_of(text), _segments_of(*[text] * 1000)
    alone, clash = repeated_bytes._first_in_block([one])
    assert alone.all() and not clash.any() and repeated_bytes._first_in_block([copies])[0].sum() == len(alone)
    # the copies may also lie in several slices of the block
    assert repeated_bytes._first_in_block([copies, _segments_of("", "short", text)])[0].sum() == len(alone)


def test_equal_hashes_of_different_segments_are_noticed():
    batch, segments = _segments_of("a" * 50 + "b" * 60, "c" * 50 + "d" * 60, "a" * 50 + "b" * 60)
    names = [segments.data[s:s + n + 99].tobytes() for s, n in zip(segments.start, segments.count)]
    segments.key[:], segments.kind[:] = 1, 1  # every hash collides
    first, clash = repeated_bytes._first_in_block([(batch, segments)])
    assert [i for i in range(len(names)) if not first[i]] == [i for i in range(1, len(names)) if names[i] == names[0]] != []
    assert clash.sum() == first.sum() - 1



def test_suffix_sort():
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.integers(97, 99, 3000), np.zeros(100)]).astype(np.uint8)
    sizes = np.array([1, 2, 700, 5, 3, 289])
    suffixes = rng.integers(0, 3000, sizes.sum())
    order = repeated_bytes.SuffixOrder(data).sort(suffixes, sizes)
    raw, start = data.tobytes(), 0
    for size in sizes:
        own = range(start, start + size)
        assert order[start:start + size].tolist() == sorted(own, key=lambda i: raw[suffixes[i]:suffixes[i] + 100])
        start += size


@pytest.mark.parametrize("shortest", [1, 3, 20])
def test_benchmark_passages(spark, made_up_documents, texts, no_documents, shortest):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = {i: words.findall(lower(t)) for i, t in texts.items()}
    long = [i for i in sorted(cut) if len(cut[i]) > 60][:6]
    items = [(k, " - ".join(cut[i][10:10 + shortest + 9 * k])) for k, i in enumerate(long)]
    items += [(50, "never said in any of these texts"), (51, None), (52, "..."), (None, " ".join(cut[long[0]][20:40]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        own = words.findall(lower(text or ""))
        size = min(13, len(own))
        for at in range(len(own) - size + 1) if size else ():
            windows[tuple(own[at:at + size])].add(item)
    marked = decontamination.mark_benchmark_passages(made_up_documents, benchmark)
    assert set(made_up_documents.columns) <= set(marked.columns)
    rows = marked.withColumn("hit", decontamination.n_hit()).withColumn("bad", decontamination.is_contaminated()).collect()
    for r in rows:
        own, hit, held = cut[r.doc_id], set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) in windows:
                    hit.update(range(at, at + size))
                    held |= windows[tuple(own[at:at + size])]
        assert (r.n_words, r.hit, set(r["items"] or ())) == (len(own), len(hit), {str(i) for i in held if i is not None})
        assert r.bad == (len(hit) > 0 and 20 * len(hit) >= len(own))
    assert any(r.bad for r in rows) and len(rows) == len(texts)
    assert decontamination.mark_benchmark_passages(no_documents, benchmark).count() == 0
    assert decontamination.mark_benchmark_passages(made_up_documents, benchmark.limit(0)).where("items is not null").count() == 0


def test_token_files_round_trip(spark, made_up_documents, texts, no_documents, tmp_path):
    import zlib

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    content, tokenizer = open(path, encoding="utf-8").read(), Tokenizer.from_file(path)
    encoded = token_files.encode_documents(made_up_documents, content)
    ranks = token_files.token_ranks(encoded, content)
    token_files.write_token_files(encoded, ranks, str(tmp_path / "all"))
    found = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "all"), ranks).collect()}
    start = 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i], add_special_tokens=False).ids + [token_files.END_ID]
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), checksum)
        start += len(ids)
    token_files.write_token_files(token_files.encode_documents(no_documents, content), ranks, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none"), ranks).count() == 0


def test_number_code_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 3, 4, 1001):
        values = (rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        assert (token_files.decode_numbers(*token_files.encode_numbers(values), n) == values).all()


def test_line_quality(spark, made_up_documents, texts, no_documents):
    # invented labels: texts of symbol-laden lines are bad, the others good
    good = " ".join(f"plain{i}" for i in range(40))
    rows = [(i, "\n".join([good] * 1 + [f"{good} number {k} {i}" for k in range(4)])) for i in range(40)]
    rows += [(100 + i, "\n".join(" ".join(f"junk{k}-{i}-{j}$$$" for j in range(20)) for k in range(5))) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows if i % 4] + [(7777, 1), (8888, None)], "doc_id long, quality int")
    field = line_quality.train_line_field(documents, labels)
    fresh = documents.where("doc_id % 4 = 0").withColumn("text", F.regexp_replace("text", "number", "word"))
    verdicts = line_quality.judge_texts(fresh, field).where("not base_failed").collect()
    assert verdicts and all(r.kept == (r.doc_id < 100) for r in verdicts)

    neutral = line_quality.train_line_field(documents, labels.limit(0))
    for r in line_quality.judge_texts(made_up_documents, neutral).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines, r.base_failed, r.kept) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)), failed, not failed)
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
    assert line_quality.judge_texts(no_documents, neutral).count() == 0


def test_viterbi_finds_the_best_labels():
    rng = np.random.default_rng(2)
    field = line_quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    first = np.array([0, 4, 4, 9, 10])
    features = rng.normal(size=(10, 3))
    labels = field.decode(features, first)
    for a, b in zip(first, first[1:]):
        def value(path):
            return sum(features[a + i] @ field.weights * x for i, x in enumerate(path)) + sum(
                field.follow[x, y] for x, y in zip(path, path[1:]))
        paths = [[n >> i & 1 for i in range(b - a)] for n in range(1 << (b - a))]
        assert value(labels[a:b].astype(int).tolist()) == pytest.approx(max(map(value, paths)))


def test_words_end_with_their_text(made_up_documents, texts):
    from creditlens.llm.text import Texts
    import pyarrow as pa

    found = Texts(pa.table({"text": ["ab", "cd e", "", "É f-g"]}))
    assert [int(x) for x in np.diff(found.words()[1])] == [1, 2, 0, 2]
    assert [int(x) for x in np.diff(found.words(ALPHANUMERIC)[1])] == [1, 2, 0, 3]
    assert document_texts(made_up_documents).columns == ["doc_id", "text"]


def test_regular_words_are_told_apart(spark):
    """Two made-up words that hashes modulo a power of two confuse, whatever their base."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = one.translate({97: "b", 98: "a"})
    docs = spark.createDataFrame([(0, f"{one} x\n{other} x\n" + "y " * 60), (1, other)], "doc_id long, text string")
    neutral = line_quality.train_line_field(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert line_quality.judge_texts(docs, neutral).orderBy("doc_id").first().n_dup_lines == 0
    known = {r.doc_id: r.n_known for r in interpolated_lm.score_texts(docs.where("doc_id = 1").union(
        spark.createDataFrame([(2, one)], docs.schema)), F.col("doc_id") == 2).collect()}
    assert known == {1: 1, 2: 2}  # the end is known, the other word is not
    pair = spark.createDataFrame([(0, one), (1, other)], docs.schema)
    assert {r.component_id for r in ngram_join.near_duplicate_classes(pair).collect()} == {0, 1}
    marked = decontamination.mark_benchmark_passages(pair, spark.createDataFrame([("i", one)], "item_id string, text string"))
    assert marked.where("items is not null").select("doc_id").collect() == [(0,)]
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = token_files.WordEncoder(open(path, encoding="utf-8").read())
    ids = Tokenizer.from_file(path).encode(f"a {one} {other} b", add_special_tokens=False).ids
    assert encoder.encode(Texts(pa.table({"text": [f"a {one} {other} b"]})))[0].tolist()[:-1] == ids


def test_span_hashes_do_not_depend_on_slices(monkeypatch):
    data = np.frombuffer(b"some words and some more words and " * 50, np.uint8)
    starts, ends = Texts(pa.table({"text": [data.tobytes().decode()]})).runs(text_tools.WORD)
    whole = text_tools.span_hashes(data, starts, ends)
    monkeypatch.setattr(text_tools, "SPAN_BYTES", 9)
    assert (text_tools.span_hashes(data, starts, ends) == whole).all() and len(set(whole.tolist())) == 4
