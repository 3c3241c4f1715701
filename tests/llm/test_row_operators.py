"""Mixing, sharding, archive and transcript operators, and the whole pipeline."""

import datetime as dt
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditlens.llm import shard_shuffle, source_mix, transcripts, web_archive
from creditlens.llm.components import connected_components


def test_mix_meets_its_targets(spark, no_documents):
    rows = [(i, "w " * (i % 90), ["big", "é", "a", None][(i % 10 > 6) + (i % 10 > 8) + (i % 100 == 99)]) for i in range(2000)]
    documents = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, source string")
    mixed = source_mix.mix_sizes(documents).collect()
    assert len(mixed) == 2005 and all(r.taken <= 3 * r.size for r in mixed)
    target = {}
    for r in mixed:
        target.setdefault((r.source_size, r.target), []).append(r.taken)
    assert len(target) == 4 and abs(sum(t for _, t in target) - sum(r.size for r in mixed)) < 1
    for (size, wanted), taken in target.items():
        assert wanted <= 3 * size + 1e-6 and abs(sum(taken) - wanted) <= 6 * source_mix.BLOCK_WORDS
    again = source_mix.mix_sizes(documents.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, mixed))
    assert source_mix.mix_sizes(no_documents).count() == 0 and source_mix.mix_documents(no_documents).count() == 0


def _plain_targets(sizes: dict, weights: dict) -> dict:
    """Share all words by weight again and again, until no source gets over three times its size."""
    targets = {}
    while len(targets) < len(sizes):
        level = (sum(sizes.values()) - sum(targets.values())) / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s in sizes if s not in targets and weights[s] * level > 3 * sizes[s]]
        targets |= {s: 3 * sizes[s] for s in full} if full else {s: w * level for s, w in weights.items() if s not in targets}
    return targets


@pytest.mark.parametrize("sizes", [
    {"a": 9000, "b": 400, "c": 150, "d": 7000, None: 30}, {"Z": 5000, "a": 5000, "é": 5000}, {"only": 777}])
def test_mix_equals_a_plain_schedule(spark, sizes):
    lengths = (1, 7, 90, 300)
    rows = []
    for source, left in sizes.items():
        while left:
            rows.append((len(rows), "w " * min(left, lengths[len(rows) % 4]), source))
            left -= rows[-1][1].count("w")
    found = {}
    for r in source_mix.mix_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect():
        found.setdefault(rows[r.doc_id][2], []).append(r)

    targets = _plain_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(sizes)})
    turns, total = dict.fromkeys(sizes, 0), sum(targets.values())
    edges = np.cumsum([targets[s] for s in sizes]) / total
    for i in range(round(total / source_mix.BLOCK_WORDS)):
        point = int(f"{i:052b}"[::-1], 2) / 2 ** 52
        turns[list(sizes)[min(int(np.searchsorted(edges, point, "right")), len(sizes) - 1)]] += 1
    for source, size in sizes.items():
        assert {r.source_size for r in found[source]} == {size}
        assert all(r.target == pytest.approx(targets[source]) for r in found[source])
        assert sum(r.taken for r in found[source]) == min(turns[source] * source_mix.BLOCK_WORDS, 3 * size)


def test_mixed_text_holds_what_is_taken(spark):
    words = [[f"s{s}-{i}-{k}" for k in range(i * 7 % 83 + 150 * (i == 6))] for s in range(3) for i in range(40)]
    rows = [(i, " \n".join(w), "cab"[i // 40], i) for i, w in enumerate(words)] + [(500, None, None, 1), (501, "", "a", 2)]
    documents = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, source string, size int").repartition(3)
    taken, mixed, blocks = {}, {}, {}
    for r in source_mix.mix_sizes(documents.drop("size")).collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.taken
    found = source_mix.mix_documents(documents)
    assert found.columns == documents.columns
    for r in found.collect():
        assert rows[r.doc_id][1].startswith(r.text) and r["size"] == r.doc_id
        mixed[r.doc_id] = mixed.get(r.doc_id, 0) + len(r.text.split())
    assert mixed == {i: n for i, n in taken.items() if n}

    ordered = sorted(source_mix.mixed_blocks(documents).collect(), key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(len(ordered)))
    assert {len(r.text.split()) for r in ordered} == {source_mix.BLOCK_WORDS}
    for word in " ".join(r.text for r in ordered).split():
        i = int(word[1]) * 40 + int(word.split("-")[1])
        blocks[i] = blocks.get(i, 0) + 1
    assert blocks == mixed
    half = [r.source for r in ordered[:len(ordered) // 2]]
    assert all(abs(half.count(s) - sum(r.source == s for r in ordered) / 2) <= 2 for s in "abc")


def test_points_are_evenly_spread(spark):
    points = [r.p for r in spark.range(1 << 10).select(source_mix.van_der_corput(F.col("id")).alias("p")).collect()]
    assert points[:4] == [0.0, 0.5, 0.25, 0.75] and sorted(points) == [i / 1024 for i in range(1024)]


def test_shards_are_exact_and_repeatable(made_up_documents, no_documents):
    documents = made_up_documents.union(made_up_documents.limit(9))
    rows = shard_shuffle.shuffle_into_shards(documents, 5).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(5)}
    sizes = [len(s) for s in slots.values()]
    assert sum(sizes) == documents.count() and max(sizes) - min(sizes) <= 1
    assert all(s == list(range(len(s))) for s in slots.values())
    again = shard_shuffle.shuffle_into_shards(documents.repartition(6), 5).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))
    assert shard_shuffle.shuffle_into_shards(no_documents).count() == 0


def test_hypergeometric_draws():
    rng = np.random.default_rng(4)
    own = [shard_shuffle.draw_hypergeometric(rng, 30, 50, 20) for _ in range(20000)]
    known = np.random.default_rng(5).hypergeometric(30, 50, 20, 20000)
    assert abs(np.mean(own) - known.mean()) < 0.06 and abs(np.std(own) - known.std()) < 0.06
    assert 0.4e9 < shard_shuffle.draw_hypergeometric(rng, 10**10, 10**10, 10**9) < 0.6e9
    matrix = shard_shuffle.communication_matrix([10, 0, 33, 5], 7, 1)
    assert matrix.sum(axis=1).tolist() == [10, 0, 33, 5] and set(matrix.sum(axis=0)) <= {6, 7}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}


def test_revisits(spark):
    day = dt.datetime(2024, 5, 1, 12)
    # invented captures
    rows = [
        (1, "response", "HTTP://Ex.org:80/a?b=2&a=1#x", day, {"ETag": "v1", "Content-Length": "5"}, "old"),
        (2, "response", "http://ex.org/a?a=1&b=2", day + dt.timedelta(days=2), {"ETag": "v2", "Content-Length": "9"}, "new"),
        (3, "revisit", "http://ex.org/a?a=1&b=2", day + dt.timedelta(days=1), {"etag": 'W/v1', "Content-Length": "0", "Date": "d"}, None),
        (4, "revisit", "http://ex.org/a?a=1&b=2", day + dt.timedelta(days=9), {"etag": "v1"}, None),
        (5, "revisit", "http://ex.org/a?a=1&b=2", day, None, None),
        (6, "revisit", None, day, None, None), (7, "revisit", "http://ex.org/a?b=2&a=1", None, None, None),
        (8, "revisit", "http://ex.org/a?b=2&a=1", day + dt.timedelta(days=9), None, None), (9, None, None, None, None, None)]
    records = spark.createDataFrame(rows, "record_id long, type string, url string, captured_at timestamp, "
                                          "headers map<string,string>, body string")
    found = {r.record_id: (r.outcome, r.refers_to, r.body, r.headers) for r in web_archive.resolve_revisits(records).collect()}
    assert found[3] == ("resolved", 1, "old", {"content-length": "5", "etag": "W/v1", "date": "d"})
    assert found[4][:3] == ("changed", 2, None) and found[8][:3] == ("resolved", 2, "new")
    assert [found[i][0] for i in (5, 6, 7)] == ["missing"] * 3 and len(found) == 6
    assert web_archive.resolve_revisits(records.limit(0)).count() == 0
    assert web_archive.resolve_revisits(records.union(records)).count() == 6


def test_revisits_with_shared_or_missing_ids(spark):
    # invented captures: different records share an id or have none
    day = dt.datetime(2024, 5, 1)
    rows = [(1, "response", "http://ex.org/a", day, {"a": "1", "b": "2"}, "body a"), (1, "response", "http://ex.org/b", day, None, "body b"),
            (2, "revisit", "http://ex.org/a", day + dt.timedelta(days=1), None, None),
            (2, "revisit", "http://ex.org/b", day + dt.timedelta(days=1), None, None),
            (None, "revisit", "http://ex.org/a", day + dt.timedelta(days=2), None, None),
            (None, "revisit", "http://ex.org/b", day + dt.timedelta(days=2), None, None),
            (None, "response", "http://ex.org/c", day, None, "body c"), (3, "revisit", "http://ex.org/c", day + dt.timedelta(days=1), None, None)]
    copy = (1, "response", "http://ex.org/a", day, {"b": "2", "a": "1"}, "body a")
    found = web_archive.resolve_revisits(spark.createDataFrame(
        [*rows, *rows, copy], "record_id long, type string, url string, captured_at timestamp, headers map<string,string>, body string"))
    assert sorted((r.record_id or 0, r.url[-1], r.refers_to, r.outcome, r.body) for r in found.collect()) == [
        (0, "a", 1, "resolved", "body a"), (0, "b", 1, "resolved", "body b"), (2, "a", 1, "resolved", "body a"),
        (2, "b", 1, "resolved", "body b"), (3, "c", None, "resolved", "body c")]


@pytest.mark.parametrize("per_copy", [web_archive.REVISITS_PER_COPY, 7])
def test_revisits_of_one_very_common_page(spark, monkeypatch, per_copy):
    monkeypatch.setattr(web_archive, "REVISITS_PER_COPY", per_copy)  # the small value copies responses
    # invented captures: two pages, one of them with nearly all records, so that it fills many ranges
    start = dt.datetime(2024, 5, 1)
    rows = [(i, "response" if i % 97 == 5 else "revisit", "http://ex.org/" + "b" * (i % 50 == 0),
             start + dt.timedelta(seconds=i * 7919 % 3000), None, f"body {i}" if i % 97 == 5 else None) for i in range(3000)]
    found = web_archive.resolve_revisits(spark.createDataFrame(
        rows, "record_id long, type string, url string, captured_at timestamp, headers map<string,string>, body string")).collect()
    expected = {}
    for i, kind, url, at, _, _ in rows:
        if kind == "revisit":
            earlier = [(r[3], r[0]) for r in rows if r[1] == "response" and r[2] == url and r[3] < at]
            expected[i] = (max(earlier)[1], f"body {max(earlier)[1]}") if earlier else (None, None)
    assert len(found) == len(expected) and {r.record_id: (r.refers_to, r.body) for r in found} == expected


def test_transcripts(spark):
    # invented chat lines with their true roles
    lines = []
    for t in range(30):
        for k, (line, role, starts) in enumerate([
                ("System: be kind", "system", True), ("User: how is it?", "user", True), ("Assistant: it is fine", "assistant", True),
                ("and stays so", "assistant", False), ("User: sure?", "user", True), ("yes" if t % 3 == 0 else "Assistant: yes", "assistant", True)]):
            lines.append((t, k, line, role, starts))
    lines.append((99, 0, None, None, None))
    model = transcripts.train_turn_model(spark.createDataFrame(
        lines, "transcript_id long, line_no int, line string, role string, starts boolean"))
    texts = [(1, "User: is it?\nAssistant: it is\nmore\nUser: why?\nbecause"), (2, None), (3, " \n"), (4, "User: hello?")]
    found = {r.transcript_id: r for r in transcripts.canonical_transcripts(
        spark.createDataFrame(texts, "transcript_id long, text string"), model).collect()}
    assert found[1].rendered == "<|user|>\nis it?\n<|assistant|>\nit is\nmore\n<|user|>\nwhy?\n<|assistant|>\nbecause\n"
    assert (found[2].n_turns, found[3].n_turns, found[4].roles) == (0, 0, ["user"])


def test_decoded_roles_are_the_likeliest_of_all_paths():
    rng = np.random.default_rng(3)
    for length in (1, 2, 5):
        for _ in range(5):
            first, follow, shows = (np.log(rng.dirichlet(np.ones(n), rows)) for n, rows in (
                (transcripts.STATES, 1), (transcripts.STATES, transcripts.STATES), (transcripts.FEATURES, transcripts.STATES)))
            model = transcripts.TurnModel(first[0], follow, shows)
            symbols = rng.integers(0, transcripts.FEATURES, length).tolist()

            def likelihood(path) -> float:
                return (first[0, path[0]] + sum(follow[a, b] for a, b in zip(path, path[1:]))
                        + sum(shows[state, symbol] for state, symbol in zip(path, symbols)))

            best = max(product(range(transcripts.STATES), repeat=length), key=likelihood)
            assert model.decode(symbols) == list(best)


def test_marker_like_text_inside_a_turn_stays(spark):
    # invented chat lines with their true roles
    chat = [("User: what is the sum?", "user", True), ("Assistant: let me see", "assistant", True), ("Answer: 7", "assistant", False),
            ("Question", "assistant", False)]
    model = transcripts.train_turn_model(spark.createDataFrame(
        [(t, k, *line) for t in range(30) for k, line in enumerate(chat)],
        "transcript_id long, line_no int, line string, role string, starts boolean"))
    assert transcripts.parse_transcript("User: and now?\nAssistant: easy\nAnswer: 42\nQuestion", model) == [
        ("user", "and now?"), ("assistant", "easy\nAnswer: 42\nQuestion")]


def test_one_row_stays_of_repeated_documents(spark):
    texts = {i: " ".join(f"w{i * (k + 3) % 101}" for k in range(30)) for i in range(1, 6)}
    texts[9] = texts[2]
    rows = [(i, t, s) for i, t in texts.items() for s in ("b", "a", "a")[:i]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(i, texts[i], "b" if i == 1 else "a") for i in range(1, 6)]


def test_pipeline_stages(spark, small_dir):
    docs = corpus_pipeline.read_table(spark, small_dir, "documents")
    columns = docs.columns
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == [*columns, "shard", "slot"] and 0 < result.count()
    # the mix ends each source's share within one document at most, which it cuts short
    cut = result.join(docs, columns, "left_anti")
    whole = {r.doc_id: r.text for r in cut.select("doc_id").distinct().join(docs, "doc_id").collect()}
    cut = cut.collect()
    assert len(cut) == len({r.source for r in cut}) and all(whole[r.doc_id].startswith(r.text) for r in cut)
