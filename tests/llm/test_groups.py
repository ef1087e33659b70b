"""Exact copies, spelling variants and whitening against brute force.  All rows
are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventlens.functions.links import last_links
from eventlens.llm import copies, spelling, whitening


def test_ways_are_followed_to_their_end(spark):
    ways = {i: i + 1 for i in range(100, 140)} | {i: 0 for i in range(1, 30)} | {0: 200, 50: None}
    found = {r["node"]: r["last"] for r in last_links(spark.createDataFrame(list(ways.items()), "a bigint, b bigint"), "a", "b").collect()}
    assert found == {i: 140 for i in range(100, 140)} | {i: 200 for i in range(30)}
    assert last_links(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


def test_exact_copies_equal_grouping_whole_texts(spark, monkeypatch):
    rng = random.Random(3)
    texts = [f"text {rng.randrange(400)}" for _ in range(600)] + ["same"] * 300 + [None, "", "", " ", "é", "é", "x" * 3_000_000]
    rows = [(i if i != 5 else None, t, "x", 1) for i, t in enumerate(texts)] + [(7, "same", "x", 1), (7, "twice", "x", 1), (7, "twice", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest string, kept int").repartition(5)
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(t or "", []).append(i)
    expected = Counter()
    for t, ids in groups.items():
        stays = max((i for i in ids if i is not None), default=None)
        for place, i in enumerate(sorted(ids, key=lambda i: (i is not None, i))):
            expected[i, stays, len(ids), place == len(ids) - 1, hashlib.sha256(t.encode()).hexdigest()] += 1
    for most in (copies.BROADCAST_WORDS, 0):
        monkeypatch.setattr(copies, "BROADCAST_WORDS", most)
        found = copies.mark_copies(docs)
        assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
        assert Counter(map(tuple, found.collect())) == expected
    assert copies.mark_copies(docs.limit(0)).count() == 0


def test_few_texts_without_a_copy_are_taken_for_possible_ones(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("mark"))
    n = 20_000 // copies.ROWS_PER_WORD
    found = {r["word"]: r["bits"] for r in copies.possibly_repeated(rows, n).collect()}
    first, second = copies._bits(F.col("mark"))
    hits = rows.select(F.pmod("mark", F.lit(n)), first, second).collect()
    assert sum(found.get(w, 0) >> a & 1 and found.get(w, 0) >> b & 1 for w, a, b in hits) < 400


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choices("aabeéinrstß", k=rng.randint(2, 8))) for _ in range(60)] + ["aaaaa", "aaaa", "x" * 30_000]
    found = Counter()
    for stem in stems:
        found[stem] += rng.choice([1, 4, 30, 200])
        for _ in range(12):
            at, cut = rng.randrange(len(stem) + 1), rng.randrange(2)
            found[stem[:at] + rng.choice(["", "a", "é"]) + stem[at + cut :]] += rng.choice([1, 2, 5, 40])
    rows = [(w, 1) for w, n in found.items() for _ in range(n)] + [(None, 1), ("", 1)]
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n int"), min_length=3, min_count=2).collect()
    words = {w: n for w, n in found.items() if len(w) >= 3 and n >= 2}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 5 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {(w, form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert any(f and form[f] for f in form.values())
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    text = "Été d'ÉTÉ, naïve_ÿ 3x\nŁódź"
    row = spark.createDataFrame([(text,), (None,)], "text string").select(spelling.words(F.col("text")).alias("w")).collect()
    assert row[0]["w"] == ["Été", "d", "ÉtÉ", "naïve", "ÿ", "x", "ód"] and row[1]["w"] is None


def test_leading_eigenvalues_equal_a_full_decomposition():
    rng = np.random.default_rng(5)
    turned = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in (rng.random(40) ** 3, np.repeat([3.0, 1.0, 0.0], [5, 25, 10]), 1 + 1e-9 * rng.random(40), np.zeros(40)):
        a = turned * values @ turned.T
        a = (a + a.T) / 2
        found, vectors = whitening.leading(a, 32)
        right = np.sort(values)[::-1][: min(32, int((values > 1e-12).sum()))]
        assert np.allclose(found, right, rtol=0, atol=1e-13)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12) and np.allclose(a @ vectors, vectors * found, atol=1e-11)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(6)
    data = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 1e6
    other = rng.normal(size=(40, 3))
    odd = [None, [], [float("nan")] * 12, [None] + [1.0] * 11, [float("inf")] * 12]
    rows = [(i, v if v is None else list(v), 0) for i, v in enumerate([*data.tolist(), *other.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, v int").repartition(7)
    models = whitening.fit(table, components=8)
    assert {d: (m.n, len(m.values)) for d, m in models.items()} == {12: (500, 8), 3: (40, 3)}
    assert np.allclose(models[12].values, np.linalg.eigvalsh(np.cov(data.T, bias=True))[::-1][:8])
    got = {r[0]: r[1] for r in table.select("vec_id", whitening.whitened(F.col("embedding"), models)).collect()}
    for part in (range(500), range(500, 540)):
        white = np.array([got[i] for i in part])
        assert np.abs(white.T @ white / len(white) - np.eye(white.shape[1])).max() < 1e-6 and np.abs(white.mean(axis=0)).max() < 1e-6
    assert all(got[i] is None for i in range(540, 545))
    assert whitening.fit(table.limit(0)) == {}
