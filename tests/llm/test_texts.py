"""Operators on texts against brute force.  All texts are made up for the tests."""

import hashlib
import random
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.functions.components import components
from eventlens.llm import decontaminate, language, mixing, repeats, sharding, simhash, toxicity

SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu".split()


def prose(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def documents(spark, texts, **more):
    """Rows (doc_id, text) and a column that clashes with names used inside."""
    rows = [(i, t, "x", *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = "".join(f", {n} {'int' if any(isinstance(x, int) for x in v) else 'string'}" for n, v in more.items())
    return spark.createDataFrame(rows, f"doc_id bigint, text string, id string{kinds}")


def test_components_of_a_long_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(500, 500), (None, 3)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert len({found[i] for i in range(61)}) == 1 and len({found[i] for i in range(100, 160)}) == 1
    assert found[0] != found[100]


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(n, linked):
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = [prose(rng, 300) for _ in range(12)] + [None, "", " \n", "one", "ONE", "one two"]
    texts += [t.replace("ba ", "be ", 1) for t in texts[:8]] + texts[:4]
    prints = [_fingerprint(t) for t in texts]
    expected = _groups(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicates(documents(spark, texts)).withColumn("hex", simhash.hex_digits(F.col("fingerprint")))
    got = {r["doc_id"]: (r["hex"], r["component_id"]) for r in found.collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, expected))}
    kept = simhash.keep_one(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected))


@pytest.mark.parametrize("dense", [2, 1000])
def test_close_fingerprints_connect_in_dense_and_small_groups(spark, dense):
    rng = random.Random(2)
    prints = {rng.getrandbits(63) for _ in range(5)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 4))) for p in list(prints) for _ in range(12)}
    prints = sorted(prints)
    pairs = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fp bigint"), 3, 6, dense)
    links = {frozenset((r["a"], r["b"])) for r in pairs.collect()}
    assert all((a ^ b).bit_count() <= 3 for a, b in map(tuple, links))
    near = _groups(len(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert near == _groups(len(prints), lambda a, b: frozenset((prints[a], prints[b])) in links)


def test_rows_without_an_id_or_with_a_repeated_one_are_judged_one_by_one(spark):
    rng = random.Random(7)
    a, b, c, d, e, item = (prose(rng, 60) for _ in range(6))
    rows = [(1, a), (None, a), (None, b), (None, c), (None, c), (2, d), (2, e), (2, e)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in simhash.keep_one(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (None, c), (2, d), (2, e)], key=str)
    held = spark.createDataFrame([(None, item), (3, item), (None, a), (3, b)], docs.schema)
    clean = decontaminate.remove_contaminated(held, spark.createDataFrame([(0, item)], "item_id bigint, text string"))
    assert {tuple(r) for r in clean.collect()} == {(None, a), (3, b)}


def _without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    count = {}
    for d in data:
        for p in range(len(d) - length + 1):
            count[d[p : p + length]] = count.get(d[p : p + length], 0) + 1
    out = []
    for d in data:
        gone = [False] * len(d)
        for p in range(len(d) - length + 1):
            if count[d[p : p + length]] > 1:
                gone[p : p + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest()))
    return out


def test_repeated_strings_equal_brute_force(spark):
    rng = random.Random(3)
    shared, other = prose(rng, 80), prose(rng, 60)
    texts = [None, "", "short", "é" * 300, "a" * 900, shared[:400], shared[:399]]
    texts += [prose(rng, 50) + " " + shared + prose(rng, 50), shared + prose(rng, 30), prose(rng, 20) + shared[37:] + other]
    texts += [other + prose(rng, 90) + other, shared[:500] + prose(rng, 5) + shared[100:]] + [prose(rng, 120)] * 3
    got = repeats.remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == _without_repeats(texts, 400)


def test_part_of_a_passage_repeats_whichever_text_holds_it_first(spark):
    rng = random.Random(6)
    for _ in range(3):
        shared = prose(rng, 120)
        whole = [prose(rng, 50) + "." + shared + "." + prose(rng, 50) for _ in range(2)]
        part = prose(rng, 50) + "!" + shared[150:565] + "!" + prose(rng, 50)
        for texts in ([*whole, part], [*whole[::-1], part]):
            got = repeats.remove_repeats(documents(spark, texts).coalesce(1)).orderBy("doc_id").collect()
            assert [tuple(r)[1:] for r in got] == _without_repeats(texts, 400)


def test_benchmark_passages_are_found_and_clean_texts_left(spark):
    rng = random.Random(4)
    items = [prose(rng, n) for n in (12, 30, 59, 59)] + ["too short", None, ""]
    one_changed = items[2].split()
    one_changed[30] = "changed"
    texts = [prose(rng, 200), prose(rng, 40) + " " + items[0] + ". " + prose(rng, 9), items[1].upper(), " ".join(one_changed)]
    texts += [items[3][: len(items[3]) // 2] + " " + prose(rng, 50), None, "", "too short", items[1] + "\n" + items[3]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    docs = documents(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r for r in decontaminate.find_passages(docs, bench).collect()}
    assert set(found) == {(1, 0), (2, 1), (3, 2), (8, 1), (8, 3)}
    assert found[2, 1]["similarity"] == 1 and 0.8 <= found[3, 2]["similarity"] < 1
    place = found[1, 0]
    assert texts[1].encode()[place["start"] : place["end"]].decode() == items[0]
    assert {r["doc_id"] for r in decontaminate.remove_contaminated(docs, bench).collect()} == {0, 4, 5, 6, 7}
    assert decontaminate.find_passages(docs, bench.limit(0)).count() == 0


def test_every_passage_that_lacks_its_last_words_is_found(spark):
    rng = random.Random(8)
    items = [prose(rng, 59) for _ in range(600)]
    texts = [" ".join([prose(rng, 20), *t.split()[:-5], prose(rng, 20)]) for t in items]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontaminate.find_passages(documents(spark, texts), bench).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, found)) == [(i, i) for i in range(len(items))]


def _shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def test_passages_equal_a_comparison_of_all_windows(spark):
    rng = random.Random(12)
    items = [prose(rng, rng.choice((14, 40, 90))).split() for _ in range(60)]
    texts = []
    for item in items * 4:
        copy = list(item)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 2)] = [prose(rng, 1)] * rng.randint(0, 2)
        texts.append(prose(rng, rng.randint(0, 12)).split() + copy + prose(rng, rng.randint(0, 12)).split())
    texts.append(prose(rng, 150_000).split() + items[0] + prose(rng, 10).split())
    expected = {(len(texts) - 1, 0)}
    wanted = [_shingles(t) for t in items]
    for d, text in enumerate(texts[:-1]):
        own = _shingles(text)
        for i, item in enumerate(items):
            if own & wanted[i]:
                windows = [_shingles(text[a : a + len(item)]) for a in range(len(text) - len(item) + 1)]
                if any((w & wanted[i]).total() >= 0.8 * (w | wanted[i]).total() for w in windows):
                    expected.add((d, i))
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    docs = documents(spark, [" ".join(t) for t in texts])
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_passages(docs, bench).collect()}
    assert found <= expected and len(found) >= 0.98 * len(expected) and len(expected) > 100
    kept = {r["doc_id"] for r in decontaminate.remove_contaminated(docs, bench).collect()}
    assert kept == set(range(len(texts))) - {d for d, _ in found}


def test_language_and_toxicity_on_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(F.col("text"), language.fit(docs.where(~held_out)))["lang"]
    assert docs.where(held_out).agg(F.avg((found == F.col("lang")).cast("int"))).first()[0] > 0.98
    marked = docs.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    score = toxicity.score(F.col("text"), toxicity.fit(docs, marked.where(~held_out)))
    right = marked.where(held_out).select("toxic", (score["score"] >= 0.5).alias("found"), F.size(score["sentences"]).alias("n"))
    rates = {r["toxic"]: r for r in right.groupBy("toxic").agg(F.avg(F.col("found").cast("int")).alias("found"), F.avg("n").alias("n")).collect()}
    assert rates[1]["found"] > 0.85 and rates[0]["found"] < 0.02 and rates[1]["n"] > 0.8


def test_language_and_toxicity_of_odd_texts_and_without_examples(spark):
    docs = documents(spark, [None, "", "123 !?", "é", "word"], lang=["aa", "bb", None, None, "aa"], toxic=[0, None, 1, 0, None])
    for model in (language.fit(docs), language.fit(docs.limit(0))):
        got = [r[0] for r in docs.select(language.identify(F.col("text"), model)).orderBy("doc_id").collect()]
        assert [g["lang"] for g in got[:3]] == ["und"] * 3 and all(0 <= g["score"] <= 1 for g in got)
    for model in (toxicity.fit(docs, docs), toxicity.fit(docs, docs.limit(0))):
        got = [r[0]["score"] for r in docs.select(toxicity.score(F.col("text"), model)).collect()]
        assert all(0 <= s <= 1 for s in got) and got[:2] == [0, 0]


def test_codewords_differ():
    for n in (1, 2, 4, 7, 8, 40):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes}) == n and (n == 1 or all(len(set(p)) == 2 for p in codes.T))


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    source = [None if i % 11 == 0 else "big" if i % 3 else f"s{i % 4}" for i in range(900)]
    docs = documents(spark, ["w " * rng.randint(0, 40) for _ in source], source=source).withColumn("size", mixing.word_count(F.col("text")))
    weights = spark.createDataFrame([(None, 2), ("big", 1), ("s0", 5), ("s1", 0), ("s2", 1)], "source string, weight int")
    mixed = mixing.mix(docs, weights)
    rows = {}
    for r in mixed.collect():
        rows.setdefault(r["source"], []).append(r)
    size = {s: sum(r["size"] for r in rs) for s, rs in rows.items()}
    weight = {None: 2, "big": 1, "s0": 5, "s1": 0, "s2": 1, "s3": 0}
    target, left, open_ = {s: 0.0 for s in size}, 1.5 * sum(size.values()), {s for s in size if weight[s]}
    while open_:  # clamp and share out again
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level >= 2 * size[s]}
        for s in full or open_:
            target[s] = 2 * size[s] if full else weight[s] * level
            left -= target[s] if full else 0
        open_ = open_ - full if full else set()
    for s, rs in rows.items():
        assert rs[0]["target"] == pytest.approx(target[s]) and rs[0]["source_size"] == size[s]
        assert sum(r["size"] * r["repeats"] for r in rs) == pytest.approx(target[s], abs=5) and max(r["repeats"] for r in rs) <= 2
    assert mixing.take(mixed).count() == sum(r["repeats"] for rs in rows.values() for r in rs)
    assert sorted(map(str, mixing.mix(docs, weights).collect())) == sorted(str(r) for rs in rows.values() for r in rs)
    assert mixing.mix(docs.limit(0), weights).count() == 0


@pytest.mark.parametrize("ahead", [1, 4096])
def test_mix_fills_the_gap_before_a_long_document(spark, monkeypatch, ahead):
    monkeypatch.setattr(mixing, "_AHEAD", ahead)
    rows = [(i, f"s{i % 12}", 3000 if i < 12 else 5 + i % 40) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")
    weights = docs.select("source", F.lit(1).alias("weight")).distinct()
    sums = mixing.mix(docs, weights).groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) <= 45 for r in sums.collect())


def test_shards_move_only_into_a_new_one(spark):
    keys = spark.range(4000).select(F.when(F.col("id") > 3, F.col("id")).alias("doc_id"), F.lit("x").alias("text"))
    both = keys.select(sharding.jump_shard(F.col("doc_id"), 10).alias("a"), sharding.jump_shard(F.col("doc_id"), 11).alias("b"))
    rows = both.collect()
    moved = [r for r in rows if r["a"] != r["b"]]
    assert all(r["b"] == 10 for r in moved) and 250 < len(moved) < 480
    sizes = [sum(r["a"] == s for r in rows) for s in range(10)]
    assert min(sizes) > 300 and sum(sizes) == 4000
    placed = sharding.add_slot(sharding.add_shard(keys, 3), parts=7).collect()
    for shard in range(3):
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in placed)))
    assert zlib.crc32(b"x") == keys.select(F.crc32("text")).first()[0]
