"""Operators on URLs, vectors and chats.  All rows are made up for the tests."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.llm import toolcalls, urls, vectors

RULES = [
    urls.Rule("block", "com"),
    urls.Rule("allow", "good.com"),
    urls.Rule("block", "good.com", "/ads/"),
    urls.Rule("allow", "good.com", "/ads/fair"),
    urls.Rule("block", "org", "/x"),
]


def test_url_rules_equal_trying_each_one(spark):
    found = [
        "http://a.good.com/ads/fairly?x", "https://GOOD.com/ads/1#top", "http://bad.com/", "http://bad.com", "http://agood.com/ads/",
        "x://org/xyz", "x://a.org/y/x", "http://good.com./", "no url", None, "", "://", "http:///x", "http://com/a://good.com/", "h://a\nb.com/\n",
    ]
    pages = spark.createDataFrame(list(enumerate(found)), "page_id bigint, url string")
    judged = pages.select("url", urls.host(F.col("url")).alias("host"), urls.path(F.col("url")).alias("path"))
    judged = judged.withColumn("found", urls.judge(F.col("host"), F.col("path"), RULES)).collect()
    for r in judged:
        rest = (r["url"] or "").partition("://")[2]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [u for u in RULES if (host == u.host or host.endswith("." + u.host)) and path.startswith(u.path)]
        best = max(fits, key=lambda u: (u.host.count("."), len(u.path)), default=None)
        assert (r["host"], r["path"]) == (host, path)
        assert tuple(r["found"]) == ((best.name, best.verdict) if best else (None, "allow"))
    with pytest.raises(ValueError):
        urls.build_trie([urls.Rule("maybe", "com")])


def test_near_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PER_CELL", 40)
    monkeypatch.setattr(vectors, "BLOCK", 16)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 24))
    near = base[rng.integers(0, 12, 170)] + 0.12 * rng.normal(size=(170, 24)) * rng.random((170, 1))
    data = [v.tolist() for v in np.concatenate([base, near, np.repeat(base[:1], 30, axis=0)])]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0, 2.0], [float("inf")] + [1.0] * 23]
    rows = [(i, v, None if i % 50 == 49 else i % 2) for i, v in enumerate(data + odd)]
    got = {r["vec_id"]: r for r in vectors.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = np.array(data) / np.linalg.norm(data, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    labels = np.array([-1 if r[2] is None else r[2] for r in rows[: len(data)]])
    linked &= (labels[:, None] == labels) & (labels >= 0) & ~np.eye(len(data), dtype=bool)
    group = np.arange(len(data))
    for _ in range(len(data)):
        group = np.minimum(group, np.where(linked, group, len(data)).min(axis=1))
    assert len(got) == len(rows)
    assert [got[i]["component_id"] for i in range(len(data))] == group.tolist()
    assert [got[i]["n_links"] for i in range(len(data))] == linked.sum(axis=1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(len(data), len(rows)))


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, [1.0, float(i % 2)] + [0.5] * (i % 3), 0) for i in range(24)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_duplicates(table).collect()}
    assert got == {i: (3, i % 6) for i in range(24)}
    assert vectors.near_duplicates(table.limit(0)).count() == 0


def test_a_long_chain_of_calls_is_no_circle(spark):
    # Made-up calls: each needs the next one; beside them a circle of three and one that needs it.
    calls = [(1, f"c{i:03}", 0, [f"c{i + 1:03}"] if i < 69 else []) for i in range(70)]
    calls += [(2, "x", 0, ["y"]), (2, "y", 1, ["z"]), (2, "z", 2, ["x"]), (2, "w", 5, ["x"]), (2, "v", 0, [])]
    rows = toolcalls.in_order(spark.createDataFrame(calls, "conv_id bigint, call_id string, turn bigint, needs array<string>")).collect()
    assert {r["call_id"]: (r["at"], r["step"]) for r in rows if r["conv_id"] == 1} == {f"c{i:03}": (0, 69 - i) for i in range(70)}
    circular = {r["call_id"] for r in rows if r["circular"]}
    assert {"x", "y", "z"} <= circular <= {"x", "y", "z", "w"}


def test_tool_calls_are_linked_ordered_and_checked(spark):
    call = lambda i, arguments, *needs, name="search": (i, name, arguments, list(needs))
    messages = [
        (1, 0, "user", "find it", None, None),
        (1, 1, "assistant", None, [call("b", '{"q": "y", "n": 2}', "a"), call("a", '{"n": 1, "q": "x"}')], None),
        (1, 2, "tool", "result of a", None, "a"),
        (1, 3, "assistant", None, [call("a", "{}"), call("c", '{"n": "two", "z": 1}'), call("d", "[1", name="none")], None),
        (1, 4, "tool", "lost", None, "zz"),
        (2, 0, "assistant", "", [call("p", '{"q": ""}', "r"), call("r", '{"q": null}', "p"), call(None, '{"q": "s"}')], None),
        (None, 0, "assistant", "x", [call("a", '{"q": "s"}')], None),
    ]
    tools = spark.createDataFrame([("search", [("q", "string", True), ("n", "integer", False)])], toolcalls.TOOLS)
    rows = toolcalls.link_tool_calls(spark.createDataFrame(messages, toolcalls.MESSAGES), tools).collect()
    first = sorted((r for r in rows if r["conv_id"] == 1), key=lambda r: (r["at"], r["step"], r["part"], r["call_id"] or ""))
    assert [(r["kind"], r["call_id"]) for r in first[:4]] == [("message", None), ("call", "a"), ("result", "a"), ("call", "b")]
    assert first[1]["json"] == '{"arguments":{"n":1,"q":"x"},"id":"a","name":"search"}' and first[1]["problems"] == []
    problems = {(r["conv_id"], r["at"], r["call_id"]): r["problems"] for r in rows if r["kind"] == "call"}
    assert problems[1, 1, "b"] == ["unanswered"]
    assert problems[1, 3, "a"] == ["missing q", "repeated id"]
    assert problems[1, 3, "c"] == ["missing q", "n is not of type integer", "unknown z", "unanswered"]
    assert problems[1, 3, "d"] == ["no such tool", "unanswered"]
    assert [p for (c, _, i), p in problems.items() if c == 2 and i == "r"] == [["missing q", "unanswered", "circular"]]
    assert [r["problems"] for r in rows if r["kind"] == "result" and r["call_id"] == "zz"] == [["no such call"]]
    assert len(rows) == 1 + 5 + 2 + 1 + 3 + 2 and all(json.loads(r["json"]) is not None for r in rows)
