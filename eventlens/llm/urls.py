"""URL allow and block lists as one trie over reversed host labels and paths.

``org``, ``example``, then the path: walking a URL down the trie passes every
entry that fits it, and the deepest one decides, so a longer allow entry opens
a part of a blocked site and the other way round.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Entries per filter.  The trie goes to every executor; at this bound it takes
#: some hundred megabytes.
MAX_RULES = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    verdict: str  # "allow" or "block"
    host: str  # fits this host and all below it
    path: str = "/"  # the URL's path starts with it

    @property
    def name(self) -> str:
        return self.host + self.path


def host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end,
    A-Z lower-cased; empty for null or without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, _UPPER, _UPPER.lower())


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dicts: a host label leads to the node below it; under "/" lie the
    node's path entries, by their whole segments and then by the beginning of
    the next one.  Of equal entries, block wins."""
    rules = list(rules)
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} fit one filter")
    root: dict = {}
    for rule in sorted(rules):  # allow before block
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict: {rule.verdict}")
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.setdefault(label, {})
        *whole, last = rule.path.split("/")
        node = node.setdefault("/", {})
        for segment in whole:
            node = node.setdefault((segment,), {})
        node.setdefault("starts", {})[last] = (rule.name, rule.verdict)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Name and verdict of the entry with the deepest host and, for that host,
    the longest path that fits."""
    best, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if "/" in node:
            best = _longest_path(node["/"], path) or best
    return best


def _longest_path(node: dict, path: str) -> tuple[str, str] | None:
    best = None
    for segment in path.split("/"):
        starts = node.get("starts", {})
        if starts:
            fits = (starts.get(segment[:n]) for n in range(min(len(segment), max(map(len, starts))), -1, -1))
            best = next((f for f in fits if f), None) or best
        node = node.get((segment,))
        if node is None:
            break
    return best


def judge(host: Column, path: Column, rules: Iterable[Rule], default: str = "allow") -> Column:
    """Struct ``(rule, verdict)`` of a URL's host and path.  Without a fitting
    entry the rule is null and the verdict ``default``; that includes empty
    hosts."""
    trie = build_trie(rules)

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = [longest_match(trie, h or "", p or "") or (None, default) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["rule", "verdict"])

    return match(host, path)
