"""Spelling variants: words that differ by one letter, joined to the usual form.

Comparing all pairs of a large vocabulary is out of the question, and so is every
string one edit away over the full alphabet.  Letters are hashed to a few symbols:
of a word so reduced, the whole one-edit neighbourhood is small.  It is joined with
the reduced vocabulary, which finds every near pair, and the original words decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.links import last_links
from eventlens.session import checkpointed

#: Letters from A to Z and the Latin-1 letters.
LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = 8
#: Neighbours computed at a time.
BLOCK = 1 << 19
#: Reduced words are numbers: symbols times powers of this, modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))


def words(text: Column) -> Column:
    """The runs of letters of a text, in order, A to Z in lower case (null: none)."""
    return F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(LETTERS), F.lit(0))


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]), dtype=np.uint64)


def numbers(codes: np.ndarray) -> np.ndarray:
    """The numbers of reduced words of one length (words x letters, symbols from 1)."""
    return (codes * _powers(codes.shape[1])[:-1]).sum(axis=1, keepdims=True, dtype=np.uint64)


def neighbourhood(codes: np.ndarray) -> np.ndarray:
    """The numbers of each word itself and of all words one edit away, 0 where an
    edit gives the same word as another one."""
    m, n = codes.shape
    power = _powers(n)
    terms = codes * power[:n]
    before = np.concatenate([np.zeros((m, 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    whole = before[:, -1:]
    after = whole - before
    symbols = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    # One of a run of equal symbols is left out, and a symbol is put in only
    # before a different one: the other edits give the same words.
    new = np.concatenate([codes[:, 1:] != codes[:, :-1], np.ones((m, 1), bool)], axis=1)
    left_out = np.where(new, before[:, :-1] + after[:, 1:] * _BACK, 0)
    other = symbols != codes[:, :, None]
    replaced = np.where(other, (whole - terms)[:, :, None] + symbols * power[:n, None], 0)
    put_in = (before + after * _BASE)[:, :, None] + symbols * power[:, None]
    put_in[:, :-1][~other] = 0
    return np.concatenate([whole, left_out, replaced.reshape(m, -1), put_in.reshape(m, -1)], axis=1)


def _reduced(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and symbols of the words of each length, a block at a time."""
    found = np.array(column.to_pylist(), object)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    for n in np.unique(lengths[lengths > 0]):
        at = np.flatnonzero(lengths == n)
        for part in np.split(at, range(0, len(at), max(1, BLOCK // (2 * SYMBOLS * int(n))))[1:]):
            letters = np.array(found[part].tolist(), f"U{n}").view(np.uint32).reshape(len(part), n)
            yield part, letters.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)


def _keys(vocabulary: DataFrame, near: bool) -> DataFrame:
    """``(key, id)``: the number of every reduced word or, with ``near``, of its
    whole neighbourhood."""

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for at, codes in _reduced(batch["word"]):
                keys = neighbourhood(codes) if near else numbers(codes)
                kept = keys != 0
                yield pa.record_batch([keys[kept].view(np.int64), np.repeat(ids[at], kept.sum(axis=1))], ["key", "id"])

    return vocabulary.select("id", "word").mapInArrow(reduce, "key bigint, id bigint")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(id, near_word, near_n)`` for every ordered pair of different words of
    ``vocabulary`` (``id``, ``word``, ``n``) that differ by exactly one letter
    inserted, deleted or replaced."""
    of = vocabulary.select(F.col("id").alias("near_id"), F.col("word").alias("near_word"), F.col("n").alias("near_n"))
    other = _keys(vocabulary, near=False).withColumnRenamed("id", "near_id")
    pairs = _keys(vocabulary, near=True).join(other, "key").where("id <> near_id").select("id", "near_id")
    pairs = pairs.join(of, "near_id").join(vocabulary.select("id", "word"), "id")
    return pairs.where(F.levenshtein("word", "near_word", 1) == 1).select("id", "near_word", "near_n")


def group_variants(found: DataFrame, word_col: str = "word", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of at least ``min_length`` letters that ``found`` holds at
    least ``min_count`` times: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``found`` has a row per occurrence; null and empty words do not count.  The
    form is the commonest word one letter away, the first by code point among
    equals, if it occurs at least ``ratio`` times as often, which must be over 1;
    otherwise null.  The root is the last word reached from form to form.
    """
    if ratio <= 1:
        raise ValueError("a form must be more common than its variants")
    counts = found.select(F.col(word_col).alias("word")).where(F.char_length("word") >= max(1, min_length))
    counts = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)
    vocabulary = checkpointed(counts.withColumn("id", F.monotonically_increasing_id()))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near_word"))
    near = near_words(vocabulary).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = checkpointed(
        vocabulary.join(near, "id", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(usual, F.col("best.near_word")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n"),
        )
    )
    roots = last_links(formed, "word", "form").withColumnRenamed("node", "word")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n")
