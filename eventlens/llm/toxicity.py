"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but single sentences offend.  A document is
toxic if any of its sentences is: with sentence probabilities p, its own is the
noisy-or 1 - (1 - p1)(1 - p2)...  Fitting that to the documents' labels teaches
the sentence scorer, which then also points out the offending sentences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import textbytes
from eventlens.llm.sampling import per_label

BITS = 18
#: Lengths in bytes of the word beginnings that count as features beside whole
#: words, so that inflected forms of a stem are recognised.
STEMS = (4, 5, 6)
_ENDS = textbytes.byte_set(b".!?\n")


class Model(NamedTuple):
    weights: np.ndarray  # by word bucket
    bias: float


class Features(NamedTuple):
    bucket: np.ndarray
    sentence: np.ndarray  # number of the sentence that each feature is of
    owner: np.ndarray  # by sentence: its text
    span: np.ndarray  # by sentence: byte range in the piece


def sentences(piece: textbytes.Piece) -> Features:
    """Words and their stems by sentence; sentences without words are left out."""
    start, end = textbytes.words(piece, textbytes.PUNCTUATION)
    sums = textbytes.letter_sums(piece)
    hashes, words = [textbytes.range_hash(sums, start, end)], [np.arange(len(start))]
    for kind, length in enumerate(STEMS, 1):
        long = np.flatnonzero(end - start >= length)
        hashes.append(textbytes.mixed(textbytes.range_hash(sums, start[long], start[long] + length) + np.uint64(kind)))
        words.append(long)
    bucket = (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)
    cut = np.zeros(len(piece.data) + 1, bool)
    cut[1:] = _ENDS[piece.data]
    cut[piece.bounds] = True
    begins = np.flatnonzero(cut)
    at = np.searchsorted(begins, start, "right") - 1
    used, sentence = np.unique(at, return_inverse=True)
    span = np.stack([begins[used], begins[np.minimum(used + 1, len(begins) - 1)]], axis=1) if len(used) else np.empty((0, 2), np.int64)
    owner = np.searchsorted(piece.bounds, span[:, 0], "right") - 1
    return Features(bucket, sentence[np.concatenate(words)], owner, span)


def _spared(logits: np.ndarray) -> np.ndarray:
    """log(1 - p) of sentences with these logits."""
    return -np.logaddexp(0, logits)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    id_col: str = "doc_id",
    sample: int = 4000,
    rounds: int = 300,
    least_texts: int = 5,
    least_ratio: float = 10.0,
) -> Model:
    """Learn from about ``sample`` of the documents of each of the ``labels`` (0
    and 1, by id; all where there are fewer).  Only features carry weight that are in
    ``least_texts`` of them and ``least_ratio`` times as common in toxic ones.
    Without any labelled document nothing is toxic."""
    # The sample bounds what is broadcast; the texts stay where they are.
    chosen = per_label(labels.select(id_col, F.col(label_col).alias("label")), "label", id_col, sample)
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label").toArrow()
    toxic = np.array(rows["label"].to_pylist(), bool)
    held = np.zeros((2, 1 << BITS), np.int64)
    for piece in textbytes.pieces(rows["text"]):
        w = sentences(piece)
        pairs = np.unique(w.owner[w.sentence] << BITS | w.bucket)
        for label in (0, 1):
            held[label] += np.bincount(pairs[toxic[piece.first + (pairs >> BITS)] == label] & ((1 << BITS) - 1), minlength=1 << BITS)
    rate = (held + 0.5) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 1)
    telling = (held.sum(axis=0) >= least_texts) & (rate[1] >= least_ratio * rate[0])
    # Only these features are kept of a second reading: the others would fill the driver's memory.
    buckets, sents, owners, n = [], [], [], 0
    for piece in textbytes.pieces(rows["text"]):
        w = sentences(piece)
        used = telling[w.bucket]
        buckets.append(w.bucket[used])
        sents.append(w.sentence[used] + n)
        owners.append(w.owner + piece.first)
        n += len(w.owner)
    if not n:
        return Model(np.zeros(1 << BITS, np.float32), -20.0)
    bucket, sent, owner = map(np.concatenate, (buckets, sents, owners))
    # Both labels weigh the same, so a rare label is learned as well as a common one.
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))

    weights, bias = np.zeros(1 << BITS), -9.0
    first, second = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for turn in range(1, rounds + 1):
        logits = np.bincount(sent, weights[bucket], minlength=n) + bias
        spared = np.minimum(np.bincount(owner, _spared(logits), minlength=len(toxic)), -1e-9)
        pull = np.where(toxic, -np.exp(spared) / -np.expm1(spared), 1.0) * share
        slope = pull[owner] / (1 + np.exp(-logits))
        slopes = np.append(np.bincount(bucket, slope[sent], minlength=len(weights)) + 1e-5 * weights, slope.sum())
        first = 0.9 * first + 0.1 * slopes
        second = 0.99 * second + 0.01 * slopes**2
        step = 0.1 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-6)
        weights -= step[:-1]
        bias -= step[-1]
    return Model(weights.astype(np.float32), float(bias))


def score(text: Column, model: Model, offending: float = 0.5) -> Column:
    """Struct ``(score, sentences)``: the document's probability to be toxic and
    its sentences of at least ``offending``, each with its own.  A text that is
    null or has no word scores 0."""

    @F.arrow_udf("struct<score: double, sentences: array<struct<sentence: string, score: double>>>")
    def of(texts: pa.Array) -> pa.Array:
        scores, found = np.zeros(len(texts)), [[] for _ in range(len(texts))]
        for piece in textbytes.pieces(texts):
            w = sentences(piece)
            logits = np.bincount(w.sentence, model.weights[w.bucket], minlength=len(w.owner)) + model.bias
            spared = np.bincount(w.owner, _spared(logits), minlength=len(piece.bounds) - 1)
            scores[piece.first : piece.first + len(spared)] = -np.expm1(spared)
            p = 1 / (1 + np.exp(-logits))
            for i in np.flatnonzero(p >= offending):
                a, b = w.span[i]
                said = piece.data[a:b].tobytes().decode("utf-8", "replace").strip()
                found[piece.first + w.owner[i]].append({"sentence": said, "score": float(p[i])})
        kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(found, kind)], ["score", "sentences"])

    return of(text)
