"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1.  For each place of the codewords a
binary classifier over byte trigrams predicts which of the two a text's
language has there; the codeword with the least loss over all places wins, so
single classifiers may err.  A text whose two nearest codewords are about
equally near is marked as ambiguous.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import textbytes
from eventlens.llm.sampling import per_label

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Code length for more than seven languages; up to seven use all distinct splits.
LONG_CODE = 63


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x places, +1 or -1
    weights: np.ndarray  # places x (BUCKETS + 1), the last one 0 for trigrams across texts


def codewords(n: int) -> np.ndarray:
    """``n`` distinct codewords; no place is alike for all languages."""
    if n == 1:
        return np.ones((1, 1), np.int8)
    if n <= 7:
        splits = np.arange(1, 1 << (n - 1))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1).astype(np.int8)
    rng = np.random.default_rng(n)
    half = np.where(np.arange(n) < n // 2, 1, -1)
    return np.stack([rng.permutation(half) for _ in range(LONG_CODE)], axis=1).astype(np.int8)


_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = [c if chr(c).isalpha() else 32 for c in range(128)]


def trigrams(texts: pa.Array):
    """For each piece of the texts: index of its first text, trigram numbers by
    position, and where each text begins.  Case does not count; anything in
    ASCII but letters reads as a blank, and a blank stands at both ends."""
    blank = pa.scalar(" ", pa.large_string())
    texts = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    padded = pc.binary_join_element_wise(blank, texts, blank, pa.scalar("", pa.large_string()))
    for piece in textbytes.pieces(padded):
        d = _LETTERS[piece.data]
        grams = np.full(len(d), BUCKETS, np.int64)
        grams[:-2] = ((d[:-2] << 16 | d[1:-1] << 8 | d[2:]) * np.uint32(2654435761)) >> np.uint32(16)
        ends = piece.bounds[1:]
        grams[ends - 1] = grams[ends - 2] = BUCKETS
        yield piece.first, grams, piece.bounds


def fit(rows: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id", sample: int = 1000) -> Model:
    """Learn from about ``sample`` rows of each language (all of them where
    there are fewer).  Only texts and languages are learned from."""
    rows = per_label(rows, label_col, id_col, sample).select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).toArrow()
    labels = np.array(rows["label"].to_pylist(), object)
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.empty((0, 0), np.int8), np.empty((0, BUCKETS + 1), np.float32))
    shares = np.zeros((len(languages), BUCKETS + 1))
    which = np.searchsorted(np.array(languages, object), labels)
    texts = rows["text"].combine_chunks()
    for first, grams, bounds in trigrams(texts):
        of = np.repeat(which[first : first + len(bounds) - 1], np.diff(bounds))
        size = np.repeat(1.0 / np.diff(bounds), np.diff(bounds))
        np.add.at(shares, (of, grams), size)
    shares = shares[:, :BUCKETS] + 1e-3
    shares /= shares.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((codes.shape[1], BUCKETS + 1), np.float32)
    for place, code in enumerate(codes.T):
        if (code < 0).any():
            weights[place, :BUCKETS] = np.log(shares[code > 0].mean(axis=0) / shares[code < 0].mean(axis=0))
    model = Model(languages, codes, weights)
    spread = np.abs(margins(model, texts)).mean(axis=0)
    return model._replace(weights=weights / np.maximum(spread, 1e-6)[:, None].astype(np.float32))


def margins(model: Model, texts: pa.Array) -> np.ndarray:
    """Texts x places: each classifier's mean weight over the trigrams."""
    out = np.zeros((len(texts), len(model.weights)))
    for first, grams, bounds in trigrams(texts):
        for place, weights in enumerate(model.weights):
            out[first : first + len(bounds) - 1, place] = np.add.reduceat(weights[grams], bounds[:-1], dtype=np.float64) / np.diff(bounds)
    return out


def decode(model: Model, found: np.ndarray) -> np.ndarray:
    """Texts x languages: likelihoods from the losses against the codewords."""
    losses = np.logaddexp(0, -2 * found[:, None, :] * model.codes[None]).sum(axis=2)
    odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return odds / odds.sum(axis=1, keepdims=True)


def identify(text: Column, model: Model, margin: float = 0.1) -> Column:
    """Struct ``(lang, score, ambiguous)``: the language, its likelihood, and
    whether the next one's is less than ``margin`` below it.

    A text that is null or has no letter gets ``und`` with score 0, not
    ambiguous; so does every text if the model knows no language.
    """

    @F.arrow_udf("struct<lang: string, score: double, ambiguous: boolean>")
    def of(texts: pa.Array) -> pa.Array:
        known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        lang, score, unsure = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        if model.languages and len(texts):
            odds = decode(model, margins(model, texts))
            ranked = np.sort(odds, axis=1)
            score = np.where(known, ranked[:, -1], 0.0)
            if odds.shape[1] > 1:
                unsure = np.asarray(known) & (ranked[:, -1] - ranked[:, -2] < margin)
            lang = [model.languages[i] if k else UNKNOWN for i, k in zip(odds.argmax(axis=1), known.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(unsure)], ["lang", "score", "ambiguous"])

    return of(text)
