"""Texts as UTF-8 byte arrays, so that whole batches are scanned with numpy.

Arrow hands string columns over as one byte buffer with offsets.  The helpers
here cut such a buffer into pieces of a few megabytes at text borders (a longer
text is a piece of its own) and find and hash words in them without a Python
step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: ASCII white space: blank, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\v\f\r"
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Piece(NamedTuple):
    first: int  # index of the first text
    data: np.ndarray  # uint8, the texts end to end
    bounds: np.ndarray  # start of every text, then the end of the last


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Consecutive texts as pieces of at most ``limit`` bytes; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        end = min(end, len(texts))
        yield Piece(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def byte_codes(seed: int) -> np.ndarray:
    """A random odd 64-bit code for each byte value."""
    return np.random.default_rng(seed).integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


CODES = byte_codes(7)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= PIECE_BYTES + 1:
            _powers[base] = have
    return have[:n]


def running(codes: np.ndarray) -> np.ndarray:
    """Prefix sums of codes[i] * base**i: any range's hash is a difference."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), dtype=np.uint64, out=out[1:])
    return out


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end): equal content, equal hash anywhere."""
    inverse = powers(pow(_BASE, -1, 1 << 64), len(sums))
    return mixed((sums[end] - sums[start]) * inverse[start])


def window_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """``range_hash`` of the ``length`` bytes from every position on."""
    n = max(0, len(sums) - length)
    return mixed((sums[length:] - sums[:n]) * powers(pow(_BASE, -1, 1 << 64), n))


def mixed(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(29))
    h *= _MIX
    h ^= h >> np.uint64(32)
    return h


def byte_set(members: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(members)] = True
    return found


def words(piece: Piece, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes not in ``breaks``; no run crosses a
    text border."""
    inside = ~breaks[piece.data]
    edge = np.zeros(len(piece.data) + 1, bool)
    edge[piece.bounds] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def letter_sums(piece: Piece) -> np.ndarray:
    """``running`` over the piece's bytes, A-Z read as a-z."""
    return running(CODES[LOWER[piece.data]])


#: ASCII but letters and digits.
PUNCTUATION = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))
