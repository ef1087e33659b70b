"""Passages of benchmark items in documents.

Every document is read in windows as long as the items.  A window and an item
of one length are compared by SimHash fingerprints of their words.  The 64 bits
are cut into blocks: two fingerprints within ``radius`` bits differ in some block
by no more than their share of the radius, so an index that holds each item under
all keys so near to its own blocks finds every such pair.  The pairs it finds count
as copies if their five-word shingles, weighted by how often they occur, have a
Jaccard similarity of ``similarity`` or more.

A fingerprint is a sketch: a copy of just that similarity can lie beyond the
radius.  A larger radius misses fewer and compares more pairs.

Windows that cannot reach that similarity with any item of their length are not
fingerprinted: too few of their shingles are in the set of all items' shingles.
That set is a bitmap of fixed size; when it fills up, more windows are looked
at, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import textbytes
from eventlens.llm.rows import numbered, without
from eventlens.llm.simhash import fingerprint_of
from eventlens.session import checkpointed

#: The bitmap's size as a power of two: 2 MB.
MAP_BITS = 24
_STEP = np.uint64(0xD6E8FEB86659FD93)
_FOUND = "n_words int, fingerprint bigint, shingles array<bigint>"


class Words(NamedTuple):
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # by text: its first word, then the end of the last text's
    shingles: np.ndarray  # by first word; a text's last words have none of their own


def _words(piece: textbytes.Piece, width: int) -> Words:
    start, end = textbytes.words(piece, textbytes.PUNCTUATION)
    hashes = textbytes.range_hash(textbytes.letter_sums(piece), start, end)
    shingles = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        shingles = shingles * _STEP + hashes[i : i + len(shingles)]
    return Words(hashes, start, end, np.searchsorted(start, piece.bounds), textbytes.mixed(shingles))


def _places(shingles: np.ndarray, n_words: int = 0) -> np.ndarray:
    """Places in the bitmap: of the shingles as such, or as part of an item of
    ``n_words`` words."""
    salt = np.uint64(int(n_words) * int(_STEP) % (1 << 64))
    return (textbytes.mixed(shingles + salt) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _weighted(shingles: np.ndarray) -> np.ndarray:
    """The shingles as a set: the second occurrence of one is another member."""
    shingles = np.sort(shingles)
    at = np.arange(len(shingles))
    seen = at - np.maximum.accumulate(np.where(np.append(True, shingles[1:] != shingles[:-1]), at, 0))
    return textbytes.mixed(shingles + seen.astype(np.uint64) * _STEP).view(np.int64)


def _needed(span: int, similarity: float) -> int:
    """Shingles that two sets of ``span`` have in common at this similarity."""
    return max(1, int(np.ceil(2 * similarity / (1 + similarity) * span - 1e-9)))


def _items(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``(item, n_words, fingerprint, shingles, places)`` of items that have at
    least one shingle."""
    schema = f"item {items.schema[id_col].dataType.simpleString()}, {_FOUND}, places array<bigint>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for piece in textbytes.pieces(batch.column(1)):
                w = _words(piece, width)
                for i, (a, b) in enumerate(zip(w.first, w.first[1:])):
                    if b - a >= width:
                        own = w.shingles[a : b - width + 1]
                        places = np.unique(np.concatenate([_places(own), _places(own, b - a)]))
                        item = batch.column(0)[piece.first + i].as_py()
                        rows.append((item, int(b - a), fingerprint_of(w.hashes[a:b]), _weighted(own).tolist(), places.tolist()))
            yield _batch(rows, [batch.schema.field(0).type, *_TYPES, pa.list_(pa.int64())], ["item", *_NAMES, "places"])

    return items.select(id_col, text_col).mapInArrow(describe, schema)


_TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64())]
_NAMES = ["n_words", "fingerprint", "shingles"]


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _bitmap(items: DataFrame) -> np.ndarray:
    """The items' places, packed; at most 2**MAP_BITS / 32 rows are collected."""
    place = items.select(F.explode("places").alias("place"))
    bit = F.expr("shiftleft(1L, cast(place % 32 as int))")
    words = place.groupBy(F.floor(F.col("place") / 32).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    packed = np.zeros(1 << (MAP_BITS - 5), "<u4")
    packed[words["word"].to_numpy()] = words["bits"].to_numpy().astype("<u4")
    return packed.view(np.uint8)


def _starts(hits: np.ndarray, need: int, span: int) -> np.ndarray:
    """First words of all windows over ``span`` shingles that hold at least
    ``need`` of the rising positions ``hits``."""
    if len(hits) < need:
        return hits[:0]
    low, high = hits[need - 1 :] - span + 1, hits[: len(hits) - need + 1]
    low, high = low[low <= high], high[low <= high]
    steps = np.arange((high - low + 1).sum()) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1)
    return np.unique(np.repeat(low, high - low + 1) + steps)


def _windows(docs: DataFrame, id_col: str, text_col: str, width: int, similarity: float, packed: np.ndarray, lengths: list[int]) -> DataFrame:
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, start bigint, end bigint, {_FOUND}"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed, bitorder="little").view(bool)
        for batch in batches:
            for piece in textbytes.pieces(batch.column(1)):
                w = _words(piece, width)
                hits = np.flatnonzero(known[_places(w.shingles)])
                rows = []
                for n in lengths if len(hits) else ():
                    own = hits[known[_places(w.shingles[hits], n)]]
                    span = n - width + 1
                    begin = _starts(own, _needed(span, similarity), span)
                    text = np.searchsorted(w.first, begin, "right") - 1
                    inside = (begin >= 0) & (begin + n <= w.first[np.minimum(text + 1, len(w.first) - 1)])
                    for a, t in zip(begin[inside].tolist(), text[inside].tolist()):
                        base = piece.bounds[t]
                        where = int(w.start[a] - base), int(w.end[a + n - 1] - base)
                        item = batch.column(0)[piece.first + t].as_py()
                        rows.append((item, *where, n, fingerprint_of(w.hashes[a : a + n]), _weighted(w.shingles[a : a + span]).tolist()))
                if rows:
                    yield _batch(rows, [batch.schema.field(0).type, pa.int64(), pa.int64(), *_TYPES], ["id", "start", "end", *_NAMES])

    return docs.select(id_col, text_col).mapInArrow(scan, schema)


class _Search(NamedTuple):
    """Stored windows and items, and how they are compared."""

    windows: DataFrame  # id, start, end, kind, n_words, fingerprint, shingles; equal windows are of one kind
    items: DataFrame
    similarity: float
    radius: int
    blocks: int

    def near(self) -> DataFrame:
        """``(kind, item, bits)`` for every kind of window and item of one length
        whose fingerprints differ in at most ``radius`` bits."""
        cuts = [64 * i // self.blocks for i in range(self.blocks + 1)]
        masks = [F.lit(int(_bits(range(a, b)))) for a, b in zip(cuts, cuts[1:])]
        share = self.radius // self.blocks
        flips = [F.lit(np.array([_bits(c) for n in range(share + 1) for c in combinations(range(a, b), n)])) for a, b in zip(cuts, cuts[1:])]

        def keys_near(i: int) -> Column:
            block = F.col("fingerprint").bitwiseAND(masks[i])
            return F.transform(flips[i], lambda flip: F.struct(F.lit(i).alias("i"), block.bitwiseXOR(flip).alias("key")))

        own = F.array(*(F.struct(F.lit(i).alias("i"), F.col("fingerprint").bitwiseAND(m).alias("key")) for i, m in enumerate(masks)))
        kinds = self.windows.select("kind", "n_words", "fingerprint").distinct()
        left = kinds.select("kind", "n_words", F.col("fingerprint").alias("a"), F.explode(own).alias("block"))
        around = F.explode(F.flatten(F.array(*map(keys_near, range(self.blocks))))).alias("block")
        right = self.items.select("item", "n_words", F.col("fingerprint").alias("b"), around)
        differ = F.col("a").bitwiseXOR(F.col("b"))
        # Each pair once, by the first block it is near in.
        first = F.coalesce(*(F.when(F.bit_count(differ.bitwiseAND(m)) <= share, i) for i, m in enumerate(masks)))
        met = left.join(right, ["n_words", "block"]).where((F.bit_count(differ) <= self.radius) & (first == F.col("block.i")))
        return met.select("kind", "item", F.bit_count(differ).alias("bits"))

    def copies(self, pairs: DataFrame) -> DataFrame:
        """``(kind, item, alike)`` for the pairs whose shingles are similar enough."""
        kinds = self.windows.select("kind", "shingles").dropDuplicates(["kind"])
        both = pairs.join(kinds, "kind").join(self.items.select("item", F.col("shingles").alias("theirs")), "item")
        alike = F.size(F.array_intersect("shingles", "theirs")) / F.size(F.array_union("shingles", "theirs"))
        return both.select("kind", "item", alike.alias("alike")).where(F.col("alike") >= self.similarity)


def _bits(at: Iterable[int]) -> np.int64:
    return np.uint64(sum(1 << b for b in at)).astype(np.int64)


def _search(docs: DataFrame, items: DataFrame, id_col: str, item_col: str, text_col: str, width: int, similarity: float, radius: int, blocks: int) -> _Search:
    known = checkpointed(_items(items, item_col, text_col, width))
    lengths = [r[0] for r in known.select("n_words").distinct().orderBy("n_words").collect()]
    found = _windows(docs, id_col, text_col, width, similarity, _bitmap(known), lengths)
    found = checkpointed(found.withColumn("kind", F.xxhash64("n_words", "fingerprint", "shingles")))
    return _Search(found, known, similarity, radius, blocks)


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    width: int = 5,
    similarity: float = 0.8,
    radius: int = 14,
    blocks: int = 5,
) -> DataFrame:
    """One row per document and item whose passage it holds: the ids, the best
    window's ``similarity`` and its ``start`` and ``end`` in the UTF-8 text; of
    equally good windows the first.

    Words are runs of letters and digits (any character beyond ASCII counts as
    a letter), A-Z lower-cased.  Items shorter than ``width`` words cannot be
    told from ordinary text and match nothing, nor do null and empty texts.
    Rows that repeat an id are searched one by one and reported together.
    """
    search = _search(docs, items, id_col, item_col, text_col, width, similarity, radius, blocks)
    places = search.windows.select("kind", "id", "start", "end").join(search.copies(search.near()), "kind")
    best = F.max(F.struct(F.col("alike"), (-F.col("start")).alias("back"), F.col("end"))).alias("best")
    return places.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col),
        F.col("item").alias(item_col),
        F.col("best.alike").alias("similarity"),
        (-F.col("best.back")).alias("start"),
        F.col("best.end").alias("end"),
    )


def remove_contaminated(
    docs: DataFrame,
    items: DataFrame,
    item_col: str = "item_id",
    text_col: str = "text",
    width: int = 5,
    similarity: float = 0.8,
    radius: int = 14,
    blocks: int = 5,
) -> DataFrame:
    """``docs`` without the rows that hold an item's passage, whatever their ids
    and columns.

    One passage is enough: every window is first compared with the item nearest to
    it, and only rows that this leaves in are compared with all items near them.
    """
    rows = numbered(docs)
    texts = rows.select("row", F.col("doc")[text_col].alias(text_col))
    search = _search(texts, items, "row", item_col, text_col, width, similarity, radius, blocks)
    windows = search.windows.select("kind", F.col("id").alias("row"))
    nearest = search.near().groupBy("kind").agg(F.min(F.struct("bits", "item")).alias("to")).select("kind", "to.item")
    found = checkpointed(windows.join(search.copies(nearest), "kind", "left_semi").select("row").distinct())
    left = windows.join(found, "row", "left_anti")
    others = search.copies(search.near().join(left, "kind", "left_semi"))
    return without(rows, found.unionByName(left.join(others, "kind", "left_semi").select("row").distinct()))
