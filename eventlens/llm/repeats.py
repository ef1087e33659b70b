"""Removal of long byte strings that occur more than once in a corpus.

This is suffix-array deduplication by prefix doubling, cut down to the positions
that can matter.  A position gets a name for the string that begins there, names
of longer strings are pairs of names at growing offsets, and after each step
Spark sorts the named positions into groups and drops those that are unique:

1. 100 bytes, at a sample of positions chosen by content alone.  A long repeat
   repeats all the samples in it, so a position survives only if each sample in
   the string that begins there is found twice.
2. Stretches of surviving positions between two samples, named as a whole.  If
   the whole repeats, every position in it does.
3. The full length, as a pair of halves, position by position: only where a
   stretch does not repeat as a whole, and where its next sample recurs.

Step 1 and 2 hand their outcome to the next scan as bitmaps of fixed size.  A
full bitmap lets more positions through to the exact last step; it loses none.
Equal texts are one text throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm import textbytes
from eventlens.session import checkpointed

#: One position in so many is a sample.
EVERY = 48
#: The bitmaps' size as a power of two: 8 MB.
MAP_BITS = 26
_TEXT = ["text_hash", "n_bytes"]


class Names:
    """Names of a piece's strings."""

    def __init__(self, piece: textbytes.Piece) -> None:
        self.sums = textbytes.running(textbytes.CODES[piece.data])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return textbytes.range_hash(self.sums, start, end)

    def everywhere(self, length: int) -> np.ndarray:
        return textbytes.window_hashes(self.sums, length)


def _samples(piece: textbytes.Piece, names: Names, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the samples and their names; none reaches beyond its text."""
    named = names.everywhere(length)
    at = np.flatnonzero(named < np.uint64((1 << 64) // EVERY))
    text = np.searchsorted(piece.bounds, at, "right") - 1
    at = at[at + length <= piece.bounds[text + 1]]
    return at, named[at]


def _places(names: np.ndarray) -> np.ndarray:
    return (textbytes.mixed(names) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _stretches(piece: textbytes.Piece, names: Names, known: np.ndarray, sample: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last position of every stretch, and the name of the first
    sample in each of its strings (0 if there is none)."""
    at, named = _samples(piece, names, sample)
    found = known[_places(named)]
    reach = length - sample  # a string at p holds the samples from p to p + reach
    # Positions between two samples found once, or a text's ends, that hold neither.
    walls = np.sort(np.concatenate([at[~found], piece.bounds[:-1] - 1, piece.bounds[1:] - sample + 1]))
    low, high = walls[:-1] + 1, walls[1:] - reach - 1
    low, high = low[low <= high], high[low <= high]
    if not len(low):
        return low, high, np.empty(0, np.uint64)
    # Cut where the first sample changes: after each one, and where the next comes into reach.
    cuts = np.unique(np.concatenate([low, at + 1, at - reach]))
    run = np.searchsorted(low, cuts, "right") - 1
    cuts, run = cuts[run >= 0], run[run >= 0]
    cuts, run = cuts[cuts <= high[run]], run[cuts <= high[run]]
    last = np.minimum(np.append(cuts[1:] - 1, high[-1]), high[run])
    next_sample = np.searchsorted(at, cuts)
    inside = next_sample < len(at)
    inside[inside] = at[next_sample[inside]] <= cuts[inside] + reach
    key = np.zeros(len(cuts), np.uint64)
    key[inside] = named[next_sample[inside]]
    return cuts, last, key


def _scan(texts: DataFrame, schema: str, columns: Callable[..., tuple[np.ndarray | None, dict[str, np.ndarray]]]) -> DataFrame:
    """Rows made from each piece of the texts: ``columns``, called with the piece
    and its texts' hashes, gives positions, for the text that each row is of,
    and the other columns."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column(0).to_numpy().view(np.uint64)
            for piece in textbytes.pieces(batch.column(2)):
                at, found = columns(piece, hashes[piece.first : piece.first + len(piece.bounds) - 1])
                out = {}
                if at is not None:
                    text = np.searchsorted(piece.bounds, at, "right") - 1
                    rows = pa.array(piece.first + text)
                    out = {name: batch.column(i).take(rows) for i, name in enumerate(_TEXT)}
                    base = piece.bounds[text]
                    found = {n: v - base if n in ("first", "last") else v for n, v in found.items()}
                out |= {n: pa.array(v.view(np.int64)) for n, v in found.items()}
                yield pa.RecordBatch.from_pydict(out)

    return texts.select(*_TEXT, "text").mapInArrow(scan, schema)


def _bitmap(names: DataFrame) -> np.ndarray:
    """Packed bitmap of the places in column ``place``; at most 2**MAP_BITS / 64
    rows are collected."""
    bits = F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
    words = names.groupBy(F.shiftright("place", 6).alias("word")).agg(bits).toArrow()
    packed = np.zeros(1 << (MAP_BITS - 6), "<i8")
    packed[words["word"].to_numpy()] = words["bits"].to_numpy()
    return packed.view(np.uint8)


class _Known:
    """A packed bitmap, asked by place."""

    def __init__(self, packed: np.ndarray) -> None:
        self.packed = packed

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self.packed[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1


def find_repeats(texts: DataFrame, length: int = 400) -> DataFrame:
    """Ranges of positions in ``texts`` (distinct, with ``text_hash``,
    ``n_bytes`` and ``text``) where a string of ``length`` bytes begins that
    begins anywhere else, too: ``first`` to ``last``, all of them where ``bits``
    is -1, else those of the 64 whose bit is set.  Ranges may overlap."""
    sample = length // 4
    half = length // 2

    def samples(piece, _):
        _, named = _samples(piece, Names(piece), sample)
        return None, {"name": named, "place": _places(named)}

    once = _scan(texts, "name bigint, place bigint", samples)
    again = once.groupBy("name").agg(F.count("*").alias("n"), F.first("place").alias("place")).where("n > 1")
    known = _Known(_bitmap(again))

    def stretches(piece, _):
        names = Names(piece)
        first, last, key = _stretches(piece, names, known, sample, length)
        return first, {"first": first, "last": last, "name": names.of(first, last + length), "place": _places(key)}

    kind = "text_hash bigint, n_bytes bigint, first bigint, last bigint, name bigint"
    whole = checkpointed(_scan(texts, f"{kind}, place bigint", stretches).withColumn("size", F.col("last") - F.col("first")))
    groups = whole.groupBy("name", "size").agg(F.count("*").alias("n"), F.first("place").alias("place"), F.min("text_hash").alias("text_hash"))
    groups = checkpointed(groups)
    repeated = whole.join(groups.where("n > 1").select("name", "size"), ["name", "size"])
    # Open stretches, and one of each kind that could hold a position of theirs.
    # All without a sample share one place: for them a yes or no replaces the join.
    bare = F.col("place") == int(_places(np.zeros(1, np.uint64))[0])
    rivals = groups.where(~bare).join(groups.where(~bare & (F.col("n") == 1)).select("place").distinct(), "place", "left_semi")
    if not groups.where(bare & (F.col("n") == 1)).isEmpty():
        rivals = rivals.unionByName(groups.where(bare))
    mark = F.shiftrightunsigned(F.col("name").bitwiseXOR(F.col("text_hash")), 64 - MAP_BITS)
    chosen = _Known(_bitmap(rivals.select(mark.alias("place"))))

    def positions(piece, text_hash):
        names = Names(piece)
        first, last, _ = _stretches(piece, names, known, sample, length)
        name = names.of(first, last + length)
        text = np.searchsorted(piece.bounds, first, "right") - 1
        # The chosen text need not be the first one here that holds the stretch.
        kinds = np.flatnonzero(chosen[((name ^ text_hash[text]) >> np.uint64(64 - MAP_BITS)).astype(np.int64)])
        kinds = kinds[np.unique(name[kinds], return_index=True)[1]]
        first, size = first[kinds], (last - first + 1)[kinds]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        return at, {"first": at, "name": names.of(at, at + half), "rest": names.of(at + half, at + length)}

    # Read twice and made anew each time: as a table it would be as large as the texts.
    single = _scan(texts, "text_hash bigint, n_bytes bigint, first bigint, name bigint, rest bigint", positions)
    twice = checkpointed(single.groupBy("name", "rest").agg(F.count("*").alias("n")).where("n > 1").select("name", "rest"))
    block = F.shiftright("first", 6)
    bit = F.expr("shiftleft(1L, cast(first % 64 as int))")
    exact = single.join(twice, ["name", "rest"]).groupBy(*_TEXT, block.alias("block")).agg(F.bit_or(bit).alias("bits"))
    return repeated.select(*_TEXT, "first", "last", F.lit(-1).cast("bigint").alias("bits")).unionByName(
        exact.select(*_TEXT, (F.col("block") * 64).alias("first"), (F.col("block") * 64 + 63).alias("last"), "bits")
    )


def _cut(data: bytes, spans: np.ndarray, length: int) -> tuple[int, int, str]:
    """Removed bytes, removed runs, and the SHA-256 of what is left."""
    first, last, bits = spans.T
    whole = bits == -1
    at = (first[~whole, None] + np.arange(64))[bits[~whole, None] >> np.arange(64) & 1 == 1]
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, np.concatenate([first[whole], at]), 1)
    np.add.at(edge, np.concatenate([last[whole], at]) + length, -1)
    gone = np.cumsum(edge[:-1]) > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return int(gone.sum()), runs, hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """One row per document: its id, ``n_bytes`` of its UTF-8 text (null is
    empty), ``n_removed`` of them covered by a string of ``length`` bytes that
    begins anywhere else as well, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` of the remaining bytes.

    Texts of at least ``length`` bytes that occur twice go as a whole.  Ids are
    only passed on: they may be null or repeat.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = df.select(F.col(id_col).alias("id"), text.alias("text"))
    docs = docs.withColumns({"text_hash": F.xxhash64("text"), "n_bytes": F.octet_length("text").cast("bigint")})
    short = checkpointed(docs.select("id", *_TEXT, F.sha2("text", 256).alias("sha256")))
    long = docs.where(F.col("n_bytes") >= length).drop("id")
    copies = short.where(F.col("n_bytes") >= length).groupBy(_TEXT).agg(F.count("*").alias("n")).where("n > 1")
    copies = checkpointed(copies.select(*_TEXT))
    single = long.join(copies, _TEXT, "left_anti")
    copied = checkpointed(long.join(copies, _TEXT, "left_semi").dropDuplicates(_TEXT))

    found = find_repeats(single.unionByName(copied), length)
    spans = found.groupBy(_TEXT).agg(F.flatten(F.collect_list(F.array("first", "last", "bits"))).alias("spans"))

    @F.arrow_udf("struct<n_removed: bigint, n_spans: bigint, kept: string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_cut(t.as_py().encode(), s.values.to_numpy().reshape(-1, 3), length) for t, s in zip(texts, spans)]
        kinds = [("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.string())]
        return pa.array([dict(zip(("n_removed", "n_spans", "kept"), r)) for r in rows], pa.struct(kinds))

    partly = single.join(checkpointed(spans), _TEXT).select(*_TEXT, cut("text", "spans").alias("cut")).select(*_TEXT, "cut.*")
    wholly = copies.select(*_TEXT, F.col("n_bytes").alias("n_removed"), F.lit(1).cast("bigint").alias("n_spans"), F.sha2(F.lit(""), 256).alias("kept"))
    changed = checkpointed(partly.unionByName(wholly))
    none = F.lit(0).cast("bigint")
    return short.join(changed, _TEXT, "left").select(
        F.col("id").alias(id_col),
        "n_bytes",
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept", "sha256").alias("kept_sha256"),
    )
