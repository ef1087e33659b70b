"""Near-duplicate texts by SimHash fingerprints and pigeonhole blocks.

A text's fingerprint has a bit set where over half of its word shingles' hashes
have it.  Two fingerprints at most ``distance`` bits apart differ in at most
that many of the blocks that the 64 bits are cut into, so they agree in all the
others: joining on every choice of so many agreeing blocks misses no pair, and
the bit distance then settles each one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.components import components
from eventlens.llm.rows import numbered, without
from eventlens.session import checkpointed

SEED = 42


def _hashes(text: str, width: int) -> np.ndarray:
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    digest = xxhash.xxh64_intdigest
    joined = map(b" ".join, zip(*(words[i:] for i in range(width))))
    return np.fromiter((digest(s, SEED) for s in joined), np.uint64, len(words) - width + 1)


def fingerprint_of(hashes: np.ndarray) -> int:
    """Signed 64-bit fingerprint: a bit is set where over half of the hashes
    have it."""
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """SimHash of a text's ``width``-word shingles, repeats included.

    Words are runs of anything but ASCII white space, A-Z lower-cased.  Fewer
    words than ``width`` are one shingle; a null, empty or blank text gives 0.
    """

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(_hashes(t.as_py() or "", width)) for t in texts], pa.int64())

    return of(text)


def near_duplicates(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 3,
    distance: int = 3,
    blocks: int = 6,
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id reachable over links of at most
    ``distance`` differing bits (itself included).

    Documents of one fingerprint are one node, so copies cost a partial
    aggregation only.  Documents without words share fingerprint 0 and are
    linked like any others.  A null id keeps its row; its component is named by
    the smallest id that is not null, or null.
    """
    marked = checkpointed(df.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), width).alias("fp")))
    nodes = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = components(close_pairs(nodes.select("fp"), distance, blocks))
    placed = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    placed = checkpointed(placed)
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.select("fp", "root").join(named, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def close_pairs(nodes: DataFrame, distance: int, blocks: int, dense: int = 256) -> DataFrame:
    """Edges ``(a, b)`` that connect every two of the distinct fingerprints
    ``fp`` at most ``distance`` bits apart.

    Groups of up to ``dense`` fingerprints that agree in a choice of blocks are
    joined with themselves.  In a larger group, where most pairs are close, two
    fingerprints within the distance always have a point halfway between them:
    each one visits the points around it, and all that meet at a point are tied
    to the smallest visitor of its inner half, one edge each instead of one per
    pair.
    """
    if not distance < blocks <= 64:
        raise ValueError("more blocks than the distance are needed, 64 at most")
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    bits = [set(range(a, b)) for a, b in zip(cuts, cuts[1:])]
    kept = [set().union(*c) for c in combinations(bits, blocks - distance)]
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(_mask(k)).alias("key")) for i, k in enumerate(kept)))
    keyed = nodes.select("fp", F.explode(keys).alias("k")).select("fp", "k.choice", "k.key")
    sizes = keyed.groupBy("choice", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = checkpointed(keyed.join(sizes, ["choice", "key"]))

    few = shared.where(F.col("n") <= dense)
    pairs = (
        few.select("choice", "key", F.col("fp").alias("a"))
        .join(few.select("choice", "key", F.col("fp").alias("b")), ["choice", "key"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))
        .select("a", "b")
        .distinct()
    )
    many = shared.where(F.col("n") > dense)
    if many.isEmpty():
        return pairs
    inner, outer = distance // 2, distance - distance // 2
    steps = F.lit(None)
    for i, k in enumerate(kept):
        free = sorted(set(range(64)) - k)
        around = [(n, c) for n in range(outer + 1) for c in combinations(free, n)]
        flips = F.array(*(F.struct(F.lit(n <= inner).alias("near"), _mask(c).alias("flip")) for n, c in around))
        steps = F.when(F.col("choice") == i, flips).otherwise(steps)
    visits = many.select("choice", "fp", F.explode(steps).alias("s")).select(
        "choice", "fp", "s.near", F.col("fp").bitwiseXOR(F.col("s.flip")).alias("point")
    )
    hubs = visits.groupBy("choice", "point").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("a")).where("a is not null")
    tied = visits.join(hubs, ["choice", "point"]).where("a <> fp").select("a", F.col("fp").alias("b")).distinct()
    return pairs.union(tied)


def _mask(bits) -> Column:
    value = sum(1 << b for b in bits)
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("bigint")


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def keep_one(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each component one row
    stays, that with the smallest id.  Rows count one by one: ids may be null,
    which come last, or repeat.  Columns may have any names.
    """
    rows = numbered(df)
    doc = F.col("doc")
    key = F.struct(doc[id_col].isNull().alias("missing"), doc[id_col].alias("id"), F.col("row").alias("row"))
    found = near_duplicates(rows.select(key.alias("key"), doc[text_col].alias("text")), "key", **options)
    return without(rows, found.where("key.row <> component_id.row").select("key.row"))
