"""Near-duplicate vectors by product quantisation.

Inverted lists: every vector lies in the cell of its nearest coarse centre, and
its offset from that centre is stored as one code per subspace.  A vector looks
for near ones in its own cell and in each cell that they may have fallen into;
there a table of distances from its subspaces to all codes gives a distance to
every member by lookups alone.  What a member's code may be off by is known, so
the lookups rule out only vectors that are too far, and the exact cosine of the
rest decides.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.components import components, local_roots
from eventlens.session import checkpointed

#: Vectors that the centres and codes are fitted on.
SAMPLE = 20_000
#: Vectors per cell aimed at, as long as the sample allows for so many centres.
PER_CELL = 2_000
MAX_CELLS = SAMPLE // 20
SUBSPACES, CODES = 8, 64
#: Most vectors of a side that one task compares at a time.
BLOCK = 1_024


class Codebook(NamedTuple):
    centres: np.ndarray  # cells x dimensions
    codes: np.ndarray  # subspaces x codes x dimensions of a subspace, zero-padded


def _nearest(x: np.ndarray, to: np.ndarray) -> np.ndarray:
    return (x @ to.T - (to**2).sum(axis=1) / 2).argmax(axis=1)


def k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        of = _nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, of, x)
        held = np.bincount(of, minlength=len(centres))
        centres[held > 0] = sums[held > 0] / held[held > 0, None]
    return centres


def _parts(x: np.ndarray) -> np.ndarray:
    """Vectors cut into subspaces: vectors x SUBSPACES x width."""
    width = -(-x.shape[1] // SUBSPACES)
    return np.pad(x, ((0, 0), (0, width * SUBSPACES - x.shape[1]))).reshape(len(x), SUBSPACES, width)


def fit(x: np.ndarray, cells: int, seed: int = 0) -> Codebook:
    rng = np.random.default_rng(seed)
    centres = k_means(x, cells, rng)
    parts = _parts(x - centres[_nearest(x, centres)])
    codes = [k_means(parts[:, s], CODES, rng) for s in range(SUBSPACES)]
    return Codebook(centres, np.stack(codes))


def _matrix(lists: pa.Array) -> np.ndarray:
    """Non-null lists of one length as rows."""
    values = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(values), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def encode(book: Codebook, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[int]]]:
    """Of unit vectors: cell, codes, distance between vector and code, and the
    cells that vectors within ``reach`` across a border between two cells lie in."""
    cell = _nearest(x, book.centres)
    parts = _parts(x - book.centres[cell])
    codes = np.stack([_nearest(parts[:, s], book.codes[s]) for s in range(SUBSPACES)], axis=1)
    off = np.sqrt(sum(((parts[:, s] - book.codes[s][codes[:, s]]) ** 2).sum(axis=1) for s in range(SUBSPACES)))
    far = (book.centres**2).sum(axis=1) - 2 * x @ book.centres.T
    apart = np.sqrt(np.maximum(0, ((book.centres[:, None] - book.centres[None]) ** 2).sum(axis=2))) if len(book.centres) <= 64 else None
    probes = []
    for i, own in enumerate(cell):
        between = apart[own] if apart is not None else np.linalg.norm(book.centres - book.centres[own], axis=1)
        probes.append(np.flatnonzero(far[i] - far[i, own] <= 2 * reach * between).tolist())
    return cell, codes, off, probes


def compare(book: Codebook, cell: int, seek: np.ndarray, held: np.ndarray, codes: np.ndarray, off: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors ``seek`` and members ``held`` of a cell with
    at least this cosine."""
    parts = _parts(seek - book.centres[cell])
    apart = np.zeros((len(seek), len(held)))
    for s in range(SUBSPACES):
        table = ((parts[:, s, None] - book.codes[s][None]) ** 2).sum(axis=2)
        apart += table[:, codes[:, s]]
    a, b = np.nonzero(np.sqrt(apart) - off <= np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6)
    sure = np.einsum("ij,ij->i", seek[a], held[b]) >= cosine
    return a[sure], b[sure]


def near_duplicates(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors of its label with
    at least this cosine) and ``component_id``, the smallest id reachable over
    links, itself included.

    Vectors that are null, zero or hold null or non-finite numbers link with
    nothing, nor do those without a label.  Vectors of each length are fitted and
    searched by themselves; the lengths must be few.  Rows that repeat an id are
    one vector to others and share their links.  Equal vectors are compared once.  Near vectors lie at most
    r = sqrt(2 - 2 cosine) apart; a cell is searched if one of them can lie in
    it 4 standard deviations of a random direction's share of r beyond the
    border, which misses about one border crossing in ten thousand.
    """
    good = F.col("vec").isNotNull() & F.col("label").isNotNull() & (F.size("vec") > 0)
    finite = F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    good &= F.coalesce(finite, F.lit(False)) & F.coalesce(F.exists("vec", lambda v: v != 0), F.lit(False))
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vec"), F.col(label_col).alias("label")).withColumn("good", good)
    usable = rows.where("good")
    kinds = checkpointed(usable.groupBy("label", "vec").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    sizes = kinds.groupBy(F.size("vec").alias("d")).agg(F.count("*").alias("n")).collect()
    if not sizes:
        return df.select(id_col, F.lit(0).cast("bigint").alias("n_links"), F.col(id_col).alias("component_id"))
    found = checkpointed(reduce(DataFrame.unionByName, [_search(kinds.where(F.size("vec") == d), d, n, cosine) for d, n in sizes]))

    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first_id")
    placed = kinds.join(linked, "first_id", "left").join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
    placed = checkpointed(placed.withColumn("root", F.coalesce("root", "first_id")))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    placed = placed.join(named, "root").select("label", "vec", n_links, "component_id")
    alone = [F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id")]
    joined = usable.join(placed, ["label", "vec"], "left").select("id", F.coalesce("n_links", alone[0]).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return joined.unionByName(rows.where("not good").select("id", *alone)).withColumnRenamed("id", id_col)


def _search(kinds: DataFrame, dims: int, count: int, cosine: float) -> DataFrame:
    """The links among ``count`` different vectors of one length."""
    share = int((1 << 30) * min(1.0, SAMPLE / count))
    sample = kinds.where(F.pmod(F.xxhash64("first_id", F.lit("sample")), F.lit(1 << 30)) < share).select("vec").toArrow()
    if not sample.num_rows:
        sample = kinds.select("vec").limit(1).toArrow()
    book = fit(_unit(_matrix(sample["vec"])), max(1, min(MAX_CELLS, count // PER_CELL)))
    return _links(kinds, book, cosine, min(1.0, 4 / np.sqrt(dims)) * np.sqrt(2 - 2 * cosine))


def _links(kinds: DataFrame, book: Codebook, cosine: float, reach: float) -> DataFrame:
    """Rows ``(id, links, root)``: links that a task found for a vector, and a
    vector that it is connected with there.  Sums and connections over all rows
    are those of all links."""

    @F.arrow_udf("struct<cell: int, codes: array<int>, off: double, probes: array<int>>")
    def place(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct([("cell", pa.int32()), ("codes", pa.list_(pa.int32())), ("off", pa.float64()), ("probes", pa.list_(pa.int32()))]))
        cell, codes, off, probes = encode(book, _unit(_matrix(vectors)), reach)
        columns = [pa.array(cell, pa.int32()), pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(off), pa.array(probes, pa.list_(pa.int32()))]
        return pa.StructArray.from_arrays(columns, ["cell", "codes", "off", "probes"])

    placed = checkpointed(kinds.withColumn("at", place("vec")).select("*", "at.*").drop("at"))
    held = placed.select("label", "cell", "first_id", "copies", "vec", "codes", "off", F.lit(False).alias("seeks"))
    seek = placed.select("label", F.explode("probes").alias("cell"), "first_id", "copies", "vec", F.lit(None).cast("array<int>").alias("codes"), F.lit(0.0).alias("off"), F.lit(True).alias("seeks"))
    both = held.unionByName(seek)
    # A large list is cut into blocks on both sides; every two of them meet in one task.
    blocks = both.groupBy("label", "cell").agg(*(F.ceil(F.count(F.when(F.col("seeks") == s, 1)) / BLOCK).alias(n) for s, n in ((True, "ours"), (False, "theirs"))))
    own = lambda n: F.pmod(F.xxhash64("first_id"), F.col(n))
    others = lambda n: F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1)
    meets = F.when(F.col("seeks"), F.transform(others("theirs"), lambda t: F.struct(own("ours").alias("a"), t.alias("b")))).otherwise(
        F.transform(others("ours"), lambda o: F.struct(o.alias("a"), own("theirs").alias("b")))
    )
    tasks = both.join(blocks.where("ours > 0 and theirs > 0"), ["label", "cell"]).select(both["*"], F.explode(meets).alias("pair"))

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        seeks = group["seeks"].to_numpy()
        ours, theirs = group.filter(pa.array(seeks)), group.filter(pa.array(~seeks))
        out = pa.schema([("id", ours.schema.field("first_id").type), ("links", pa.int64()), ("root", ours.schema.field("first_id").type)])
        if not len(ours) or not len(theirs):
            return out.empty_table()
        codes = _matrix(theirs["codes"]).astype(int)
        a, b = compare(book, group["cell"][0].as_py(), _unit(_matrix(ours["vec"])), _unit(_matrix(theirs["vec"])), codes, theirs["off"].to_numpy(), cosine)
        ids, copies = [pa.concat_arrays([*ours[c].chunks, *theirs[c].chunks]) for c in ("first_id", "copies")]
        _, node = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)
        mine, other = node[: len(ours)][a], node[len(ours) :][b]
        mine, other, b = mine[mine != other], other[mine != other], b[mine != other]
        member = np.empty(node.max() + 1, int)
        member[node] = np.arange(len(node))
        links = np.bincount(mine, copies.to_numpy()[len(ours) + b], minlength=len(member)).astype(int)
        root = local_roots(len(member), mine, other)
        used = np.unique(np.concatenate([mine, other]))
        return pa.table([ids.take(pa.array(member[used])), pa.array(links[used]), ids.take(pa.array(member[root[used]]))], schema=out)

    kind = kinds.schema["first_id"].dataType.simpleString()
    return tasks.groupBy("label", "cell", "pair").applyInArrow(search, f"id {kind}, links bigint, root {kind}")
