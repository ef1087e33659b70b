"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpointed

#: Edges that a task connects at a time.
BLOCK = 1 << 20


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of ``n`` nodes with edges (a, b): the smallest node of each one's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _order(node: str, turn: int) -> Column:
    return F.xxhash64(F.col(node), F.lit(turn))


def _stars(edges: DataFrame, turn: int) -> DataFrame:
    """Edges that connect the same nodes: what a task holds of a component
    becomes a star around its first node in the order of this turn."""

    def star(rows: pa.Table) -> pa.RecordBatch:
        ends = pa.concat_arrays([*rows["a"].chunks, *rows["b"].chunks])
        _, at, node = np.unique(ends.to_numpy(zero_copy_only=False), return_index=True, return_inverse=True)
        order = np.concatenate([rows["ha"].to_numpy(), rows["hb"].to_numpy()])[at]
        by_order = np.lexsort((np.arange(len(at)), order))
        place = np.empty_like(by_order)
        place[by_order] = np.arange(len(at))
        a, b = place[node].reshape(2, -1)
        root = local_roots(len(at), a, b)
        others = np.flatnonzero(root != np.arange(len(at)))
        return pa.record_batch([ends.take(pa.array(at[by_order[i]])) for i in (others, root[others])], ["a", "b"])

    def connect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= BLOCK:
                yield star(pa.Table.from_batches(held))
                held = []
        if sum(map(len, held)):
            yield star(pa.Table.from_batches(held))

    return edges.select("a", "b", _order("a", turn).alias("ha"), _order("b", turn).alias("hb")).mapInArrow(connect, edges.schema)


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, root)`` per node of ``edges``; nodes are connected
    exactly when their roots are equal.  Null ends are ignored.

    Every round sends each node to the neighbour that comes first in a fresh
    pseudo-random order and joins the nodes that met, which leaves a constant
    fraction of them, whatever the shape: a chain needs a logarithmic number of
    rounds.  Before each, tasks connect what they hold, so a graph that fits one
    task needs a single round.  The minimum per node is a partial aggregation, so
    a node with very many neighbours costs one row per task, and no group is ever
    gathered.
    """
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    roots = None
    turn = 0
    edges = checkpointed(_stars(edges.where("a <> b"), 1))
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    while not edges.isEmpty():
        turn += 1
        order = lambda c: F.struct(_order(c, turn).alias("h"), F.col(c).alias("n"))
        both = edges.select("a", "b").union(edges.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min(order("b")), F.min(order("a")))["n"].alias("to"))
        first = checkpointed(first)
        roots = checkpointed(_moved(roots, first) if roots is not None else first.select("node", F.col("to").alias("root")))
        edges = (
            edges.join(first.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
            .join(first.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
            .where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        )
        edges = checkpointed(_stars(edges, turn + 1))
    return roots if roots is not None else nodes.select("node", F.col("node").alias("root"))


def _moved(roots: DataFrame, first: DataFrame) -> DataFrame:
    step = first.select(F.col("node").alias("root"), "to")
    return roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root"))
