"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the wanted total, but no more than
``max_epochs`` times what it holds; what is cut off is dealt again by weight
among the sources still below their cap, until none is above it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import checkpointed

#: Of the 63 bits of a document's place in the order, those within a range.
_RANGE_BITS = 53
#: Documents looked at one by one after the first that does not fit, before the next search.
_AHEAD = 4_096


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def fill_targets(sources: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """``sources`` (one row per source with ``source_size`` and ``weight``)
    with a double column ``target``.

    The targets sum to ``share`` times all sizes, or to all caps if those are
    lower.  A null, zero or negative weight gets nothing.  The level (target
    per unit of weight) only rises from round to round and each round fixes at
    least one more source at its cap, so it ends; each is one aggregation.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0).cast("double")
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = (weight > 0) & (cap <= weight * level)
        row = sources.agg(
            F.count(F.when(above, 1)).alias("full"),
            F.sum(F.when(above, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(above, 0.0).otherwise(weight)).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            if not row["open"]:
                level = float("inf")
            break
        full = row["full"]
        level = max(level, (share * total - row["held"]) / row["open"])
    filled = cap if level == float("inf") else F.least(cap, weight * level)
    return sources.withColumn("target", F.when(weight > 0, filled).otherwise(0.0))


def mix(
    docs: DataFrame,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (of its source) and
    ``repeats``, how often the mix takes the document.

    ``weights`` holds one row (``source_col``, ``weight``) per source; null is a
    source like any other, one that is missing there gets nothing.  Each
    document is taken the whole number of times that its source's target holds
    the source.  For the rest, documents are taken once more in a seeded order,
    each one that still fits, and of the others the one that fills the gap best.
    The order is a hash of id, size and seed: reruns agree, and rows alike in all
    three are taken or left together.

    A source is cut into 1,024 ranges of that order.  Their sizes tell which one
    the target ends in; only that range and a few thousand documents after it are
    looked at one by one.  Later ones are searched again as long as any fits the
    gap, so no source is gathered anywhere and the documents do not move.
    """
    docs = docs.drop("source_size", "target", "repeats")
    order = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.col(size_col), F.lit(seed), F.lit("mix")), 1)
    rows = docs.withColumns({"_source": _name(source_col), "_order": order})
    size = F.coalesce(F.col(size_col), F.lit(0))
    short = checkpointed(rows.select("_source", "_order", F.shiftright("_order", _RANGE_BITS).alias("_range"), size.alias("_size")))
    sizes = short.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    named = weights.select(_name(source_col).alias("_source"), "weight")
    targets = fill_targets(checkpointed(sizes.join(named, "_source", "left")), share, max_epochs)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    rest = F.col("target") - F.col("_whole") * F.col("source_size")
    targets = checkpointed(targets.withColumn("_whole", whole).withColumn("_rest", rest))

    steps = _fill(short, targets.where("_rest > 0").select("_source", F.lit(-1).cast("bigint").alias("_after"), F.col("_rest").alias("_most")))
    plan = checkpointed(targets.join(steps, "_source", "left"))
    others = short.join(plan, "_source").where((F.col("_size") > 0) & (F.col("_size") < 2 * F.col("_gap")) & ~_taken(F.col("_size")))
    others = others.groupBy("_source", "_order", "_gap").agg(F.sum("_size").alias("_size"))
    off = F.abs(F.col("_size") - F.col("_gap"))
    filler = others.where(off < F.col("_gap")).groupBy("_source").agg(F.min(F.struct(off.alias("off"), "_order"))["_order"].alias("_filler"))

    plan = checkpointed(plan.join(filler, "_source", "left").select("_source", "source_size", "target", "_whole", "_steps", "_filler"))
    repeats = F.col("_whole") + F.when(_taken(size) | (F.col("_order") == F.col("_filler")), 1).otherwise(0)
    return rows.join(plan, "_source").withColumn("repeats", repeats).select(*docs.columns, "source_size", "target", "repeats")


def _taken(size: Column) -> Column:
    """Whether a step takes a document; empty ones go with the first step only."""
    order = F.col("_order")
    return F.coalesce(
        F.exists("_steps", lambda s: (order > s["after"]) & (order <= s["until"]) & (size <= s["most"]) & ((size > 0) | (s["after"] < 0))),
        F.lit(False),
    )


def _fill(short: DataFrame, now: DataFrame) -> DataFrame:
    """``(_source, _steps, _gap)``: the steps that take each document that still
    fits, and what they leave of ``_most``.

    A step takes the documents after one place in the order, until another, that
    have at most a given size.  It ends before one that no longer fits; the next
    step passes over all as large as that.
    """
    kind = "_source string, _steps array<struct<after: bigint, until: bigint, most: double>>, _end bigint, _gap double"
    found = None
    while True:
        left = short.join(now, "_source").where("_order > _after and _size > 0 and _size <= _most")
        ranges = checkpointed(left.groupBy("_source", "_range", "_most").agg(F.sum("_size").alias("_held"), F.count("*").alias("_n")))
        if found is not None and ranges.isEmpty():
            break
        by_range = Window.partitionBy("_source").orderBy("_range")
        before = by_range.rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranges.withColumn("_before", F.coalesce(F.sum("_held").over(before), F.lit(0)))
        ends = (F.col("_before") + F.col("_held") > F.col("_most")) | F.lead("_range").over(by_range).isNull()
        ranges = ranges.withColumn("_ends", ends).withColumn("_ahead", F.coalesce(F.sum(F.when(F.col("_ends"), F.col("_n"))).over(before), F.lit(0)))
        near = ranges.where(F.col("_ends") & (F.col("_ahead") < _AHEAD)).select("_source", "_range", F.col("_before").cast("double").alias("_before"))
        near = left.join(near, ["_source", "_range"]).select("_source", "_order", F.col("_size").cast("double").alias("_size"), "_after", "_most", "_before")
        step = checkpointed(near.groupBy("_source").applyInArrow(_step_through, kind))
        found = step if found is None else found.unionByName(step)
        now = step.where("_gap > 0").select("_source", F.col("_end").alias("_after"), F.col("_gap").alias("_most"))
    return found.groupBy("_source").agg(F.flatten(F.collect_list("_steps")).alias("_steps"), F.min("_gap").alias("_gap"))


def _step_through(near: pa.Table) -> pa.Table:
    near = near.sort_by("_order")
    order, size = near["_order"].to_numpy(), near["_size"].to_numpy()
    after, most, held = near["_after"][0].as_py(), near["_most"][0].as_py(), near["_before"].to_numpy().min()
    end = int(order[-1]) | (1 << _RANGE_BITS) - 1
    steps = []
    while True:
        fits = (order > after) & (size <= most)
        at, sums = order[fits], np.append(held, held + np.cumsum(size[fits]))
        over = np.flatnonzero(sums[1:] > most)
        n = np.searchsorted(at, at[over[0]]) if len(over) else len(at)  # rows of one place stay together
        steps.append({"after": after, "until": int(at[n]) - 1 if len(over) else end, "most": most})
        gap = float(most - sums[n])
        if not len(over):
            break
        after, most, held = int(at[n]), gap, 0.0
    kind = pa.list_(pa.struct([("after", pa.int64()), ("until", pa.int64()), ("most", pa.float64())]))
    return pa.table({"_source": near["_source"].slice(0, 1), "_steps": pa.array([steps], kind), "_end": pa.array([end]), "_gap": pa.array([gap])})


def take(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row ``repeats`` times."""
    return mixed.where("repeats > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("repeats")))).drop("_copy")


def _name(source_col: str) -> Column:
    """A source's name as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
