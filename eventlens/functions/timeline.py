"""Joins along time that no single task has to hold.

* ``so_far``: totals and latest values over all earlier rows of a key.  It serves
  as-of joins (the latest earlier row of another table) and frames over hours (what
  came in less what has run out).
* ``points_within``: points in time against intervals of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
#: Intervals up to this many bits of microseconds (about 19 hours) share one level.
FINEST = 36


def so_far(rows: DataFrame, at: str, keys: Sequence[str], sums: Sequence[str] = (), latest: Sequence[str] = ()) -> DataFrame:
    """``rows`` with each column of ``sums`` and ``latest`` replaced by its sum or
    greatest value over the rows of the same keys with a smaller ``at``; null where
    there is none.

    ``at`` is in microseconds; nothing counts for its own instant.  Rows are ordered
    within an hour of a key only; what came before the hour is carried from a table
    of one row per hour.  Give rows that share keys and instant as one, and values
    for ``latest`` that begin with the time.  Keys may not be null.
    """
    keys, hour = list(keys), F.floor(F.col(at) / HOUR).alias("_hour")
    of = {c: F.sum for c in sums} | {c: F.max for c in latest}
    hours = rows.groupBy(*keys, hour).agg(*[f(c).alias(c) for c, f in of.items()])
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*keys, "_hour", *[f(c).over(earlier).alias("_" + c) for c, f in of.items()])
    within = Window.partitionBy(*keys, "_hour").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    own = rows.withColumn("_hour", hour).withColumns({c: f(c).over(within) for c, f in of.items()})
    both = {c: F.coalesce(F.col(c) + F.col("_" + c), F.col(c), F.col("_" + c)) for c in sums}
    both |= {c: F.greatest(c, "_" + c) for c in latest}
    return own.join(carried, [*keys, "_hour"]).select(*[both[c].alias(c) if c in both else F.col(c) for c in rows.columns])


def points_within(points: DataFrame, intervals: DataFrame, at: str, start: str, end: str) -> DataFrame:
    """Every pair of a point and an interval that holds it, ends included; all three
    columns are in microseconds.  No column of one may be named as one of the other.

    Intervals of similar length share a level, whose time cells are at least as long
    as they are, so each lies in one cell or two.  A point lies in one cell of each
    level, and the pair meets in an ordinary join on level and cell.
    """
    cell = lambda c: F.call_function("shiftright", F.col(c), F.col("_level"))
    level = F.greatest(F.length(F.bin(F.col(end) - F.col(start))), F.lit(FINEST))
    laid = intervals.where(F.col(start) <= F.col(end)).withColumn("_level", level)
    laid = laid.withColumn("_cell", F.explode(F.array_distinct(F.array(cell(start), cell(end)))))
    levels = [r[0] for r in laid.select("_level").distinct().collect()]  # at most 28
    placed = points.withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumn("_cell", cell(at))
    return placed.join(laid, ["_level", "_cell"]).where(F.col(at).between(F.col(start), F.col(end))).drop("_level", "_cell")
