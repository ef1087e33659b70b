"""Distributed statistics: exact and approximate quantiles, equal-width histograms.

Spark's exact ``percentile`` aggregate keeps a value-to-count map of a whole
group in one task, which does not scale to billions of distinct values (event
gaps are microsecond-exact).  ``quantiles(method="exact")`` instead selects the
order statistics in two passes that Spark distributes:

1. per group, the row count and an approximate bracket ``[a, b]`` around every
   wanted rank (``percentile_approx`` with relative rank error ``1/ACCURACY``,
   widened by three error bounds on each side; a group too small for that
   margin to cover two ranks uses its whole range);
2. one aggregation giving the number of values below ``a`` and every distinct
   value inside the bracket with its multiplicity (a hot value collapses to one
   row in the map-side partial aggregation), then a cumulative count over that
   small set.

The order statistics at ``floor(r)`` and ``ceil(r)``, ``r = p * (n - 1)``, are
interpolated linearly, the definition pandas, numpy and DuckDB share.  A guard
inside the plan fails the query if a bracket ever missed its rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 100_000
_MARGIN = 3.0 / ACCURACY
SMALL_GROUP = int(2 / _MARGIN) + 1
_ONE = "_one"


def _keys_or_constant(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if keys:
        return df, list(keys)
    return df.withColumn(_ONE, F.lit(1)), [_ONE]


def quantiles(
    df: DataFrame,
    value: str | Column,
    probs: dict[str, float],
    keys: Sequence[str] = (),
    method: str = "exact",
) -> DataFrame:
    """One row per group of ``keys`` that has a non-null value: keys, ``n`` and
    one column per entry of ``probs`` holding that quantile.

    ``method="approx"`` returns, for each quantile, a value of the column whose
    rank lies within ``n / ACCURACY`` of the wanted one, in a single pass.
    The number of groups must stay small (they are variables, not data keys):
    the per-group brackets are broadcast.
    """
    v = F.col(value) if isinstance(value, str) else value
    base = df.select(*keys, v.cast("double").alias("_v")).where(F.col("_v").isNotNull())
    names = list(probs)
    if method == "approx":
        return base.groupBy(*keys).agg(
            F.count("_v").alias("n"),
            *[F.percentile_approx("_v", float(probs[k]), ACCURACY).alias(k) for k in names],
        )
    if method != "exact":
        raise ValueError(f"unknown quantile method {method!r}")

    base, gkeys = _keys_or_constant(base, keys)
    edges = []
    for k in names:
        p = float(probs[k])
        edges += [max(0.0, p - _MARGIN), min(1.0, p + _MARGIN)]
    # Pass 1: count and brackets, one small row per group.
    brackets = base.groupBy(*gkeys).agg(
        F.count("_v").alias("n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", F.array(*[F.lit(e) for e in edges]), ACCURACY).alias("_br"),
    )
    # Below SMALL_GROUP values the margin is under two ranks: take the whole range.
    small = F.col("n") < F.lit(SMALL_GROUP)
    per_prob = brackets.select(
        *gkeys,
        "n",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        F.lit(float(probs[k])).alias("p"),
                        F.when(small, F.col("_min")).otherwise(F.col("_br")[2 * i]).alias("a"),
                        F.when(small, F.col("_max")).otherwise(F.col("_br")[2 * i + 1]).alias("b"),
                    )
                    for i, k in enumerate(names)
                ]
            )
        ),
    ).withColumn("r", F.col("p") * (F.col("n") - 1))
    # The values stay where they are: a shuffle by group would send all values of
    # one to a single task.
    joined = base.join(F.broadcast(per_prob), gkeys).where(F.col("_v") <= F.col("b"))
    # Pass 2: one aggregation counts the values below the bracket (key null)
    # and every distinct value inside it.
    marks = joined.select(
        *gkeys, "n", "qi", "r", F.when(F.col("_v") >= F.col("a"), F.col("_v")).alias("_c")
    )
    counts = marks.groupBy(*gkeys, "n", "qi", "r", "_c").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*gkeys, "qi").orderBy(F.asc_nulls_first("_c")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("rank_end", F.sum("c").over(w) - 1)
    lo, hi = F.floor("r"), F.ceil("r")
    inside = F.col("_c").isNotNull()
    picked = ranked.groupBy(*gkeys, "n", "qi", "r").agg(
        F.coalesce(F.sum(F.when(~inside, F.col("c"))), F.lit(0)).alias("below"),
        F.max("rank_end").alias("last_rank"),
        F.min(F.when(inside & (F.col("rank_end") >= lo), F.col("_c"))).alias("v_lo"),
        F.min(F.when(inside & (F.col("rank_end") >= hi), F.col("_c"))).alias("v_hi"),
    )
    guard = F.assert_true(
        (F.col("below") <= F.floor("r")) & (F.col("last_rank") >= F.ceil("r")),
        F.lit("quantile bracket missed its rank"),
    )
    picked = picked.where(guard.isNull()).withColumn(
        "q", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("r") - F.floor("r"))
    )
    wide = picked.groupBy(*gkeys, "n").agg(
        *[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(k) for i, k in enumerate(names)]
    )
    return wide.select(*keys, "n", *names)


def _edge(i: Column) -> Column:
    """Lower edge of bin ``i`` (1-based)."""
    return F.col("lo") + (i - 1) * F.col("w")


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram of the non-null values with every bin kept.

    Range ``[lo, hi]`` is ``[min, max]``, widened by 0.5 on each side when they
    are equal; bin ``i`` covers ``[lo + (i-1) w, lo + i w)`` and the last bin
    also holds ``hi``.  No rows when there is no value.
    """
    v = df.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    rng = (
        v.agg(F.count("_v").alias("n"), F.min("_v").alias("mn"), F.max("_v").alias("mx"))
        .where(F.col("n") > 0)
        .select(
            F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
            F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
        )
        .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
        .withColumn(_ONE, F.lit(1))
    )
    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("lo")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))
    # The range is one row: broadcasting it attaches lo and w to every value.
    binned = (
        v.withColumn(_ONE, F.lit(1))
        .join(F.broadcast(rng), _ONE)
        .withColumn("g", guess.cast("int"))
        .withColumn(
            "bin",
            F.when((F.col("g") > 1) & (F.col("_v") < _edge(F.col("g"))), F.col("g") - 1)
            .when((F.col("g") < bins) & (F.col("_v") >= _edge(F.col("g") + 1)), F.col("g") + 1)
            .otherwise(F.col("g")),
        )
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    spine = rng.select(
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "w"
    ).select(
        F.col("bin").cast("int").alias("bin"),
        _edge(F.col("bin")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
    )
    return (
        spine.join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    )
