"""Exploration of a daily series: statistics, correlation, seasonality,
anomalous days, additive decomposition and top days.

Inputs are daily series (one row per calendar day), so exact medians and
date-ordered windows stay cheap; the per-region operators partition every
window by region.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.series import _DASHBOARD_SERIES, _SERIES, daily_filled, daily_spine

FULL_DESCRIBE = ["quake_count", "avg_magnitude", "max_magnitude", "avg_depth", "total_felt", "avg_sig"]
DASHBOARD_DESCRIBE = ["quake_count", "avg_magnitude", "max_magnitude", "avg_depth"]
FULL_CORR = [
    "quake_count",
    "avg_magnitude",
    "max_magnitude",
    "avg_depth",
    "tsunami_count",
    "total_felt",
    "avg_sig",
]
DASHBOARD_CORR = ["quake_count", "avg_magnitude", "max_magnitude", "avg_depth"]


def describe(series: DataFrame, variables: Sequence[str], amplitude: bool = True) -> DataFrame:
    """mean, median, sample std, min, max (and max - min) per variable."""
    long = series.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(v).alias("variable"),
                        F.lit(i).alias("_i"),
                        F.col(v).cast("double").alias("value"),
                    )
                    for i, v in enumerate(variables)
                ]
            )
        )
    )
    stats = long.groupBy("variable", "_i").agg(
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    cols = ["variable", "mean", "median", "std", "min", "max"]
    if amplitude:
        stats = stats.withColumn("amplitude", F.col("max") - F.col("min"))
        cols.append("amplitude")
    return stats.orderBy("_i").select(*cols)


def correlation(series: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over the days where both exist.

    One aggregation computes all unordered pairs.  Null with fewer than two
    common days or a constant side (detected by min = max, so rounding in the
    merged variance cannot fake a tiny deviation).
    """
    aggs = []
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    for i, j in pairs:
        a, b = F.col(variables[i]).cast("double"), F.col(variables[j]).cast("double")
        both = a.isNotNull() & b.isNotNull()
        a2, b2 = F.when(both, a), F.when(both, b)
        r = F.try_divide(F.covar_pop(a2, b2), F.stddev_pop(a2) * F.stddev_pop(b2))
        ok = (F.count(a2) >= 2) & (F.min(a2) < F.max(a2)) & (F.min(b2) < F.max(b2))
        r = F.when(ok, F.when(F.lit(i == j), F.lit(1.0)).otherwise(F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0))))
        aggs.append(r.alias(f"_{i}_{j}"))
    wide = series.agg(*aggs)
    rows = []
    for i, a in enumerate(variables):
        for j, b in enumerate(variables):
            key = f"_{min(i, j)}_{max(i, j)}"
            rows.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.col(key).alias("corr")))
    return wide.select(F.inline(F.array(*rows)))


def seasonality(series: DataFrame, by: str) -> DataFrame:
    """mean, sample std and number of days of the daily count per ``by`` value."""
    return (
        series.groupBy(by)
        .agg(
            F.avg("quake_count").alias("mean_count"),
            F.stddev_samp("quake_count").alias("std_count"),
            F.count(F.lit(1)).alias("days"),
        )
        .orderBy(by)
    )


def with_count_zscore(series: DataFrame, column: str = "quake_count", out: str = "quake_count_zscore") -> DataFrame:
    """Population z-score of the count over all days; null when constant."""
    stats = series.agg(
        F.avg(column).alias("_m"),
        F.stddev_pop(column).alias("_s"),
        F.min(column).alias("_lo"),
        F.max(column).alias("_hi"),
    ).withColumn("_one", F.lit(1))
    joined = series.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
    z = F.when(F.col("_lo") < F.col("_hi"), (F.col(column) - F.col("_m")) / F.col("_s"))
    return joined.select(*series.columns, z.alias(out))


def anomalous_days(series: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose count lies more than ``threshold`` population deviations from the mean."""
    return with_count_zscore(series).where(F.abs("quake_count_zscore") > threshold).orderBy("date")


def top_days(series: DataFrame, n: int = 15) -> DataFrame:
    """The n days with the most events; the earlier day first among ties."""
    return series.orderBy(F.desc("quake_count"), F.asc("date")).limit(n)


class SeriesTooShort(ValueError):
    pass


def decomposition(series: DataFrame, period: int = 30, on_short: str = "fail") -> DataFrame:
    """Additive decomposition of the daily count: observed = trend + seasonal + resid.

    trend is the centred moving average of ``period`` (even: half weights at
    both ends), null for ``period // 2`` rows at each end; seasonal is the mean
    detrended value of each phase, centred to mean 0; resid is the rest.
    Needs two full periods: fewer days fail (``on_short="fail"``) or give an
    empty result (``on_short="empty"``).  The length check runs inside the plan.
    """
    half = period // 2
    w = Window.orderBy("date")
    # The length is one aggregate row, present even for an empty series, so
    # the check runs whatever the input; it is broadcast to every day.
    length = series.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    if on_short not in ("fail", "empty"):
        raise ValueError(f"unknown on_short {on_short!r}")
    # A too-short series fails through a branch that always runs (its one
    # row is checked, then dropped), even when the series has no rows at all.
    guard = F.assert_true(F.col("_n") >= 2 * period, F.lit(f"decomposition needs at least {2 * period} days"))
    check = length.select(guard.alias("_g")).where(F.col("_g").isNotNull())
    length = length.where(F.col("_n") >= 2 * period)
    base = (
        series.select("date", F.col("quake_count").cast("double").alias("observed"))
        .withColumn("t", F.row_number().over(w) - 1)
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(length), "_one")
    )
    if period % 2 == 0:
        window_sum = F.sum("observed").over(w.rowsBetween(-half, half))
        trend = (window_sum - 0.5 * F.lag("observed", half).over(w) - 0.5 * F.lead("observed", half).over(w)) / period
    else:
        trend = F.avg("observed").over(w.rowsBetween(-half, half))
    inside = (F.col("t") >= half) & (F.col("t") <= F.col("_n") - half - 1)
    with_trend = base.withColumn("trend", F.when(inside, trend)).withColumn("phase", F.col("t") % period)
    phase_means = with_trend.groupBy("phase").agg(F.avg(F.col("observed") - F.col("trend")).alias("_s"))
    centred = phase_means.withColumn("seasonal", F.col("_s") - F.avg("_s").over(Window.partitionBy()))
    # At most ``period`` rows: broadcast to every day.
    out = with_trend.join(F.broadcast(centred.select("phase", "seasonal")), "phase", "left")
    out = out.select(
        "date",
        "observed",
        "trend",
        "seasonal",
        (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("resid"),
    )
    if on_short == "fail":
        out = out.unionByName(
            check.select(
                F.lit(None).cast("date").alias("date"),
                *[F.lit(None).cast("double").alias(c) for c in ("observed", "trend", "seasonal", "resid")],
            )
        )
    return out.orderBy("date")


def region_anomalies(rollup_by_region: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Anomalous days in every region's own gap-free series (zero-filled)."""
    keys = ["region"]
    rollup = rollup_by_region.select("region", "date", "quake_count")
    spine = daily_spine(rollup, keys)
    filled = daily_filled(spine, rollup, keys, counts=["quake_count"])
    w = Window.partitionBy("region")
    stats = filled.select(
        "region",
        "date",
        "quake_count",
        F.avg("quake_count").over(w).alias("_m"),
        F.stddev_pop("quake_count").over(w).alias("_s"),
        F.min("quake_count").over(w).alias("_lo"),
        F.max("quake_count").over(w).alias("_hi"),
    )
    z = F.when(F.col("_lo") < F.col("_hi"), (F.col("quake_count") - F.col("_m")) / F.col("_s"))
    return (
        stats.withColumn("z", z)
        .where(F.abs("z") > threshold)
        .select("region", "date", "quake_count", "z")
    )


# SQL twins (DuckDB) of the exploration reports, for tests.
DESCRIBE_FULL_SQL = _SERIES + """
SELECT 'quake_count' AS variable, avg(quake_count) AS mean, quantile_cont(quake_count, 0.5) AS median, stddev_samp(quake_count) AS std, CAST(min(quake_count) AS DOUBLE) AS min, CAST(max(quake_count) AS DOUBLE) AS max, max(quake_count) - min(quake_count) AS amplitude FROM series
UNION ALL SELECT 'avg_magnitude' AS variable, avg(avg_magnitude) AS mean, quantile_cont(avg_magnitude, 0.5) AS median, stddev_samp(avg_magnitude) AS std, CAST(min(avg_magnitude) AS DOUBLE) AS min, CAST(max(avg_magnitude) AS DOUBLE) AS max, max(avg_magnitude) - min(avg_magnitude) AS amplitude FROM series
UNION ALL SELECT 'max_magnitude' AS variable, avg(max_magnitude) AS mean, quantile_cont(max_magnitude, 0.5) AS median, stddev_samp(max_magnitude) AS std, CAST(min(max_magnitude) AS DOUBLE) AS min, CAST(max(max_magnitude) AS DOUBLE) AS max, max(max_magnitude) - min(max_magnitude) AS amplitude FROM series
UNION ALL SELECT 'avg_depth' AS variable, avg(avg_depth) AS mean, quantile_cont(avg_depth, 0.5) AS median, stddev_samp(avg_depth) AS std, CAST(min(avg_depth) AS DOUBLE) AS min, CAST(max(avg_depth) AS DOUBLE) AS max, max(avg_depth) - min(avg_depth) AS amplitude FROM series
UNION ALL SELECT 'total_felt' AS variable, avg(total_felt) AS mean, quantile_cont(total_felt, 0.5) AS median, stddev_samp(total_felt) AS std, CAST(min(total_felt) AS DOUBLE) AS min, CAST(max(total_felt) AS DOUBLE) AS max, max(total_felt) - min(total_felt) AS amplitude FROM series
UNION ALL SELECT 'avg_sig' AS variable, avg(avg_sig) AS mean, quantile_cont(avg_sig, 0.5) AS median, stddev_samp(avg_sig) AS std, CAST(min(avg_sig) AS DOUBLE) AS min, CAST(max(avg_sig) AS DOUBLE) AS max, max(avg_sig) - min(avg_sig) AS amplitude FROM series
"""
DESCRIBE_DASHBOARD_SQL = _DASHBOARD_SERIES + """
SELECT 'quake_count' AS variable, avg(quake_count) AS mean, quantile_cont(quake_count, 0.5) AS median, stddev_samp(quake_count) AS std, CAST(min(quake_count) AS DOUBLE) AS min, CAST(max(quake_count) AS DOUBLE) AS max FROM dseries
UNION ALL SELECT 'avg_magnitude' AS variable, avg(avg_magnitude) AS mean, quantile_cont(avg_magnitude, 0.5) AS median, stddev_samp(avg_magnitude) AS std, CAST(min(avg_magnitude) AS DOUBLE) AS min, CAST(max(avg_magnitude) AS DOUBLE) AS max FROM dseries
UNION ALL SELECT 'max_magnitude' AS variable, avg(max_magnitude) AS mean, quantile_cont(max_magnitude, 0.5) AS median, stddev_samp(max_magnitude) AS std, CAST(min(max_magnitude) AS DOUBLE) AS min, CAST(max(max_magnitude) AS DOUBLE) AS max FROM dseries
UNION ALL SELECT 'avg_depth' AS variable, avg(avg_depth) AS mean, quantile_cont(avg_depth, 0.5) AS median, stddev_samp(avg_depth) AS std, CAST(min(avg_depth) AS DOUBLE) AS min, CAST(max(avg_depth) AS DOUBLE) AS max FROM dseries
"""
CORRELATION_FULL_SQL = _SERIES + """
SELECT 'quake_count' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND quake_count IS NOT NULL) THEN 1.0 END AS corr FROM series
UNION ALL SELECT 'quake_count' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND avg_magnitude IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE quake_count IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE quake_count IS NOT NULL AND avg_magnitude IS NOT NULL) THEN corr(quake_count, avg_magnitude) END AS corr FROM series
UNION ALL SELECT 'quake_count' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND max_magnitude IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE quake_count IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE quake_count IS NOT NULL AND max_magnitude IS NOT NULL) THEN corr(quake_count, max_magnitude) END AS corr FROM series
UNION ALL SELECT 'quake_count' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND avg_depth IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE quake_count IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE quake_count IS NOT NULL AND avg_depth IS NOT NULL) THEN corr(quake_count, avg_depth) END AS corr FROM series
UNION ALL SELECT 'quake_count' AS var_a, 'tsunami_count' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND tsunami_count IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND tsunami_count IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND tsunami_count IS NOT NULL) AND min(tsunami_count) FILTER (WHERE quake_count IS NOT NULL AND tsunami_count IS NOT NULL) < max(tsunami_count) FILTER (WHERE quake_count IS NOT NULL AND tsunami_count IS NOT NULL) THEN corr(quake_count, tsunami_count) END AS corr FROM series
UNION ALL SELECT 'quake_count' AS var_a, 'total_felt' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND total_felt IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND total_felt IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND total_felt IS NOT NULL) AND min(total_felt) FILTER (WHERE quake_count IS NOT NULL AND total_felt IS NOT NULL) < max(total_felt) FILTER (WHERE quake_count IS NOT NULL AND total_felt IS NOT NULL) THEN corr(quake_count, total_felt) END AS corr FROM series
UNION ALL SELECT 'quake_count' AS var_a, 'avg_sig' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND avg_sig IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND avg_sig IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND avg_sig IS NOT NULL) AND min(avg_sig) FILTER (WHERE quake_count IS NOT NULL AND avg_sig IS NOT NULL) < max(avg_sig) FILTER (WHERE quake_count IS NOT NULL AND avg_sig IS NOT NULL) THEN corr(quake_count, avg_sig) END AS corr FROM series
UNION ALL SELECT 'avg_magnitude' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND quake_count IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE avg_magnitude IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE avg_magnitude IS NOT NULL AND quake_count IS NOT NULL) THEN corr(avg_magnitude, quake_count) END AS corr FROM series
UNION ALL SELECT 'avg_magnitude' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) THEN 1.0 END AS corr FROM series
UNION ALL SELECT 'avg_magnitude' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) THEN corr(avg_magnitude, max_magnitude) END AS corr FROM series
UNION ALL SELECT 'avg_magnitude' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_depth IS NOT NULL) THEN corr(avg_magnitude, avg_depth) END AS corr FROM series
UNION ALL SELECT 'avg_magnitude' AS var_a, 'tsunami_count' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND tsunami_count IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND tsunami_count IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND tsunami_count IS NOT NULL) AND min(tsunami_count) FILTER (WHERE avg_magnitude IS NOT NULL AND tsunami_count IS NOT NULL) < max(tsunami_count) FILTER (WHERE avg_magnitude IS NOT NULL AND tsunami_count IS NOT NULL) THEN corr(avg_magnitude, tsunami_count) END AS corr FROM series
UNION ALL SELECT 'avg_magnitude' AS var_a, 'total_felt' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND total_felt IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND total_felt IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND total_felt IS NOT NULL) AND min(total_felt) FILTER (WHERE avg_magnitude IS NOT NULL AND total_felt IS NOT NULL) < max(total_felt) FILTER (WHERE avg_magnitude IS NOT NULL AND total_felt IS NOT NULL) THEN corr(avg_magnitude, total_felt) END AS corr FROM series
UNION ALL SELECT 'avg_magnitude' AS var_a, 'avg_sig' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_sig IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_sig IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_sig IS NOT NULL) AND min(avg_sig) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_sig IS NOT NULL) < max(avg_sig) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_sig IS NOT NULL) THEN corr(avg_magnitude, avg_sig) END AS corr FROM series
UNION ALL SELECT 'max_magnitude' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND quake_count IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE max_magnitude IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE max_magnitude IS NOT NULL AND quake_count IS NOT NULL) THEN corr(max_magnitude, quake_count) END AS corr FROM series
UNION ALL SELECT 'max_magnitude' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) THEN corr(max_magnitude, avg_magnitude) END AS corr FROM series
UNION ALL SELECT 'max_magnitude' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) THEN 1.0 END AS corr FROM series
UNION ALL SELECT 'max_magnitude' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_depth IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE max_magnitude IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE max_magnitude IS NOT NULL AND avg_depth IS NOT NULL) THEN corr(max_magnitude, avg_depth) END AS corr FROM series
UNION ALL SELECT 'max_magnitude' AS var_a, 'tsunami_count' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND tsunami_count IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND tsunami_count IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND tsunami_count IS NOT NULL) AND min(tsunami_count) FILTER (WHERE max_magnitude IS NOT NULL AND tsunami_count IS NOT NULL) < max(tsunami_count) FILTER (WHERE max_magnitude IS NOT NULL AND tsunami_count IS NOT NULL) THEN corr(max_magnitude, tsunami_count) END AS corr FROM series
UNION ALL SELECT 'max_magnitude' AS var_a, 'total_felt' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND total_felt IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND total_felt IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND total_felt IS NOT NULL) AND min(total_felt) FILTER (WHERE max_magnitude IS NOT NULL AND total_felt IS NOT NULL) < max(total_felt) FILTER (WHERE max_magnitude IS NOT NULL AND total_felt IS NOT NULL) THEN corr(max_magnitude, total_felt) END AS corr FROM series
UNION ALL SELECT 'max_magnitude' AS var_a, 'avg_sig' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND avg_sig IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_sig IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_sig IS NOT NULL) AND min(avg_sig) FILTER (WHERE max_magnitude IS NOT NULL AND avg_sig IS NOT NULL) < max(avg_sig) FILTER (WHERE max_magnitude IS NOT NULL AND avg_sig IS NOT NULL) THEN corr(max_magnitude, avg_sig) END AS corr FROM series
UNION ALL SELECT 'avg_depth' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND quake_count IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE avg_depth IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE avg_depth IS NOT NULL AND quake_count IS NOT NULL) THEN corr(avg_depth, quake_count) END AS corr FROM series
UNION ALL SELECT 'avg_depth' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE avg_depth IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_depth IS NOT NULL AND avg_magnitude IS NOT NULL) THEN corr(avg_depth, avg_magnitude) END AS corr FROM series
UNION ALL SELECT 'avg_depth' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND max_magnitude IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE avg_depth IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE avg_depth IS NOT NULL AND max_magnitude IS NOT NULL) THEN corr(avg_depth, max_magnitude) END AS corr FROM series
UNION ALL SELECT 'avg_depth' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_depth IS NOT NULL) THEN 1.0 END AS corr FROM series
UNION ALL SELECT 'avg_depth' AS var_a, 'tsunami_count' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND tsunami_count IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND tsunami_count IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND tsunami_count IS NOT NULL) AND min(tsunami_count) FILTER (WHERE avg_depth IS NOT NULL AND tsunami_count IS NOT NULL) < max(tsunami_count) FILTER (WHERE avg_depth IS NOT NULL AND tsunami_count IS NOT NULL) THEN corr(avg_depth, tsunami_count) END AS corr FROM series
UNION ALL SELECT 'avg_depth' AS var_a, 'total_felt' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND total_felt IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND total_felt IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND total_felt IS NOT NULL) AND min(total_felt) FILTER (WHERE avg_depth IS NOT NULL AND total_felt IS NOT NULL) < max(total_felt) FILTER (WHERE avg_depth IS NOT NULL AND total_felt IS NOT NULL) THEN corr(avg_depth, total_felt) END AS corr FROM series
UNION ALL SELECT 'avg_depth' AS var_a, 'avg_sig' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND avg_sig IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_sig IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_sig IS NOT NULL) AND min(avg_sig) FILTER (WHERE avg_depth IS NOT NULL AND avg_sig IS NOT NULL) < max(avg_sig) FILTER (WHERE avg_depth IS NOT NULL AND avg_sig IS NOT NULL) THEN corr(avg_depth, avg_sig) END AS corr FROM series
UNION ALL SELECT 'tsunami_count' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE tsunami_count IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND quake_count IS NOT NULL) < max(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE tsunami_count IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE tsunami_count IS NOT NULL AND quake_count IS NOT NULL) THEN corr(tsunami_count, quake_count) END AS corr FROM series
UNION ALL SELECT 'tsunami_count' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE tsunami_count IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND avg_magnitude IS NOT NULL) < max(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE tsunami_count IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE tsunami_count IS NOT NULL AND avg_magnitude IS NOT NULL) THEN corr(tsunami_count, avg_magnitude) END AS corr FROM series
UNION ALL SELECT 'tsunami_count' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE tsunami_count IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND max_magnitude IS NOT NULL) < max(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE tsunami_count IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE tsunami_count IS NOT NULL AND max_magnitude IS NOT NULL) THEN corr(tsunami_count, max_magnitude) END AS corr FROM series
UNION ALL SELECT 'tsunami_count' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE tsunami_count IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND avg_depth IS NOT NULL) < max(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE tsunami_count IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE tsunami_count IS NOT NULL AND avg_depth IS NOT NULL) THEN corr(tsunami_count, avg_depth) END AS corr FROM series
UNION ALL SELECT 'tsunami_count' AS var_a, 'tsunami_count' AS var_b, CASE WHEN count(*) FILTER (WHERE tsunami_count IS NOT NULL AND tsunami_count IS NOT NULL) >= 2 AND min(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND tsunami_count IS NOT NULL) < max(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND tsunami_count IS NOT NULL) AND min(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND tsunami_count IS NOT NULL) < max(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND tsunami_count IS NOT NULL) THEN 1.0 END AS corr FROM series
UNION ALL SELECT 'tsunami_count' AS var_a, 'total_felt' AS var_b, CASE WHEN count(*) FILTER (WHERE tsunami_count IS NOT NULL AND total_felt IS NOT NULL) >= 2 AND min(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND total_felt IS NOT NULL) < max(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND total_felt IS NOT NULL) AND min(total_felt) FILTER (WHERE tsunami_count IS NOT NULL AND total_felt IS NOT NULL) < max(total_felt) FILTER (WHERE tsunami_count IS NOT NULL AND total_felt IS NOT NULL) THEN corr(tsunami_count, total_felt) END AS corr FROM series
UNION ALL SELECT 'tsunami_count' AS var_a, 'avg_sig' AS var_b, CASE WHEN count(*) FILTER (WHERE tsunami_count IS NOT NULL AND avg_sig IS NOT NULL) >= 2 AND min(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND avg_sig IS NOT NULL) < max(tsunami_count) FILTER (WHERE tsunami_count IS NOT NULL AND avg_sig IS NOT NULL) AND min(avg_sig) FILTER (WHERE tsunami_count IS NOT NULL AND avg_sig IS NOT NULL) < max(avg_sig) FILTER (WHERE tsunami_count IS NOT NULL AND avg_sig IS NOT NULL) THEN corr(tsunami_count, avg_sig) END AS corr FROM series
UNION ALL SELECT 'total_felt' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE total_felt IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(total_felt) FILTER (WHERE total_felt IS NOT NULL AND quake_count IS NOT NULL) < max(total_felt) FILTER (WHERE total_felt IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE total_felt IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE total_felt IS NOT NULL AND quake_count IS NOT NULL) THEN corr(total_felt, quake_count) END AS corr FROM series
UNION ALL SELECT 'total_felt' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE total_felt IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(total_felt) FILTER (WHERE total_felt IS NOT NULL AND avg_magnitude IS NOT NULL) < max(total_felt) FILTER (WHERE total_felt IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE total_felt IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE total_felt IS NOT NULL AND avg_magnitude IS NOT NULL) THEN corr(total_felt, avg_magnitude) END AS corr FROM series
UNION ALL SELECT 'total_felt' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE total_felt IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(total_felt) FILTER (WHERE total_felt IS NOT NULL AND max_magnitude IS NOT NULL) < max(total_felt) FILTER (WHERE total_felt IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE total_felt IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE total_felt IS NOT NULL AND max_magnitude IS NOT NULL) THEN corr(total_felt, max_magnitude) END AS corr FROM series
UNION ALL SELECT 'total_felt' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE total_felt IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(total_felt) FILTER (WHERE total_felt IS NOT NULL AND avg_depth IS NOT NULL) < max(total_felt) FILTER (WHERE total_felt IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE total_felt IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE total_felt IS NOT NULL AND avg_depth IS NOT NULL) THEN corr(total_felt, avg_depth) END AS corr FROM series
UNION ALL SELECT 'total_felt' AS var_a, 'tsunami_count' AS var_b, CASE WHEN count(*) FILTER (WHERE total_felt IS NOT NULL AND tsunami_count IS NOT NULL) >= 2 AND min(total_felt) FILTER (WHERE total_felt IS NOT NULL AND tsunami_count IS NOT NULL) < max(total_felt) FILTER (WHERE total_felt IS NOT NULL AND tsunami_count IS NOT NULL) AND min(tsunami_count) FILTER (WHERE total_felt IS NOT NULL AND tsunami_count IS NOT NULL) < max(tsunami_count) FILTER (WHERE total_felt IS NOT NULL AND tsunami_count IS NOT NULL) THEN corr(total_felt, tsunami_count) END AS corr FROM series
UNION ALL SELECT 'total_felt' AS var_a, 'total_felt' AS var_b, CASE WHEN count(*) FILTER (WHERE total_felt IS NOT NULL AND total_felt IS NOT NULL) >= 2 AND min(total_felt) FILTER (WHERE total_felt IS NOT NULL AND total_felt IS NOT NULL) < max(total_felt) FILTER (WHERE total_felt IS NOT NULL AND total_felt IS NOT NULL) AND min(total_felt) FILTER (WHERE total_felt IS NOT NULL AND total_felt IS NOT NULL) < max(total_felt) FILTER (WHERE total_felt IS NOT NULL AND total_felt IS NOT NULL) THEN 1.0 END AS corr FROM series
UNION ALL SELECT 'total_felt' AS var_a, 'avg_sig' AS var_b, CASE WHEN count(*) FILTER (WHERE total_felt IS NOT NULL AND avg_sig IS NOT NULL) >= 2 AND min(total_felt) FILTER (WHERE total_felt IS NOT NULL AND avg_sig IS NOT NULL) < max(total_felt) FILTER (WHERE total_felt IS NOT NULL AND avg_sig IS NOT NULL) AND min(avg_sig) FILTER (WHERE total_felt IS NOT NULL AND avg_sig IS NOT NULL) < max(avg_sig) FILTER (WHERE total_felt IS NOT NULL AND avg_sig IS NOT NULL) THEN corr(total_felt, avg_sig) END AS corr FROM series
UNION ALL SELECT 'avg_sig' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_sig IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND quake_count IS NOT NULL) < max(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE avg_sig IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE avg_sig IS NOT NULL AND quake_count IS NOT NULL) THEN corr(avg_sig, quake_count) END AS corr FROM series
UNION ALL SELECT 'avg_sig' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_sig IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE avg_sig IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_sig IS NOT NULL AND avg_magnitude IS NOT NULL) THEN corr(avg_sig, avg_magnitude) END AS corr FROM series
UNION ALL SELECT 'avg_sig' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_sig IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND max_magnitude IS NOT NULL) < max(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE avg_sig IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE avg_sig IS NOT NULL AND max_magnitude IS NOT NULL) THEN corr(avg_sig, max_magnitude) END AS corr FROM series
UNION ALL SELECT 'avg_sig' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_sig IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE avg_sig IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_sig IS NOT NULL AND avg_depth IS NOT NULL) THEN corr(avg_sig, avg_depth) END AS corr FROM series
UNION ALL SELECT 'avg_sig' AS var_a, 'tsunami_count' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_sig IS NOT NULL AND tsunami_count IS NOT NULL) >= 2 AND min(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND tsunami_count IS NOT NULL) < max(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND tsunami_count IS NOT NULL) AND min(tsunami_count) FILTER (WHERE avg_sig IS NOT NULL AND tsunami_count IS NOT NULL) < max(tsunami_count) FILTER (WHERE avg_sig IS NOT NULL AND tsunami_count IS NOT NULL) THEN corr(avg_sig, tsunami_count) END AS corr FROM series
UNION ALL SELECT 'avg_sig' AS var_a, 'total_felt' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_sig IS NOT NULL AND total_felt IS NOT NULL) >= 2 AND min(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND total_felt IS NOT NULL) < max(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND total_felt IS NOT NULL) AND min(total_felt) FILTER (WHERE avg_sig IS NOT NULL AND total_felt IS NOT NULL) < max(total_felt) FILTER (WHERE avg_sig IS NOT NULL AND total_felt IS NOT NULL) THEN corr(avg_sig, total_felt) END AS corr FROM series
UNION ALL SELECT 'avg_sig' AS var_a, 'avg_sig' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_sig IS NOT NULL AND avg_sig IS NOT NULL) >= 2 AND min(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND avg_sig IS NOT NULL) < max(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND avg_sig IS NOT NULL) AND min(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND avg_sig IS NOT NULL) < max(avg_sig) FILTER (WHERE avg_sig IS NOT NULL AND avg_sig IS NOT NULL) THEN 1.0 END AS corr FROM series
"""
CORRELATION_DASHBOARD_SQL = _DASHBOARD_SERIES + """
SELECT 'quake_count' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND quake_count IS NOT NULL) THEN 1.0 END AS corr FROM dseries
UNION ALL SELECT 'quake_count' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND avg_magnitude IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE quake_count IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE quake_count IS NOT NULL AND avg_magnitude IS NOT NULL) THEN corr(quake_count, avg_magnitude) END AS corr FROM dseries
UNION ALL SELECT 'quake_count' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND max_magnitude IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE quake_count IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE quake_count IS NOT NULL AND max_magnitude IS NOT NULL) THEN corr(quake_count, max_magnitude) END AS corr FROM dseries
UNION ALL SELECT 'quake_count' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE quake_count IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(quake_count) FILTER (WHERE quake_count IS NOT NULL AND avg_depth IS NOT NULL) < max(quake_count) FILTER (WHERE quake_count IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE quake_count IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE quake_count IS NOT NULL AND avg_depth IS NOT NULL) THEN corr(quake_count, avg_depth) END AS corr FROM dseries
UNION ALL SELECT 'avg_magnitude' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND quake_count IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE avg_magnitude IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE avg_magnitude IS NOT NULL AND quake_count IS NOT NULL) THEN corr(avg_magnitude, quake_count) END AS corr FROM dseries
UNION ALL SELECT 'avg_magnitude' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) THEN 1.0 END AS corr FROM dseries
UNION ALL SELECT 'avg_magnitude' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) THEN corr(avg_magnitude, max_magnitude) END AS corr FROM dseries
UNION ALL SELECT 'avg_magnitude' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_magnitude IS NOT NULL AND avg_depth IS NOT NULL) THEN corr(avg_magnitude, avg_depth) END AS corr FROM dseries
UNION ALL SELECT 'max_magnitude' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND quake_count IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE max_magnitude IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE max_magnitude IS NOT NULL AND quake_count IS NOT NULL) THEN corr(max_magnitude, quake_count) END AS corr FROM dseries
UNION ALL SELECT 'max_magnitude' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_magnitude IS NOT NULL) THEN corr(max_magnitude, avg_magnitude) END AS corr FROM dseries
UNION ALL SELECT 'max_magnitude' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND max_magnitude IS NOT NULL) THEN 1.0 END AS corr FROM dseries
UNION ALL SELECT 'max_magnitude' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE max_magnitude IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_depth IS NOT NULL) < max(max_magnitude) FILTER (WHERE max_magnitude IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE max_magnitude IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE max_magnitude IS NOT NULL AND avg_depth IS NOT NULL) THEN corr(max_magnitude, avg_depth) END AS corr FROM dseries
UNION ALL SELECT 'avg_depth' AS var_a, 'quake_count' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND quake_count IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND quake_count IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND quake_count IS NOT NULL) AND min(quake_count) FILTER (WHERE avg_depth IS NOT NULL AND quake_count IS NOT NULL) < max(quake_count) FILTER (WHERE avg_depth IS NOT NULL AND quake_count IS NOT NULL) THEN corr(avg_depth, quake_count) END AS corr FROM dseries
UNION ALL SELECT 'avg_depth' AS var_a, 'avg_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND avg_magnitude IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_magnitude IS NOT NULL) AND min(avg_magnitude) FILTER (WHERE avg_depth IS NOT NULL AND avg_magnitude IS NOT NULL) < max(avg_magnitude) FILTER (WHERE avg_depth IS NOT NULL AND avg_magnitude IS NOT NULL) THEN corr(avg_depth, avg_magnitude) END AS corr FROM dseries
UNION ALL SELECT 'avg_depth' AS var_a, 'max_magnitude' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND max_magnitude IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND max_magnitude IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND max_magnitude IS NOT NULL) AND min(max_magnitude) FILTER (WHERE avg_depth IS NOT NULL AND max_magnitude IS NOT NULL) < max(max_magnitude) FILTER (WHERE avg_depth IS NOT NULL AND max_magnitude IS NOT NULL) THEN corr(avg_depth, max_magnitude) END AS corr FROM dseries
UNION ALL SELECT 'avg_depth' AS var_a, 'avg_depth' AS var_b, CASE WHEN count(*) FILTER (WHERE avg_depth IS NOT NULL AND avg_depth IS NOT NULL) >= 2 AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_depth IS NOT NULL) AND min(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_depth IS NOT NULL) < max(avg_depth) FILTER (WHERE avg_depth IS NOT NULL AND avg_depth IS NOT NULL) THEN 1.0 END AS corr FROM dseries
"""


def _season_sql(prefix: str, src: str, by: str) -> str:
    return prefix + f"""
SELECT {by}, avg(quake_count) AS mean_count, stddev_samp(quake_count) AS std_count, count(*) AS days
FROM {src} GROUP BY {by}"""


SEASON_MONTH_SQL = _season_sql(_SERIES, "series", "month")
SEASON_WEEKDAY_SQL = _season_sql(_SERIES, "series", "day_of_week")
SEASON_MONTH_DASHBOARD_SQL = _season_sql(_DASHBOARD_SERIES, "dseries", "month")
SEASON_WEEKDAY_DASHBOARD_SQL = _season_sql(_DASHBOARD_SERIES, "dseries", "day_of_week")


def _anomalies_sql(prefix: str, src: str) -> str:
    return prefix + f"""
, z AS (
  SELECT *, CASE WHEN min(quake_count) OVER () < max(quake_count) OVER ()
                 THEN (quake_count - avg(quake_count) OVER ()) / stddev_pop(quake_count) OVER () END AS quake_count_zscore
  FROM {src})
SELECT * FROM z WHERE abs(quake_count_zscore) > 3"""


ANOMALOUS_DAYS_SQL = _anomalies_sql(_SERIES, "series")
ANOMALOUS_DAYS_DASHBOARD_SQL = _anomalies_sql(_DASHBOARD_SERIES, "dseries")

TOP_DAYS_SQL = _SERIES + "SELECT * FROM series ORDER BY quake_count DESC, date LIMIT 15"
TOP_DAYS_DASHBOARD_SQL = _DASHBOARD_SERIES + "SELECT * FROM dseries ORDER BY quake_count DESC, date LIMIT 15"


def _decomposition_sql(prefix: str, src: str) -> str:
    """Centred moving average with half weights at both ends, written term by term."""
    return prefix + f"""
, o AS (
  SELECT date, CAST(quake_count AS DOUBLE) AS observed, row_number() OVER (ORDER BY date) - 1 AS t,
         count(*) OVER () AS n
  FROM {src}),
tr AS (
  SELECT *, CASE WHEN t >= 15 AND t <= n - 16 THEN
           (0.5 * lag(observed, 15) OVER (ORDER BY date)
            + sum(observed) OVER (ORDER BY date ROWS BETWEEN 14 PRECEDING AND 14 FOLLOWING)
            + 0.5 * lead(observed, 15) OVER (ORDER BY date)) / 30 END AS trend,
         t % 30 AS phase
  FROM o WHERE n >= 60),
ph AS (SELECT phase, avg(observed - trend) AS s FROM tr GROUP BY phase),
se AS (SELECT phase, s - avg(s) OVER () AS seasonal FROM ph)
SELECT date, observed, trend, seasonal, observed - trend - seasonal AS resid
FROM tr JOIN se USING (phase)"""


DECOMPOSITION_SQL = _decomposition_sql(_SERIES, "series")
DECOMPOSITION_DASHBOARD_SQL = _decomposition_sql(_DASHBOARD_SERIES, "dseries")

REGION_ROLLUP_SQL = """
rrollup AS (
  SELECT CASE WHEN place IS NULL THEN 'Desconhecido' ELSE string_split(place, ', ')[-1] END AS region,
         CAST(time AS DATE) AS date, count(*) AS quake_count, avg(magnitude) AS avg_magnitude,
         max(magnitude) AS max_magnitude, avg(depth) AS avg_depth, sum(tsunami) AS tsunami_count
  FROM treated GROUP BY 1, 2)"""

DAILY_ROLLUP_BY_REGION_SQL = _SERIES.rstrip() + "," + REGION_ROLLUP_SQL + "\nSELECT * FROM rrollup"

REGION_ANOMALIES_SQL = _SERIES.rstrip() + "," + REGION_ROLLUP_SQL + """,
rspine AS (
  SELECT region, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM rrollup GROUP BY region),
rfilled AS (
  SELECT s.region, s.date, coalesce(r.quake_count, 0) AS quake_count
  FROM rspine s LEFT JOIN rrollup r USING (region, date)),
rz AS (
  SELECT region, date, quake_count,
         CASE WHEN min(quake_count) OVER w < max(quake_count) OVER w
              THEN (quake_count - avg(quake_count) OVER w) / stddev_pop(quake_count) OVER w END AS z
  FROM rfilled WINDOW w AS (PARTITION BY region))
SELECT * FROM rz WHERE abs(z) > 3"""


REGION_SERIES_SQL = _SERIES.rstrip() + "," + REGION_ROLLUP_SQL + """,
rspine AS (
  SELECT region, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM rrollup GROUP BY region),
near AS (
  SELECT s.region, s.date, max(r.date) FILTER (WHERE r.date <= s.date) AS d0, min(r.date) FILTER (WHERE r.date >= s.date) AS d1
  FROM rspine s JOIN rrollup r USING (region) GROUP BY ALL),
line AS (
  SELECT n.region, n.date, CASE WHEN d0 = d1 THEN a.quake_count ELSE 0 END AS quake_count,
         CASE WHEN d0 = d1 THEN a.tsunami_count ELSE 0 END AS tsunami_count,
         CASE WHEN d0 = d1 THEN 0 ELSE (n.date - d0) / (d1 - d0) END AS part, a, b
  FROM near n JOIN rrollup a ON a.region = n.region AND a.date = d0 JOIN rrollup b ON b.region = n.region AND b.date = d1)
SELECT region, date, quake_count, tsunami_count,
       a.avg_magnitude + part * (b.avg_magnitude - a.avg_magnitude) AS avg_magnitude,
       a.max_magnitude + part * (b.max_magnitude - a.max_magnitude) AS max_magnitude,
       a.avg_depth + part * (b.avg_depth - a.avg_depth) AS avg_depth,
       avg(quake_count) OVER (w ROWS 6 PRECEDING) AS quake_count_ma7,
       avg(quake_count) OVER (w ROWS 29 PRECEDING) AS quake_count_ma30,
       month(date) AS month, isodow(date) - 1 AS day_of_week, CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend
FROM line WINDOW w AS (PARTITION BY region ORDER BY date)"""
