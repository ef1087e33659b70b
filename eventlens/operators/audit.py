"""Audit of raw events: missing values, duplicates, period, rules, outliers, gaps.

Each report is one aggregation pass (partial aggregation on the map side,
one small row per report line after the shuffle) followed by an ``unpivot``
into the long form the reports use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.stats import histogram, quantiles
from eventlens.operators.gaps import with_gaps
from eventlens.schema import EVENT_COLUMNS
from eventlens.sources.feed import DASHBOARD_EVENTS_SQL, FLAT_EVENTS_SQL, with_sql


def missing_profile(events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS, counted: DataFrame | None = None) -> DataFrame:
    """Per column: null cells and their share of all rows (NaN is already null).
    ``counted`` is the ``event_counts`` of the events, for callers that have them already."""
    wide = event_counts(events, columns, {}) if counted is None else counted
    return wide.unpivot("raw_rows", list(columns), "column", "missing").select(
        "column",
        F.col("missing").cast("long").alias("missing"),
        F.try_divide(F.col("missing") * 100.0, F.col("raw_rows")).alias("missing_pct"),
    )


def duplicate_profile(events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Surplus rows by whole row, by id and by time; nulls equal each other.

    One aggregation by all columns collapses copies map-side; distinct ids and
    times are then counted over those groups, since a value occurs in the table
    exactly when it occurs in one of its distinct rows.
    """
    groups = events.groupBy(*columns).agg(F.count(F.lit(1)).alias("_c"))
    one = groups.agg(
        F.sum("_c").alias("rows"),
        F.count(F.lit(1)).alias("whole"),
        (F.count_distinct("id") + F.max(F.col("id").isNull().cast("int"))).alias("ids"),
        (F.count_distinct("time") + F.max(F.col("time").isNull().cast("int"))).alias("times"),
    )
    rows = F.coalesce(F.col("rows"), F.lit(0))
    one = one.fillna(0, ["whole", "ids", "times"])
    return one.select(
        F.inline(
            F.array(
                F.struct(F.lit("whole_row").alias("check"), (rows - F.col("whole")).alias("duplicates")),
                F.struct(F.lit("id").alias("check"), (rows - F.col("ids")).alias("duplicates")),
                F.struct(F.lit("time").alias("check"), (rows - F.col("times")).alias("duplicates")),
            )
        )
    ).select("check", F.col("duplicates").cast("long"))


def observed_period(events: DataFrame) -> DataFrame:
    return events.agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))


# Logical rules of an event, as SQL predicates over the flat columns (a NULL
# predicate counts as no violation).
RULES = {
    "magnitude_negative": "magnitude < 0",
    "depth_negative": "depth < 0",
    "latitude_out_of_range": "latitude < -90 OR latitude > 90",
    "longitude_out_of_range": "longitude < -180 OR longitude > 180",
    "time_invalid": "time IS NULL",
}
RULES_DASHBOARD = {k: RULES[k] for k in ("magnitude_negative", "depth_negative")}


def event_counts(events: DataFrame, columns: Sequence[str] = EVENT_COLUMNS, rules: dict[str, str] = RULES) -> DataFrame:
    """One row from one pass: ``raw_rows``, the null cells of every column and the
    violations of every rule, each under its name."""
    return events.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
        *[F.count_if(F.expr(pred)).alias(name) for name, pred in rules.items()],
    )


def rule_violations(events: DataFrame, rules: dict[str, str] = RULES, counted: DataFrame | None = None) -> DataFrame:
    """Events that break each rule.  ``counted`` is as for ``missing_profile``."""
    wide = event_counts(events, [], rules) if counted is None else counted
    return wide.unpivot([], list(rules), "rule", "violations").select(
        "rule", F.col("violations").cast("long")
    )


def _long(events: DataFrame, variables: Sequence[str]) -> DataFrame:
    return events.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                    for v in variables
                ]
            )
        )
    ).where(F.col("value").isNotNull())


def outlier_audit(events: DataFrame, variables: Sequence[str], method: str = "exact") -> DataFrame:
    """IQR outliers per variable: quartiles, fences at 1.5 IQR, strict count.

    All variables share one pass: the table is unpivoted to (variable, value)
    and the quartiles come from ``quantiles`` keyed by variable; the fences (one
    row per variable) are broadcast back for the exact outlier count.
    """
    long = _long(events, variables)
    q = quantiles(long, "value", {"q1": 0.25, "q3": 0.75}, keys=["variable"], method=method)
    limits = q.select(
        "variable",
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
    ).select(
        "*",
        (F.col("q1") - 1.5 * F.col("iqr")).alias("lower_limit"),
        (F.col("q3") + 1.5 * F.col("iqr")).alias("upper_limit"),
    )
    counts = (
        long.join(F.broadcast(limits.select("variable", "lower_limit", "upper_limit")), "variable")
        .groupBy("variable")
        .agg(
            F.count_if(
                (F.col("value") < F.col("lower_limit")) | (F.col("value") > F.col("upper_limit"))
            ).alias("outliers")
        )
    )
    return limits.join(counts, "variable").select(
        "variable", "q1", "q3", "iqr", "lower_limit", "upper_limit", F.col("outliers").cast("long")
    )


def box_statistics(events: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Box-plot numbers per variable: quartiles, whiskers at the furthest values
    inside the 1.5 IQR fences, and the count of points beyond them."""
    long = _long(events, variables)
    q = quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys=["variable"])
    fences = q.select(
        "variable",
        "q1",
        "median",
        "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    inside = F.col("value").between(F.col("_lo"), F.col("_hi"))
    agg = (
        long.join(F.broadcast(fences.select("variable", "_lo", "_hi")), "variable")
        .groupBy("variable")
        .agg(
            F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
            F.count_if(~inside).alias("fliers"),
        )
    )
    return fences.join(agg, "variable").select(
        "variable", "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("fliers").cast("long")
    )


def event_gaps(events: DataFrame) -> DataFrame:
    """Hours since the previous event over the whole catalogue."""
    return with_gaps(events).select(
        "id", "time", "magnitude", "place", "fetch_id", "pos", "time_diff_hours"
    )


GAP_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]
GAP_QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}


def gap_quantiles(gaps: DataFrame, p: float = 0.99) -> DataFrame:
    """The quartiles and, as ``t``, the p-quantile of all gaps in one row (none without
    gaps).  Both reports below take it, where each would pass over the gaps twice."""
    return quantiles(gaps, "time_diff_hours", {**GAP_QUARTILES, "t": p})


def gap_statistics_by(gaps: DataFrame, key: str, method: str = "exact") -> DataFrame:
    """Per value of ``key`` (a region): count, mean, sample std, min, quartiles
    and max of the non-null gaps, one row per key, wide.  The number of keys
    must stay modest: the quantile brackets are broadcast per key."""
    g = gaps.where(F.col("time_diff_hours").isNotNull())
    basic = g.groupBy(key).agg(
        F.count("time_diff_hours").alias("count"),
        F.avg("time_diff_hours").alias("mean"),
        F.stddev_samp("time_diff_hours").alias("std"),
        F.min("time_diff_hours").alias("min"),
        F.max("time_diff_hours").alias("max"),
    )
    q = quantiles(g, "time_diff_hours", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys=[key], method=method)
    return basic.join(q.drop("n"), key).select(key, "count", "mean", "std", "min", "q1", "median", "q3", "max")


def gap_statistics(gaps: DataFrame, method: str = "exact", known: DataFrame | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of the non-null gaps.  ``known``
    is their ``gap_quantiles``, for callers that have them already."""
    g = gaps.where(F.col("time_diff_hours").isNotNull())
    basic = g.agg(
        F.count("time_diff_hours").cast("double").alias("count"),
        F.avg("time_diff_hours").alias("mean"),
        F.stddev_samp("time_diff_hours").alias("std"),
        F.min("time_diff_hours").alias("min"),
        F.max("time_diff_hours").alias("max"),
        F.lit(1).alias("_one"),
    )
    q = quantiles(g, "time_diff_hours", GAP_QUARTILES, method=method) if known is None else known
    q = q.select(*GAP_QUARTILES).withColumn("_one", F.lit(1))
    wide = basic.join(q, "_one", "left")
    return wide.unpivot([], GAP_STATISTICS, "statistic", "value").select(
        "statistic", F.col("value").cast("double")
    )


def long_gaps_over_percentile(gaps: DataFrame, p: float = 0.99, known: DataFrame | None = None) -> DataFrame:
    """Events whose gap is strictly above the p-quantile of all gaps.  ``known`` is their
    ``gap_quantiles`` with the same ``p``, for callers that have them already."""
    threshold = quantiles(gaps, "time_diff_hours", {"t": p}) if known is None else known
    threshold = threshold.select("t").withColumn("_one", F.lit(1))
    return (
        gaps.where(F.col("time_diff_hours").isNotNull())
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(threshold), "_one")
        .where(F.col("time_diff_hours") > F.col("t"))
        .select("time", "time_diff_hours", "magnitude", "place")
    )


def gap_histogram(gaps: DataFrame, bins: int = 50) -> DataFrame:
    return histogram(gaps, "time_diff_hours", bins)


# SQL twins (DuckDB) of the audit reports, for tests.
MISSING_PROFILE_SQL = with_sql(FLAT_EVENTS_SQL) + """
SELECT 'id' AS column, count(*) FILTER (WHERE id IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE id IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'time' AS column, count(*) FILTER (WHERE time IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE time IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'place' AS column, count(*) FILTER (WHERE place IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE place IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'magnitude' AS column, count(*) FILTER (WHERE magnitude IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE magnitude IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'mag_type' AS column, count(*) FILTER (WHERE mag_type IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE mag_type IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'felt' AS column, count(*) FILTER (WHERE felt IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE felt IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'tsunami' AS column, count(*) FILTER (WHERE tsunami IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE tsunami IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'sig' AS column, count(*) FILTER (WHERE sig IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE sig IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'status' AS column, count(*) FILTER (WHERE status IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE status IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'latitude' AS column, count(*) FILTER (WHERE latitude IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE latitude IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'longitude' AS column, count(*) FILTER (WHERE longitude IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE longitude IS NULL) / count(*) AS missing_pct FROM flat
UNION ALL SELECT 'depth' AS column, count(*) FILTER (WHERE depth IS NULL) AS missing, 100.0 * count(*) FILTER (WHERE depth IS NULL) / count(*) AS missing_pct FROM flat
"""

DUPLICATE_PROFILE_SQL = with_sql(FLAT_EVENTS_SQL) + """
SELECT 'whole_row' AS check, count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, time, place, magnitude, mag_type, felt, tsunami, sig, status, latitude, longitude, depth FROM flat)) AS duplicates FROM flat
UNION ALL SELECT 'id', count(*) - (SELECT count(*) FROM (SELECT DISTINCT id FROM flat)) FROM flat
UNION ALL SELECT 'time', count(*) - (SELECT count(*) FROM (SELECT DISTINCT time FROM flat)) FROM flat
"""

OBSERVED_PERIOD_SQL = with_sql(FLAT_EVENTS_SQL) + """
SELECT min(time) AS first_time, max(time) AS last_time FROM flat
"""

RULE_VIOLATIONS_SQL = with_sql(FLAT_EVENTS_SQL) + """
SELECT 'magnitude_negative' AS rule, count(*) FILTER (WHERE magnitude < 0) AS violations FROM flat
UNION ALL SELECT 'depth_negative', count(*) FILTER (WHERE depth < 0) FROM flat
UNION ALL SELECT 'latitude_out_of_range', count(*) FILTER (WHERE latitude < -90 OR latitude > 90) FROM flat
UNION ALL SELECT 'longitude_out_of_range', count(*) FILTER (WHERE longitude < -180 OR longitude > 180) FROM flat
UNION ALL SELECT 'time_invalid', count(*) FILTER (WHERE time IS NULL) FROM flat
"""

RULE_VIOLATIONS_DASHBOARD_SQL = with_sql(DASHBOARD_EVENTS_SQL) + """
SELECT 'magnitude_negative' AS rule, count(*) FILTER (WHERE magnitude < 0) AS violations FROM dash
UNION ALL SELECT 'depth_negative', count(*) FILTER (WHERE depth < 0) FROM dash
"""


def _outlier_sql(source_cte: str, source: str, variables: Sequence[str]) -> str:
    long = "\nUNION ALL ".join(
        f"SELECT '{v}' AS variable, CAST({v} AS DOUBLE) AS value FROM {source} WHERE {v} IS NOT NULL"
        for v in variables
    )
    return with_sql(source_cte, f"long AS ({long})") + """
, q AS (
  SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY variable)
SELECT q.variable, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_limit, q3 + 1.5 * (q3 - q1) AS upper_limit,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN long USING (variable)
GROUP BY q.variable, q1, q3
"""


OUTLIER_AUDIT_SQL = _outlier_sql(FLAT_EVENTS_SQL, "flat", ["magnitude", "depth", "felt", "sig", "latitude", "longitude"])
OUTLIER_AUDIT_DASHBOARD_SQL = _outlier_sql(DASHBOARD_EVENTS_SQL, "dash", ["magnitude", "depth"])

# Gaps over all events: time order, nulls last, ties by ingestion order.
EVENT_GAPS_CTE = """
gaps AS (
  SELECT *, CASE WHEN time IS NULL THEN NULL ELSE
           (epoch_us(time) - epoch_us(lag(time) OVER (ORDER BY time ASC NULLS LAST, fetched_at, fetch_id, pos))) / 3.6e9
         END AS time_diff_hours
  FROM flat)"""

EVENT_GAPS_SQL = with_sql(FLAT_EVENTS_SQL, EVENT_GAPS_CTE) + """
SELECT id, time, magnitude, place, fetch_id, pos, time_diff_hours FROM gaps
"""

EVENT_GAPS_BY_REGION_SQL = with_sql(DASHBOARD_EVENTS_SQL) + """
SELECT region, id, time, fetch_id, pos,
       CASE WHEN time IS NULL THEN NULL ELSE
         (epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY region ORDER BY time ASC NULLS LAST, fetched_at, fetch_id, pos))) / 3.6e9
       END AS time_diff_hours
FROM dash
"""

GAP_STATISTICS_SQL = with_sql(FLAT_EVENTS_SQL, EVENT_GAPS_CTE) + """
, g AS (SELECT time_diff_hours AS v FROM gaps WHERE time_diff_hours IS NOT NULL)
SELECT 'count' AS statistic, CAST(count(v) AS DOUBLE) AS value FROM g
UNION ALL SELECT 'mean', avg(v) FROM g
UNION ALL SELECT 'std', stddev_samp(v) FROM g
UNION ALL SELECT 'min', min(v) FROM g
UNION ALL SELECT '25%', quantile_cont(v, 0.25) FROM g
UNION ALL SELECT '50%', quantile_cont(v, 0.5) FROM g
UNION ALL SELECT '75%', quantile_cont(v, 0.75) FROM g
UNION ALL SELECT 'max', max(v) FROM g
"""

LONG_GAPS_P99_SQL = with_sql(FLAT_EVENTS_SQL, EVENT_GAPS_CTE) + """
SELECT time, time_diff_hours, magnitude, place FROM gaps
WHERE time_diff_hours > (SELECT quantile_cont(time_diff_hours, 0.99) FROM gaps WHERE time_diff_hours IS NOT NULL)
"""

LONG_GAPS_24H_SQL = with_sql(DASHBOARD_EVENTS_SQL) + """
, g AS (
  SELECT *, CASE WHEN time IS NULL THEN NULL ELSE
           (epoch_us(time) - epoch_us(lag(time) OVER (ORDER BY time ASC NULLS LAST, fetched_at, fetch_id, pos))) / 3.6e9
         END AS time_diff_hours
  FROM dash)
SELECT id, place, magnitude, depth, latitude, longitude, time, tsunami, region, time_diff_hours
FROM g WHERE time_diff_hours > 24
"""


def histogram_sql(values_sql: str, bins: int) -> str:
    """Brute-force twin of ``histogram``: every value is tested against the
    edges of every bin.  ``values_sql`` is a query with one column ``v``."""
    return f"""
WITH vals AS ({values_sql}),
r AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM vals WHERE v IS NOT NULL HAVING count(v) > 0),
b AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / {bins}) AS lower, lo + i * ((hi - lo) / {bins}) AS upper, hi
  FROM r, range(1, {bins} + 1) t(i))
SELECT bin, lower, upper, count(v) AS count
FROM b LEFT JOIN vals ON vals.v >= b.lower AND (vals.v < b.upper OR (b.bin = {bins} AND vals.v <= b.hi))
GROUP BY bin, lower, upper
"""


GAP_HISTOGRAM_SQL = histogram_sql(
    with_sql(FLAT_EVENTS_SQL, EVENT_GAPS_CTE) + "SELECT time_diff_hours AS v FROM gaps WHERE time_diff_hours IS NOT NULL", 50
)


def _box_sql(variables: Sequence[str]) -> str:
    long = "\nUNION ALL ".join(
        f"SELECT '{v}' AS variable, CAST({v} AS DOUBLE) AS value FROM treated WHERE {v} IS NOT NULL" for v in variables
    )
    return with_sql(
        DASHBOARD_EVENTS_SQL,
        """
treated AS (
  SELECT * FROM dash WHERE magnitude IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND depth IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND magnitude >= 0 AND depth >= 0)""",
        f"long AS ({long})",
    ) + """
, q AS (
  SELECT variable, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY variable)
SELECT q.variable, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1) AND value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS fliers
FROM q JOIN long USING (variable)
GROUP BY q.variable, q1, median, q3
"""


BOX_STATISTICS_SQL = _box_sql(["magnitude", "depth", "latitude", "longitude", "tsunami"])

GAP_STATISTICS_BY_REGION_SQL = with_sql(DASHBOARD_EVENTS_SQL) + """
, g AS (
  SELECT region, CASE WHEN time IS NULL THEN NULL ELSE
           (epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY region ORDER BY time ASC NULLS LAST, fetched_at, fetch_id, pos))) / 3.6e9
         END AS v
  FROM dash)
SELECT region, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM g WHERE v IS NOT NULL GROUP BY region
"""
