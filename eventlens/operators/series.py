"""Daily series: rollup, gap-free spine, zero fill, interpolation, moving
averages, change, calendar features and standardised columns.

The event-level work ends in ``daily_rollup``: a hash aggregation keyed by
calendar day with partial aggregation on the map side.  Everything after it
runs on one row per calendar day, so its size is set by the length of the
period (about 2,900 rows for eight years), not by the number of events.  Those
windows are ordered by date; with ``keys`` (one series per region) they are
partitioned by the key as well.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import utc_day
from eventlens.operators.treat import TREAT_STEPS_SQL, TREATED_DASHBOARD_SQL
from eventlens.sources.feed import DASHBOARD_EVENTS_SQL, FLAT_EVENTS_SQL, with_sql

ROLLUP_COLUMNS = [
    "quake_count",
    "avg_magnitude",
    "max_magnitude",
    "avg_depth",
    "tsunami_count",
    "total_felt",
    "avg_sig",
]
COUNT_COLUMNS = ["quake_count", "tsunami_count", "total_felt"]
MEAN_COLUMNS = ["avg_magnitude", "max_magnitude", "avg_depth", "avg_sig"]
SCALED_COLUMNS = ["quake_count", "avg_magnitude", "max_magnitude", "avg_depth", "total_felt", "avg_sig"]

DASHBOARD_ROLLUP = ["quake_count", "avg_magnitude", "max_magnitude", "avg_depth", "tsunami_count"]
DASHBOARD_SCALED = ["quake_count", "avg_magnitude", "max_magnitude", "avg_depth"]


def daily_rollup(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, calendar day) holding at least one event."""
    return (
        events.where(F.col("time").isNotNull())
        .groupBy(*keys, utc_day("time").alias("date"))
        .agg(
            F.count("id").alias("quake_count"),
            F.avg("magnitude").alias("avg_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            F.avg("depth").alias("avg_depth"),
            F.sum("tsunami").cast("long").alias("tsunami_count"),
            F.sum("felt").cast("long").alias("total_felt"),
            F.avg("sig").alias("avg_sig"),
        )
    )


def dashboard_rollup(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("time").isNotNull())
        .groupBy(utc_day("time").alias("date"))
        .agg(
            F.count("id").alias("quake_count"),
            F.avg("magnitude").alias("avg_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            F.avg("depth").alias("avg_depth"),
            F.coalesce(F.sum("tsunami"), F.lit(0)).cast("long").alias("tsunami_count"),
        )
    )


def daily_spine(rollup: DataFrame, keys: Sequence[str] = (), max_days: int = 400_000) -> DataFrame:
    """Every calendar day from the first to the last rollup day (per key).

    Fails if they lie more than ``max_days`` apart, by default over a thousand years:
    a stray date would otherwise fill the series with empty days."""
    bounds = rollup.groupBy(*keys).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    stray = F.concat(F.lit("the daily series would run from "), F.col("_first").cast("string"), F.lit(" to "), F.col("_last").cast("string"), F.lit(f", over {max_days} days: check the dates"))
    checked = F.when(F.datediff("_last", "_first") < max_days, F.sequence("_first", "_last")).otherwise(F.raise_error(stray))
    days = bounds.where("_first is not null").select(*keys, F.explode(checked).alias("date"))
    present = rollup.select(*keys, "date", F.lit(True).alias("has_events"))
    return days.join(present, [*keys, "date"], "left").select(
        *keys, "date", F.coalesce(F.col("has_events"), F.lit(False)).alias("has_events")
    )


def daily_filled(
    spine: DataFrame,
    rollup: DataFrame,
    keys: Sequence[str] = (),
    counts: Sequence[str] = COUNT_COLUMNS,
) -> DataFrame:
    """Rollup values on every spine day; counts and sums are 0 on empty days."""
    values = [c for c in rollup.columns if c not in (*keys, "date")]
    joined = spine.select(*keys, "date").join(rollup, [*keys, "date"], "left")
    return joined.select(
        *keys,
        "date",
        *[
            F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) if c in counts else F.col(c)
            for c in values
        ],
    )


def daily_interpolated(
    filled: DataFrame, keys: Sequence[str] = (), columns: Sequence[str] = MEAN_COLUMNS
) -> DataFrame:
    """Nulls between two known days take the straight line between them in
    calendar days; leading nulls stay, trailing ones take the last value.

    The nearest known (day, value) before and after every day come from two
    windows that both grow from the start of an ordering (forward and
    backward), which Spark evaluates in one pass each; a frame running to
    UNBOUNDED FOLLOWING would be recomputed for every row."""
    before = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*keys).orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("date").alias("d"), F.col(c).alias("v"))) for c in columns}
    neighbours = filled.select(
        "*",
        *[F.last(known[c], ignorenulls=True).over(before).alias(f"_p_{c}") for c in columns],
        *[F.last(known[c], ignorenulls=True).over(after).alias(f"_n_{c}") for c in columns],
    )

    def fill(c: str) -> Column:
        prev, nxt = F.col(f"_p_{c}"), F.col(f"_n_{c}")
        span = F.datediff(nxt["d"], prev["d"])
        linear = prev["v"] + (nxt["v"] - prev["v"]) * F.datediff(F.col("date"), prev["d"]) / span
        return (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(prev.isNull(), F.lit(None).cast("double"))
            .when(nxt.isNull(), prev["v"])
            .otherwise(linear)
        )

    return neighbours.select(*[fill(c).alias(c) if c in columns else F.col(c) for c in filled.columns])


def moving_averages(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("date")
    return series.withColumn(
        "quake_count_ma7", F.avg("quake_count").over(w.rowsBetween(-6, 0))
    ).withColumn("quake_count_ma30", F.avg("quake_count").over(w.rowsBetween(-29, 0)))


def region_series(rollup: DataFrame) -> DataFrame:
    """Every region's own gap-free series from its rollup: zero-filled counts,
    interpolated means, moving averages and calendar columns."""
    keys, means = ["region"], ["avg_magnitude", "max_magnitude", "avg_depth"]
    filled = daily_filled(daily_spine(rollup, keys), rollup, keys)
    return calendar_features(moving_averages(daily_interpolated(filled, keys, means), keys))


def pct_change(series: DataFrame, column: str = "avg_magnitude", keys: Sequence[str] = ()) -> DataFrame:
    """x / previous x - 1; null on the first day, for nulls and for a zero base."""
    prev = F.lag(column).over(Window.partitionBy(*keys).orderBy("date"))
    change = F.try_divide(F.col(column), F.nullif(prev, F.lit(0.0))) - 1
    return series.withColumn(f"{column}_pct_change", change)


def calendar_features(series: DataFrame, weekend: bool = True) -> DataFrame:
    out = series.withColumn("month", F.month("date")).withColumn(
        "day_of_week", F.weekday("date")
    )
    if weekend:
        out = out.withColumn("is_weekend", F.col("day_of_week").isin(5, 6).cast("int"))
    return out


def standardised(
    series: DataFrame,
    columns: Sequence[str],
    nulls_as_zero: bool = False,
    suffix: str = "_z",
) -> DataFrame:
    """(x - mean) / population std over the series; 0 for a constant column.

    A constant column is detected by min = max: a variance merged from partial
    aggregates may miss an exact 0 by rounding.  The statistics are one row,
    attached to every day by a broadcast join.
    """
    value = {c: (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) if nulls_as_zero else F.col(c).cast("double")) for c in columns}
    stats = series.agg(
        *[
            agg
            for c in columns
            for agg in (
                F.avg(value[c]).alias(f"_m_{c}"),
                F.stddev_pop(value[c]).alias(f"_s_{c}"),
                F.min(value[c]).alias(f"_lo_{c}"),
                F.max(value[c]).alias(f"_hi_{c}"),
            )
        ]
    ).withColumn("_one", F.lit(1))
    joined = series.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
    zs = [
        F.when(value[c].isNull(), F.lit(None).cast("double"))
        .when(F.col(f"_lo_{c}") == F.col(f"_hi_{c}"), F.lit(0.0))
        .otherwise((value[c] - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        .alias(c + suffix)
        for c in columns
    ]
    return joined.select(*series.columns, *zs)


FULL_SERIES_COLUMNS = [
    "date",
    *ROLLUP_COLUMNS,
    "quake_count_ma7",
    "quake_count_ma30",
    "avg_magnitude_pct_change",
    "month",
    "day_of_week",
    "is_weekend",
    *[c + "_z" for c in SCALED_COLUMNS],
]

DASHBOARD_SERIES_COLUMNS = [
    "date",
    *DASHBOARD_ROLLUP,
    "quake_count_ma7",
    "quake_count_ma30",
    "month",
    "day_of_week",
    *[c + "_z" for c in DASHBOARD_SCALED],
]


Stage = Callable[[DataFrame], DataFrame]


def _identity(df: DataFrame) -> DataFrame:
    return df


def interpolated_series(treated: DataFrame, stage: Stage = _identity) -> DataFrame:
    """Rollup on the gap-free spine, zero-filled and interpolated.

    ``stage`` stores the rollup (one row per day), which the spine, the fill
    and the interpolation all read; the event-level work then runs once."""
    rollup = stage(daily_rollup(treated))
    spine = daily_spine(rollup)
    return daily_interpolated(daily_filled(spine, rollup))


def full_series(treated: DataFrame, stage: Stage = _identity) -> DataFrame:
    """The full profile's daily series from treated events."""
    s = interpolated_series(treated, stage)
    s = calendar_features(pct_change(moving_averages(s)))
    s = standardised(stage(s), SCALED_COLUMNS)
    return s.select(*FULL_SERIES_COLUMNS)


def dashboard_series(treated_dashboard: DataFrame, stage: Stage = _identity) -> DataFrame:
    """The dashboard profile's daily series from its treated events."""
    rollup = stage(dashboard_rollup(treated_dashboard))
    spine = daily_spine(rollup)
    s = daily_filled(spine, rollup, counts=["quake_count", "tsunami_count"])
    s = daily_interpolated(s, columns=["avg_magnitude", "max_magnitude", "avg_depth"])
    s = calendar_features(moving_averages(s), weekend=False)
    s = standardised(stage(s), DASHBOARD_SCALED, nulls_as_zero=True)
    return s.select(*DASHBOARD_SERIES_COLUMNS)


# SQL twins (DuckDB) of the daily series, for tests.  ``treated`` is the full
# treatment (see ``TREAT_STEPS_SQL``); each CTE is one stage.
SERIES_STAGES_SQL = """
rollup AS (
  SELECT CAST(time AS DATE) AS date, count(id) AS quake_count, avg(magnitude) AS avg_magnitude,
         max(magnitude) AS max_magnitude, avg(depth) AS avg_depth, sum(tsunami) AS tsunami_count,
         sum(felt) AS total_felt, avg(sig) AS avg_sig
  FROM treated WHERE time IS NOT NULL GROUP BY 1),
spine AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM rollup),
filled AS (
  SELECT s.date, coalesce(r.quake_count, 0) AS quake_count, r.avg_magnitude, r.max_magnitude, r.avg_depth,
         coalesce(r.tsunami_count, 0) AS tsunami_count, coalesce(r.total_felt, 0) AS total_felt, r.avg_sig
  FROM spine s LEFT JOIN rollup r USING (date)),
interp AS (
  SELECT date, quake_count, tsunami_count, total_felt,
         CASE WHEN avg_magnitude IS NOT NULL THEN avg_magnitude
              WHEN last_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NULL THEN NULL
              WHEN first_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) IS NULL THEN last_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              ELSE last_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   + (first_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - last_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   * (date - last_value(CASE WHEN avg_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   / (first_value(CASE WHEN avg_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                      - last_value(CASE WHEN avg_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         END AS avg_magnitude,
         CASE WHEN max_magnitude IS NOT NULL THEN max_magnitude
              WHEN last_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NULL THEN NULL
              WHEN first_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) IS NULL THEN last_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              ELSE last_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   + (first_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - last_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   * (date - last_value(CASE WHEN max_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   / (first_value(CASE WHEN max_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                      - last_value(CASE WHEN max_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         END AS max_magnitude,
         CASE WHEN avg_depth IS NOT NULL THEN avg_depth
              WHEN last_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NULL THEN NULL
              WHEN first_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) IS NULL THEN last_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              ELSE last_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   + (first_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - last_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   * (date - last_value(CASE WHEN avg_depth IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   / (first_value(CASE WHEN avg_depth IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                      - last_value(CASE WHEN avg_depth IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         END AS avg_depth,
         CASE WHEN avg_sig IS NOT NULL THEN avg_sig
              WHEN last_value(avg_sig IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NULL THEN NULL
              WHEN first_value(avg_sig IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) IS NULL THEN last_value(avg_sig IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              ELSE last_value(avg_sig IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   + (first_value(avg_sig IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - last_value(avg_sig IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   * (date - last_value(CASE WHEN avg_sig IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   / (first_value(CASE WHEN avg_sig IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                      - last_value(CASE WHEN avg_sig IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         END AS avg_sig
  FROM filled),
series AS (
  SELECT date, quake_count, avg_magnitude, max_magnitude, avg_depth, tsunami_count, total_felt, avg_sig,
         avg(quake_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS quake_count_ma7,
         avg(quake_count) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS quake_count_ma30,
         avg_magnitude / nullif(lag(avg_magnitude) OVER (ORDER BY date), 0) - 1 AS avg_magnitude_pct_change,
         month(date) AS month, isodow(date) - 1 AS day_of_week,
         CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
         CASE WHEN CAST(quake_count AS DOUBLE) IS NULL THEN NULL
              WHEN min(CAST(quake_count AS DOUBLE)) OVER () = max(CAST(quake_count AS DOUBLE)) OVER () THEN 0.0
              ELSE (CAST(quake_count AS DOUBLE) - avg(CAST(quake_count AS DOUBLE)) OVER ()) / stddev_pop(CAST(quake_count AS DOUBLE)) OVER () END AS quake_count_z,
         CASE WHEN CAST(avg_magnitude AS DOUBLE) IS NULL THEN NULL
              WHEN min(CAST(avg_magnitude AS DOUBLE)) OVER () = max(CAST(avg_magnitude AS DOUBLE)) OVER () THEN 0.0
              ELSE (CAST(avg_magnitude AS DOUBLE) - avg(CAST(avg_magnitude AS DOUBLE)) OVER ()) / stddev_pop(CAST(avg_magnitude AS DOUBLE)) OVER () END AS avg_magnitude_z,
         CASE WHEN CAST(max_magnitude AS DOUBLE) IS NULL THEN NULL
              WHEN min(CAST(max_magnitude AS DOUBLE)) OVER () = max(CAST(max_magnitude AS DOUBLE)) OVER () THEN 0.0
              ELSE (CAST(max_magnitude AS DOUBLE) - avg(CAST(max_magnitude AS DOUBLE)) OVER ()) / stddev_pop(CAST(max_magnitude AS DOUBLE)) OVER () END AS max_magnitude_z,
         CASE WHEN CAST(avg_depth AS DOUBLE) IS NULL THEN NULL
              WHEN min(CAST(avg_depth AS DOUBLE)) OVER () = max(CAST(avg_depth AS DOUBLE)) OVER () THEN 0.0
              ELSE (CAST(avg_depth AS DOUBLE) - avg(CAST(avg_depth AS DOUBLE)) OVER ()) / stddev_pop(CAST(avg_depth AS DOUBLE)) OVER () END AS avg_depth_z,
         CASE WHEN CAST(total_felt AS DOUBLE) IS NULL THEN NULL
              WHEN min(CAST(total_felt AS DOUBLE)) OVER () = max(CAST(total_felt AS DOUBLE)) OVER () THEN 0.0
              ELSE (CAST(total_felt AS DOUBLE) - avg(CAST(total_felt AS DOUBLE)) OVER ()) / stddev_pop(CAST(total_felt AS DOUBLE)) OVER () END AS total_felt_z,
         CASE WHEN CAST(avg_sig AS DOUBLE) IS NULL THEN NULL
              WHEN min(CAST(avg_sig AS DOUBLE)) OVER () = max(CAST(avg_sig AS DOUBLE)) OVER () THEN 0.0
              ELSE (CAST(avg_sig AS DOUBLE) - avg(CAST(avg_sig AS DOUBLE)) OVER ()) / stddev_pop(CAST(avg_sig AS DOUBLE)) OVER () END AS avg_sig_z
  FROM interp)"""

_SERIES = with_sql(FLAT_EVENTS_SQL, TREAT_STEPS_SQL, SERIES_STAGES_SQL)

DAILY_ROLLUP_SQL = _SERIES + "SELECT * FROM rollup"
DAILY_SPINE_SQL = _SERIES + """
SELECT s.date, r.date IS NOT NULL AS has_events FROM spine s LEFT JOIN rollup r USING (date)"""
DAILY_FILLED_SQL = _SERIES + "SELECT * FROM filled"
DAILY_INTERPOLATED_SQL = _SERIES + """
SELECT date, quake_count, avg_magnitude, max_magnitude, avg_depth, tsunami_count, total_felt, avg_sig FROM interp"""
MOVING_AVERAGES_SQL = _SERIES + "SELECT date, quake_count, quake_count_ma7, quake_count_ma30 FROM series"
PCT_CHANGE_SQL = _SERIES + "SELECT date, avg_magnitude, avg_magnitude_pct_change FROM series"
CALENDAR_FEATURES_SQL = _SERIES + "SELECT date, month, day_of_week, is_weekend FROM series"
SCALED_DAILY_SQL = _SERIES + """
SELECT date, quake_count_z, avg_magnitude_z, max_magnitude_z, avg_depth_z, total_felt_z, avg_sig_z FROM series"""
FULL_SERIES_SQL = _SERIES + "SELECT * FROM series"

DASHBOARD_SERIES_STAGES_SQL = """
drollup AS (
  SELECT CAST(time AS DATE) AS date, count(id) AS quake_count, avg(magnitude) AS avg_magnitude,
         max(magnitude) AS max_magnitude, avg(depth) AS avg_depth, coalesce(sum(tsunami), 0) AS tsunami_count
  FROM dtreated WHERE time IS NOT NULL GROUP BY 1),
dfilled AS (
  SELECT s.date, coalesce(r.quake_count, 0) AS quake_count, r.avg_magnitude, r.max_magnitude, r.avg_depth,
         coalesce(r.tsunami_count, 0) AS tsunami_count
  FROM (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM drollup) s
  LEFT JOIN drollup r USING (date)),
dinterp AS (
  SELECT date, quake_count, tsunami_count,
         CASE WHEN avg_magnitude IS NOT NULL THEN avg_magnitude
              WHEN last_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NULL THEN NULL
              WHEN first_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) IS NULL THEN last_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              ELSE last_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   + (first_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - last_value(avg_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   * (date - last_value(CASE WHEN avg_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   / (first_value(CASE WHEN avg_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                      - last_value(CASE WHEN avg_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         END AS avg_magnitude,
         CASE WHEN max_magnitude IS NOT NULL THEN max_magnitude
              WHEN last_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NULL THEN NULL
              WHEN first_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) IS NULL THEN last_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              ELSE last_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   + (first_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - last_value(max_magnitude IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   * (date - last_value(CASE WHEN max_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   / (first_value(CASE WHEN max_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                      - last_value(CASE WHEN max_magnitude IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         END AS max_magnitude,
         CASE WHEN avg_depth IS NOT NULL THEN avg_depth
              WHEN last_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) IS NULL THEN NULL
              WHEN first_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) IS NULL THEN last_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              ELSE last_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                   + (first_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) - last_value(avg_depth IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   * (date - last_value(CASE WHEN avg_depth IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
                   / (first_value(CASE WHEN avg_depth IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
                      - last_value(CASE WHEN avg_depth IS NOT NULL THEN date END IGNORE NULLS) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
         END AS avg_depth
  FROM dfilled),
dseries AS (
  SELECT date, quake_count, avg_magnitude, max_magnitude, avg_depth, tsunami_count,
         avg(quake_count) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS quake_count_ma7,
         avg(quake_count) OVER (ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS quake_count_ma30,
         month(date) AS month, isodow(date) - 1 AS day_of_week,
         CASE WHEN coalesce(CAST(quake_count AS DOUBLE), 0.0) IS NULL THEN NULL
              WHEN min(coalesce(CAST(quake_count AS DOUBLE), 0.0)) OVER () = max(coalesce(CAST(quake_count AS DOUBLE), 0.0)) OVER () THEN 0.0
              ELSE (coalesce(CAST(quake_count AS DOUBLE), 0.0) - avg(coalesce(CAST(quake_count AS DOUBLE), 0.0)) OVER ()) / stddev_pop(coalesce(CAST(quake_count AS DOUBLE), 0.0)) OVER () END AS quake_count_z,
         CASE WHEN coalesce(CAST(avg_magnitude AS DOUBLE), 0.0) IS NULL THEN NULL
              WHEN min(coalesce(CAST(avg_magnitude AS DOUBLE), 0.0)) OVER () = max(coalesce(CAST(avg_magnitude AS DOUBLE), 0.0)) OVER () THEN 0.0
              ELSE (coalesce(CAST(avg_magnitude AS DOUBLE), 0.0) - avg(coalesce(CAST(avg_magnitude AS DOUBLE), 0.0)) OVER ()) / stddev_pop(coalesce(CAST(avg_magnitude AS DOUBLE), 0.0)) OVER () END AS avg_magnitude_z,
         CASE WHEN coalesce(CAST(max_magnitude AS DOUBLE), 0.0) IS NULL THEN NULL
              WHEN min(coalesce(CAST(max_magnitude AS DOUBLE), 0.0)) OVER () = max(coalesce(CAST(max_magnitude AS DOUBLE), 0.0)) OVER () THEN 0.0
              ELSE (coalesce(CAST(max_magnitude AS DOUBLE), 0.0) - avg(coalesce(CAST(max_magnitude AS DOUBLE), 0.0)) OVER ()) / stddev_pop(coalesce(CAST(max_magnitude AS DOUBLE), 0.0)) OVER () END AS max_magnitude_z,
         CASE WHEN coalesce(CAST(avg_depth AS DOUBLE), 0.0) IS NULL THEN NULL
              WHEN min(coalesce(CAST(avg_depth AS DOUBLE), 0.0)) OVER () = max(coalesce(CAST(avg_depth AS DOUBLE), 0.0)) OVER () THEN 0.0
              ELSE (coalesce(CAST(avg_depth AS DOUBLE), 0.0) - avg(coalesce(CAST(avg_depth AS DOUBLE), 0.0)) OVER ()) / stddev_pop(coalesce(CAST(avg_depth AS DOUBLE), 0.0)) OVER () END AS avg_depth_z
  FROM dinterp)"""

_DASHBOARD_SERIES = with_sql(DASHBOARD_EVENTS_SQL, TREATED_DASHBOARD_SQL, DASHBOARD_SERIES_STAGES_SQL)
DASHBOARD_SERIES_SQL = _DASHBOARD_SERIES + "SELECT * FROM dseries"
