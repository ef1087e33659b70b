"""Ordered treatment of raw events (the order changes results).

Full profile: drop missing time -> drop whole-row copies -> keep the first
delivered row per id -> drop rows missing required values -> fill felt and
tsunami -> impute sig with the median of what is kept so far -> fill text
labels -> keep rows inside the valid ranges.

"Keep first" is an aggregation, not a window: the least row per key runs a
map-side partial aggregate, so a hot id (or the single group of null ids) is
reduced in every task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.stats import quantiles
from eventlens.schema import EVENT_COLUMNS, INGEST_COLUMNS, PLACE_MISSING, TEXT_MISSING
from eventlens.sources.feed import DASHBOARD_EVENTS_SQL, FLAT_EVENTS_SQL, with_sql

FLAT_COLUMNS = [*EVENT_COLUMNS, *INGEST_COLUMNS]
INGEST_ORDER = ["fetched_at", "fetch_id", "pos"]
REQUIRED = ["magnitude", "latitude", "longitude", "depth"]

# Valid ranges of an event, all bounds inclusive.
RANGE_RULE = (
    "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
    "AND magnitude >= 0 AND depth >= 0"
)


def _keep_first(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The first row of every key group in ingestion order (null keys form one group)."""
    payload = [*INGEST_ORDER, *[c for c in columns if c not in keys and c not in INGEST_ORDER]]
    kept = df.groupBy(*keys).agg(F.min(F.struct(*payload)).alias("_row"))
    return kept.select(*keys, *[F.col("_row." + c).alias(c) for c in payload]).select(*columns)


def drop_missing_time(events: DataFrame) -> DataFrame:
    return events.where(F.col("time").isNotNull()).select(*FLAT_COLUMNS)


def drop_duplicate_rows(events: DataFrame) -> DataFrame:
    """Rows equal in all twelve event columns collapse to the first delivered."""
    return _keep_first(events, EVENT_COLUMNS, FLAT_COLUMNS)


def keep_first_per_id(events: DataFrame) -> DataFrame:
    return _keep_first(events, ["id"], FLAT_COLUMNS)


def drop_missing_required(events: DataFrame) -> DataFrame:
    return events.dropna(subset=REQUIRED)


def fill_defaults(events: DataFrame) -> DataFrame:
    """felt and tsunami nulls to 0 (felt widens to bigint), text nulls to labels."""
    return events.select(
        *[
            F.coalesce(F.col("felt").cast("long"), F.lit(0).cast("long")).alias("felt")
            if c == "felt"
            else F.coalesce(F.col("tsunami"), F.lit(0)).alias("tsunami")
            if c == "tsunami"
            else F.coalesce(F.col("place"), F.lit(PLACE_MISSING)).alias("place")
            if c == "place"
            else F.coalesce(F.col(c), F.lit(TEXT_MISSING)).alias(c)
            if c in ("mag_type", "status")
            else F.col(c)
            for c in events.columns
        ]
    )


def sig_median(events: DataFrame) -> DataFrame:
    """One row holding the median of non-null sig (none when all are null)."""
    return quantiles(events, "sig", {"sig_median": 0.5}).select("sig_median")


def impute_sig(events: DataFrame) -> DataFrame:
    """sig nulls to the median of the rows given (sig becomes double)."""
    med = sig_median(events).withColumn("_one", F.lit(1))
    # The median is a single row: broadcasting it attaches it to every event.
    joined = events.withColumn("_one", F.lit(1)).join(F.broadcast(med), "_one", "left")
    return joined.select(
        *[
            F.coalesce(F.col("sig").cast("double"), F.col("sig_median")).alias("sig") if c == "sig" else F.col(c)
            for c in events.columns
        ]
    )


def keep_valid_range(events: DataFrame) -> DataFrame:
    return events.where(F.expr(RANGE_RULE))


Stage = Callable[[DataFrame], DataFrame]


def _identity(df: DataFrame) -> DataFrame:
    return df


def treat_steps(raw: DataFrame, stage: Stage = _identity) -> dict[str, DataFrame]:
    """Every intermediate of the full treatment, by step name.

    ``stage`` stores the rows kept by step 4, which feed both the sig median
    and the remaining steps (for example ``eventlens.session.checkpointed``)."""
    steps = {}
    steps["time"] = drop_missing_time(raw)
    steps["dedup_rows"] = drop_duplicate_rows(steps["time"])
    steps["dedup_id"] = keep_first_per_id(steps["dedup_rows"])
    steps["required"] = stage(drop_missing_required(steps["dedup_id"]))
    filled = fill_defaults(steps["required"])
    steps["imputed"] = impute_sig(filled)
    steps["treated"] = keep_valid_range(steps["imputed"])
    return steps


def treat(raw: DataFrame, stage: Stage = _identity) -> DataFrame:
    """Full-profile treatment: the twelve event columns of the surviving rows.

    Whole-row deduplication is implied by keeping the first row per id (the
    first row of an id is the first of its whole-row group), so the chain skips
    that shuffle; ``drop_duplicate_rows`` remains for its own report.  ``stage``
    stores the rows kept by step 4, read by the median and by the later steps.
    """
    kept = keep_first_per_id(drop_missing_time(raw))
    required = stage(drop_missing_required(kept).select(*EVENT_COLUMNS))
    return keep_valid_range(impute_sig(fill_defaults(required))).select(*EVENT_COLUMNS)


def treat_dashboard(dashboard: DataFrame) -> DataFrame:
    """Dashboard treatment: required values present and in range; nothing else."""
    return dashboard.dropna(subset=REQUIRED).where(F.expr(RANGE_RULE))


def reduction(raw: DataFrame, treated: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """How many rows the treatment removed, also as a percentage.  ``counted`` is one row
    with ``raw_rows`` and ``treated_rows``, for callers that have counted them already."""
    if counted is None:
        before = raw.agg(F.count(F.lit(1)).alias("raw_rows")).withColumn("_one", F.lit(1))
        after = treated.agg(F.count(F.lit(1)).alias("treated_rows")).withColumn("_one", F.lit(1))
        counted = before.join(after, "_one")
    removed = F.col("raw_rows") - F.col("treated_rows")
    return counted.select(
        "raw_rows", "treated_rows", removed.alias("removed"), F.try_divide(removed * 100.0, F.col("raw_rows")).alias("removed_pct")
    )


# SQL twins (DuckDB) of the treatment steps, for tests.  Each CTE is one step.
TREAT_STEPS_SQL = """
t_time AS (SELECT * FROM flat WHERE time IS NOT NULL),
t_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id, time, place, magnitude, mag_type, felt, tsunami, sig, status, latitude, longitude, depth
      ORDER BY fetched_at, fetch_id, pos) AS rn
    FROM t_time) WHERE rn = 1),
t_id AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id, pos) AS rn FROM t_rows)
  WHERE rn = 1),
t_required AS (
  SELECT * FROM t_id
  WHERE magnitude IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND depth IS NOT NULL),
t_imputed AS (
  SELECT id, time, coalesce(place, 'Local não informado') AS place, magnitude,
         coalesce(mag_type, 'não informado') AS mag_type, CAST(coalesce(felt, 0) AS BIGINT) AS felt,
         coalesce(tsunami, 0) AS tsunami,
         coalesce(CAST(sig AS DOUBLE), (SELECT quantile_cont(sig, 0.5) FROM t_required)) AS sig,
         coalesce(status, 'não informado') AS status, latitude, longitude, depth, fetch_id, pos, fetched_at
  FROM t_required),
treated AS (
  SELECT id, time, place, magnitude, mag_type, felt, tsunami, sig, status, latitude, longitude, depth
  FROM t_imputed
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND magnitude >= 0 AND depth >= 0)"""

_FLAT_AND_STEPS = with_sql(FLAT_EVENTS_SQL, TREAT_STEPS_SQL)

DROP_MISSING_TIME_SQL = _FLAT_AND_STEPS + "SELECT * FROM t_time"
DROP_DUPLICATE_ROWS_SQL = _FLAT_AND_STEPS + "SELECT * FROM t_rows"
KEEP_FIRST_PER_ID_SQL = _FLAT_AND_STEPS + "SELECT * FROM t_id"
DROP_MISSING_REQUIRED_SQL = _FLAT_AND_STEPS + "SELECT * FROM t_required"
FILL_DEFAULTS_SQL = _FLAT_AND_STEPS + """
SELECT id, time, coalesce(place, 'Local não informado') AS place, magnitude,
       coalesce(mag_type, 'não informado') AS mag_type, CAST(coalesce(felt, 0) AS BIGINT) AS felt,
       coalesce(tsunami, 0) AS tsunami, sig, coalesce(status, 'não informado') AS status,
       latitude, longitude, depth, fetch_id, pos, fetched_at
FROM t_required"""
IMPUTE_SIG_SQL = _FLAT_AND_STEPS + """
SELECT id, time, place, magnitude, mag_type, felt, tsunami,
       coalesce(CAST(sig AS DOUBLE), (SELECT quantile_cont(sig, 0.5) FROM t_required)) AS sig,
       status, latitude, longitude, depth, fetch_id, pos, fetched_at
FROM t_required"""
KEEP_VALID_RANGE_SQL = _FLAT_AND_STEPS + """
SELECT * FROM t_required
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND magnitude >= 0 AND depth >= 0"""
TREATED_EVENTS_SQL = _FLAT_AND_STEPS + "SELECT * FROM treated"
TREATMENT_REDUCTION_SQL = _FLAT_AND_STEPS + """
SELECT r.n AS raw_rows, t.n AS treated_rows, r.n - t.n AS removed, 100.0 * (r.n - t.n) / nullif(r.n, 0) AS removed_pct
FROM (SELECT count(*) AS n FROM flat) r, (SELECT count(*) AS n FROM treated) t"""

TREATED_DASHBOARD_SQL = """
dtreated AS (
  SELECT id, place, magnitude, depth, latitude, longitude, time, tsunami, region FROM dash
  WHERE magnitude IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND depth IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND magnitude >= 0 AND depth >= 0)"""
TREAT_DASHBOARD_SQL = with_sql(DASHBOARD_EVENTS_SQL, TREATED_DASHBOARD_SQL) + "SELECT * FROM dtreated"
