"""Check every logged pull against the rows it delivered, and find the event time
that no pull covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import hours_between, nan_to_null, utc_day
from eventlens.functions.timeline import points_within
from eventlens.session import checkpointed


def pull_validation(pulls: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per logged pull: delivered rows, distinct positions and whether
    the pull is complete (status 200 and every claimed position present).

    Rows are first reduced per (pull, position) and then per pull, both with
    map-side partial aggregation, so a very large pull is summed in pieces.
    """
    per_pos = feed.groupBy("fetch_id", "pos").agg(F.count(F.lit(1)).alias("_c"))
    per_pull = per_pos.groupBy("fetch_id").agg(
        F.sum("_c").alias("delivered_rows"), F.count(F.lit(1)).alias("distinct_positions")
    )
    joined = pulls.select("fetch_id", "http_status", "claimed_count").join(per_pull, "fetch_id", "left")
    delivered = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("long")
    positions = F.coalesce(F.col("distinct_positions"), F.lit(0)).cast("long")
    return joined.select(
        "fetch_id",
        "http_status",
        "claimed_count",
        delivered.alias("delivered_rows"),
        positions.alias("distinct_positions"),
        ((F.col("http_status") == 200) & (positions == F.col("claimed_count").cast("long")))
        .alias("complete"),
    )


def missed_events(pulls: DataFrame, feed: DataFrame) -> DataFrame:
    """Events that a successful pull asked for but did not deliver: one row per pull
    and event, with the event as it was known when the pull was made.

    A version of an event counts from its update until the next one, at most until
    the event is first delivered.  The pulls made in that time are found by an
    interval join; their windows and magnitudes then decide.
    """
    p = F.col("properties")
    version = F.struct(F.timestamp_millis(p["time"]).alias("time"), nan_to_null(p["mag"]).alias("magnitude"))
    versions = feed.groupBy(F.col("feature_id").alias("id"), (p["updated"] * 1000).alias("since")).agg(
        F.max_by(version, F.struct("fetched_at", "fetch_id", "pos")).alias("version"), F.min("fetched_at").alias("fetched_at")
    )
    event = Window.partitionBy("id")
    known = versions.withColumn("delivered_at", F.min("fetched_at").over(event))
    replaced = F.lead("since").over(event.orderBy("since"))
    known = known.select("id", "since", (F.least(replaced, F.unix_micros("delivered_at")) - 1).alias("until"), "version.*", "delivered_at")
    asked = pulls.where("http_status = 200").select(
        "fetch_id", F.unix_micros("requested_at").alias("asked_at"), "window_start",
        F.coalesce("window_end", "requested_at").alias("window_end"), "min_magnitude", (F.col("claimed_count") >= F.col("row_limit")).alias("capped"),
    )
    found = points_within(asked, checkpointed(known), "asked_at", "since", "until")
    found = found.where(F.col("time").between(F.col("window_start"), F.col("window_end")) & (F.col("magnitude") >= F.col("min_magnitude")))
    # What the pull itself brought arrived after it was asked for, too.
    own = feed.select("fetch_id", F.col("feature_id").alias("id"))
    return found.join(own, ["fetch_id", "id"], "left_anti").select("fetch_id", "id", "time", "magnitude", "delivered_at", "capped")


def coverage_gaps(pulls: DataFrame, area_pulls: DataFrame) -> DataFrame:
    """Longest spans of event time that no successful pull asked for, per area;
    the worldwide pulls are a timeline of their own, with a null ``area_id``.

    A timeline runs from the first to the last asked instant, failed pulls
    included.  A gap opens where a window starts after all earlier ones have
    ended.  How far those reach is found within each day and carried over from
    the days before, so a long timeline is not ordered in one task.
    """
    asked = [F.col("window_start").alias("start"), F.coalesce("window_end", "requested_at").alias("end"), "http_status"]
    worldwide = pulls.select(F.lit(None).cast("long").alias("area_id"), *asked)
    requests = worldwide.unionByName(area_pulls.select("area_id", *asked)).where("end > start")
    # Empty windows at both ends make uncovered time there a gap like any other.
    reach = requests.groupBy("area_id").agg(F.array(F.min("start"), F.max("end")).alias("ends"))
    edges = reach.select("area_id", F.explode("ends").alias("start")).withColumn("end", F.col("start"))
    covered = requests.where("http_status = 200").drop("http_status").unionByName(edges)
    covered = covered.groupBy("area_id", "start").agg(F.max("end").alias("end")).withColumn("day", utc_day("start"))

    earlier = lambda *keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    days = covered.groupBy("area_id", "day").agg(F.max("end").alias("end"))
    days = days.select(F.col("area_id").alias("_area"), F.col("day").alias("_day"), F.max("end").over(earlier("area_id", by="day")).alias("carried"))
    joined = covered.join(days, F.col("area_id").eqNullSafe(F.col("_area")) & (F.col("day") == F.col("_day")))
    ended = F.greatest("carried", F.max("end").over(earlier("area_id", "day", by="start")))
    gaps = joined.select("area_id", ended.alias("gap_start"), F.col("start").alias("gap_end")).where("gap_end > gap_start")
    return gaps.withColumn("gap_hours", hours_between("gap_end", "gap_start"))


# SQL twins (DuckDB) for tests.
PULL_VALIDATION_SQL = """
SELECT p.fetch_id, p.http_status, p.claimed_count,
       coalesce(q.delivered_rows, 0) AS delivered_rows, coalesce(q.distinct_positions, 0) AS distinct_positions,
       p.http_status = 200 AND coalesce(q.distinct_positions, 0) = p.claimed_count AS complete
FROM feed_pulls p
LEFT JOIN (SELECT fetch_id, count(*) AS delivered_rows, count(DISTINCT pos) AS distinct_positions
           FROM quake_feed GROUP BY fetch_id) q USING (fetch_id)
"""

# Cuts every timeline at all window ends and keeps the pieces that no success holds.
COVERAGE_GAPS_SQL = """
WITH asked AS (
  SELECT * FROM (
    SELECT CAST(NULL AS BIGINT) AS area_id, window_start AS s, coalesce(window_end, requested_at) AS e, http_status FROM feed_pulls
    UNION ALL SELECT area_id, window_start, coalesce(window_end, requested_at), http_status FROM area_pulls)
  WHERE e > s),
cuts AS (SELECT area_id, s AS t FROM asked UNION SELECT area_id, e FROM asked),
pieces AS (SELECT area_id, t AS a, lead(t) OVER (PARTITION BY area_id ORDER BY t) AS b FROM cuts),
bare AS (
  SELECT * FROM pieces p WHERE b IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM asked w WHERE w.area_id IS NOT DISTINCT FROM p.area_id AND w.http_status = 200 AND w.s <= p.a AND w.e >= p.b)),
marked AS (SELECT *, lag(b) OVER (PARTITION BY area_id ORDER BY a) IS DISTINCT FROM a AS opens FROM bare),
spans AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY area_id ORDER BY a) AS span FROM marked)
SELECT area_id, min(a) AS gap_start, max(b) AS gap_end, (epoch_us(max(b)) - epoch_us(min(a))) / 3.6e9 AS gap_hours
FROM spans GROUP BY area_id, span"""

MISSED_EVENTS_SQL = """
WITH pull AS (
  SELECT *, coalesce(window_end, requested_at) AS until FROM feed_pulls WHERE http_status = 200),
known AS (
  SELECT p.fetch_id, q.feature_id AS id, first(q.properties ORDER BY q.properties.updated DESC, q.fetched_at DESC, q.fetch_id DESC, q.pos DESC) AS v
  FROM pull p JOIN quake_feed q ON epoch_ms(q.properties.updated) <= p.requested_at GROUP BY ALL),
delivered AS (SELECT feature_id AS id, min(fetched_at) AS delivered_at, list(fetch_id) AS pulls FROM quake_feed GROUP BY ALL)
SELECT fetch_id, id, epoch_ms(v.time) AS time, v.mag AS magnitude, delivered_at, claimed_count >= row_limit AS capped
FROM known JOIN pull USING (fetch_id) JOIN delivered USING (id)
WHERE epoch_ms(v.time) BETWEEN window_start AND until AND v.mag >= min_magnitude AND NOT isnan(v.mag)
  AND delivered_at > requested_at AND NOT list_contains(pulls, fetch_id)"""
