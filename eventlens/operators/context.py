"""What an alert tells beside the event itself: recent activity and the region's
last strong event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import region
from eventlens.functions.timeline import so_far
from eventlens.operators.treat import TREAT_STEPS_SQL
from eventlens.session import checkpointed
from eventlens.sources.feed import FLAT_EVENTS_SQL, with_sql


def event_context(treated: DataFrame, hours: int = 24, strong: float = 6.0) -> DataFrame:
    """One row per treated event: the events of the ``hours`` before it, anywhere and
    in its region, and its region's latest earlier event of magnitude ``strong``.

    An event counts from its instant on and is taken off again after ``hours``, so a
    running total gives the frame.  Events of one instant and region are one row in it,
    whatever their number, and do not count for each other.
    """
    span = hours * 3_600_000_000
    events = treated.select("id", "time", region("place").alias("region"), "magnitude", F.unix_micros("time").alias("at")).where("at is not null")
    events = checkpointed(events)
    # The scope "" is the whole catalogue.
    scope = F.explode(F.array(F.lit(""), F.concat(F.lit("="), "region"))).alias("scope")
    best = F.min(F.when(F.col("magnitude") >= strong, F.struct((-F.col("magnitude")).alias("weakness"), "id")))
    instants = events.select(scope, "at", "magnitude", "id").groupBy("scope", "at").agg(F.count(F.lit(1)).alias("n"), best.alias("best"))
    instants = checkpointed(instants.select("scope", "at", "n", F.when(F.col("best").isNotNull(), F.struct("at", "best.id")).alias("strong"), F.lit(True).alias("counts")))
    over = instants.select("scope", F.col("at") + span, -F.col("n"), F.lit(None).cast(instants.schema["strong"].dataType), F.lit(False))
    found = checkpointed(so_far(instants.union(over), "at", ["scope"], sums=["n"], latest=["strong"]).where("counts").drop("counts"))
    n = F.coalesce("n", F.lit(0).cast("bigint"))
    world = found.where("scope = ''").select("at", n.alias("events_24h"))
    areas = found.where("scope <> ''").select(F.substring("scope", F.lit(2), F.length("scope")).alias("region"), "at", n.alias("region_events_24h"), "strong")
    return events.join(areas.join(world, "at"), ["region", "at"]).select(
        "id", "time", "region", "magnitude", "events_24h", "region_events_24h",
        F.col("strong.id").alias("strong_id"), ((F.col("at") - F.col("strong.at")) / 3.6e9).alias("strong_hours"),
    )


# SQL twin (DuckDB) for tests: every event against all others.
EVENT_CONTEXT_SQL = with_sql(FLAT_EVENTS_SQL, TREAT_STEPS_SQL) + """
, e AS (SELECT id, time, magnitude, string_split(place, ', ')[-1] AS region FROM treated),
recent AS (
  SELECT a.id, count(*) AS events, count(*) FILTER (WHERE b.region = a.region) AS region_events
  FROM e a JOIN e b ON b.time < a.time AND b.time >= a.time - INTERVAL 24 HOUR GROUP BY a.id),
strong AS (
  SELECT a.id, first(struct_pack(id := b.id, time := b.time) ORDER BY b.time DESC, b.magnitude DESC, b.id) AS s
  FROM e a JOIN e b ON b.region = a.region AND b.time < a.time AND b.magnitude >= 6 GROUP BY a.id)
SELECT id, time, region, magnitude, coalesce(events, 0) AS events_24h, coalesce(region_events, 0) AS region_events_24h,
       s.id AS strong_id, (epoch_us(time) - epoch_us(s.time)) / 3.6e9 AS strong_hours
FROM e LEFT JOIN recent USING (id) LEFT JOIN strong USING (id)"""
