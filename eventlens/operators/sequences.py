"""Mainshocks and aftershocks: every event linked to the strongest earlier one
whose reach in space and time it lies in.

A stronger event reaches further and longer, so events are grouped by magnitude
level, and each level has a grid whose cells are as large as its reach.  A possible
parent is put in the few cells that it touches, every event in its own cell of each
level above it: they meet by an ordinary join on cells.  Before that, events that
can't be anyone's strongest parent are taken out, because a stronger event nearby
reaches everything that they do.  In a swarm this leaves few of them, so the join
does not grow with the square of the swarm.

All this happens within blocks of space and time, much larger than most reaches.
Events are shuffled once, by block, and parents once to the few blocks they touch;
the many cells of both are made afterwards, where the rows already are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.links import last_links
from eventlens.operators.treat import TREAT_STEPS_SQL
from eventlens.session import checkpointed, joins_keep_partitioning
from eventlens.sources.feed import FLAT_EVENTS_SQL, with_sql

EARTH_KM = 6371.0
KM_PER_DEGREE = math.pi * EARTH_KM / 180
DAY = 86_400e6
#: Levels go by whole magnitudes; events from here on, if any, meet all others.
TOP_LEVEL = 12
#: Events that a task takes, about: each has some ten rows in the join.
TASK_EVENTS = 100_000
#: Keeps rounding from hiding a pair at the very edge of a cell.
_SLACK = 1 + 1e-9


def reach_km(magnitude: Column) -> Column:
    return F.pow(F.lit(10.0), 0.1238 * magnitude + 0.983)


def reach_micros(magnitude: Column) -> Column:
    exponent = F.when(magnitude < 6.5, 0.5409 * magnitude - 0.547).otherwise(0.032 * magnitude + 2.7389)
    return F.pow(F.lit(10.0), exponent) * DAY


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance of two structs with ``latitude`` and ``longitude``."""
    up = F.pow(F.sin(F.radians(b["latitude"] - a["latitude"]) / 2), 2)
    across = F.pow(F.sin(F.radians(b["longitude"] - a["longitude"]) / 2), 2)
    half = up + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _outshone(event: Column, by: Column) -> Column:
    """Whether ``by`` is stronger and reaches all that ``event`` reaches."""
    m, n = event["magnitude"], by["magnitude"]
    in_time = (by["at"] <= event["at"]) & (by["at"] + reach_micros(n) >= event["at"] + reach_micros(m))
    return F.coalesce((n > m) & in_time & (distance_km(event, by) + reach_km(m) * _SLACK <= reach_km(n)), F.lit(False))


def possible_parents(events: DataFrame) -> DataFrame:
    """``events`` (a struct column ``e`` and its ``block``) less those outshone by the
    strongest event of their own hour or of the hours before, within a tenth of a
    degree of their block."""
    place = ["block", F.floor(F.col("e.latitude") * 10).alias("y"), F.floor(F.col("e.longitude") * 10).alias("x"), F.floor(F.col("e.at") / 3.6e9).alias("hour")]
    rows = events.select("e", *place)
    strongest = rows.groupBy("block", "y", "x", "hour").agg(F.max_by("e", F.struct("e.magnitude", -F.col("e.at"))).alias("now"))
    # One row per hour with events, over 30 days at most.
    earlier = Window.partitionBy("block", "y", "x", F.floor(F.col("hour") / 720)).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    strongest = strongest.withColumn("before", F.max_by("now", "now.magnitude").over(earlier))
    kept = rows.join(strongest, ["block", "y", "x", "hour"]).where(~_outshone(F.col("e"), F.col("now")) & ~_outshone(F.col("e"), F.col("before")))
    return kept.select("e")


class _Grid:
    """Cells of a level, given as a column."""

    def __init__(self, level: Column):
        self.km = reach_km(level + 1) * _SLACK
        self.height = 2 * self.km / KM_PER_DEGREE
        # Reach in time drops a little at 6.5, so level 6 takes the value before.
        self.micros = F.when(level == 6, reach_micros(F.lit(6.4999999))).otherwise(reach_micros(level + 1)) * _SLACK

    def band(self, latitude: Column) -> Column:
        return F.floor((latitude + 90) / self.height).cast("int")

    def columns(self, band: Column) -> Column:
        """Cells around the globe in a band: as wide as the reach at its edge nearer to a pole."""
        edge = F.least(F.greatest(F.abs(band * self.height - 90), F.abs((band + 1) * self.height - 90)), F.lit(90.0))
        return F.greatest(F.lit(1), F.floor(180 * F.cos(F.radians(edge)) * KM_PER_DEGREE / self.km)).cast("int")

    def column(self, band: Column, longitude: Column) -> Column:
        """Not yet wrapped round the globe."""
        return F.floor((longitude + 180) / 360 * self.columns(band)).cast("int")

    def period(self, at: Column) -> Column:
        return F.floor(at / self.micros).cast("int")


class _Blocks:
    """The same for blocks, 2.5 degrees wide and high and 90 days long."""

    def band(self, latitude: Column) -> Column:
        return F.floor((latitude + 90) / 2.5).cast("int")

    def columns(self, band: Column) -> Column:
        return F.lit(144)

    def column(self, band: Column, longitude: Column) -> Column:
        return F.floor((longitude + 180) / 2.5).cast("int")

    def period(self, at: Column) -> Column:
        return F.floor(at / (90 * DAY)).cast("int")


def _level(magnitude: Column) -> Column:
    return F.least(F.floor(magnitude), F.lit(TOP_LEVEL)).cast("int")


def _number(*parts: Column | str) -> Column:
    """One number for a cell.  Should two cells share it, they only hold more pairs to check."""
    return F.xxhash64(*parts)


def _own(event: Column, grid: _Grid | _Blocks, *parts: str) -> Column:
    """The cell that an event lies in."""
    band = grid.band(event["latitude"])
    return _number(*parts, band, F.pmod(grid.column(band, event["longitude"]), grid.columns(band)), grid.period(event["at"]))


def _touched(parents: DataFrame, grid: _Grid | _Blocks, name: str, *parts: str) -> DataFrame:
    """Parents in every cell that their reach may touch, the cell as column ``name``."""
    p = F.col("p")
    km = reach_km(p["magnitude"]) * _SLACK
    up = km / KM_PER_DEGREE
    south, north = F.greatest(p["latitude"] - up, F.lit(-90.0)), F.least(p["latitude"] + up, F.lit(90.0))
    # Near a pole the reach goes all the way round.
    ratio = F.sin(km / EARTH_KM) / F.cos(F.radians(p["latitude"]))
    round_pole = (F.abs(p["latitude"]) + up >= 90) | (ratio >= 1)
    side = F.when(round_pole, 180.0).otherwise(F.degrees(F.asin(F.least(ratio, F.lit(1.0)))) * _SLACK)
    bands = parents.withColumn("band", F.explode(F.sequence(grid.band(south), grid.band(north))))
    around = F.sequence(grid.column(F.col("band"), p["longitude"] - side), grid.column(F.col("band"), p["longitude"] + side))
    wrapped = F.array_distinct(F.transform(around, lambda c: F.pmod(c, grid.columns(F.col("band")))))
    cells = bands.withColumn("column", F.explode(wrapped))
    periods = F.sequence(grid.period(p["at"]), grid.period(p["at"] + reach_micros(p["magnitude"])))
    return cells.withColumn("period", F.explode(periods)).select(*parents.columns, _number(*parts, "band", "column", "period").alias(name))


def aftershock_sequences(treated: DataFrame) -> DataFrame:
    """One row per treated event: ``id, time, magnitude, parent_id, mainshock_id,
    sequence_events``.  Ids must be unique.

    The parent is the strongest event that reaches it, the earliest among equals,
    then the smallest id.  Reach in kilometres and days follows the magnitude; an
    event reaches only weaker ones after it."""
    events = checkpointed(treated.where("time is not null").select("id", "time", "magnitude", "latitude", "longitude"))
    levels = [r[0] for r in events.select(_level(F.col("magnitude"))).distinct().collect()]  # at most TOP_LEVEL + 1

    e, p, grid = F.col("e"), F.col("p"), _Grid(F.col("level"))
    event = F.struct("id", F.unix_micros("time").alias("at"), "magnitude", "latitude", "longitude").alias("e")
    tasks = events.count() // TASK_EVENTS + 1
    placed = events.select(event).withColumn("block", _own(e, _Blocks())).repartition(tasks, "block")
    parents = possible_parents(placed).withColumnRenamed("e", "p").where(p["magnitude"] < TOP_LEVEL)
    parents = _touched(parents, _Blocks(), "block").repartition(tasks, "block")
    parents = _touched(parents.withColumn("level", _level(p["magnitude"])), grid, "cell", "level").drop("level")
    above = F.filter(F.array(*[F.lit(n) for n in levels if n < TOP_LEVEL]).cast("array<int>"), lambda level: level >= _level(e["magnitude"]))
    cells = placed.withColumn("level", F.explode(above)).select("e", "block", _own(e, grid, "level").alias("cell"))
    after = e["at"] - p["at"]
    reached = (p["magnitude"] > e["magnitude"]) & (after > 0) & (after <= reach_micros(p["magnitude"])) & (distance_km(p, e) <= reach_km(p["magnitude"]))
    pairs = cells.join(parents, ["cell", "block"]).where(reached).select("e", "p")
    if TOP_LEVEL in levels:
        strongest = events.where(F.col("magnitude") >= TOP_LEVEL).select(event.alias("p"))
        pairs = pairs.union(events.select(event).join(F.broadcast(strongest), reached))
    first = F.min(F.struct((-p["magnitude"]).alias("weakness"), p["at"].alias("at"), p["id"].alias("id")))
    chosen = pairs.groupBy(e["id"].alias("id")).agg(first["id"].alias("parent_id"))

    with joins_keep_partitioning(treated.sparkSession):
        linked = checkpointed(events.select("id", "time", "magnitude").join(chosen, "id", "left"))
    roots = last_links(linked, "id", "parent_id").select(F.col("node").alias("id"), "last")
    rooted = checkpointed(linked.join(roots, "id", "left").withColumn("mainshock_id", F.coalesce("last", "id")))
    sizes = rooted.groupBy("mainshock_id").agg(F.count(F.lit(1)).alias("sequence_events"))
    return rooted.join(sizes, "mainshock_id").select("id", "time", "magnitude", "parent_id", "mainshock_id", "sequence_events")


# SQL twin (DuckDB) for tests: every pair of events.
AFTERSHOCK_SEQUENCES_SQL = with_sql(FLAT_EVENTS_SQL, TREAT_STEPS_SQL).replace("WITH", "WITH RECURSIVE", 1) + """
, reach AS (
  SELECT *, pow(10, 0.1238 * magnitude + 0.983) AS km,
         86400 * CASE WHEN magnitude < 6.5 THEN pow(10, 0.5409 * magnitude - 0.547) ELSE pow(10, 0.032 * magnitude + 2.7389) END AS s
  FROM treated),
chosen AS (
  SELECT e.id, first(p.id ORDER BY p.magnitude DESC, p.time, p.id) AS parent_id
  FROM treated e JOIN reach p ON p.magnitude > e.magnitude AND e.time > p.time AND epoch(e.time) - epoch(p.time) <= p.s
   AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(e.latitude - p.latitude) / 2), 2)
       + cos(radians(e.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(e.longitude - p.longitude) / 2), 2)))) <= p.km
  GROUP BY e.id),
linked AS (SELECT t.id, t.time, t.magnitude, c.parent_id FROM treated t LEFT JOIN chosen c USING (id)),
ways AS (
  SELECT id, id AS mainshock_id FROM linked WHERE parent_id IS NULL
  UNION ALL SELECT l.id, w.mainshock_id FROM linked l JOIN ways w ON l.parent_id = w.id)
SELECT id, time, magnitude, parent_id, mainshock_id, count(*) OVER (PARTITION BY mainshock_id) AS sequence_events
FROM linked JOIN ways USING (id)"""
