"""One event under several ids: reports linked by the ids they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.components import components


def event_identity(feed: DataFrame) -> DataFrame:
    """One row per delivered id: ``event_id``, the smallest delivered id of its
    event, and ``reports``, how many delivered ids the event has.

    A feature names other ids of its event in ``properties.ids``; links carry
    on over ids that were never delivered themselves.  Repeated links collapse
    before the graph is connected.
    """
    listed = F.explode(F.split("properties.ids", ",")).alias("other")
    links = feed.select(F.col("feature_id").alias("id"), listed).where("other <> '' and other <> id").distinct()
    ids = feed.select(F.col("feature_id").alias("id")).distinct()
    found = components(links, "id", "other").withColumnRenamed("node", "id")
    placed = ids.join(found, "id", "left").withColumn("root", F.coalesce("root", "id"))
    events = placed.groupBy("root").agg(F.min("id").alias("event_id"), F.count("id").alias("reports"))
    return placed.join(events, "root").select("id", "event_id", "reports")


# SQL twin (DuckDB) for tests: every id reachable from every id.
EVENT_IDENTITY_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT feature_id AS a, other AS b
  FROM (SELECT feature_id, unnest(string_split(properties.ids, ',')) AS other FROM quake_feed) WHERE other <> ''),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach AS (
  SELECT DISTINCT feature_id AS id, feature_id AS other FROM quake_feed
  UNION SELECT r.id, w.b FROM reach r JOIN both_ways w ON r.other = w.a)
SELECT id, min(other) AS event_id, count(*) AS reports
FROM reach WHERE other IN (SELECT feature_id FROM quake_feed) GROUP BY id"""
