"""Dashboard views over raw dashboard events: saved filters and their
figures, region choices and filter bounds, map and table projections.

Saved filters are evaluated for all filters in one join.  Each filter's region
list is exploded to (filter, region) rows and joined to the events on region
equality plus the range conditions; when the filter table is small (its row
count is checked) it is broadcast, so the event side is never shuffled, else
the join shuffles on region and adaptive execution splits a hot region.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import mag_color, utc_day
from eventlens.operators.audit import histogram_sql
from eventlens.sources.feed import DASHBOARD_EVENTS_SQL, DEFAULT_VIEW_SQL, FLAT_EVENTS_SQL, with_sql


def filter_regions(filters: DataFrame) -> DataFrame:
    """(filter, region) rows; an empty list yields none, repeats count once."""
    return filters.select(
        "filter_id",
        "date_from",
        "date_to",
        "mag_min",
        "mag_max",
        "depth_min",
        "depth_max",
        F.explode(F.array_distinct("regions")).alias("f_region"),
    )


def filter_events(events: DataFrame, filters: DataFrame) -> DataFrame:
    """One row per (filter, passing event row); nulls never pass."""
    fr = filter_regions(filters)
    day = utc_day("time")
    cond = (
        (F.col("region") == F.col("f_region"))
        & day.between(F.col("date_from"), F.col("date_to"))
        & F.col("magnitude").between(F.col("mag_min"), F.col("mag_max"))
        & F.col("depth").between(F.col("depth_min"), F.col("depth_max"))
    )
    return events.join(fr, cond).select(
        "filter_id",
        "fetch_id",
        "pos",
        "id",
        "time",
        "magnitude",
        "depth",
        "latitude",
        "longitude",
        "tsunami",
        "region",
    )


def _kpis(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("magnitude").alias("avg_magnitude"),
        F.max("magnitude").alias("max_magnitude"),
        F.avg("depth").alias("avg_depth"),
        F.coalesce(F.sum("tsunami"), F.lit(0)).cast("long").alias("tsunamis"),
    )


def kpis(view: DataFrame) -> DataFrame:
    """Headline figures of one view: events, magnitudes, depth, tsunamis."""
    return _kpis(view)


def saved_filter_kpis(passing: DataFrame, filters: DataFrame) -> DataFrame:
    per = _kpis(passing, "filter_id")
    return (
        filters.select("filter_id")
        .join(per, "filter_id", "left")
        .select(
            "filter_id",
            F.coalesce(F.col("events"), F.lit(0).cast("long")).alias("events"),
            "avg_magnitude",
            "max_magnitude",
            "avg_depth",
            F.coalesce(F.col("tsunamis"), F.lit(0).cast("long")).alias("tsunamis"),
        )
    )


def filtered_daily(passing: DataFrame) -> DataFrame:
    """Per filter with at least two passing rows, one row per day with events."""
    daily = passing.groupBy("filter_id", utc_day("time").alias("date")).agg(
        F.count("magnitude").alias("events"),
        F.avg("magnitude").alias("avg_magnitude"),
        F.max("magnitude").alias("max_magnitude"),
        F.coalesce(F.sum("tsunami"), F.lit(0)).cast("long").alias("tsunamis"),
        F.count(F.lit(1)).alias("_rows"),
    )
    total = F.sum("_rows").over(Window.partitionBy("filter_id"))
    return daily.withColumn("_total", total).where(F.col("_total") >= 2).select("filter_id", "date", "events", "avg_magnitude", "max_magnitude", "tsunamis")


def top_regions(passing: DataFrame, n: int = 15) -> DataFrame:
    counts = passing.groupBy("filter_id", "region").agg(F.count(F.lit(1)).alias("events"))
    rank = F.row_number().over(Window.partitionBy("filter_id").orderBy(F.desc("events"), F.asc("region")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "filter_id", "rank", "region", "events"
    )


def mag_type_profile(events: DataFrame) -> DataFrame:
    """Events and magnitude range per magnitude type, case folded (the feed
    writes the same type as ``ml`` and ``ML``); a missing type is its own row."""
    return events.groupBy(F.lower("mag_type").alias("mag_type")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("mag_type").alias("spellings"),
        F.avg("magnitude").alias("avg_magnitude"),
        F.min("magnitude").alias("min_magnitude"),
        F.max("magnitude").alias("max_magnitude"),
    )


def region_domain(events: DataFrame) -> DataFrame:
    return events.groupBy("region").agg(F.count(F.lit(1)).alias("events")).orderBy("region")


def filter_bounds(events: DataFrame) -> DataFrame:
    return events.agg(
        F.min(utc_day("time")).alias("min_date"),
        F.max(utc_day("time")).alias("max_date"),
        F.min("magnitude").alias("min_magnitude"),
        F.max("magnitude").alias("max_magnitude"),
        F.min("depth").alias("min_depth"),
        F.max("depth").alias("max_depth"),
    )


def map_center(view: DataFrame) -> DataFrame:
    return view.agg(F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lon"))


def map_layer(view: DataFrame) -> DataFrame:
    """Marker per located event: radius, colour and popup texts."""
    return view.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "fetch_id",
        "pos",
        "latitude",
        "longitude",
        (F.col("magnitude") / 2).alias("radius"),
        mag_color("magnitude").alias("color"),
        F.date_format("time", "dd/MM/yyyy HH:mm:ss").alias("time_text"),
        F.format_string("%.2f", "magnitude").alias("magnitude_text"),
        F.format_string("%.1f", "depth").alias("depth_text"),
        F.format_string("%.4f", "latitude").alias("latitude_text"),
        F.format_string("%.4f", "longitude").alias("longitude_text"),
        "place",
        "region",
        F.when(F.col("tsunami") == 1, F.lit("Sim")).otherwise(F.lit("Não")).alias("tsunami_text"),
    )


def map_tiles(view: DataFrame, deepest: int = 10) -> DataFrame:
    """Events, strongest magnitude and marker colour per Web Mercator tile, for
    the zoom levels 0 to ``deepest``.

    Events are counted once, per tile of the deepest level; the other levels add
    up those tiles, of which there are at most 4 ** ``deepest``.
    """
    across = 1 << deepest
    p = F.radians("latitude")
    x = F.least(F.floor(across * (F.col("longitude") + 180) / 360), F.lit(across - 1))
    y = F.floor(across * (1 - F.log(F.tan(p) + 1 / F.cos(p)) / math.pi) / 2)
    shown = view.where(F.col("longitude").between(-180, 180) & F.col("latitude").between(-85.0511, 85.0511))
    tiles = shown.groupBy(x.cast("int").alias("x"), y.cast("int").alias("y")).agg(
        F.count(F.lit(1)).alias("events"), F.max("magnitude").alias("max_magnitude")
    )
    levels = tiles.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    at_zoom = [F.expr(f"shiftright({c}, {deepest} - zoom)").alias(f"tile_{c}") for c in ("x", "y")]
    summed = levels.groupBy("zoom", *at_zoom).agg(F.sum("events").alias("events"), F.max("max_magnitude").alias("max_magnitude"))
    return summed.withColumn("color", mag_color("max_magnitude"))


def geo_scatter(view: DataFrame) -> DataFrame:
    return view.select(
        "fetch_id",
        "pos",
        "longitude",
        "latitude",
        F.col("magnitude").alias("size"),
        F.col("depth").alias("color_value"),
    )


def detail_table(view: DataFrame) -> DataFrame:
    """Detail rows, newest first (ties by ingestion order), time as text."""
    return view.orderBy(
        F.desc("time"), F.asc("fetched_at"), F.asc("fetch_id"), F.asc("pos")
    ).select(
        F.date_format("time", "yyyy-MM-dd HH:mm:ss").alias("time_text"),
        "magnitude",
        "depth",
        "latitude",
        "longitude",
        "region",
        "place",
        "tsunami",
    )


# SQL twins (DuckDB) of the dashboard views, for tests.
_DASH = with_sql(DASHBOARD_EVENTS_SQL)
_VIEW = with_sql(DASHBOARD_EVENTS_SQL, DEFAULT_VIEW_SQL)

REGION_SQL = _DASH + "SELECT fetch_id, pos, place, region FROM dash"
MAG_TYPE_PROFILE_SQL = with_sql(FLAT_EVENTS_SQL) + """
SELECT lower(mag_type) AS mag_type, count(*) AS events, count(DISTINCT mag_type) AS spellings,
       avg(magnitude) AS avg_magnitude, min(magnitude) AS min_magnitude, max(magnitude) AS max_magnitude
FROM flat GROUP BY lower(mag_type)"""
REGION_DOMAIN_SQL = _DASH + "SELECT region, count(*) AS events FROM dash GROUP BY region"
FILTER_BOUNDS_SQL = _DASH + """
SELECT min(CAST(time AS DATE)) AS min_date, max(CAST(time AS DATE)) AS max_date,
       min(magnitude) AS min_magnitude, max(magnitude) AS max_magnitude,
       min(depth) AS min_depth, max(depth) AS max_depth
FROM dash"""
MAG_CLASS_SQL = _DASH + """
SELECT fetch_id, pos, magnitude,
       CASE WHEN magnitude IS NULL THEN NULL WHEN magnitude < 3 THEN 'Micro' WHEN magnitude < 4 THEN 'Pequeno'
            WHEN magnitude < 5 THEN 'Moderado' WHEN magnitude < 6 THEN 'Grande'
            WHEN magnitude < 7 THEN 'Muito grande' ELSE 'Terrível' END AS mag_class
FROM dash"""
MAG_COLOR_SQL = _DASH + """
SELECT fetch_id, pos, magnitude,
       CASE WHEN magnitude IS NULL THEN NULL WHEN magnitude < 3 THEN 'blue' WHEN magnitude < 4 THEN 'green'
            WHEN magnitude < 5 THEN 'orange' WHEN magnitude < 6 THEN 'red' ELSE 'darkred' END AS color
FROM dash"""
KPI_DEFAULT_VIEW_SQL = _VIEW + """
SELECT count(*) AS events, avg(magnitude) AS avg_magnitude, max(magnitude) AS max_magnitude,
       avg(depth) AS avg_depth, coalesce(sum(tsunami), 0) AS tsunamis
FROM dview"""
MAP_CENTER_SQL = _VIEW + "SELECT avg(latitude) AS center_lat, avg(longitude) AS center_lon FROM dview"
MAP_TILES_SQL = _VIEW.rstrip() + """,
zoomed AS (SELECT *, CAST(2 ** zoom AS BIGINT) AS n FROM dview, (SELECT unnest(range(11)) AS zoom)
           WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -85.0511 AND 85.0511),
tiled AS (SELECT zoom, magnitude, least(floor(n * (longitude + 180) / 360), n - 1) AS tile_x,
                 floor(n * (1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2) AS tile_y
          FROM zoomed),
dash_tiles AS (SELECT zoom, tile_x, tile_y, count(*) AS events, max(magnitude) AS max_magnitude FROM tiled GROUP BY ALL)
SELECT *, CASE WHEN max_magnitude < 3 THEN 'blue' WHEN max_magnitude < 4 THEN 'green'
               WHEN max_magnitude < 5 THEN 'orange' WHEN max_magnitude < 6 THEN 'red' ELSE 'darkred' END AS color
FROM dash_tiles"""
GEO_SCATTER_SQL = _VIEW + """
SELECT fetch_id, pos, longitude, latitude, magnitude AS size, depth AS color_value FROM dview"""
DETAIL_TABLE_SQL = _VIEW + """
SELECT strftime(time, '%Y-%m-%d %H:%M:%S') AS time_text, magnitude, depth, latitude, longitude, region, place, tsunami
FROM dview ORDER BY time DESC, fetched_at, fetch_id, pos"""

FILTER_EVENTS_CTE = """
fe AS (
  SELECT f.filter_id, d.fetch_id, d.pos, d.id, d.time, d.magnitude, d.depth, d.latitude, d.longitude,
         d.tsunami, d.region
  FROM dash d JOIN view_filters f
    ON list_contains(f.regions, d.region)
   AND CAST(d.time AS DATE) BETWEEN f.date_from AND f.date_to
   AND d.magnitude BETWEEN f.mag_min AND f.mag_max
   AND d.depth BETWEEN f.depth_min AND f.depth_max)"""
_FE = with_sql(DASHBOARD_EVENTS_SQL, FILTER_EVENTS_CTE)

FILTER_EVENTS_SQL = _FE + "SELECT * FROM fe"
SAVED_FILTER_KPIS_SQL = _FE + """
SELECT f.filter_id, count(fe.filter_id) AS events, avg(fe.magnitude) AS avg_magnitude,
       max(fe.magnitude) AS max_magnitude, avg(fe.depth) AS avg_depth, coalesce(sum(fe.tsunami), 0) AS tsunamis
FROM view_filters f LEFT JOIN fe USING (filter_id)
GROUP BY f.filter_id"""
FILTERED_DAILY_SQL = _FE + """
SELECT filter_id, CAST(time AS DATE) AS date, count(magnitude) AS events, avg(magnitude) AS avg_magnitude,
       max(magnitude) AS max_magnitude, coalesce(sum(tsunami), 0) AS tsunamis
FROM fe WHERE filter_id IN (SELECT filter_id FROM fe GROUP BY filter_id HAVING count(*) >= 2)
GROUP BY 1, 2"""
TOP_REGIONS_SQL = _FE + """
SELECT filter_id, rank, region, events FROM (
  SELECT filter_id, region, count(*) AS events,
         row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, region) AS rank
  FROM fe GROUP BY filter_id, region)
WHERE rank <= 15"""

MAGNITUDE_HISTOGRAM_SQL = histogram_sql(_VIEW + "SELECT magnitude AS v FROM dview", 30)
DEPTH_HISTOGRAM_SQL = histogram_sql(_VIEW + "SELECT depth AS v FROM dview", 30)
