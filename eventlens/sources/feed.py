"""Read the delivered feature table and project it to flat event rows.

``quake_feed`` holds one row per feature a pull delivered, nested as the event
service sends it.  Two flat projections exist:

* the **full** profile: id is the feature id, absent values stay null;
* the **dashboard** profile: id is ``properties.ids`` and a two-element
  coordinate array gives depth 0.

Both turn NaN into NULL at the source, so every later operator sees one kind of
missing value, and both carry ``fetch_id``, ``pos`` and ``fetched_at`` so the
ingestion order survives.  Only the nested fields a query uses are read: Parquet
nested-column pruning applies to the ``properties.*`` and ``geometry.*`` fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schema
from eventlens.functions.columns import nan_to_null, region


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema (never inferred)."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    """The delivered features, with ``identity`` also their physical row
    identity: ``src_file`` and ``src_row`` (file path and row index) tell exact
    re-deliveries apart where one copy must be singled out."""
    feed = read_table(spark, data_dir, "quake_feed")
    return with_identity(feed) if identity else feed


def with_identity(stored: DataFrame) -> DataFrame:
    """Rows as read from Parquet files with their file path and row index."""
    return stored.select(
        "*",
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )


def _coordinate(i: int) -> Column:
    return nan_to_null(F.get(F.col("geometry.coordinates"), i))


def flat_events(feed: DataFrame, with_updated: bool = False) -> DataFrame:
    """Full-profile flat events: the twelve event columns plus ingestion order
    (and the feature's update time when ``with_updated``)."""
    p = "properties."
    cols = [
        F.col("feature_id").alias("id"),
        F.timestamp_millis(F.col(p + "time")).alias("time"),
        F.col(p + "place").alias("place"),
        nan_to_null(F.col(p + "mag")).alias("magnitude"),
        F.col(p + "magType").alias("mag_type"),
        F.col(p + "felt").alias("felt"),
        F.col(p + "tsunami").alias("tsunami"),
        F.col(p + "sig").alias("sig"),
        F.col(p + "status").alias("status"),
        _coordinate(1).alias("latitude"),
        _coordinate(0).alias("longitude"),
        _coordinate(2).alias("depth"),
        "fetch_id",
        "pos",
        "fetched_at",
    ]
    if with_updated:
        cols.insert(2, F.timestamp_millis(F.col(p + "updated")).alias("updated"))
    extra = [c for c in ("src_file", "src_row") if c in feed.columns]
    return feed.select(*cols, *extra)


def dashboard_events(feed: DataFrame) -> DataFrame:
    """Dashboard-profile flat events with their region."""
    p = "properties."
    coords = F.col("geometry.coordinates")
    depth = F.when(F.size(coords) == 2, F.lit(0.0)).otherwise(_coordinate(2))
    extra = [c for c in ("src_file", "src_row") if c in feed.columns]
    return feed.select(
        F.col(p + "ids").alias("id"),
        F.col(p + "place").alias("place"),
        nan_to_null(F.col(p + "mag")).alias("magnitude"),
        depth.alias("depth"),
        _coordinate(1).alias("latitude"),
        _coordinate(0).alias("longitude"),
        F.timestamp_millis(F.col(p + "time")).alias("time"),
        F.col(p + "tsunami").alias("tsunami"),
        region(F.col(p + "place")).alias("region"),
        "fetch_id",
        "pos",
        "fetched_at",
        *extra,
    )


def default_view(dashboard: DataFrame) -> DataFrame:
    """The dashboard's opening view: full ranges and every region, which keeps
    exactly the events whose time, magnitude and depth are present."""
    return dashboard.where(
        F.col("time").isNotNull() & F.col("magnitude").isNotNull() & F.col("depth").isNotNull()
    )


def raw_events(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    return flat_events(read_feed(spark, data_dir, identity))


def raw_dashboard_events(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    return dashboard_events(read_feed(spark, data_dir, identity))


def ingest(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the flat raw event table (artifact 01), replacing an earlier one,
    and return it as read back from storage."""
    events = raw_events(spark, data_dir).select(*schema.EVENT_COLUMNS, *schema.INGEST_COLUMNS)
    events.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


# SQL twins of the flat projections (DuckDB dialect, over the ``quake_feed``
# table), used by tests as common table expressions of independent queries.
FLAT_EVENTS_SQL = """
flat AS (
  SELECT feature_id AS id,
         epoch_ms(properties.time) AS time,
         properties.place AS place,
         CASE WHEN isnan(properties.mag) THEN NULL ELSE properties.mag END AS magnitude,
         properties.magType AS mag_type,
         properties.felt AS felt,
         properties.tsunami AS tsunami,
         properties.sig AS sig,
         properties.status AS status,
         CASE WHEN isnan(geometry.coordinates[2]) THEN NULL ELSE geometry.coordinates[2] END AS latitude,
         CASE WHEN isnan(geometry.coordinates[1]) THEN NULL ELSE geometry.coordinates[1] END AS longitude,
         CASE WHEN isnan(geometry.coordinates[3]) THEN NULL ELSE geometry.coordinates[3] END AS depth,
         fetch_id, pos, fetched_at
  FROM quake_feed)"""

DASHBOARD_EVENTS_SQL = """
dash AS (
  SELECT properties.ids AS id,
         properties.place AS place,
         CASE WHEN isnan(properties.mag) THEN NULL ELSE properties.mag END AS magnitude,
         CASE WHEN len(geometry.coordinates) = 2 THEN 0.0E0
              WHEN isnan(geometry.coordinates[3]) THEN NULL ELSE geometry.coordinates[3] END AS depth,
         CASE WHEN isnan(geometry.coordinates[2]) THEN NULL ELSE geometry.coordinates[2] END AS latitude,
         CASE WHEN isnan(geometry.coordinates[1]) THEN NULL ELSE geometry.coordinates[1] END AS longitude,
         epoch_ms(properties.time) AS time,
         properties.tsunami AS tsunami,
         CASE WHEN properties.place IS NULL THEN 'Desconhecido'
              ELSE string_split(properties.place, ', ')[-1] END AS region,
         fetch_id, pos, fetched_at
  FROM quake_feed)"""

DEFAULT_VIEW_SQL = """
dview AS (
  SELECT * FROM dash WHERE time IS NOT NULL AND magnitude IS NOT NULL AND depth IS NOT NULL)"""


def with_sql(*ctes: str) -> str:
    """``WITH`` clause joining the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"
