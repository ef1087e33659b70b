"""Current catalogue: the newest delivered version of every event.

Pulls are merged batch by batch into a keyed table.  The merge rule (greatest
``updated``, then latest in ingestion order) is associative, commutative and
idempotent, so the table is stored merge-on-read: each batch writes only its
own reduced rows (one per id it touched) and the current table is the same
reduction over the committed batches.  Every ``compact_every`` batches the
reduction is written once as a base, so reads never fold more than that many
deltas.  Any grouping of pulls, a replayed pull or a restart gives the same
table (see ``eventlens.plans.batches`` for the commit protocol).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.plans.batches import BatchLog, pending, pull_units
from eventlens.sources.feed import FLAT_EVENTS_SQL, flat_events, read_table, with_sql

CATALOGUE_COLUMNS = [
    "id",
    "time",
    "updated",
    "place",
    "magnitude",
    "mag_type",
    "felt",
    "tsunami",
    "sig",
    "status",
    "latitude",
    "longitude",
    "depth",
    "fetch_id",
]
VERSION_ORDER = ["updated", "fetched_at", "fetch_id", "pos"]


def version_rows(feed: DataFrame) -> DataFrame:
    """Flat full-profile rows with ``updated`` and the ingestion order."""
    return flat_events(feed, with_updated=True).drop("src_file", "src_row")


def newest(rows: DataFrame, order_by: list[str] = VERSION_ORDER) -> DataFrame:
    """Reduce versions to the newest per id (map-side partial aggregation,
    so an id delivered many times is reduced in every task first)."""
    payload = [c for c in rows.columns if c != "id"]
    order = F.struct(*order_by)
    kept = rows.groupBy("id").agg(F.max_by(F.struct(*payload), order).alias("_r"))
    return kept.select("id", *[F.col("_r." + c).alias(c) for c in payload])


class Catalogue:
    """Keyed current-catalogue table under ``root``; ``order_by`` names the
    columns whose greatest value marks the newest version of an id."""

    def __init__(
        self, spark: SparkSession, root: str, compact_every: int = 16, order_by: list[str] = VERSION_ORDER
    ):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.compact_every = compact_every
        self.order_by = order_by

    def _base(self, upto: int) -> tuple[int, DataFrame | None]:
        base_at = (upto // self.compact_every) * self.compact_every
        while base_at > 0:
            # A stop may have left a base unwritten or half-written: the one
            # before it and the deltas since then hold the same rows.
            if self.log.written("base", base_at):
                return base_at, self.log.read("base", base_at, base_at - 1)
            base_at -= self.compact_every
        return 0, None

    def current(self, upto: int | None = None) -> DataFrame | None:
        """The catalogue as of committed batch ``upto`` (default: the last)."""
        upto = self.log.last_batch() if upto is None else upto
        base_at, base = self._base(upto)
        deltas = self.log.read("delta", upto, base_at)
        parts = [p for p in (base, deltas) if p is not None]
        if not parts:
            return None
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return newest(rows, self.order_by)

    def merge(self, batch: int, rows: DataFrame, units: DataFrame) -> None:
        """Write the batch's reduced rows, commit it, compact on schedule."""
        newest(rows, self.order_by).write.mode("overwrite").parquet(self.log.part("delta", batch))
        self.log.commit(batch, units)
        if batch % self.compact_every == 0:
            self.current(batch).write.mode("overwrite").parquet(self.log.part("base", batch))


def upsert_pulls(spark: SparkSession, data_dir: str, root: str, compact_every: int = 16) -> DataFrame:
    """Merge every pull of ``quake_feed`` not merged yet and return the current
    catalogue.  All pending pulls are one batch of one distributed job."""
    feed = read_table(spark, data_dir, "quake_feed")
    folder, todo = pending(spark, root, pull_units(feed))
    store = Catalogue(spark, folder, compact_every)
    if not todo.isEmpty():
        rows = feed.join(todo.select(F.col("unit").alias("fetch_id")), "fetch_id", "left_semi")
        store.merge(store.log.last_batch() + 1, version_rows(rows), todo)
    current = store.current()
    if current is None:
        return version_rows(feed).limit(0).select(*CATALOGUE_COLUMNS)
    return current.select(*CATALOGUE_COLUMNS)


def history(rows: DataFrame) -> DataFrame:
    """Every id's revisions with the time from when to when the catalogue held
    them; ``rows`` as from ``version_rows``.

    What arrived at one instant is reduced first, so an id has at most one row
    per delivery.  The catalogue then holds the newest version delivered so far;
    a period starts where its values change.
    """
    values = [c for c in CATALOGUE_COLUMNS if c not in ("id", "fetch_id")]
    version = F.struct(F.struct(*VERSION_ORDER).alias("rank"), F.struct(*values).alias("values"))
    arrived = rows.groupBy("id", "fetched_at").agg(F.max(version).alias("version"))
    in_time = Window.partitionBy("id").orderBy("fetched_at")
    held = arrived.select("id", "fetched_at", F.max("version").over(in_time)["values"].alias("now"))
    before = F.lag("now").over(in_time)
    starts = held.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.col("now"))).where("starts")
    until = F.lead("fetched_at").over(in_time)
    return starts.select("id", "now.*", F.col("fetched_at").alias("valid_from"), until.alias("valid_to"))


def source_window(
    catalogue: DataFrame,
    start: str | None,
    end: str | None,
    min_magnitude: float,
    limit: int | None,
    oldest_first: bool = True,
) -> DataFrame:
    """What the event service returns for a request window: current events in
    [start, end] with magnitude >= min_magnitude, oldest first, capped."""
    cond = F.col("magnitude") >= F.lit(min_magnitude)
    if start is not None:
        cond = cond & (F.col("time") >= F.to_timestamp(F.lit(start)))
    if end is not None:
        cond = cond & (F.col("time") <= F.to_timestamp(F.lit(end)))
    out = catalogue.where(cond)
    if oldest_first:
        out = out.orderBy("time", "id")
    return out.limit(limit) if limit is not None else out


# SQL twins (DuckDB) for tests: the newest version per id, recomputed at once.
CURRENT_CATALOGUE_CTE = """
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, epoch_ms(q.properties.updated) AS updated,
           row_number() OVER (PARTITION BY f.id
                              ORDER BY q.properties.updated DESC, f.fetched_at DESC, f.fetch_id DESC, f.pos DESC) AS rn
    FROM flat f JOIN (SELECT DISTINCT fetch_id, pos, properties FROM quake_feed) q USING (fetch_id, pos))
  WHERE rn = 1)"""
_COLUMNS_SQL = "id, time, updated, place, magnitude, mag_type, felt, tsunami, sig, status, latitude, longitude, depth, fetch_id"
CATALOGUE_SQL = with_sql(FLAT_EVENTS_SQL, CURRENT_CATALOGUE_CTE) + f"SELECT {_COLUMNS_SQL} FROM cur"
SOURCE_WINDOW_FULL_SQL = with_sql(FLAT_EVENTS_SQL, CURRENT_CATALOGUE_CTE) + f"""
SELECT {_COLUMNS_SQL} FROM cur
WHERE time >= TIMESTAMP '2018-01-01 00:00:00' AND time <= TIMESTAMP '2025-12-31 00:00:00' AND magnitude >= 2.5
ORDER BY time, id LIMIT 20000"""

# The catalogue as of every delivery of an id, then its changes.
_VALUES_SQL = "time, updated, place, magnitude, mag_type, felt, tsunami, sig, status, latitude, longitude, depth"
HISTORY_SQL = with_sql(FLAT_EVENTS_SQL) + f"""
, versions AS (
  SELECT f.*, epoch_ms(q.properties.updated) AS updated
  FROM flat f JOIN (SELECT DISTINCT fetch_id, pos, properties FROM quake_feed) q USING (fetch_id, pos)),
seen_at AS (SELECT DISTINCT id, fetched_at AS seen FROM versions),
held AS (
  SELECT s.id, s.seen, v.* EXCLUDE (id),
         row_number() OVER (PARTITION BY s.id, s.seen
                            ORDER BY v.updated DESC NULLS LAST, v.fetched_at DESC, v.fetch_id DESC, v.pos DESC) AS rn
  FROM seen_at s JOIN versions v ON v.id = s.id AND v.fetched_at <= s.seen),
lined AS (SELECT id, seen, {_VALUES_SQL}, row({_VALUES_SQL}) AS vals FROM held WHERE rn = 1),
changes AS (SELECT *, row_number() OVER w = 1 OR lag(vals) OVER w IS DISTINCT FROM vals AS starts
            FROM lined WINDOW w AS (PARTITION BY id ORDER BY seen))
SELECT id, {_VALUES_SQL}, seen AS valid_from, lead(seen) OVER (PARTITION BY id ORDER BY seen) AS valid_to
FROM changes WHERE starts"""
