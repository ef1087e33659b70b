"""Structured Streaming jobs over landed newline-delimited feature documents.

The source is a folder of landed line files (the ``feed_lines`` layout: file
name, line number, landing time, body) read with a fixed schema.  Spark's
checkpoint gives every micro-batch a stable id and replays an unfinished batch
with the same rows; the batch handlers below write only under that id and
overwrite on replay, and they commit the batch last, so a stop at any point
and a restart give the same final tables.

* ``daily_distinct``: per-day rollup of events counted once per id, the first
  valid timed line of an id (in landing order) deciding its values.  Each batch
  rewrites only the days it changed; readers keep the latest row per day.
* ``swarms``: bursts of activity per region over the same events, also maintained
  day by day, so that late events extend or join them.
* ``latest_versions``: current catalogue of the newest line per id, merged
  batch by batch in a keyed store.
* ``closed_days``: per-day counts emitted once the event-time watermark closes
  a day; lines later than the watermark are dropped by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import region, utc_day
from eventlens.plans.batches import BatchLog
from eventlens.plans.firsts import FirstRows
from eventlens.schema import FEED_LINES
from eventlens.sources.catalogue import Catalogue
from eventlens.sources.lines import classify, valid_events
from eventlens.sources.lines import store as store_lines

LINE_ORDER = ["landed_at", "file_name", "line_no"]
DAILY_COLUMNS = ["day", "quake_count", "avg_magnitude", "max_magnitude", "avg_depth", "tsunami_count"]
LATEST_COLUMNS = [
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
    "landed_at",
]


def line_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of landed lines with the fixed line schema from ``source_dir``, a
    folder or a pattern.  An error if nothing matches it."""
    spark.read.schema(FEED_LINES).parquet(source_dir)
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _unit(spark: SparkSession, batch_id: int) -> DataFrame:
    """A micro-batch as the one unit of its commit."""
    return spark.range(batch_id, batch_id + 1).select(F.col("id").alias("unit"), F.lit(0).cast("bigint").alias("fingerprint"))


class DistinctEvents:
    """Tables of events counted once per id, maintained from micro-batches.

    Of an id, the first valid line with a time counts, in landing order.  A subclass
    keeps its own table from what each batch changes."""

    #: Values of an event that the table is made of.
    values: list[str]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.firsts = FirstRows(self.log, LINE_ORDER)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = batch_id + 1
        events, _ = store_lines(self.spark, batch_df, self.log.part("lines", batch))
        timed = events.where(F.col("time").isNotNull()).withColumn("region", region("place"))
        changes = self.firsts.fold(batch, timed.select("id", *self.values, *LINE_ORDER))
        self.update(batch, changes.withColumn("day", utc_day("time")))
        self.log.commit(batch, _unit(self.spark, batch_id))

    def update(self, batch: int, changes: DataFrame) -> None:
        raise NotImplementedError

    def _changed_days(self, batch: int, name: str) -> tuple[DataFrame, DataFrame]:
        """The days that the batch changed, and all their rows in the table ``name``."""
        days = self.log.read(name, batch, batch - 1).select("day").distinct()
        return days, self.log.read(name, batch).join(days, "day", "left_semi")

    def _latest(self, name: str, upto: int) -> DataFrame | None:
        """Every day's rows from the last batch that wrote the day."""
        rows = self.log.read(name, upto, keep_batch=True)
        if rows is None:
            return None
        last = rows.groupBy("day").agg(F.max("batch").alias("batch"))
        return rows.join(last, ["day", "batch"]).drop("batch")


class DailyDistinct(DistinctEvents):
    """Per-day rollup: counts and sums by day and magnitude add up to it."""

    values = ["time", "magnitude", "depth", "tsunami"]

    def update(self, batch: int, changes: DataFrame) -> None:
        sign = F.col("sign")
        sums = changes.groupBy("day", "magnitude").agg(
            F.sum("sign").alias("n"),
            F.coalesce(F.sum(F.col("depth") * sign), F.lit(0.0)).alias("depth"),
            F.sum(F.col("depth").isNotNull().cast("int") * sign).alias("depths"),
            F.coalesce(F.sum(F.col("tsunami") * sign), F.lit(0)).alias("tsunami"),
        )
        sums.write.mode("overwrite").parquet(self.log.part("sums", batch))
        days, rows = self._changed_days(batch, "sums")
        held = rows.groupBy("day", "magnitude").agg(*[F.sum(c).alias(c) for c in ("n", "depth", "depths", "tsunami")]).where("n > 0")
        known = F.when(F.col("magnitude").isNotNull(), F.col("n"))
        table = held.groupBy("day").agg(
            F.sum("n").alias("quake_count"),
            F.try_divide(F.sum(F.col("magnitude") * F.col("n")), F.sum(known)).alias("avg_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            F.try_divide(F.sum("depth"), F.sum("depths")).alias("avg_depth"),
            F.sum("tsunami").alias("tsunami_count"),
        )
        # A day that lost its last event is written without values.
        days.join(table, "day", "left").write.mode("overwrite").parquet(self.log.part("daily", batch))

    def table(self) -> DataFrame | None:
        """The latest row of every day that holds at least one event."""
        rows = self._latest("daily", self.log.last_batch())
        return None if rows is None else rows.where("quake_count > 0").select(*DAILY_COLUMNS)


class Swarms(DistinctEvents):
    """Each region's bursts of events that follow each other within ``HOURS`` hours.

    A batch finds the pieces of swarms anew in the days that it changed, however
    late their events landed.  Pieces are few: one a day or as many as quiet hours
    allow.  Joined across days and stored, they are the current swarms."""

    HOURS = 6
    values = ["time", "region", "magnitude"]

    def update(self, batch: int, changes: DataFrame) -> None:
        counts = changes.groupBy("day", "region", "time", "magnitude").agg(F.sum("sign").alias("n"))
        # In order of the day, so that other days' row groups are skipped.
        counts.sortWithinPartitions("day").write.mode("overwrite").parquet(self.log.part("instants", batch))
        days, rows = self._changed_days(batch, "instants")
        held = rows.groupBy("day", "region", "time", "magnitude").agg(F.sum("n").alias("n")).where("n > 0")
        # A session ends before its gap does; exactly HOURS hours still belong together.
        session = F.session_window("time", f"{self.HOURS} hours 1 microsecond")
        pieces = held.groupBy("day", "region", session).agg(
            F.min("time").alias("swarm_start"), F.max("time").alias("swarm_end"), F.sum("n").alias("events"), F.max("magnitude").alias("max_magnitude")
        )
        days.join(pieces.drop("session_window"), "day", "left").write.mode("overwrite").parquet(self.log.part("pieces", batch))
        self._joined(batch).write.mode("overwrite").parquet(self.log.part("swarms", batch))

    def _joined(self, batch: int) -> DataFrame:
        pieces = self._latest("pieces", batch).where("events > 0")
        in_time = Window.partitionBy("region").orderBy("swarm_start")
        quiet = F.unix_micros("swarm_start") - F.unix_micros(F.lag("swarm_end").over(in_time))
        begins = F.coalesce(quiet > self.HOURS * 3_600_000_000, F.lit(True)).cast("int")
        numbered = pieces.withColumn("begins", begins).withColumn("swarm", F.sum("begins").over(in_time))
        return numbered.groupBy("region", "swarm").agg(
            F.min("swarm_start").alias("swarm_start"), F.max("swarm_end").alias("swarm_end"), F.sum("events").alias("events"), F.max("max_magnitude").alias("max_magnitude")
        ).drop("swarm")

    def table(self) -> DataFrame | None:
        last = self.log.last_batch()
        return self.log.read("swarms", last, last - 1)


def _follow(spark: SparkSession, source_dir: str, root: str, store: DistinctEvents, max_files_per_trigger: int | None, empty: str) -> DataFrame:
    stream = line_stream(spark, source_dir, max_files_per_trigger)
    _run(stream, store.handle, f"{root}/checkpoint")
    table = store.table()
    return spark.createDataFrame([], empty) if table is None else table


def daily_distinct(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the per-day distinct-event stream; return the table."""
    empty = "day DATE, quake_count BIGINT, avg_magnitude DOUBLE, max_magnitude DOUBLE, avg_depth DOUBLE, tsunami_count BIGINT"
    return _follow(spark, source_dir, root, DailyDistinct(spark, root), max_files_per_trigger, empty)


def swarms(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the swarm stream; return the current swarms."""
    empty = "region STRING, swarm_start TIMESTAMP, swarm_end TIMESTAMP, events BIGINT, max_magnitude DOUBLE"
    return _follow(spark, source_dir, root, Swarms(spark, root), max_files_per_trigger, empty)


def latest_versions(
    spark: SparkSession,
    source_dir: str,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run (or resume) the streaming upsert of the newest line per id."""
    order = ["_has_updated", "updated", *LINE_ORDER]
    keyed = Catalogue(spark, root, order_by=order)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        events, _ = store_lines(spark, batch_df, keyed.log.part("lines", batch_id + 1), extra=("updated",))
        events = events.withColumn("updated", F.timestamp_millis("updated"))
        rows = events.withColumn("_has_updated", F.col("updated").isNotNull())
        keyed.merge(batch_id + 1, rows.select("id", *[c for c in rows.columns if c != "id"]), _unit(spark, batch_id))

    stream = line_stream(spark, source_dir, max_files_per_trigger)
    _run(stream, handle, f"{root}/checkpoint")
    current = keyed.current()
    if current is None:
        return spark.createDataFrame(
            [],
            "id STRING, time TIMESTAMP, updated TIMESTAMP, place STRING, magnitude DOUBLE, mag_type STRING, "
            "felt INT, tsunami INT, sig INT, status STRING, latitude DOUBLE, longitude DOUBLE, depth DOUBLE, "
            "landed_at TIMESTAMP",
        )
    return current.select(*LATEST_COLUMNS)


def closed_days(
    spark: SparkSession,
    source_dir: str,
    root: str,
    delay: str = "2 days",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-day distinct-event counts, appended once the watermark (latest
    event time minus ``delay``) passes the end of the day; returns the sink."""
    lines = line_stream(spark, source_dir, max_files_per_trigger)
    events = valid_events(classify(lines)).where(F.col("time").isNotNull())
    counts = (
        events.withWatermark("time", delay)
        .dropDuplicatesWithinWatermark(["id"])
        .groupBy(F.window("time", "1 day"))
        .agg(F.count(F.lit(1)).alias("quake_count"))
        .select(F.to_date(F.col("window.start")).alias("day"), "quake_count")
    )
    sink = f"{root}/days"
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.schema("day DATE, quake_count BIGINT").parquet(sink)
    except Exception:
        return spark.createDataFrame([], "day DATE, quake_count BIGINT")
