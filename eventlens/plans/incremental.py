"""Daily rollup kept current as pulls land, equal to a full recompute.

The full treatment is not a plain fold over pulls: the first delivered row of
an id wins, later rows of that id are dropped, and missing ``sig`` values take
the median of all rows kept so far.  The stored state therefore holds the
parts that do fold:

* ``firsts``: the first timed row of every id.  A pull that lands late may hold an
  earlier row than the one kept; it then takes its place (``eventlens.plans.firsts``);
* ``sig``: counts of known ``sig`` values among first rows that have every required
  value, from which the exact median is recomputed;
* ``days``: per calendar day and magnitude, sums and counts of first rows that pass
  the range rules, with known and missing ``sig`` kept apart.

The last two hold what each batch changed, with a replaced row taken off again, and
name the pull that changed it.  So they add up to the rollup over exactly the pulls
folded in, in whatever order those landed, also in the middle of a batch.  After each
batch the daily table is rebuilt from them (tables of the calendar's size, not of the
events') and stored as the batch's snapshot, then the batch is committed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import utc_day
from eventlens.operators.treat import RANGE_RULE, REQUIRED
from eventlens.plans.batches import BatchLog, pending, pull_units
from eventlens.plans.firsts import FirstRows
from eventlens.sources.feed import flat_events, read_table

INGEST_ORDER = ["fetched_at", "fetch_id", "pos"]
DAILY_COLUMNS = [
    "date",
    "quake_count",
    "avg_magnitude",
    "max_magnitude",
    "avg_depth",
    "tsunami_count",
    "total_felt",
    "avg_sig",
]


def _total(value: F.Column | str) -> F.Column:
    """Sum over the rows that came in less those that went."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value * F.col("sign"))


def _day_partials(changes: DataFrame) -> DataFrame:
    """By magnitude, so that the maximum survives when a row goes."""
    kept = changes.dropna(subset=REQUIRED).where(F.expr(RANGE_RULE))
    zero = F.lit(0).cast("long")
    return kept.groupBy(utc_day("time").alias("date"), "magnitude", "by").agg(
        F.sum("sign").alias("rows"),
        _total(F.col("id").isNotNull().cast("int")).alias("ids"),
        _total("depth").alias("sum_depth"),
        _total(F.coalesce(F.col("tsunami"), F.lit(0))).cast("long").alias("tsunami"),
        _total(F.coalesce(F.col("felt").cast("long"), zero)).alias("felt"),
        F.coalesce(_total(F.col("sig").cast("double")), F.lit(0.0)).alias("sum_sig"),
        _total(F.col("sig").isNotNull().cast("int")).alias("n_sig"),
    )


def _sig_counts(changes: DataFrame) -> DataFrame:
    kept = changes.dropna(subset=REQUIRED).where(F.col("sig").isNotNull())
    return kept.groupBy("sig", "by").agg(F.sum("sign").alias("c"))


def median_from_counts(counts: DataFrame) -> DataFrame:
    """One row (possibly null) with the exact median of a value-count table.

    The table has one row per distinct ``sig`` value, a bounded integer range."""
    merged = counts.groupBy("sig").agg(F.sum("c").alias("c"))
    w = Window.orderBy("sig")
    ranked = merged.select(
        "sig",
        (F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1).alias("last"),
        F.sum("c").over(Window.partitionBy()).alias("n"),
    )
    lo = F.floor((F.col("n") - 1) / 2)
    hi = F.ceil((F.col("n") - 1) / 2)
    picked = ranked.agg(
        F.min(F.when(F.col("last") >= lo, F.col("sig"))).alias("_lo"),
        F.min(F.when(F.col("last") >= hi, F.col("sig"))).alias("_hi"),
    )
    return picked.select(((F.col("_lo") + F.col("_hi")) / 2.0).alias("m"))


def daily_from_partials(partials: DataFrame, median: DataFrame) -> DataFrame:
    sums = ["rows", "ids", "sum_depth", "tsunami", "felt", "sum_sig", "n_sig"]
    held = partials.groupBy("date", "magnitude").agg(*[F.sum(c).alias(c) for c in sums]).where("rows > 0")
    days = held.groupBy("date").agg(
        *[F.sum(c).alias(c) for c in sums], F.sum(F.col("magnitude") * F.col("rows")).alias("sum_mag"), F.max("magnitude").alias("max_mag")
    )
    # The median is one row: broadcast it to every day.
    joined = days.withColumn("_one", F.lit(1)).join(F.broadcast(median.withColumn("_one", F.lit(1))), "_one", "left")
    sig_total = F.coalesce(F.col("sum_sig"), F.lit(0.0)) + F.col("m") * (F.col("rows") - F.col("n_sig"))
    avg_sig = F.when(F.col("m").isNotNull(), sig_total / F.col("rows")).otherwise(
        F.try_divide(F.col("sum_sig"), F.col("n_sig"))
    )
    return joined.select(
        "date",
        F.col("ids").cast("long").alias("quake_count"),
        (F.col("sum_mag") / F.col("rows")).alias("avg_magnitude"),
        F.col("max_mag").alias("max_magnitude"),
        (F.col("sum_depth") / F.col("rows")).alias("avg_depth"),
        F.col("tsunami").cast("long").alias("tsunami_count"),
        F.col("felt").cast("long").alias("total_felt"),
        avg_sig.alias("avg_sig"),
    )


class IncrementalRollup:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.firsts = FirstRows(self.log, INGEST_ORDER)

    def table(self, upto: int | None = None) -> DataFrame | None:
        """The stored daily table after committed batch ``upto`` (default: last)."""
        upto = self.log.last_batch() if upto is None else upto
        return self.log.read("daily", upto, upto - 1)

    def table_after(self, batch: int, fetched_at: datetime, fetch_id: int) -> DataFrame:
        """The daily table as it stands after the batch's pulls up to this one, in
        ingestion order."""
        when, pull = F.col("by.fetched_at"), F.col("by.fetch_id")
        reached = (when < F.lit(fetched_at)) | ((when == F.lit(fetched_at)) & (pull <= fetch_id))
        parts = [self.log.read(n, batch, keep_batch=True).where((F.col("batch") < batch) | reached) for n in ("days", "sig")]
        return daily_from_partials(parts[0], median_from_counts(parts[1]))

    def apply(self, batch: int, rows: DataFrame, units: DataFrame) -> None:
        timed = rows.where(F.col("time").isNotNull())
        changes = self.firsts.fold(batch, timed)
        _sig_counts(changes).write.mode("overwrite").parquet(self.log.part("sig", batch))
        _day_partials(changes).write.mode("overwrite").parquet(self.log.part("days", batch))
        days, sig = (self.log.read(name, batch) for name in ("days", "sig"))
        daily = daily_from_partials(days, median_from_counts(sig)).orderBy("date")
        daily.write.mode("overwrite").parquet(self.log.part("daily", batch))
        self.log.commit(batch, units)


def rollup_pulls(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Fold every pull not processed yet into the stored daily table and return
    it.  All pending pulls are one batch of one distributed job; they may be older
    than those folded in before."""
    feed = read_table(spark, data_dir, "quake_feed")
    folder, todo = pending(spark, root, pull_units(feed))
    store = IncrementalRollup(spark, folder)
    if not todo.isEmpty():
        rows = feed.join(todo.select(F.col("unit").alias("fetch_id")), "fetch_id", "left_semi")
        store.apply(store.log.last_batch() + 1, flat_events(rows), todo)
    table = store.table()
    if table is None:
        return spark.createDataFrame(
            [],
            "date DATE, quake_count BIGINT, avg_magnitude DOUBLE, max_magnitude DOUBLE, avg_depth DOUBLE, "
            "tsunami_count BIGINT, total_felt BIGINT, avg_sig DOUBLE",
        )
    return table.select(*DAILY_COLUMNS)
