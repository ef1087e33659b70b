"""Hours since the previous event, in time order, over a whole catalogue.

A window ordered by time without a partition key sends every row to one task.
This operator gets the same answer with work Spark spreads out:

1. Rows at the same instant collapse into one *instant* row holding the first
   row identity in ingestion order (a map-side partial aggregate, so a hot
   instant or a mass of copies costs one row per task).
2. Instants get the previous instant from a window partitioned by hour bucket
   (times come from epoch milliseconds, so a bucket holds at most 3.6 million
   instants), and the first instant of a bucket takes the last instant of the
   previous non-empty bucket.  The bucket table has one row per non-empty hour
   of the period, a size set by the calendar, not by the data volume.
3. Every row joins back to its instant on (keys, time).  The first row of an
   instant gets the instant's gap, every other row at that instant 0.  The join
   is a shuffle join, so adaptive execution splits a skewed instant; rows
   without a time stay out of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import hours_between

BUCKET_SECONDS = 3600

# Unique, deterministic order of delivered rows: ingestion order, then the
# physical row identity that tells exact copies apart.
ROW_IDENTITY = ["src_file", "src_row"]
ROW_ORDER = ["fetched_at", "fetch_id", "pos", *ROW_IDENTITY]


def with_gaps(
    events: DataFrame,
    keys: Sequence[str] = (),
    time_col: str = "time",
    out_col: str = "time_diff_hours",
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out_col``: hours since the preceding row in (time, ingestion
    order) within ``keys``; null for the first row and for null times."""
    keys = list(keys)
    order = [c for c in ROW_ORDER if c in events.columns]
    # The physical identity alone tells rows apart, so only that travels with them.
    identity = ROW_IDENTITY if set(ROW_IDENTITY) <= set(order) else order
    timed = events.where(F.col(time_col).isNotNull())
    inst = (
        timed.groupBy(*keys, time_col)
        .agg(F.min(F.struct(*order)).alias("_first"))
        .withColumn("_first", F.struct(*[F.col("_first")[c].alias(c) for c in identity]))
        .withColumn("_b", F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)))
    )
    w_local = Window.partitionBy(*keys, "_b").orderBy(time_col)
    inst = inst.withColumn("_prev", F.lag(time_col).over(w_local))
    last_in_bucket = inst.groupBy(*keys, "_b").agg(F.max(time_col).alias("_last"))
    w_bucket = Window.partitionBy(*keys).orderBy("_b")
    carry = last_in_bucket.select(*keys, "_b", F.lag("_last").over(w_bucket).alias("_carry"))
    inst = (
        inst.join(carry, [*keys, "_b"])
        .select(
            *keys,
            time_col,
            "_first",
            hours_between(time_col, F.coalesce(F.col("_prev"), F.col("_carry"))).alias("_gap"),
        )
    )
    gap = F.when(F.struct(*identity) == F.col("_first"), F.col("_gap")).otherwise(F.lit(0.0))
    joined = timed.join(inst, [*keys, time_col], "left").withColumn(out_col, gap).select(*events.columns, out_col)
    # Rows without a time would all meet in one task of the join.
    untimed = events.where(F.col(time_col).isNull()).withColumn(out_col, F.lit(None).cast("double"))
    return joined.unionByName(untimed)
