"""Small stored summaries that answer later questions without the events.

A summary per day and region holds the number of events, a sketch of their ids and
sketches of magnitude and depth; one per month of deliveries holds a sketch of the
ids.  Sketches of any days or months merge into one of the same bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sources.feed import dashboard_events

#: Values a quantile sketch holds per level: ranks are off by about 0.4 %.
KLL_K = 800
#: log2 of the entries of a distinct-count sketch: counts are off by about 0.8 %.
LG_K = 14
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def day_summaries(feed: DataFrame) -> DataFrame:
    """One row per calendar day and region of the dashboard's events with a time."""
    # The dashboard's id is the list of associated ids; here the feature's own counts.
    own_id = F.col("properties").withField("ids", F.col("feature_id"))
    events = dashboard_events(feed.withColumn("properties", own_id)).where("time is not null")
    return events.groupBy(F.to_date("time").alias("day"), "region").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("id", LG_K).alias("ids"),
        *[F.kll_sketch_agg_double(c, KLL_K).alias(c) for c in ("magnitude", "depth")],
    )


def period_quartiles(days: DataFrame, filters: DataFrame) -> DataFrame:
    """For each filter's dates and regions: events, distinct events, and quartiles of
    magnitude and depth, all from ``days`` as ``day_summaries`` gives them."""
    wanted = filters.select("filter_id", "date_from", "date_to", F.explode(F.array_distinct("regions")).alias("region"))
    chosen = wanted.join(days, "region").where(F.col("day").between(F.col("date_from"), F.col("date_to")))
    merged = chosen.groupBy("filter_id").agg(
        F.sum("events").alias("events"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("distinct_events"),
        *[F.kll_merge_agg_double(c, KLL_K).alias(c) for c in ("magnitude", "depth")],
    )
    zero = F.lit(0).cast("bigint")
    quartiles = [
        F.when(F.kll_sketch_get_n_double(c) > 0, F.kll_sketch_get_quantile_double(c, F.lit(p))).alias(f"{c}_{name}")
        for c in ("magnitude", "depth")
        for name, p in QUARTILES.items()
    ]
    return filters.select("filter_id").join(merged, "filter_id", "left").select(
        "filter_id", F.coalesce("events", zero).alias("events"), F.coalesce("distinct_events", zero).alias("distinct_events"), *quartiles
    )


def month_summaries(feed: DataFrame) -> DataFrame:
    """One row per calendar month with deliveries: a sketch of the delivered ids."""
    month = F.trunc("fetched_at", "month").alias("month")
    return feed.groupBy(month).agg(F.theta_sketch_agg("feature_id", LG_K).alias("ids"))


def delivery_overlap(months: DataFrame) -> DataFrame:
    """Distinct ids that every two months share, each month with itself included."""
    last = months.agg(F.max("month").alias("last")).withColumn("_one", F.lit(1))
    # Every month is listed with those after it, so the pairs meet by an equal month.
    first = months.withColumn("_one", F.lit(1)).join(F.broadcast(last), "_one")
    first = first.select(F.col("month").alias("month_a"), F.col("ids").alias("ids_a"), F.explode(F.expr("sequence(month, last, interval 1 month)")).alias("month"))
    shared = F.theta_sketch_estimate(F.theta_intersection("ids_a", "ids"))
    return first.join(months, "month").select("month_a", F.col("month").alias("month_b"), shared.alias("shared_events"))
