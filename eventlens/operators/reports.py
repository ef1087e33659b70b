"""Reports over the whole catalogue: seismic hazard per region, how automatic
figures hold up on review, and event counts with every subtotal."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.columns import mag_class, nan_to_null, region
from eventlens.functions.stats import quantiles
from eventlens.operators.treat import TREAT_STEPS_SQL
from eventlens.session import checkpointed
from eventlens.sources.catalogue import CURRENT_CATALOGUE_CTE
from eventlens.sources.feed import FLAT_EVENTS_SQL, with_sql


def magnitude_frequency(treated: DataFrame, strong: float = 6.0) -> DataFrame:
    """Per region: magnitude from which its catalogue is complete, Gutenberg-Richter
    b-value above it, and events of magnitude ``strong`` to expect per year.

    The catalogue counts as complete from the step of a tenth with the most events
    on, the highest among equals.  One pass reduces the events to a row per region and step.
    """
    m, guess = F.col("magnitude"), F.floor(F.col("magnitude") * 10)
    # The product may round to the wrong side of a step's edge.
    step = F.when(guess / 10 > m, guess - 1).when((guess + 1) / 10 <= m, guess + 1).otherwise(guess)
    steps = checkpointed(
        treated.groupBy(region("place").alias("region"), step.alias("step")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(m).alias("total"), F.max(m).alias("most"), F.min("time").alias("first"), F.max("time").alias("last")
        )
    )
    peak = steps.groupBy("region").agg(F.max(F.struct("n", "step"))["step"].alias("peak"), F.sum("n").alias("events"))
    above = steps.join(peak, "region").where("step >= peak").groupBy("region", "events", (F.col("peak") / 10).alias("completeness"))
    found = above.agg(F.sum("n").alias("complete_events"), F.sum("total").alias("total"), F.max("most").alias("most"))
    years = steps.agg(((F.unix_micros(F.max("last")) - F.unix_micros(F.min("first"))) / (365.25 * 86_400e6)).alias("years"))
    c, n = F.col("completeness"), F.col("complete_events")
    b = F.when(F.col("most") > c, math.log10(math.e) / (F.col("total") / n - c))
    # One row: the length of the catalogue.
    found = found.withColumn("b_value", b).withColumn("_one", F.lit(1)).join(F.broadcast(years.withColumn("_one", F.lit(1))), "_one")
    due = F.try_divide(n * F.pow(F.lit(10.0), -F.col("b_value") * (strong - c)), F.col("years"))
    return found.select("region", "events", "completeness", "complete_events", "b_value", due.alias("strong_per_year"))


def review_report(feed: DataFrame) -> DataFrame:
    """Per network of the newest version: events, deleted and reviewed ones, and how
    far the first automatic magnitude was from the reviewed one.  ``reviewed`` events
    have a reviewed newest version and were delivered as automatic before or after."""
    p, arrival = F.col("properties"), F.struct("fetched_at", "fetch_id", "pos")
    magnitude = nan_to_null(p["mag"])
    newest = F.struct(p["net"].alias("net"), p["status"].alias("status"), p["time"].alias("time"), magnitude.alias("magnitude"))
    automatic, by_hand = p["status"] == "automatic", p["status"] == "reviewed"
    events = feed.groupBy("feature_id").agg(
        F.max_by(newest, F.struct(p["updated"], arrival)).alias("final"),
        F.min_by(F.struct(magnitude.alias("magnitude")), F.when(automatic, arrival)).alias("first"),
        F.coalesce(F.bool_or(automatic), F.lit(False)).alias("was_automatic"),
        F.min(F.when(by_hand, p["updated"])).alias("reviewed_at"),
    )
    status = F.col("final.status")
    events = events.select(
        F.struct("final.net").alias("net"),  # in a struct, a null network joins like any other
        (F.coalesce(status == "deleted", F.lit(False))).alias("deleted"),
        (F.coalesce(status == "reviewed", F.lit(False)) & F.col("was_automatic")).alias("reviewed"),
        F.col("first.magnitude").alias("before"), F.col("final.magnitude").alias("after"),
        ((F.col("reviewed_at") - F.col("final.time")) / 3.6e6).alias("hours"),
    )
    events = checkpointed(events)
    both = F.col("reviewed") & F.col("before").isNotNull() & F.col("after").isNotNull()
    before, after = F.when(both, F.col("before")), F.when(both, F.col("after"))
    counts = events.groupBy("net").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("deleted").alias("deleted"), F.count_if("reviewed").alias("reviewed"),
        F.avg(before).alias("mean_automatic"), F.avg(after).alias("mean_final"), F.avg(F.abs(before - after)).alias("mean_abs_shift"),
        F.count_if(mag_class(before) != mag_class(after)).alias("class_changes"),
    )
    waits = quantiles(events.where("reviewed"), "hours", {"median_review_hours": 0.5}, keys=["net"]).drop("n")
    return counts.join(waits, "net", "left").select(F.col("net.net").alias("net"), *[c for c in (*counts.columns, "median_review_hours") if c != "net"])


def activity_cube(catalogue: DataFrame) -> DataFrame:
    """Events, strongest magnitude and tsunamis by region, month and magnitude class,
    with all subtotals.  The events are read once: the subtotals come from the
    finest groups.  A flag tells a total from a group whose value is null."""
    names = {"region": "all_regions", "month": "all_months", "mag_class": "all_classes"}
    month = F.trunc("time", "month").alias("month")
    finest = catalogue.groupBy(region("place").alias("region"), month, mag_class("magnitude").alias("mag_class")).agg(
        F.count(F.lit(1)).alias("events"), F.max("magnitude").alias("max_magnitude"), F.coalesce(F.sum("tsunami"), F.lit(0)).alias("tsunamis")
    )
    totals = finest.cube(*names).agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in names.items()],
        F.sum("events").alias("events"), F.max("max_magnitude").alias("max_magnitude"), F.sum("tsunamis").cast("bigint").alias("tsunamis"),
    )
    # Without events there is no total either.
    return totals.where("events > 0")


# SQL twins (DuckDB) for tests.
MAGNITUDE_FREQUENCY_SQL = with_sql(FLAT_EVENTS_SQL, TREAT_STEPS_SQL) + """
, e AS (
  SELECT *, string_split(place, ', ')[-1] AS region,
         (SELECT max(k) FROM range(0, 200) r(k) WHERE k / 10 <= magnitude) AS step FROM treated),
peaks AS (SELECT region, first(step ORDER BY n DESC, step DESC) AS peak, sum(n) AS events
          FROM (SELECT region, step, count(*) AS n FROM e GROUP BY ALL) GROUP BY region),
f AS (
  SELECT region, first(events) AS events, first(peak) / 10 AS completeness, count(*) AS complete_events,
         CASE WHEN max(magnitude) > first(peak) / 10 THEN log10(exp(1)) / (avg(magnitude) - first(peak) / 10) END AS b_value
  FROM e JOIN peaks USING (region) WHERE step >= peak GROUP BY region)
SELECT *, complete_events * pow(10, -b_value * (6 - completeness))
          / (SELECT nullif((epoch_us(max(time)) - epoch_us(min(time))) / (365.25 * 86400e6), 0) FROM e) AS strong_per_year
FROM f"""

_CLASS = "CASE WHEN {0} < 3 THEN 'Micro' WHEN {0} < 4 THEN 'Pequeno' WHEN {0} < 5 THEN 'Moderado' WHEN {0} < 6 THEN 'Grande' WHEN {0} < 7 THEN 'Muito grande' WHEN {0} >= 7 THEN 'Terrível' END"

REVIEW_REPORT_SQL = with_sql(FLAT_EVENTS_SQL, CURRENT_CATALOGUE_CTE) + f"""
, nets AS (
  SELECT feature_id AS id, first(properties.net ORDER BY properties.updated DESC, fetched_at DESC, fetch_id DESC, pos DESC) AS net,
         min(properties.updated) FILTER (WHERE properties.status = 'reviewed') AS reviewed_at
  FROM quake_feed GROUP BY ALL),
first_automatic AS (
  SELECT DISTINCT ON (id) id, magnitude AS m FROM flat WHERE status = 'automatic' ORDER BY id, fetched_at, fetch_id, pos),
e AS (
  SELECT n.net, c.status, c.magnitude AS f, a.m, coalesce(c.status = 'reviewed', false) AND a.id IS NOT NULL AS reviewed,
         (n.reviewed_at - epoch_ms(c.time)) / 3.6e6 AS hours
  FROM cur c JOIN nets n USING (id) LEFT JOIN first_automatic a USING (id))
SELECT net, count(*) AS events, count(*) FILTER (WHERE status = 'deleted') AS deleted, count(*) FILTER (WHERE reviewed) AS reviewed,
       avg(m) FILTER (WHERE reviewed AND f IS NOT NULL) AS mean_automatic, avg(f) FILTER (WHERE reviewed AND m IS NOT NULL) AS mean_final,
       avg(abs(f - m)) FILTER (WHERE reviewed) AS mean_abs_shift,
       count(*) FILTER (WHERE reviewed AND {_CLASS.format('f')} <> {_CLASS.format('m')}) AS class_changes,
       median(hours) FILTER (WHERE reviewed) AS median_review_hours
FROM e GROUP BY net"""

ACTIVITY_CUBE_SQL = with_sql(FLAT_EVENTS_SQL, CURRENT_CATALOGUE_CTE) + f"""
, e AS (
  SELECT string_split(coalesce(place, 'Desconhecido'), ', ')[-1] AS region, CAST(date_trunc('month', time) AS DATE) AS month,
         {_CLASS.format('magnitude')} AS mag_class, magnitude, tsunami FROM cur)
SELECT region, month, mag_class, grouping(region) = 1 AS all_regions, grouping(month) = 1 AS all_months,
       grouping(mag_class) = 1 AS all_classes, count(*) AS events, max(magnitude) AS max_magnitude,
       coalesce(sum(tsunami), 0) AS tsunamis
FROM e GROUP BY CUBE (region, month, mag_class) HAVING count(*) > 0"""
