"""Jobs that no single SQL query states, checked by brute force or by the
bounds they promise."""

import datetime as dt
import os
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from eventlens import jobs
from eventlens.sources.feed import raw_dashboard_events, raw_events, read_table
from eventlens.sources.lines import END, classify, valid_events
from eventlens.streaming.landed import closed_days
from test_stores import _landing


def _within_rank(values, got, p, tol=0.01):
    arr = np.sort(np.asarray(values, dtype=float))
    ranks = np.flatnonzero(arr == got)
    target = p * (len(arr) - 1)
    return len(ranks) > 0 and min(abs(r - target) for r in ranks) <= tol * len(arr)


def test_approximate_outliers_and_gap_quartiles_within_rank(spark, small):
    raw = raw_events(spark, small).toPandas()
    for r in jobs.audit_outliers_approx(spark, small).collect():
        vals = raw[r["variable"]].dropna().astype(float).values
        assert _within_rank(vals, r["q1"], 0.25) and _within_rank(vals, r["q3"], 0.75)
        lo, hi = r["q1"] - 1.5 * (r["q3"] - r["q1"]), r["q3"] + 1.5 * (r["q3"] - r["q1"])
        assert r["outliers"] == int(((vals < lo) | (vals > hi)).sum())
    gaps = jobs.event_gaps(spark, small).toPandas()["time_diff_hours"].dropna().values
    stats = {r["statistic"]: r["value"] for r in jobs.gap_stats_approx(spark, small).collect()}
    assert stats["count"] == len(gaps) and abs(stats["mean"] - gaps.mean()) < 1e-9
    for name, p in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
        assert _within_rank(gaps, stats[name], p)


def test_parse_and_quarantine_cover_every_line_once(spark, small):
    valid = jobs.feed_lines_parse(spark, small).select("file_name", "line_no")
    bad = jobs.feed_lines_quarantine(spark, small).select("file_name", "line_no")
    lines = spark.read.parquet(os.path.join(small, "feed_lines.parquet"))
    assert valid.count() + bad.count() == lines.count()
    assert valid.union(bad).distinct().count() == lines.select("file_name", "line_no").distinct().count()
    assert valid.join(bad, ["file_name", "line_no"]).count() == 0


def test_dashboard_source_window_bounds(spark, small):
    out = jobs.src_window_dashboard(spark, small)
    cat = jobs.catalogue_upsert(spark, small)
    assert out.count() <= 10000
    assert out.where((F.col("time") < F.lit(dt.datetime(2023, 1, 1))) | (F.col("magnitude") < 2.5)).count() == 0
    assert out.select("id").distinct().count() == out.count()
    assert out.exceptAll(cat).count() == 0
    expected = cat.where((F.col("time") >= F.lit(dt.datetime(2023, 1, 1))) & (F.col("magnitude") >= 2.5)).count()
    assert out.count() == min(expected, 10000)


def _texts(x, digits):
    """Accepted renderings: the binary value or its shortest decimal text,
    rounded half up or half even (a halfway value may round either way)."""
    q = Decimal(1).scaleb(-digits)
    return {
        str(Decimal(v).quantize(q, rounding=mode))
        for v in (x, repr(x))
        for mode in (ROUND_HALF_UP, ROUND_HALF_EVEN)
    }


def test_map_layer_texts(spark, small):
    dash = raw_dashboard_events(spark, small)
    layer = jobs.map_layer(spark, small).join(dash.select("fetch_id", "pos", "magnitude", "depth", "time", "tsunami"), ["fetch_id", "pos"])
    for r in layer.collect():
        for col, text, digits in (("magnitude", "magnitude_text", 2), ("depth", "depth_text", 1),
                                  ("latitude", "latitude_text", 4), ("longitude", "longitude_text", 4)):
            assert r[text] in _texts(r[col], digits)
        assert r["time_text"] == r["time"].strftime("%d/%m/%Y %H:%M:%S")
        assert r["radius"] == r["magnitude"] / 2
        assert r["tsunami_text"] == ("Sim" if r["tsunami"] == 1 else "Não")


def test_closed_days_count_only_closed_days(spark, small, scratch):
    landing = f"{scratch}/landing"
    all_lines = _landing(spark, small, landing, files=4)
    out = {r["day"]: r["quake_count"] for r in closed_days(spark, f"{landing}/*", f"{scratch}/closed", max_files_per_trigger=1).collect()}
    ev = valid_events(classify(all_lines)).where(F.col("time").isNotNull()).toPandas()
    per_day = ev.drop_duplicates("id").assign(day=ev["time"].dt.date).groupby("day")["id"].nunique()
    last = ev["time"].max().date()
    assert out and all(d < last for d in out)
    assert all(0 < n <= per_day.get(d, 0) for d, n in out.items())


def test_filtering_classified_lines_parses_them_once(spark, small):
    plan = valid_events(classify(read_table(spark, small, "feed_lines")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and plan.count(f',"{END}"]') == 1
