"""Flat events, treatment and gaps on rows built here, against brute force."""

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import BASE, feature, feed, write_tables
from eventlens import jobs
from eventlens.functions.columns import mag_class, mag_color, region
from eventlens.operators import audit, treat
from eventlens.operators.gaps import with_gaps
from eventlens.sources.feed import dashboard_events, flat_events, read_feed


def test_nan_and_short_coordinates_are_missing(spark):
    rows = [
        feature("a", pos=0, time=BASE, mag=float("nan"), coords=(1.0, 2.0, float("nan"))),
        feature("b", pos=1, time=None, mag=None, coords=None),
        feature("c", pos=2, time=BASE, coords=(1.0, 2.0)),
    ]
    full = {r["id"]: r for r in flat_events(feed(spark, rows)).collect()}
    assert full["a"]["magnitude"] is None and full["a"]["depth"] is None
    assert full["b"]["latitude"] is None and full["b"]["time"] is None
    assert full["c"]["depth"] is None and full["c"]["latitude"] == 2.0
    dash = {r["id"]: r for r in dashboard_events(feed(spark, rows)).collect()}
    assert dash[",c,"]["depth"] == 0.0
    assert dash[",b,"]["depth"] is None
    missing = {r["column"]: r["missing"] for r in audit.missing_profile(flat_events(feed(spark, rows))).collect()}
    assert missing["magnitude"] == 2 and missing["depth"] == 3 and missing["time"] == 1


def test_region_and_classes(spark):
    places = ["1 km N of A, Region X", "Region Y", "", None, "a, b, c", "tail, ", "X , Upper "]
    df = spark.createDataFrame([(p,) for p in places], "place STRING")
    got = [r[0] for r in df.select(region("place")).collect()]
    assert got == ["Region X", "Region Y", "", "Desconhecido", "c", "", "Upper "]
    mags = [None, 2.99, 3.0, 4.0, 5.5, 6.99, 7.0]
    m = spark.createDataFrame([(x,) for x in mags], "m DOUBLE")
    assert [r[0] for r in m.select(mag_class("m")).collect()] == [
        None, "Micro", "Pequeno", "Moderado", "Grande", "Muito grande", "Terrível"
    ]
    assert [r[0] for r in m.select(mag_color("m")).collect()] == [
        None, "blue", "green", "orange", "red", "darkred", "darkred"
    ]


def _brute_gaps(pdf):
    pdf = pdf.sort_values(["time", "fetched_at", "fetch_id", "pos"], na_position="last", kind="mergesort")
    prev = pdf["time"].shift(1)
    hours = (pdf["time"] - prev).dt.total_seconds() / 3600.0
    hours[pdf["time"].isna()] = float("nan")
    return sorted((r.id, None if math.isnan(h) else round(h, 9)) for r, h in zip(pdf.itertuples(), hours))


def test_gaps_equal_a_sorted_diff_with_copies_and_nulls(spark, scratch):
    t = [BASE + dt.timedelta(hours=h) for h in (0, 0.5, 0.5, 30, 30, 72.25)]
    rows = [
        feature("e0", pos=0, time=t[0]),
        feature("e1", pos=1, time=t[1]),
        feature("e1", pos=1, time=t[1]),  # exact copy of the row above
        feature("e2", pos=2, time=t[2]),
        feature("e3", pos=3, time=t[3]),
        feature("e4", fetch_id=2, pos=0, time=t[4]),
        feature("e5", fetch_id=2, pos=1, time=t[5]),
        feature("e6", fetch_id=2, pos=2, time=None),
    ]
    folder = write_tables(spark, scratch, quake_feed=feed(spark, rows))
    events = flat_events(read_feed(spark, folder, identity=True))
    got = sorted((r["id"], None if r["time_diff_hours"] is None else round(r["time_diff_hours"], 9))
                 for r in with_gaps(events, bucket_seconds=3600).collect())
    pdf = events.select("id", "time", "fetched_at", "fetch_id", "pos").toPandas()
    assert got == _brute_gaps(pdf)
    zeros = [g for i, g in got if i in ("e1", "e2")]
    assert sorted(zeros, key=lambda x: (x is None, x)) == [0.0, 0.0, 0.5]


def test_gaps_plan_never_gathers_events_in_one_partition(spark, small):
    plan = jobs.event_gaps(spark, small)._jdf.queryExecution().executedPlan().toString().splitlines()
    for i, line in enumerate(plan):
        if "SinglePartition" in line:
            # Only the table of per-hour maxima may be ordered in one partition.
            assert "functions=[max(time" in plan[i + 1], "\n".join(plan[i - 2 : i + 3])


def test_treatment_keeps_first_delivery_and_imputes_median(spark):
    early = BASE + dt.timedelta(days=1)
    rows = [
        feature("x", fetch_id=1, pos=0, fetched_at=early, time=BASE, mag=3.0, sig=None),
        feature("x", fetch_id=2, pos=0, fetched_at=early + dt.timedelta(days=1), time=BASE, mag=5.0, sig=7),
        feature("y", fetch_id=1, pos=1, fetched_at=early, time=BASE, mag=4.0, sig=10),
        feature("z", fetch_id=1, pos=2, fetched_at=early, time=BASE, mag=4.0, sig=20),
        feature("w", fetch_id=1, pos=3, fetched_at=early, time=BASE, mag=-1.0, sig=1000),
        feature(None, fetch_id=1, pos=4, fetched_at=early, time=BASE, mag=2.0, sig=30),
        feature(None, fetch_id=1, pos=5, fetched_at=early, time=BASE, mag=2.5, sig=40),
    ]
    out = {r["id"]: r for r in treat.treat(flat_events(feed(spark, rows))).collect()}
    assert set(out) == {"x", "y", "z", None}
    assert out["x"]["magnitude"] == 3.0
    # median of sig over x(null), y, z, w, first null id -> 10, 20, 30, 1000 -> 25
    assert out["x"]["sig"] == 25.0
    assert out[None]["magnitude"] == 2.0 and out["y"]["felt"] == 0


def test_filters_pass_exact_regions_and_inclusive_ranges(spark, scratch):
    day = BASE + dt.timedelta(hours=5)
    rows = [
        feature("a", pos=0, time=day, mag=3.0, coords=(0.0, 0.0, 10.0), place="x, North"),
        feature("b", pos=1, time=day, mag=3.0, coords=(0.0, 0.0, 10.0), place="x, north"),
        feature("c", pos=2, time=day, mag=None, coords=(0.0, 0.0, 10.0), place="x, North"),
        feature("d", pos=3, time=day, mag=5.0, coords=(0.0, 0.0, 10.0), place="x, North"),
    ]
    filters = spark.createDataFrame(
        [
            (1, "one", day.date(), day.date(), 3.0, 5.0, 10.0, 10.0, ["North", "North"]),
            (2, "none", day.date(), day.date(), 3.0, 5.0, 10.0, 10.0, []),
            (3, "empty range", day.date(), day.date() - dt.timedelta(days=1), 0.0, 9.0, 0.0, 99.0, ["North"]),
        ],
        "filter_id BIGINT, name STRING, date_from DATE, date_to DATE, mag_min DOUBLE, mag_max DOUBLE, "
        "depth_min DOUBLE, depth_max DOUBLE, regions ARRAY<STRING>",
    )
    folder = write_tables(spark, scratch, quake_feed=feed(spark, rows), view_filters=filters)
    passing = sorted((r["filter_id"], r["id"]) for r in jobs.filter_events(spark, folder).collect())
    assert passing == [(1, ",a,"), (1, ",d,")]
    kpis = {r["filter_id"]: r for r in jobs.saved_filter_kpis(spark, folder).collect()}
    assert kpis[1]["events"] == 2 and kpis[1]["avg_magnitude"] == 4.0
    assert kpis[2]["events"] == 0 and kpis[2]["avg_magnitude"] is None and kpis[2]["tsunamis"] == 0
    assert pd.isna(kpis[3]["max_magnitude"])
    assert spark.read.parquet(f"{folder}/view_filters.parquet").where(F.size("regions") == 0).count() == 1


def test_geojson_documents_null_safe(spark, scratch):
    # A made-up two-feature document: one complete, one with null time, null
    # magnitude and null geometry; written once per line and once pretty-printed.
    doc = (
        '{"type":"FeatureCollection","metadata":{"generated":1,"count":2,"status":200},"features":['
        '{"type":"Feature","id":"aa1","properties":{"time":1704067200000,"mag":2.7,"place":"5 km W of Q, Zed",'
        '"tsunami":1,"sig":50,"ids":",aa1,bb2,"},"geometry":{"type":"Point","coordinates":[-70.5,-33.1,12.0]}},'
        '{"type":"Feature","id":"aa2","properties":{"time":null,"mag":null,"place":null},"geometry":null}]}'
    )
    from eventlens.sources.geojson import read_event_documents

    with open(f"{scratch}/one.json", "w") as fh:
        fh.write(doc + "\n")
    pretty = f"{scratch}/pretty"
    os.makedirs(pretty)
    with open(f"{pretty}/doc.json", "w") as fh:
        fh.write(json.dumps(json.loads(doc), indent=2))
    for path, multi in ((f"{scratch}/one.json", False), (pretty, True)):
        rows = {r["id"]: r for r in read_event_documents(spark, path, multi_line=multi).collect()}
        assert set(rows) == {"aa1", "aa2"}
        a, b = rows["aa1"], rows["aa2"]
        assert (a["latitude"], a["longitude"], a["depth"], a["magnitude"]) == (-33.1, -70.5, 12.0, 2.7)
        assert a["time"] == dt.datetime(2024, 1, 1)
        assert b["time"] is None and b["magnitude"] is None and b["latitude"] is None
    dash = {r["id"]: r for r in read_event_documents(spark, f"{scratch}/one.json", profile="dashboard").collect()}
    assert dash[",aa1,bb2,"]["region"] == "Zed" and dash[None]["region"] == "Desconhecido"
