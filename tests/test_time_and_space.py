"""Joins in time and space against every pair, and stored summaries against exact
figures.  All rows but those of the last tests are made up."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from compare import duck
from eventlens import jobs
from eventlens.functions.timeline import points_within, so_far
from eventlens.operators import sequences
from eventlens.operators.sequences import aftershock_sequences


def test_running_totals_over_hours_copies_and_ties(spark):
    rng = random.Random(7)
    times = sorted({rng.randrange(10) * 3_600_000_000 + rng.choice([0, 1, 3_599_999_999]) for _ in range(25)})
    rows = [(k, t, rng.randrange(9), (t, k) if rng.random() < 0.4 else None) for k in "ab" for t in times]
    table = spark.createDataFrame(rows, "k string, at bigint, n int, last struct<at: bigint, k: string>")
    for r in so_far(table, "at", ["k"], sums=["n"], latest=["last"]).collect():
        before = [x for x in rows if x[0] == r["k"] and x[1] < r["at"]]
        assert r["n"] == (sum(x[2] for x in before) if before else None)
        assert r["last"] == max((x[3] for x in before if x[3]), default=None)


def test_points_in_short_and_long_intervals(spark):
    rng = random.Random(8)
    points = [(i, rng.randrange(10**13)) for i in range(60)]
    spans = [(i, s := rng.choice([rng.randrange(10**13), points[i % 60][1]]), s + int(10 ** rng.uniform(0, 13)) - 5) for i in range(80)]
    spans += [(900 + i, p, p) for i, p in points[:5]] + [(990, 5, 4)]
    found = points_within(spark.createDataFrame(points, "p int, at bigint"), spark.createDataFrame(spans, "i int, since bigint, until bigint"), "at", "since", "until")
    expected = sorted((p, i) for p, at in points for i, s, e in spans if s <= at <= e)
    assert sorted((r["p"], r["i"]) for r in found.collect()) == expected


def test_aftershocks_across_the_date_line_and_at_the_poles(spark):
    rng = np.random.default_rng(9)
    n = 900
    where = rng.integers(0, 4, n)
    lat = np.choose(where, [rng.normal(0, 0.4, n), np.clip(rng.normal(89.8, 0.3, n), -90, 90), rng.normal(-60, 0.5, n), rng.uniform(-90, 90, n)])
    lon = np.choose(where, [(rng.normal(180, 0.4, n) + 180) % 360 - 180, rng.uniform(-180, 180, n), rng.normal(-179.9, 0.8, n) % 360 - 180, rng.uniform(-180, 180, n)])
    mag = np.round(rng.exponential(1.1, n) + 2, 1)
    mag[:2] = 13.5, 9.4
    start = dt.datetime(2020, 1, 1)
    times = [start + dt.timedelta(minutes=int(m)) for m in rng.integers(0, 60 * 24 * 900, n)]
    rows = [(f"e{i:04}", times[i], float(mag[i]), float(lat[i]), float(lon[i])) for i in range(n)]
    table = spark.createDataFrame(rows, "id string, time timestamp, magnitude double, latitude double, longitude double")
    got = {r["id"]: r for r in aftershock_sequences(table).collect()}

    km = 10 ** (0.1238 * mag + 0.983)
    days = np.where(mag < 6.5, 10 ** (0.5409 * mag - 0.547), 10 ** (0.032 * mag + 2.7389))
    up, across = np.radians(lat), np.radians(lon)
    half = np.sin((up[:, None] - up) / 2) ** 2 + np.cos(up[:, None]) * np.cos(up) * np.sin((across[:, None] - across) / 2) ** 2
    apart = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1)))
    at = np.array([(t - start).total_seconds() / 86400 for t in times])
    after = at[:, None] - at
    reached = (mag > mag[:, None]) & (after > 0) & (after <= days) & (apart <= km)
    parent = [min(np.flatnonzero(r), key=lambda p: (-mag[p], at[p], p), default=None) for r in reached]
    root = [i for i in range(n)]
    for i in np.argsort(-mag):
        root[i] = i if parent[i] is None else root[parent[i]]
    sizes = np.bincount(root, minlength=n)
    for i in range(n):
        expected = (None if parent[i] is None else f"e{parent[i]:04}", f"e{root[i]:04}", sizes[root[i]])
        r = got[f"e{i:04}"]
        assert (r["parent_id"], r["mainshock_id"], r["sequence_events"]) == expected
    assert sum(p is not None for p in parent) > n / 4


def test_events_are_shuffled_once_for_all_cells(spark, monkeypatch):
    """Only blocks are shuffled: no exchange goes by cell."""
    plans, stored = [], sequences.checkpointed
    monkeypatch.setattr(sequences, "TASK_EVENTS", 5)
    monkeypatch.setattr(sequences, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    rows = [(f"e{i}", dt.datetime(2020, 1, 1 + i), 3.0 + i % 5, 10.0, 20.0) for i in range(20)]
    table = spark.createDataFrame(rows, "id string, time timestamp, magnitude double, latitude double, longitude double")
    assert aftershock_sequences(table).count() == 20
    exchanges = [line for plan in plans for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert any("(block" in line for line in exchanges) and not any("cell" in line or "band" in line for line in exchanges)
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_period_quartiles_are_within_their_bounds(spark, small):
    con = duck(small)
    for r in jobs.period_quartiles(spark, small).collect():
        rows = con.execute(
            """SELECT feature_id, properties.mag, CASE WHEN len(geometry.coordinates) = 2 THEN 0 ELSE geometry.coordinates[3] END
               FROM quake_feed, view_filters WHERE filter_id = ? AND CAST(epoch_ms(properties.time) AS DATE) BETWEEN date_from AND date_to
               AND list_contains(regions, string_split(coalesce(properties.place, 'Desconhecido'), ', ')[-1])""", [r["filter_id"]],
        ).fetchall()
        assert r["events"] == len(rows)
        distinct = len({x[0] for x in rows})
        assert abs(r["distinct_events"] - distinct) <= 0.05 * distinct
        for place, name in ((1, "magnitude"), (2, "depth")):
            values = np.sort([x[place] for x in rows if x[place] is not None and x[place] == x[place]])
            for p, part in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
                got, n = r[f"{name}_{part}"], len(values)
                if not n:
                    assert got is None
                    continue
                ranks = np.flatnonzero(values == got)
                assert len(ranks) and np.abs(ranks - p * (n - 1)).min() <= max(1, 0.02 * n)


def test_delivery_overlap_is_close_to_exact(spark, small):
    months = {}
    for month, i in duck(small).execute("SELECT DISTINCT CAST(date_trunc('month', fetched_at) AS DATE), feature_id FROM quake_feed").fetchall():
        months.setdefault(month, set()).add(i)
    got = {(r["month_a"], r["month_b"]): r["shared_events"] for r in jobs.delivery_overlap(spark, small).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    assert all(abs(n - len(months[a] & months[b])) <= 0.05 * len(months[a] | months[b]) for (a, b), n in got.items())
