"""Tables maintained batch by batch: the catalogue, the incremental daily
rollup and the streaming jobs.  Each is checked against a recompute over all
input at once, after stops, restarts and replays."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from builders import write_tables
from compare import _key, _norm, same_rows
from eventlens.operators import series, treat
from eventlens import jobs
from eventlens.plans.batches import BatchLog, pull_units
from eventlens.plans.incremental import IncrementalRollup, rollup_pulls
from eventlens.sources.catalogue import CATALOGUE_COLUMNS, Catalogue, upsert_pulls, version_rows
from eventlens.sources.feed import flat_events, read_table
from eventlens.sources.lines import classify, quarantine, valid_events
from eventlens.streaming.landed import Swarms, daily_distinct, latest_versions, swarms


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def _pulls(feed):
    return [r["fetch_id"] for r in feed.groupBy("fetch_id").agg(F.min("fetched_at").alias("o")).orderBy("o", "fetch_id").collect()]


def _feed_folder(spark, feed, pulls, folder):
    return write_tables(spark, folder, quake_feed=feed.where(F.col("fetch_id").isin(pulls)))


@pytest.mark.parametrize("compact_every", [2, 3])
def test_catalogue_over_many_compactions_equals_one_merge(spark, small, scratch, compact_every):
    feed = read_table(spark, small, "quake_feed")
    store = Catalogue(spark, f"{scratch}/c", compact_every)
    for batch, pull in enumerate(_pulls(feed), 1):
        rows_ = feed.where(F.col("fetch_id") == pull)
        store.merge(batch, version_rows(rows_), pull_units(rows_))
    assert same_rows(rows(store.current().select(*CATALOGUE_COLUMNS)), rows(upsert_pulls(spark, small, f"{scratch}/a")))


def test_catalogue_without_its_last_compaction(spark, small, scratch, monkeypatch):
    feed = read_table(spark, small, "quake_feed")
    pulls = _pulls(feed)
    root = f"{scratch}/c"
    with monkeypatch.context() as m:  # every compaction stops before it begins
        m.setattr(BatchLog, "part", lambda self, name, batch: 1 / 0 if name == "base" else f"{self.root}/{name}/batch={batch}")
        m.setattr(BatchLog, "written", lambda *_: False)
        with pytest.raises(ZeroDivisionError):
            upsert_pulls(spark, _feed_folder(spark, feed, pulls[:4], f"{scratch}/f1"), root, compact_every=1)
    got = upsert_pulls(spark, _feed_folder(spark, feed, pulls, f"{scratch}/f2"), root, compact_every=2)
    expected = rows(upsert_pulls(spark, small, f"{scratch}/a"))
    assert same_rows(rows(got), expected)
    assert same_rows(rows(upsert_pulls(spark, small, root)), expected)


def test_changed_pull_is_merged_anew(spark, small, scratch):
    feed = read_table(spark, small, "quake_feed")
    upsert_pulls(spark, small, f"{scratch}/c")
    fewer = _feed_folder(spark, feed.where(F.col("pos") % 2 == 0), _pulls(feed), f"{scratch}/f")
    assert same_rows(rows(upsert_pulls(spark, fewer, f"{scratch}/c")), rows(upsert_pulls(spark, fewer, f"{scratch}/d")))


def test_incremental_rollup_equals_recompute_as_pulls_land(spark, small, scratch):
    feed = read_table(spark, small, "quake_feed")
    pulls = _pulls(feed)
    for n in (1, 5, len(pulls)):
        folder = _feed_folder(spark, feed, pulls[:n], f"{scratch}/feed{n}")
        landed_so_far = flat_events(read_table(spark, folder, "quake_feed"))
        expected = rows(series.daily_rollup(treat.treat(landed_so_far)))
        assert same_rows(rows(rollup_pulls(spark, folder, f"{scratch}/inc")), expected)
    assert same_rows(rows(rollup_pulls(spark, folder, f"{scratch}/inc")), expected)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_incremental_rollup_whatever_order_pulls_land_in(spark, small, scratch, seed):
    feed = read_table(spark, small, "quake_feed")
    pulls = _pulls(feed)
    random.Random(seed).shuffle(pulls)
    for n in (len(pulls) // 3, len(pulls)):
        folder = _feed_folder(spark, feed, pulls[:n], f"{scratch}/feed{n}")
        got = rows(rollup_pulls(spark, folder, f"{scratch}/inc"))
        assert same_rows(got, rows(series.daily_rollup(treat.treat(flat_events(read_table(spark, folder, "quake_feed"))))))


def test_incremental_rollup_after_each_pull_of_a_backlog(spark, small, scratch):
    feed = read_table(spark, small, "quake_feed")
    pulls = _pulls(feed)
    store = IncrementalRollup(spark, scratch)
    for batch, some in enumerate((pulls[2:4], [pulls[0], *pulls[4:]]), 1):
        part = feed.where(F.col("fetch_id").isin(some))
        store.apply(batch, flat_events(part), pull_units(part))
    at = feed.where(F.col("fetch_id") == pulls[4]).agg(F.max("fetched_at")).first()[0]
    expected = series.daily_rollup(treat.treat(flat_events(feed.where(F.col("fetch_id").isin([pulls[0], *pulls[2:5]])))))
    assert same_rows(rows(store.table_after(2, at, pulls[4])), rows(expected))


def _landing(spark, small, folder, files=4):
    """Split the landed lines into several files in landing order, adding a
    few broken lines (made up for the test)."""
    lines = read_table(spark, small, "feed_lines")
    broken = spark.createDataFrame(
        [
            ("made-up-1.jsonl", 1, dt.datetime(2025, 7, 1, 1), ""),
            ("made-up-1.jsonl", 2, dt.datetime(2025, 7, 1, 1), '{"type":"Feature","id":"zz1","properties":{"mag":"2.5"'),
            ("made-up-1.jsonl", 3, dt.datetime(2025, 7, 1, 1), '{"type":"Feature","id":7,"properties":{},"geometry":null}'),
        ],
        lines.schema,
    )
    pdf = lines.unionByName(broken).orderBy("landed_at", "file_name", "line_no").toPandas()
    os.makedirs(folder, exist_ok=True)
    step = -(-len(pdf) // files)
    for i in range(files):
        part = spark.createDataFrame(pdf.iloc[i * step : (i + 1) * step], lines.schema)
        part.coalesce(1).write.parquet(f"{folder}/landed-{i:03d}")
    return lines.unionByName(broken)


def _stopped(monkeypatch, commits, run):
    """Run a stream that breaks off before its next commit after ``commits``."""
    done, commit = [], BatchLog.commit

    def limited(self, *args):
        if len(done) == commits:
            raise RuntimeError("stopped by the test")
        done.append(1)
        commit(self, *args)

    with monkeypatch.context() as m:
        m.setattr(BatchLog, "commit", limited)
        with pytest.raises(Exception, match="stopped by the test"):
            run()


def _expected_daily(all_lines):
    ev = valid_events(classify(all_lines)).where(F.col("time").isNotNull()).toPandas()
    ev = ev.sort_values(["landed_at", "file_name", "line_no"], kind="mergesort").drop_duplicates("id", keep="first")
    ev["day"] = ev["time"].dt.date
    g = ev.groupby("day")
    out = []
    for day, grp in g:
        out.append((day, len(grp), grp["magnitude"].mean(), grp["magnitude"].max(), grp["depth"].mean(),
                    int(grp["tsunami"].fillna(0).sum())))
    return sorted((tuple(_norm(v) if not isinstance(v, dt.date) else v for v in r) for r in out), key=_key)


def test_stream_daily_resumes_without_loss_or_double_count(spark, small, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    all_lines = _landing(spark, small, landing)
    root = f"{scratch}/stream"
    _stopped(monkeypatch, 2, lambda: daily_distinct(spark, f"{landing}/*", root, max_files_per_trigger=1))
    table = daily_distinct(spark, f"{landing}/*", root, max_files_per_trigger=1)
    got = rows(table, ["day", "quake_count", "avg_magnitude", "max_magnitude", "avg_depth", "tsunami_count"])
    assert same_rows(got, _expected_daily(all_lines))
    again = daily_distinct(spark, f"{landing}/*", root, max_files_per_trigger=1)
    assert same_rows(rows(again, ["day", "quake_count", "avg_magnitude", "max_magnitude", "avg_depth", "tsunami_count"]), got)


def _expected_swarms(all_lines):
    ev = valid_events(classify(all_lines)).where(F.col("time").isNotNull()).toPandas()
    ev = ev.sort_values(["landed_at", "file_name", "line_no"], kind="mergesort").drop_duplicates("id", keep="first")
    ev["region"] = [p.split(", ")[-1] if p else "Desconhecido" if p is None else p for p in ev["place"]]
    out = []
    for region, part in ev.sort_values("time").groupby("region"):
        for time, magnitude in zip(part["time"], part["magnitude"]):
            known = [] if magnitude != magnitude else [magnitude]
            if out and out[-1][0] == region and time - out[-1][2] <= dt.timedelta(hours=6):
                out[-1][2:] = time, out[-1][3] + 1, out[-1][4] + known
            else:
                out.append([region, time, time, 1, known])
    return sorted(((r, s.to_pydatetime(), e.to_pydatetime(), float(n), max(m, default=None)) for r, s, e, n, m in out), key=_key)


@pytest.mark.parametrize("in_order", [True, False])
def test_stream_swarms_after_a_stop_and_with_files_in_any_order(spark, small, scratch, monkeypatch, in_order):
    all_lines = _landing(spark, small, f"{scratch}/landing", files=3)
    root = f"{scratch}/swarms"
    if in_order:
        _stopped(monkeypatch, 1, lambda: swarms(spark, f"{scratch}/landing/*", root, max_files_per_trigger=1))
        found = swarms(spark, f"{scratch}/landing/*", root, max_files_per_trigger=1)
    else:
        store = Swarms(spark, root)
        for batch, part in enumerate(("002", "000", "001")):
            store.handle(spark.read.schema(all_lines.schema).parquet(f"{scratch}/landing/landed-{part}"), batch)
        found = store.table()
    assert same_rows(rows(found, ["region", "swarm_start", "swarm_end", "events", "max_magnitude"]), _expected_swarms(all_lines))


def test_stream_latest_versions_resume(spark, small, scratch, monkeypatch):
    landing = f"{scratch}/landing"
    all_lines = _landing(spark, small, landing, files=3)
    root = f"{scratch}/latest"
    _stopped(monkeypatch, 1, lambda: latest_versions(spark, f"{landing}/*", root, max_files_per_trigger=1))
    table = latest_versions(spark, f"{landing}/*", root, max_files_per_trigger=1)
    ev = valid_events(classify(all_lines), extra=("updated",)).toPandas()
    ev["has"] = ev["updated"].notna()
    ev = ev.sort_values(["has", "updated", "landed_at", "file_name", "line_no"], kind="mergesort")
    ev = ev.drop_duplicates("id", keep="last")
    expected = sorted(((r.id, _norm(r.magnitude), r.landed_at.to_pydatetime().replace(tzinfo=None)) for r in ev.itertuples()), key=_key)
    got = sorted(((r["id"], _norm(r["magnitude"]), r["landed_at"]) for r in table.collect()), key=_key)
    assert same_rows(got, expected)


@pytest.mark.parametrize("job", ["stream_daily", "stream_latest_events", "stream_daily_closed"])
def test_stream_jobs_read_a_folder_like_a_file(spark, small, scratch, job):
    folder = write_tables(spark, scratch, feed_lines=read_table(spark, small, "feed_lines").repartition(3))
    expected = rows(getattr(jobs, job)(spark, small))
    assert expected and same_rows(rows(getattr(jobs, job)(spark, folder)), expected)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        getattr(jobs, job)(spark, f"{scratch}/nothing")


def test_lines_hold_exactly_one_object_with_numbers(spark):
    # Made-up landed lines.
    one = '{"type":"Feature","id":"a","properties":{"mag":%s},"geometry":{"type":"Point","coordinates":[%s,2,3]}}'
    good = [one % (1, 1), one % ("null", "null") + "\r", one % (2.5, 1.5) + "\t"]
    bad = [one % (1, 1) * 2, one % (1, 1) + " x}", one % ('"NaN"', 1), one % ('"Infinity"', 1), one % (1, '"NaN"')]
    lines = [("f", n, dt.datetime(2025, 7, 1), body) for n, body in enumerate(good + bad)]
    classified = classify(spark.createDataFrame(lines, "file_name STRING, line_no INT, landed_at TIMESTAMP, body STRING"))
    assert sorted(r["line_no"] for r in valid_events(classified).collect()) == [0, 1, 2]


def test_line_validity_partitions_every_line(spark):
    # Made-up landed lines: valid, quoted number, empty, truncated, numeric id,
    # fractional integer, two coordinates, array, non-object properties, numeric place.
    lines = spark.createDataFrame(
        [
            ("f", 1, dt.datetime(2025, 7, 1), '{"type":"Feature","id":"a","properties":{"time":1751385518135,"mag":3.2,"place":"x, Y"},"geometry":{"type":"Point","coordinates":[1.0,2.0,3.0]}}'),
            ("f", 2, dt.datetime(2025, 7, 1), '{"type":"Feature","id":"b","properties":{"time":1751385518135,"mag":"3.2"},"geometry":null}'),
            ("f", 3, dt.datetime(2025, 7, 1), ""),
            ("f", 4, dt.datetime(2025, 7, 1), '{"type":"Feature","id":"c","properties":{"time":17513'),
            ("f", 5, dt.datetime(2025, 7, 1), '{"type":"Feature","id":5,"properties":{"time":1},"geometry":null}'),
            ("f", 6, dt.datetime(2025, 7, 1), '{"type":"Feature","id":"d","properties":{"time":1.5},"geometry":null}'),
            ("f", 7, dt.datetime(2025, 7, 1), '{"type":"Feature","id":"e","properties":{"time":null,"mag":null,"place":"S\\u00e3o, X"},"geometry":{"type":"Point","coordinates":[1.0,2.0]}}'),
            ("f", 8, dt.datetime(2025, 7, 1), '[1, 2]'),
            ("f", 9, dt.datetime(2025, 7, 1), '{"type":"Feature","id":"g","properties":"none","geometry":null}'),
            ("f", 10, dt.datetime(2025, 7, 1), '{"type":"Feature","id":"h","properties":{"place":12},"geometry":null}'),
        ],
        "file_name STRING, line_no INT, landed_at TIMESTAMP, body STRING",
    )
    classified = classify(lines)
    valid = {r["line_no"]: r for r in valid_events(classified).collect()}
    bad = {r["line_no"]: r["reason"] for r in quarantine(classified).collect()}
    assert sorted(valid) == [1, 7]
    assert sorted(bad) == [2, 3, 4, 5, 6, 8, 9, 10]
    assert valid[7]["place"] == "São, X" and valid[7]["depth"] is None and valid[7]["latitude"] == 2.0
    assert valid[1]["magnitude"] == 3.2 and valid[1]["depth"] == 3.0
    assert bad[3] == "empty line" and bad[5] == "id not a string" and bad[10] == "properties.place not a string"
