"""The report of a finished profile run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import write_tables
from compare import _key, scanned_rows, shuffled_bytes
from eventlens import jobs
from eventlens.operators import audit, series, treat
from eventlens.plans import exports, profiles
from eventlens.session import checkpointed, prepare
from eventlens.sources import feed
from eventlens.sources.feed import read_table


def test_report_of_a_finished_run(spark, small):
    got = {(r["section"], r["item"], r["measure"]): r["value"] for r in jobs.report_finished_run(spark, small).collect()}
    assert {s for s, _, _ in got} == {*profiles.REPORT_TABLES, "anomalous_days", "daily_series_full", "decomposition", "treatment", "before_after"}
    for r in jobs.describe_daily(spark, small).collect():
        assert abs(got["describe_daily", r["variable"], "mean"] - r["mean"]) < 1e-9
    for r in jobs.corr_daily(spark, small).collect():
        assert ("corr_daily", f"{r['var_a']}/{r['var_b']}", "corr") in got
    for r in jobs.report_before_after(spark, small).collect():
        assert got["before_after", r["stage"], r["metric"]] == r["value"]
    assert got["treatment", "", "raw_rows"] == got["before_after", "before", "rows"]
    assert got["daily_series_full", "", "rows"] == jobs.daily_spine(spark, small).count()


def test_missing_artifacts_leave_their_sections_empty(spark, scratch):
    art = profiles.Artifacts(spark, scratch + "/run")
    assert profiles.finished_report(art).count() == 0
    art.write("02_missing", spark.createDataFrame([("felt", 3, None)], "column string, missing long, missing_pct double"))
    art.write("01_raw_events", spark.createDataFrame([("a",)], "id string"))
    rows = {tuple(r) for r in profiles.finished_report(art).collect()}
    assert rows == {("audit_missing", "felt", "missing", 3.0), ("audit_missing", "felt", "missing_pct", None)}


def test_report_reads_the_events_once(spark, scratch, monkeypatch):
    art, read = profiles.Artifacts(spark, scratch + "/run"), []
    events = spark.range(1000).selectExpr("nullif(id % 900, 0) id", "if(id % 4 = 0, null, id) sig")
    art.write("01_raw_events", events)
    art.write("08_treated_events", events.where("id < 600"))

    def stage(df):
        read.append(scanned_rows(df))
        return checkpointed(df)

    monkeypatch.setattr(profiles, "checkpointed", stage)
    report = profiles.finished_report(art)
    kept = events.where("id < 600").count()
    read.append(scanned_rows(report))
    assert read[0] == 1000 + kept and read[1] <= 16  # then only the eight figures of the stages
    got = {tuple(r)[:3]: r["value"] for r in report.collect()}
    assert got["treatment", "", "removed"] == 1000 - kept and got["treatment", "", "removed_pct"] == (1000 - kept) / 10
    assert got["before_after", "before", "distinct_first_column"] == 900 and got["before_after", "before", "missing_cells"] == 252


def test_a_run_that_fails_leaves_the_last_finished_one(spark, small, scratch):
    feed = read_table(spark, small, "quake_feed").coalesce(1)
    data = write_tables(spark, f"{scratch}/data", quake_feed=feed)
    runs = profiles.FullRuns(spark, data, f"{scratch}/runs")
    days = runs.run().first()["days"]
    report = sorted((tuple(r) for r in profiles.finished_report(runs.finished()).collect()), key=_key)
    assert runs.log.last_batch() == 1

    kept = spark.read.parquet(f"{data}/quake_feed.parquet").toPandas()
    few = F.timestamp_millis("properties.time") < F.timestamp_seconds(F.unix_timestamp(F.lit("2018-02-01 00:00:00")))
    write_tables(spark, data, quake_feed=read_table(spark, small, "quake_feed").where(few))
    with pytest.raises(Exception, match="60"):  # too short a series to decompose
        runs.run()
    last = profiles.Artifacts(spark, runs._place(runs.log.last_batch()))
    assert sorted((tuple(r) for r in profiles.finished_report(last).collect()), key=_key) == report

    write_tables(spark, data, quake_feed=spark.createDataFrame(kept, feed.schema).where("pos % 2 = 0"))
    assert runs.finished().read("15_summary").first()["days"] <= days and runs.log.last_batch() == 2
    csv = exports.export_artifacts(runs.finished(), f"{scratch}/csv").collect()
    assert len(csv) == 15 and all(r["differing_rows"] == 0 for r in csv)
    assert {r["file_name"]: r["rows"] for r in csv}["15_resumo_final.csv"] == 1


def test_csv_keeps_every_text(spark, scratch):
    # Made-up texts that CSV could lose.
    texts = ["a,b", 'say "hi"', "line\nbreak", "a\r\nb", "\r", "", None, " lead", "trail ", "\\", '\\"', '"', "é\ttab", "null", "\\N", "#x", "  "]
    rows = [(t, i, i / 7, dt.datetime(2020, 1, 1, 0, 0, 0, 123456)) for i, t in enumerate(texts)] + [(None,) * 4] * 2
    df = spark.createDataFrame(rows, "t string, i int, d double, at timestamp")
    exports.write_csv(df, f"{scratch}/texts.csv")
    assert tuple(exports.compare_rows(df, exports.read_csv(df, f"{scratch}/texts.csv")).first()) == (len(rows), 0)
    assert tuple(exports.compare_rows(df.where("i < 3 or i is null"), df.where("i < 5")).first()) == (5, 4)


def test_equal_tables_are_compared_without_moving_their_rows(spark, scratch):
    spark.range(200_000).selectExpr("id", "repeat(sha2(string(id), 256), 2) t", "if(id % 3 = 0, null, id) n").write.parquet(f"{scratch}/a")
    a = spark.read.parquet(f"{scratch}/a")
    equal = exports.compare_rows(a, a.orderBy("t"))
    assert shuffled_bytes(exports.compare_rows(a, a)) < 200_000 * 20
    assert tuple(equal.first()) == (200_000, 0)
    # A value that moves to the next column, a row too many and one too few.
    moved = spark.createDataFrame([(None, "x", None)], a.schema), spark.createDataFrame([(None, None, None)], a.schema)
    assert tuple(exports.compare_rows(a.union(moved[0]), a.union(moved[1])).first()) == (200_001, 2)
    assert tuple(exports.compare_rows(a.union(a.where("id < 3")), a.where("id <> 7")).first()) == (199_999, 4)


def test_tables_are_read_once_to_compare_them(spark, scratch):
    spark.range(50_000).selectExpr("id", "if(id % 3 = 0, null, string(id)) t").write.parquet(f"{scratch}/a")
    a = spark.read.parquet(f"{scratch}/a")
    read = []

    def stage(parts):
        read.append(scanned_rows(parts))
        return checkpointed(parts)

    result = exports.compare_rows(a, a.repartition(3), stage)
    read.append(scanned_rows(result))
    assert tuple(result.first()) == (50_000, 0)
    assert read[0] == 100_000 and read[1] <= 2 * 4096  # then only the sums of the parts
    assert tuple(exports.compare_rows(a, a.where("id <> 7"), checkpointed).first()) == (49_999, 1)


def test_export_reads_an_artifact_once(spark, scratch, monkeypatch):
    art, compare = profiles.Artifacts(spark, f"{scratch}/run"), exports.compare_rows
    odd = spark.createDataFrame([("a", 1), ("a", 1), ("", None), (None, 2), (None, None)], "t string, n int")
    art.write("02_missing", odd)
    art.write("05_long_gaps", odd.where("n > 9"))
    monkeypatch.setattr(exports, "CSV_NAMES", {"02_missing": "odd.csv", "05_long_gaps": "none.csv"})
    unread = F.assert_true(F.lit(False), F.lit("the artifact is read again")).isNull()
    monkeypatch.setattr(exports, "compare_rows", lambda a, *rest: compare(a.where(unread), *rest))
    assert {tuple(r) for r in exports.export_artifacts(art, f"{scratch}/csv").collect()} == {("odd.csv", 5, 0), ("none.csv", 0, 0)}


def test_totals_of_another_table_show_its_rows(spark):
    a = spark.createDataFrame([("a", 1), ("a", 1), ("", None), (None, 2)], "t string, n int")
    known = a.agg(*exports.totals(a.columns)).first().asDict()
    for other, differing in ((a, 0), (a.distinct(), 1), (a.where("t is null"), 3), (a.fillna("", ["t"]), 2), (a.limit(0), 4)):
        assert tuple(exports.compare_rows(a, other, known=known).first()) == (other.count(), differing)


def test_a_stray_date_fails_with_a_clear_message(spark):
    rollup = spark.createDataFrame([(dt.date(1, 1, 1),), (dt.date(2024, 1, 1),)], "date date")
    with pytest.raises(Exception, match="0001-01-01 to 2024-01-01"):
        series.daily_spine(rollup).count()


def _files_treated(monkeypatch, name, run):
    """The files that the treatment called ``name`` reads during a run."""
    files, treatment = [], getattr(treat, name)
    monkeypatch.setattr(treat, name, lambda events, *stage: files.extend(events.inputFiles()) or treatment(events, *stage))
    run()
    return files


def test_dashboard_run_treats_the_stored_events(spark, small, scratch, monkeypatch):
    files = _files_treated(monkeypatch, "treat_dashboard", lambda: profiles.run_dashboard_profile(prepare(spark), small, scratch))
    assert files and all(f"{scratch}/01_raw_events/" in f for f in files)


def test_full_run_treats_the_stored_events(spark, small, scratch, monkeypatch):
    files = _files_treated(monkeypatch, "treat", lambda: profiles.run_full_profile(prepare(spark), small, scratch))
    assert files and all(f"{scratch}/01_raw_events/" in f for f in files)


def test_event_counts_serve_every_report_of_them(spark, small, scratch):
    raw = profiles.Artifacts(spark, scratch).write("raw", feed.raw_events(spark, small))
    rows = raw.count()
    for some in (raw.withColumn("depth", F.when(F.col("pos") % 3 > 0, F.col("pos") - 9.0)), raw.limit(0)):
        counts = audit.event_counts(some)
        counted = checkpointed(counts)
        for report in (audit.missing_profile, audit.rule_violations):
            shared = report(some, counted=counted)
            assert sorted(map(tuple, shared.collect()), key=_key) == sorted(map(tuple, report(some).collect()), key=_key)
            assert scanned_rows(shared) == 1
        assert scanned_rows(counts) <= rows


def test_full_run_counts_the_events_once(spark, small, scratch, monkeypatch):
    counts, counted = audit.event_counts, []
    monkeypatch.setattr(audit, "event_counts", lambda events, *rest: counted.append(rest) or counts(events, *rest))
    got = profiles.run_full_profile(prepare(spark), small, scratch).first()
    assert len(counted) == 1 and got["raw_rows"] == read_table(spark, small, "quake_feed").count()


def test_gap_reports_share_their_quantiles(spark, scratch):
    spark.range(1000).selectExpr("timestamp_seconds(id) time", "if(id % 10 = 0, null, id % 700 / 8) time_diff_hours", "1D magnitude", "'x' place").write.parquet(f"{scratch}/gaps")
    gaps = spark.read.parquet(f"{scratch}/gaps")
    for some in (gaps, gaps.where("time_diff_hours is null")):
        known = checkpointed(audit.gap_quantiles(some))
        for report in (audit.gap_statistics, audit.long_gaps_over_percentile):
            shared = report(some, known=known)
            assert sorted(map(tuple, shared.collect()), key=_key) == sorted(map(tuple, report(some).collect()), key=_key)
            assert scanned_rows(shared) <= 1000 + 1  # the gaps once and the row of quantiles


def test_full_run_selects_gap_quantiles_once(spark, small, scratch, monkeypatch):
    selected, quantiles = [], audit.quantiles
    monkeypatch.setattr(audit, "quantiles", lambda df, value, *rest, **more: selected.append(value) or quantiles(df, value, *rest, **more))
    profiles.run_full_profile(prepare(spark), small, scratch)
    assert selected.count("time_diff_hours") == 1


def test_a_task_reads_a_small_part_of_an_artifact(spark, scratch):
    numbers = spark.range(0, 6_000_000, 1, 1).select(F.xxhash64("id").alias("number"))  # 48 MB in one file
    stored = profiles.Artifacts(prepare(spark), scratch).write("numbers", numbers)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # as if the session had one core
    try:
        tasks = stored.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert sum(r["count"] for r in tasks) == 6_000_000 and max(r["count"] for r in tasks) <= 3_000_000
