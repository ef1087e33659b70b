"""Named jobs over a folder of Parquet tables, one function per report.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds ``quake_feed``,
``feed_pulls``, ``area_pulls``, ``feed_lines`` and ``view_filters`` as ``<name>.parquet``.
Jobs return a DataFrame; the ones whose purpose is to store tables (ingest,
profile runs, catalogue, incremental rollup, streams, export) write them under
the shared folder of ``spark.checkpoint.dir`` and return what they stored.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schema
from eventlens.functions.columns import mag_class as mag_class_expr
from eventlens.functions.columns import mag_color as mag_color_expr
from eventlens.functions.columns import region as region_expr
from eventlens.functions.stats import histogram
from eventlens.operators import audit, context, explore, identity, reports, sequences, series, treat, views
from eventlens.plans import exports, incremental, profiles, summaries
from eventlens.session import checkpointed, job_dir, prepare
from eventlens.sources import catalogue, feed, lines, pulls
from eventlens.streaming import landed

#: Version of the stored tables' layout: tables of another one are left alone.
LAYOUT = 3


def _root(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder for one job's tables, the same for an input folder in every
    application: a later run resumes the stored tables or replaces them."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    system = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    token = hashlib.sha1(system.makeQualified(folder).toString().encode()).hexdigest()[:12]
    return job_dir(spark, f"tables-{LAYOUT}", name, token)


def _raw(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    prepare(spark)
    return feed.raw_events(spark, data_dir, identity)


def _dash(spark: SparkSession, data_dir: str, identity: bool = False) -> DataFrame:
    prepare(spark)
    return feed.raw_dashboard_events(spark, data_dir, identity)


def _filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_table(spark, data_dir, "view_filters")


# ---------------------------------------------------------------- sources


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat raw event table (artifact 01), written with a fixed schema."""
    prepare(spark)
    return feed.ingest(spark, data_dir, _root(spark, "feed_ingest", data_dir) + "/01_raw_events")


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest delivered version of every event, merged pull by pull."""
    prepare(spark)
    return catalogue.upsert_pulls(spark, data_dir, _root(spark, "catalogue", data_dir))


def src_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full profile request window: oldest 20,000 current events of 2018-2025, magnitude >= 2.5."""
    current = catalogue_upsert(spark, data_dir)
    return catalogue.source_window(current, "2018-01-01 00:00:00", "2025-12-31 00:00:00", 2.5, 20_000)


def src_window_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard request window: up to 10,000 current events from 2023 on, magnitude >= 2.5."""
    current = catalogue_upsert(spark, data_dir)
    return catalogue.source_window(current, "2023-01-01 00:00:00", None, 2.5, 10_000, oldest_first=False)


def pull_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return pulls.pull_validation(
        feed.read_table(spark, data_dir, "feed_pulls"), feed.read_table(spark, data_dir, "quake_feed")
    )


def pull_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of event time to pull again: no successful pull asked for them."""
    prepare(spark)
    return pulls.coverage_gaps(*(feed.read_table(spark, data_dir, t) for t in ("feed_pulls", "area_pulls")))


def missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that a successful pull asked for but left to a later one."""
    prepare(spark)
    return pulls.missed_events(*(feed.read_table(spark, data_dir, t) for t in ("feed_pulls", "quake_feed")))


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events that every two months of deliveries share, from one stored
    summary per month."""
    prepare(spark)
    art = profiles.Artifacts(spark, _root(spark, "delivery_overlap", data_dir))
    return summaries.delivery_overlap(art.write("months", summaries.month_summaries(feed.read_table(spark, data_dir, "quake_feed"))))


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's revisions and when the catalogue held them."""
    prepare(spark)
    return catalogue.history(catalogue.version_rows(feed.read_table(spark, data_dir, "quake_feed")))


def event_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that report the same event."""
    prepare(spark)
    return identity.event_identity(feed.read_table(spark, data_dir, "quake_feed"))


def _parsed_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse the landed lines into a fresh pair of tables for this call, so a
    later call never replaces files an earlier result still reads."""
    prepare(spark)
    out = f"{_root(spark, 'feed_lines', data_dir)}/{uuid.uuid4().hex}"
    return lines.store(spark, feed.read_table(spark, data_dir, "feed_lines"), out)


def feed_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed lines as flat events; invalid ones are stored in quarantine."""
    return _parsed_lines(spark, data_dir)[0]


def feed_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored quarantine side of line parsing."""
    return _parsed_lines(spark, data_dir)[1]


# ---------------------------------------------------------------- audit


def audit_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.missing_profile(_raw(spark, data_dir))


def audit_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_profile(_raw(spark, data_dir))


def audit_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.observed_period(_raw(spark, data_dir))


def audit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.rule_violations(_raw(spark, data_dir))


def audit_rules_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.rule_violations(_dash(spark, data_dir), audit.RULES_DASHBOARD)


def audit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.outlier_audit(_raw(spark, data_dir), schema.OUTLIER_VARIABLES)


def audit_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.outlier_audit(_raw(spark, data_dir), schema.OUTLIER_VARIABLES, method="approx")


def audit_outliers_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.outlier_audit(_dash(spark, data_dir), schema.OUTLIER_VARIABLES_DASHBOARD)


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.event_gaps(_raw(spark, data_dir, identity=True))


def event_gaps_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    gaps = audit.with_gaps(_dash(spark, data_dir, identity=True), keys=["region"])
    return gaps.select("region", "id", "time", "fetch_id", "pos", "time_diff_hours")


def _stored_gaps(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Event gaps with the named columns of their events, stored once: the
    statistics read them in several passes."""
    return checkpointed(event_gaps(spark, data_dir).select("time_diff_hours", *columns))


def gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.gap_statistics(_stored_gaps(spark, data_dir))


def gap_stats_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap statistics within every region, from the per-region gaps."""
    gaps = checkpointed(event_gaps_by_region(spark, data_dir).select("region", "time_diff_hours"))
    return audit.gap_statistics_by(gaps, "region")


def mag_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and magnitude range per case-folded magnitude type of the raw events."""
    return views.mag_type_profile(_raw(spark, data_dir))


def gap_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.gap_statistics(event_gaps(spark, data_dir), method="approx")


def long_gaps_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.long_gaps_over_percentile(_stored_gaps(spark, data_dir, "time", "magnitude", "place"), 0.99)


def long_gaps_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.long_gaps_24h(audit.with_gaps(_dash(spark, data_dir, identity=True)))


def hist_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.gap_histogram(_stored_gaps(spark, data_dir), 50)


# ---------------------------------------------------------------- treatment


def _steps(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return treat.treat_steps(_raw(spark, data_dir))


def treat_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir)["time"]


def treat_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir)["dedup_rows"]


def treat_dedup_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir)["dedup_id"]


def treat_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return _steps(spark, data_dir)["required"]


def treat_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return treat.fill_defaults(_steps(spark, data_dir)["required"])


def treat_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept rows are stored once: the median and the rows it fills read them."""
    return treat.impute_sig(checkpointed(_steps(spark, data_dir)["required"]))


def treat_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return treat.keep_valid_range(_steps(spark, data_dir)["required"])


def _treated(spark: SparkSession, data_dir: str) -> DataFrame:
    return treat.treat(_raw(spark, data_dir), checkpointed)


def treated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned event table (artifact 08), written and read back."""
    root = _root(spark, "treated_events", data_dir)
    return profiles.Artifacts(spark, root).write("08_treated_events", _treated(spark, data_dir))


def treated_events_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return treat.treat_dashboard(_dash(spark, data_dir)).select(*schema.DASHBOARD_COLUMNS)


def treatment_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    return treat.reduction(_raw(spark, data_dir), _treated(spark, data_dir))


# ---------------------------------------------------------------- daily series


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_rollup(_treated(spark, data_dir))


def _stored_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(daily_rollup(spark, data_dir))


def daily_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_spine(_stored_rollup(spark, data_dir))


def daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    rollup = _stored_rollup(spark, data_dir)
    return series.daily_filled(series.daily_spine(rollup), rollup)


def daily_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_interpolated(daily_filled(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.moving_averages(daily_filled(spark, data_dir)).select(
        "date", "quake_count", "quake_count_ma7", "quake_count_ma30"
    )


def pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.pct_change(daily_interpolated(spark, data_dir)).select(
        "date", "avg_magnitude", "avg_magnitude_pct_change"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.calendar_features(daily_spine(spark, data_dir)).select("date", "month", "day_of_week", "is_weekend")


def scaled_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = series.standardised(checkpointed(daily_interpolated(spark, data_dir)), series.SCALED_COLUMNS)
    return scaled.select("date", *[c + "_z" for c in series.SCALED_COLUMNS])


def _full_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full daily series, stored once for the reports that read it."""
    return checkpointed(series.full_series(_treated(spark, data_dir), checkpointed))


def daily_series_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treated daily series (artifact 09), written and read back."""
    root = _root(spark, "daily_series_full", data_dir)
    daily = series.full_series(_treated(spark, data_dir), checkpointed)
    return profiles.Artifacts(spark, root).write("09_daily_series", daily)


def _dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard daily series, stored once for the reports that read it."""
    return checkpointed(series.dashboard_series(treated_events_dashboard(spark, data_dir), checkpointed))


def daily_series_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.dashboard_series(treated_events_dashboard(spark, data_dir), checkpointed)


def daily_rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily rollup folded pull by pull; equals a full recompute."""
    prepare(spark)
    return incremental.rollup_pulls(spark, data_dir, _root(spark, "daily_incremental", data_dir))


def daily_rollup_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    treated = _treated(spark, data_dir).withColumn("region", region_expr("place"))
    return (
        treated.groupBy("region", F.to_date("time").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("quake_count"),
            F.avg("magnitude").alias("avg_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
            F.avg("depth").alias("avg_depth"),
            F.sum("tsunami").cast("long").alias("tsunami_count"),
        )
    )


def region_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region's own gap-free daily series."""
    return series.region_series(checkpointed(daily_rollup_by_region(spark, data_dir)))


# ---------------------------------------------------------------- exploration


def describe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe(_full_series(spark, data_dir), explore.FULL_DESCRIBE)


def describe_daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.describe(_dashboard_series(spark, data_dir), explore.DASHBOARD_DESCRIBE, amplitude=False)


def corr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.correlation(_full_series(spark, data_dir), explore.FULL_CORR)


def corr_daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.correlation(_dashboard_series(spark, data_dir), explore.DASHBOARD_CORR)


def season_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.seasonality(_full_series(spark, data_dir), "month")


def season_month_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.seasonality(_dashboard_series(spark, data_dir), "month")


def season_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.seasonality(_full_series(spark, data_dir), "day_of_week")


def season_weekday_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.seasonality(_dashboard_series(spark, data_dir), "day_of_week")


def anomalous_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous days (artifact 12), written and read back."""
    art = profiles.Artifacts(spark, _root(spark, "anomalous_days", data_dir))
    return art.write("12_anomalous_days", explore.anomalous_days(_full_series(spark, data_dir)))


def anomalous_days_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.anomalous_days(_dashboard_series(spark, data_dir))


def anomalous_days_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.region_anomalies(checkpointed(daily_rollup_by_region(spark, data_dir)))


def decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decomposition of the daily count (artifact 13), written and read back."""
    art = profiles.Artifacts(spark, _root(spark, "decomposition", data_dir))
    return art.write("13_decomposition", explore.decomposition(_full_series(spark, data_dir), on_short="fail"))


def decomposition_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.decomposition(_dashboard_series(spark, data_dir), on_short="empty")


def top_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_days(_full_series(spark, data_dir))


def top_days_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.top_days(_dashboard_series(spark, data_dir))


def aftershock_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every treated event with its parent, mainshock and size of its sequence."""
    return sequences.aftershock_sequences(_treated(spark, data_dir))


def event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent activity and the region's last strong event before every treated event."""
    return context.event_context(_treated(spark, data_dir))


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seismic hazard per region from the treated events."""
    return reports.magnitude_frequency(_treated(spark, data_dir))


def review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How automatic magnitudes of each network hold up on review."""
    prepare(spark)
    return reports.review_report(feed.read_table(spark, data_dir, "quake_feed"))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue by region, month and magnitude class with all subtotals."""
    return reports.activity_cube(catalogue_upsert(spark, data_dir))


# ---------------------------------------------------------------- profile runs


def _full_runs(spark: SparkSession, data_dir: str) -> profiles.FullRuns:
    prepare(spark)
    return profiles.FullRuns(spark, data_dir, _root(spark, "full_profile", data_dir))


def full_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return _full_runs(spark, data_dir).run()


def dashboard_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return profiles.run_dashboard_profile(spark, data_dir, _root(spark, "dashboard_profile", data_dir))


def report_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment report rebuilt from the stored raw and treated artifacts."""
    prepare(spark)
    art = profiles.Artifacts(spark, _root(spark, "report", data_dir))
    raw = art.write("01_raw_events", feed.raw_events(spark, data_dir))
    art.write("08_treated_events", treat.treat(raw, checkpointed))
    return profiles.before_after(art)


def report_finished_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the last finished full profile run over these tables; without
    one, the run comes first."""
    return profiles.finished_report(_full_runs(spark, data_dir).finished())


def artifacts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last finished run's artifacts as CSV, each read back and compared."""
    return exports.export_artifacts(_full_runs(spark, data_dir).finished(), _root(spark, "artifacts_csv", data_dir))


# ---------------------------------------------------------------- dashboard views


def region(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash(spark, data_dir).select("fetch_id", "pos", "place", "region")


def region_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.region_domain(_dash(spark, data_dir))


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_bounds(_dash(spark, data_dir))


def mag_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash(spark, data_dir).select("fetch_id", "pos", "magnitude", mag_class_expr("magnitude").alias("mag_class"))


def mag_color(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dash(spark, data_dir).select("fetch_id", "pos", "magnitude", mag_color_expr("magnitude").alias("color"))


def _default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.default_view(_dash(spark, data_dir))


def kpi_default_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.kpis(_default_view(spark, data_dir))


def map_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.map_center(_default_view(spark, data_dir))


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.map_layer(_default_view(spark, data_dir))


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event map summed up per tile and zoom level."""
    return views.map_tiles(_default_view(spark, data_dir))


def geo_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.geo_scatter(_default_view(spark, data_dir))


def hist_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_default_view(spark, data_dir), "magnitude", 30)


def hist_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_default_view(spark, data_dir), "depth", 30)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.box_statistics(
        treated_events_dashboard(spark, data_dir), ["magnitude", "depth", "latitude", "longitude", "tsunami"]
    )


def table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default view as a detail table, newest first, written as CSV into a
    folder named with the export time."""
    table = views.detail_table(_default_view(spark, data_dir))
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d_%H%M%S")
    out = f"{_root(spark, 'table_export', data_dir)}/export_{stamp}"
    table.write.mode("overwrite").option("header", True).csv(out)
    return table


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_events(_dash(spark, data_dir), _filters(spark, data_dir))


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.saved_filter_kpis(filter_events(spark, data_dir), _filters(spark, data_dir))


def filtered_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filtered_daily(filter_events(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.top_regions(filter_events(spark, data_dir))


def period_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and quartiles of every saved filter's dates and regions, from stored
    summaries per day and region."""
    prepare(spark)
    art = profiles.Artifacts(spark, _root(spark, "period_quartiles", data_dir))
    days = art.write("days", summaries.day_summaries(feed.read_table(spark, data_dir, "quake_feed")))
    return summaries.period_quartiles(days, _filters(spark, data_dir))


# ---------------------------------------------------------------- streams


def _landed_lines(data_dir: str) -> str:
    """The ``feed_lines`` table as a pattern, which Spark's stream source takes
    for a single file as well as for a folder of files."""
    return f"{data_dir.rstrip('/')}/feed_lines[.]parquet"


def stream_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return landed.daily_distinct(spark, _landed_lines(data_dir), _root(spark, "stream_daily", data_dir))


def stream_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's swarms among the landed events."""
    prepare(spark)
    return landed.swarms(spark, _landed_lines(data_dir), _root(spark, "stream_swarms", data_dir))


def stream_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return landed.latest_versions(spark, _landed_lines(data_dir), _root(spark, "stream_latest", data_dir))


def stream_daily_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return landed.closed_days(spark, _landed_lines(data_dir), _root(spark, "stream_closed", data_dir))
