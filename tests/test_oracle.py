"""Every job with a SQL twin equals it, on the smallest tables and on the copy
with nulls, repeated rows and repeated keys."""

import os

import pytest

from compare import diff, duck
from eventlens import jobs
from eventlens.operators import audit, context, explore, identity, reports, sequences, series, treat, views
from eventlens.plans import profiles
from eventlens.sources import catalogue, pulls

PAIRS = {
    "aftershock_sequences": sequences.AFTERSHOCK_SEQUENCES_SQL,
    "missed_events": pulls.MISSED_EVENTS_SQL,
    "event_context": context.EVENT_CONTEXT_SQL,
    "magnitude_frequency": reports.MAGNITUDE_FREQUENCY_SQL,
    "review_report": reports.REVIEW_REPORT_SQL,
    "activity_cube": reports.ACTIVITY_CUBE_SQL,
    "feed_ingest": profiles.RAW_EVENTS_SQL,
    "catalogue_upsert": catalogue.CATALOGUE_SQL,
    "src_window": catalogue.SOURCE_WINDOW_FULL_SQL,
    "pull_validation": pulls.PULL_VALIDATION_SQL,
    "audit_missing": audit.MISSING_PROFILE_SQL,
    "audit_duplicates": audit.DUPLICATE_PROFILE_SQL,
    "audit_period": audit.OBSERVED_PERIOD_SQL,
    "audit_rules": audit.RULE_VIOLATIONS_SQL,
    "audit_rules_dashboard": audit.RULE_VIOLATIONS_DASHBOARD_SQL,
    "audit_outliers": audit.OUTLIER_AUDIT_SQL,
    "audit_outliers_dashboard": audit.OUTLIER_AUDIT_DASHBOARD_SQL,
    "event_gaps": audit.EVENT_GAPS_SQL,
    "event_gaps_by_region": audit.EVENT_GAPS_BY_REGION_SQL,
    "gap_stats": audit.GAP_STATISTICS_SQL,
    "long_gaps_p99": audit.LONG_GAPS_P99_SQL,
    "long_gaps_24h": audit.LONG_GAPS_24H_SQL,
    "hist_gaps": audit.GAP_HISTOGRAM_SQL,
    "box_stats": audit.BOX_STATISTICS_SQL,
    "treat_time": treat.DROP_MISSING_TIME_SQL,
    "treat_dedup_rows": treat.DROP_DUPLICATE_ROWS_SQL,
    "treat_dedup_id": treat.KEEP_FIRST_PER_ID_SQL,
    "treat_required": treat.DROP_MISSING_REQUIRED_SQL,
    "treat_fill": treat.FILL_DEFAULTS_SQL,
    "treat_impute_median": treat.IMPUTE_SIG_SQL,
    "treat_range": treat.KEEP_VALID_RANGE_SQL,
    "treated_events": treat.TREATED_EVENTS_SQL,
    "treated_events_dashboard": treat.TREAT_DASHBOARD_SQL,
    "treatment_reduction": treat.TREATMENT_REDUCTION_SQL,
    "daily_rollup": series.DAILY_ROLLUP_SQL,
    "daily_rollup_incremental": series.DAILY_ROLLUP_SQL,
    "daily_spine": series.DAILY_SPINE_SQL,
    "daily_filled": series.DAILY_FILLED_SQL,
    "daily_interpolated": series.DAILY_INTERPOLATED_SQL,
    "moving_averages": series.MOVING_AVERAGES_SQL,
    "pct_change": series.PCT_CHANGE_SQL,
    "calendar_features": series.CALENDAR_FEATURES_SQL,
    "scaled_daily": series.SCALED_DAILY_SQL,
    "daily_series_full": series.FULL_SERIES_SQL,
    "daily_series_dashboard": series.DASHBOARD_SERIES_SQL,
    "daily_rollup_by_region": explore.DAILY_ROLLUP_BY_REGION_SQL,
    "describe_daily": explore.DESCRIBE_FULL_SQL,
    "describe_daily_dashboard": explore.DESCRIBE_DASHBOARD_SQL,
    "corr_daily": explore.CORRELATION_FULL_SQL,
    "corr_daily_dashboard": explore.CORRELATION_DASHBOARD_SQL,
    "season_month": explore.SEASON_MONTH_SQL,
    "season_month_dashboard": explore.SEASON_MONTH_DASHBOARD_SQL,
    "season_weekday": explore.SEASON_WEEKDAY_SQL,
    "season_weekday_dashboard": explore.SEASON_WEEKDAY_DASHBOARD_SQL,
    "anomalous_days": explore.ANOMALOUS_DAYS_SQL,
    "anomalous_days_dashboard": explore.ANOMALOUS_DAYS_DASHBOARD_SQL,
    "anomalous_days_by_region": explore.REGION_ANOMALIES_SQL,
    "decomposition": explore.DECOMPOSITION_SQL,
    "decomposition_dashboard": explore.DECOMPOSITION_DASHBOARD_SQL,
    "top_days": explore.TOP_DAYS_SQL,
    "top_days_dashboard": explore.TOP_DAYS_DASHBOARD_SQL,
    "full_profile_run": profiles.FULL_SUMMARY_SQL,
    "dashboard_profile_run": profiles.DASHBOARD_SUMMARY_SQL,
    "report_before_after": profiles.BEFORE_AFTER_SQL,
    "region": views.REGION_SQL,
    "region_domain": views.REGION_DOMAIN_SQL,
    "filter_bounds": views.FILTER_BOUNDS_SQL,
    "mag_class": views.MAG_CLASS_SQL,
    "mag_color": views.MAG_COLOR_SQL,
    "kpi_default_view": views.KPI_DEFAULT_VIEW_SQL,
    "map_center": views.MAP_CENTER_SQL,
    "geo_scatter": views.GEO_SCATTER_SQL,
    "hist_magnitude": views.MAGNITUDE_HISTOGRAM_SQL,
    "hist_depth": views.DEPTH_HISTOGRAM_SQL,
    "table_export": views.DETAIL_TABLE_SQL,
    "filter_events": views.FILTER_EVENTS_SQL,
    "saved_filter_kpis": views.SAVED_FILTER_KPIS_SQL,
    "filtered_daily": views.FILTERED_DAILY_SQL,
    "top_regions": views.TOP_REGIONS_SQL,
    "gap_stats_by_region": audit.GAP_STATISTICS_BY_REGION_SQL,
    "mag_type_profile": views.MAG_TYPE_PROFILE_SQL,
    "region_daily_series": explore.REGION_SERIES_SQL,
    "pull_coverage_gaps": pulls.COVERAGE_GAPS_SQL,
    "event_identity": identity.EVENT_IDENTITY_SQL,
    "catalogue_history": catalogue.HISTORY_SQL,
    "map_tiles": views.MAP_TILES_SQL,
}

ORDERED = {"table_export"}

# The copy with nulls, repeated rows and repeated keys checks every job; the
# smallest regular tables check the jobs whose inputs differ most from it.
ON_SMALL = ["event_gaps", "region_daily_series", "pull_coverage_gaps", "event_identity", "catalogue_history", "map_tiles", "treated_events", "daily_series_full", "decomposition", "full_profile_run", "filter_events"]
CASES = [("odd", n) for n in sorted(PAIRS)] + [("sf0.001", n) for n in ON_SMALL]


@pytest.mark.parametrize("folder,name", CASES)
def test_job_equals_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, data_dir)
    problem = diff(result, duck(data_dir), PAIRS[name], ordered=name in ORDERED)
    assert problem is None, problem
