"""Daily-series operators on small series built here, checked by hand and
against numpy renditions of the published definitions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.operators import explore, series

D0 = dt.date(2024, 3, 1)


def _rollup(spark, days):
    rows = [(D0 + dt.timedelta(days=d), n, mag, mag, depth, 0, 0, None) for d, n, mag, depth in days]
    return spark.createDataFrame(
        rows,
        "date DATE, quake_count BIGINT, avg_magnitude DOUBLE, max_magnitude DOUBLE, avg_depth DOUBLE, "
        "tsunami_count BIGINT, total_felt BIGINT, avg_sig DOUBLE",
    )


def test_spine_fill_and_interpolation(spark):
    rollup = _rollup(spark, [(0, 2, 1.0, 10.0), (1, 1, 2.0, None), (4, 3, 5.0, 40.0)])
    spine = series.daily_spine(rollup).orderBy("date").collect()
    assert [r["has_events"] for r in spine] == [True, True, False, False, True]
    filled = series.daily_filled(series.daily_spine(rollup), rollup)
    out = series.daily_interpolated(filled).orderBy("date").collect()
    assert [r["quake_count"] for r in out] == [2, 1, 0, 0, 3]
    assert [r["avg_magnitude"] for r in out] == pytest.approx([1.0, 2.0, 3.0, 4.0, 5.0])
    assert [r["avg_depth"] for r in out] == pytest.approx([10.0, 17.5, 25.0, 32.5, 40.0])
    assert all(r["avg_sig"] is None for r in out)


def test_leading_nulls_stay_and_trailing_take_last(spark):
    rollup = _rollup(spark, [(0, 1, None, 5.0), (2, 1, 4.0, 5.0), (3, 1, None, 5.0)])
    out = series.daily_interpolated(series.daily_filled(series.daily_spine(rollup), rollup)).orderBy("date")
    assert [r["avg_magnitude"] for r in out.collect()] == [None, None, 4.0, 4.0]


def test_moving_average_pct_change_and_calendar(spark):
    rollup = _rollup(spark, [(d, d + 1, float(d % 3), 1.0) for d in range(40)])
    s = series.calendar_features(series.pct_change(series.moving_averages(rollup))).orderBy("date").collect()
    counts = np.arange(1, 41)
    assert s[3]["quake_count_ma7"] == pytest.approx(counts[:4].mean())
    assert s[35]["quake_count_ma30"] == pytest.approx(counts[6:36].mean())
    assert s[0]["avg_magnitude_pct_change"] is None
    assert s[1]["avg_magnitude_pct_change"] is None  # previous value 0
    assert s[2]["avg_magnitude_pct_change"] == pytest.approx(1.0)
    # 2024-03-01 is a Friday
    assert (s[0]["day_of_week"], s[0]["is_weekend"], s[1]["is_weekend"], s[0]["month"]) == (4, 0, 1, 3)


def test_standardised_constant_and_nulls(spark):
    rollup = _rollup(spark, [(d, 5, None if d == 0 else float(d), 2.0) for d in range(10)])
    out = series.standardised(rollup, ["quake_count", "avg_magnitude", "avg_depth"]).orderBy("date").collect()
    assert all(r["quake_count_z"] == 0.0 for r in out)
    assert out[0]["avg_magnitude_z"] is None
    mags = np.arange(1, 10, dtype=float)
    assert out[1]["avg_magnitude_z"] == pytest.approx((1 - mags.mean()) / mags.std())


def test_correlation_constant_and_symmetry(spark):
    rows = _rollup(spark, [(d, d * 2 + 1, float(d) ** 0.5, 3.0) for d in range(20)])
    corr = {(r["var_a"], r["var_b"]): r["corr"] for r in explore.correlation(rows, ["quake_count", "avg_magnitude", "avg_depth"]).collect()}
    assert len(corr) == 9
    assert corr[("quake_count", "quake_count")] == 1.0
    assert corr[("avg_depth", "avg_depth")] is None and corr[("quake_count", "avg_depth")] is None
    x, y = np.arange(20) * 2 + 1, np.arange(20) ** 0.5
    assert corr[("quake_count", "avg_magnitude")] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert corr[("avg_magnitude", "quake_count")] == corr[("quake_count", "avg_magnitude")]


def test_top_days_ties_take_earliest(spark):
    rows = _rollup(spark, [(d, 7, 1.0, 1.0) for d in range(16)] + [(20, 3, 1.0, 1.0)])
    top = [r["date"] for r in explore.top_days(rows).collect()]
    assert top == [D0 + dt.timedelta(days=d) for d in range(15)]


def _decompose(x, period=30):
    n, half = len(x), period // 2
    trend = np.full(n, np.nan)
    for t in range(half, n - half):
        trend[t] = (0.5 * x[t - half] + x[t - half + 1 : t + half].sum() + 0.5 * x[t + half]) / period
    detr = x - trend
    s = np.array([np.nanmean(detr[j::period]) for j in range(period)])
    s -= s.mean()
    seasonal = np.array([s[t % period] for t in range(n)])
    return trend, seasonal, x - trend - seasonal


def test_decomposition_matches_definition_and_length_rule(spark):
    rng = np.random.default_rng(1)
    x = (rng.poisson(20, 75) + 10 * np.sin(np.arange(75) / 5)).round()
    rows = _rollup(spark, [(d, int(v), 1.0, 1.0) for d, v in enumerate(x)])
    out = explore.decomposition(rows).orderBy("date").collect()
    trend, seasonal, resid = _decompose(x.astype(float))
    got_trend = np.array([np.nan if r["trend"] is None else r["trend"] for r in out])
    assert np.allclose(got_trend, trend, equal_nan=True)
    assert np.allclose([r["seasonal"] for r in out], seasonal)
    assert np.allclose([np.nan if r["resid"] is None else r["resid"] for r in out], resid, equal_nan=True)
    assert abs(sum(r["seasonal"] for r in out[:30])) < 1e-9
    sixty = _rollup(spark, [(d, d % 7, 1.0, 1.0) for d in range(60)])
    assert explore.decomposition(sixty).count() == 60
    short = _rollup(spark, [(d, d % 7, 1.0, 1.0) for d in range(59)])
    assert explore.decomposition(short, on_short="empty").count() == 0
    with pytest.raises(Exception, match="at least 60 days"):
        explore.decomposition(short).collect()


def test_anomalous_days_two_sided_and_constant(spark):
    days = [(d, 10, 1.0, 1.0) for d in range(40)] + [(40, 100, 1.0, 1.0)]
    out = explore.anomalous_days(_rollup(spark, days)).collect()
    assert [r["date"] for r in out] == [D0 + dt.timedelta(days=40)]
    flat = _rollup(spark, [(d, 10, 1.0, 1.0) for d in range(10)])
    assert explore.anomalous_days(flat).count() == 0
    assert explore.with_count_zscore(flat).where(F.col("quake_count_zscore").isNotNull()).count() == 0


def test_decomposition_fails_on_an_empty_series(spark):
    empty = _rollup(spark, [])
    with pytest.raises(Exception, match="at least 60 days"):
        explore.decomposition(empty).collect()
    assert explore.decomposition(empty, on_short="empty").count() == 0
