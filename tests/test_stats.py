"""Distributed quantiles and histograms against numpy on rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlens.functions.stats import SMALL_GROUP, histogram, quantiles


def _frame(spark, groups):
    rows = [(g, float(v) if v is not None else None) for g, values in groups.items() for v in values]
    return spark.createDataFrame(rows, "g STRING, v DOUBLE")


@pytest.mark.parametrize("size", [1, 2, 5, 1000, SMALL_GROUP + 5000])
def test_exact_quantiles_match_linear_interpolation(spark, size):
    rng = np.random.default_rng(size)
    values = np.round(rng.gamma(2.0, 3.0, size), 3)
    # A hot value holding a third of the rows, plus nulls, as skewed data would.
    values[: size // 3] = values[0]
    groups = {"a": list(values) + [None, None], "b": list(values[: max(1, size // 2)] * -1)}
    probs = {"p01": 0.01, "q1": 0.25, "med": 0.5, "q3": 0.75, "p99": 0.99}
    got = {r["g"]: r for r in quantiles(_frame(spark, groups), "v", probs, keys=["g"]).collect()}
    for g, vals in groups.items():
        arr = np.array([x for x in vals if x is not None], dtype=float)
        assert got[g]["n"] == len(arr)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(np.quantile(arr, p), rel=1e-12, abs=1e-12)


def test_approx_quantiles_rank_within_bound(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=20000)
    df = spark.createDataFrame([(float(x),) for x in values], "v DOUBLE")
    got = quantiles(df, "v", {"q": 0.25}, method="approx").first()["q"]
    ranks = np.flatnonzero(np.sort(values) == got)
    assert len(ranks) and abs(ranks[0] - 0.25 * (len(values) - 1)) <= 0.01 * len(values)


def test_quantiles_of_empty_input_give_no_row(spark):
    df = spark.createDataFrame([(None,)], "v DOUBLE")
    assert quantiles(df, "v", {"m": 0.5}).count() == 0


def test_histogram_counts_edges_and_constant(spark):
    values = [0.0, 1.0, 2.0, 2.5, 5.0, 10.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v DOUBLE")
    rows = histogram(df, "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [3, 1, 1, 1]
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == 10.0
    counts, _ = np.histogram([v for v in values if v is not None], bins=4)
    assert [r["count"] for r in rows] == list(counts)
    const = spark.createDataFrame([(3.0,), (3.0,)], "v DOUBLE")
    rows = histogram(const, "v", 30).orderBy("bin").collect()
    assert len(rows) == 30 and sum(r["count"] for r in rows) == 2
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == pytest.approx(3.5)
    empty = spark.createDataFrame([(None,)], "v DOUBLE")
    assert histogram(empty, "v", 30).count() == 0


def test_histogram_random_against_numpy(spark):
    rng = np.random.default_rng(3)
    values = rng.exponential(5.0, 5000)
    df = spark.createDataFrame([(float(x),) for x in values], "v DOUBLE")
    rows = histogram(df, "v", 50).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=50)
    assert sum(r["count"] for r in rows) == len(values)
    # numpy places values by the same edges up to rounding at a boundary
    assert np.abs(np.array([r["count"] for r in rows]) - counts).sum() <= 2
    assert df.where(F.col("v").isNull()).count() == 0


def test_values_are_not_gathered_by_group(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quantiles(_frame(spark, {"a": range(50), "b": [1, None]}), "v", {"q1": 0.25}, keys=["g"])._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
