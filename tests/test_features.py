"""Feature jobs against their reference SQL, plus hand-worked cases and
leakage properties."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from climhaz.operators import features as FE
from climhaz.plans import features as P
from climhaz.plans.oracles import load_sql
from conftest import assert_same_rows

JOBS = {
    "build_feature_table": P.build_feature_table,
    "climate_baseline": P.climate_baseline,
    "variable_series": P.variable_series,
    "feature_correlations": P.feature_correlations,
    "collinear_feature_pairs": P.collinear_feature_pairs,
    "attach_labels": P.attach_labels,
    "forward_fill_impute": P.forward_fill_impute,
    "backward_fill": P.backward_fill,
    "standardize_features": P.standardize_features,
    "sequence_windows": P.sequence_windows,
    "expanding_folds": P.expanding_folds,
    "stratified_folds": P.stratified_folds,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, base), load_sql(name), base, rel_tol=1e-7)


def _daily(spark, values, col="rainfall"):
    rows = [(1, dt.date(2001, 1, i + 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"key long, date date, {col} double")


def test_rolling_sum_ignores_nulls(spark):
    """NULL, 1, 2, NULL, 4 with size 3 gives NULL, 1, 3, 3, 6."""
    df = _daily(spark, [None, 1.0, 2.0, None, 4.0])
    w = FE.series_window("key")
    got = df.select("date", F.sum("rainfall").over(w.rowsBetween(-2, 0)).alias("s")).orderBy("date").collect()
    assert [r.s for r in got] == [None, 1.0, 3.0, 3.0, 6.0]


def test_forward_fill_then_mean(spark):
    """NULL, 2, NULL, 5 (all training rows) gives 3, 2, 2, 5."""
    df = _daily(spark, [None, 2.0, None, 5.0], "x").withColumnRenamed("key", "cell_id")
    imputed, _ = FE.impute(df, ["x"])
    assert [r.x for r in imputed.orderBy("date").collect()] == [3.0, 2.0, 2.0, 5.0]


def test_backward_fill(spark):
    df = _daily(spark, [None, None, 2.0, None], "x").withColumnRenamed("key", "cell_id")
    out = FE.backward_fill(FE.forward_fill(df, ["x"]), ["x"])
    assert [r.x for r in out.orderBy("date").collect()] == [2.0, 2.0, 2.0, 2.0]


def test_sequence_windows_exclude_today(spark):
    """16 rows in one split give 2 windows; the first is rows 1-14 with row 15's label."""
    rows = [(1, dt.date(2001, 1, i + 1), "train", float(i), i) for i in range(16)]
    df = spark.createDataFrame(rows, "cell_id long, date date, split string, f double, y int")
    out = FE.sequence_windows(df, ["f"], keep=["y"]).orderBy("date").collect()
    assert len(out) == 2
    assert [v[0] for v in out[0].window] == [float(i) for i in range(14)]
    assert out[0].y == 14


def test_expanding_fold_boundaries(spark):
    start = dt.date(2000, 1, 1)
    dates = spark.createDataFrame([(start + dt.timedelta(days=i),) for i in range(4749)], "date date")
    folds = FE.expanding_folds(dates)
    got = {r.fold: (r.first, r.n) for r in folds.filter(F.col("role") == "validation").groupBy("fold").agg(
        F.min("date").alias("first"), F.count(F.lit(1)).alias("n")).collect()}
    for fold, pos in [(0, 1188), (1, 2375), (2, 3562)]:
        assert got[fold] == (start + dt.timedelta(days=pos), 1187)
    # training dates always precede the fold's validation dates
    bad = folds.groupBy("fold").agg(
        F.max(F.when(F.col("role") == "train", F.col("date"))).alias("t"),
        F.min(F.when(F.col("role") == "validation", F.col("date"))).alias("v"),
    ).filter(F.col("t") >= F.col("v"))
    assert bad.count() == 0


def test_features_ignore_later_rows(spark, sf001):
    """Changing later rows never changes earlier features (baselines held fixed)."""
    from climhaz.plans.ingest import aligned_climate

    aligned = aligned_climate(spark, sf001)
    cut = "2014-06-30"
    early = FE.build_features(aligned).filter(F.col("date") <= cut)
    trimmed = FE.build_features(aligned.filter(F.col("date") <= cut))
    diff = early.exceptAll(trimmed).count() + trimmed.exceptAll(early).count()
    assert diff == 0


def test_complete_series_has_thirty_lag_nulls(spark):
    rows = [(1, dt.date(2001, 1, 1) + dt.timedelta(days=i), *[1.0 + i] * 15) for i in range(20)]
    schema = "key long, date date, " + ", ".join(f"{v} double" for v in FE.DAILY_VARIABLES)
    feats = FE.daily_features(spark.createDataFrame(rows, schema), "key")
    nulls = feats.select(sum(F.count_if(F.col(c).isNull()) for c in FE.FEATURES).alias("n")).collect()[0].n
    assert nulls == 30


def test_correlations_are_right_for_large_means(spark):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(3000, 4)) @ draw.normal(size=(4, 4)) + [0, 1e7, -1e9, 5]
    x[draw.random(x.shape) < 0.2] = np.nan
    columns = {"a": x[:, 0], "b": x[:, 1], "c": x[:, 2], "d": x[:, 3], "same": np.full(3000, 0.1), "none": np.full(3000, np.nan)}
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(7)
    found = {(r.feature_a, r.feature_b): r for r in FE.correlation_pairs(df, list(columns)).collect()}
    assert len(found) == 15
    for (a, b), r in found.items():
        both = ~np.isnan(columns[a]) & ~np.isnan(columns[b])
        assert r.n == both.sum()
        if {a, b} & {"same", "none"}:
            assert r.r is None
        else:
            assert r.r == pytest.approx(np.corrcoef(columns[a][both], columns[b][both])[0, 1], abs=1e-7)
