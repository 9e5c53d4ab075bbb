"""Evaluation jobs against their reference SQL, plus hand-worked metric cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from climhaz.operators import calibration as cal
from climhaz.operators import metrics as M
from climhaz.plans import evaluation as E
from climhaz.plans.oracles import load_sql
from conftest import assert_same_rows

JOBS = {
    "confusion_counts": E.confusion_counts,
    "threshold_metrics": E.threshold_metrics,
    "brier_score": E.brier_score,
    "roc_curve": E.roc_curve,
    "pr_curve": E.pr_curve,
    "average_precision": E.average_precision,
    "model_scoreboard": E.model_scoreboard,
    "rank_models": E.rank_models,
    "target_summary": E.target_summary,
    "melt_metrics": E.melt_metrics,
    "reliability_curve": E.reliability_curve,
    "around_first_event": E.around_first_event,
    "probability_timeline": E.probability_timeline,
    "classify_scores": E.classify_scores,
    "risk_levels": E.risk_levels,
    "pair_scores": E.pair_scores,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mcnemar_counts_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = E.mcnemar_test(spark, base).select("cell_id", "model_a", "model_b", "b", "c", "chi2")
    assert_same_rows(got, load_sql("mcnemar_counts"), base)


SIX = [(0.9, 1), (0.9, 0), (0.7, 1), (0.5, 1), (0.3, 0), (0.1, 0)]


@pytest.fixture()
def six(spark):
    return spark.createDataFrame([("g", p, y) for p, y in SIX], "g string, p double, y int")


def test_metrics_on_six_rows(six):
    board = M.scoreboard(six, ["g"]).collect()[0]
    conf = M.confusion(six, ["g"]).collect()[0]
    assert (conf.tp, conf.fp, conf.fn, conf.tn) == (2, 1, 1, 2)
    assert board.f1 == pytest.approx(2 / 3)
    assert board.mcc == pytest.approx(1 / 3)
    assert board.brier == pytest.approx(0.21)
    assert board.roc_auc == pytest.approx(13 / 18)
    assert board.average_precision == pytest.approx(23 / 36)
    assert board.pr_auc == pytest.approx(49 / 72)


def test_metrics_goldens(spark):
    """Confusion counts back-solved from published rates give their F1 and MCC."""
    rows = [(149, 272, 66, 609, 0.468553, 0.313737), (89, 15, 8, 984, 0.885572, 0.874679),
            (37, 88, 8, 963, 0.435294, 0.460987)]
    conf = spark.createDataFrame([(i, r[0], r[1], r[2], r[3]) for i, r in enumerate(rows)],
                                 "i int, tp long, fp long, fn long, tn long")
    got = {r.i: r for r in M.cutoff_metrics(conf).collect()}
    for i, r in enumerate(rows):
        assert got[i].f1 == pytest.approx(r[4], abs=1e-6)
        assert got[i].mcc == pytest.approx(r[5], abs=1e-6)


def test_metrics_ignore_partitioning(six):
    a = M.scoreboard(six.repartition(5), ["g"]).collect()[0].asDict()
    b = M.scoreboard(six.coalesce(1), ["g"]).collect()[0].asDict()
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == (pytest.approx(b[k]) if isinstance(b[k], float) else b[k])


def test_one_class_areas(spark):
    df = spark.createDataFrame([("g", 0.2, 0), ("g", 0.7, 0)], "g string, p double, y int")
    row = M.scoreboard(df, ["g"]).collect()[0]
    assert row.roc_auc == 0 and row.pr_auc == 0 and row.average_precision == 0
    assert row.balanced_accuracy == pytest.approx(0.5)


def test_isotonic_example(spark, six):
    model = cal.fit_isotonic(six)
    probe = spark.createDataFrame([(0.0,), (0.4,), (1.0,)], "p double")
    got = [r.p_iso for r in cal.apply_isotonic(probe, model).orderBy("p").collect()]
    assert got == pytest.approx([0.0, 0.375, 0.75])


def test_platt_minimises_penalised_loss(spark, six):
    fitted = cal.fit_platt(six)
    a, b = float(fitted[0].coefficients[0]), float(fitted[0].intercept)

    def loss(a, b):
        total = a * a / 2
        for p, y in SIX:
            q = 1 / (1 + math.exp(-(a * p + b)))
            total -= y * math.log(q) + (1 - y) * math.log(1 - q)
        return total

    best = loss(a, b)
    for da, db in [(1e-3, 0), (-1e-3, 0), (0, 1e-3), (0, -1e-3)]:
        assert loss(a + da, b + db) >= best - 1e-12


def test_mcnemar_example(spark):
    # b = 10 rows only model a gets right, c = 2 only model b
    rows = [(1, 0.9, 0.1, 1)] * 10 + [(1, 0.1, 0.9, 1)] * 2 + [(2, 0.9, 0.9, 1)]
    df = spark.createDataFrame(rows, "cell_id long, p_a double, p_b double, y int")
    got = {r.cell_id: r for r in M.mcnemar(df, ["cell_id"], "p_a", "p_b").collect()}
    assert got[1].chi2 == pytest.approx(49 / 12)
    assert got[1].p_value == pytest.approx(0.0433, abs=1e-4)
    assert got[1].significant
    assert got[2].chi2 is None and got[2].p_value == 1.0


def test_reliability_bins_are_right_closed(spark):
    df = spark.createDataFrame([(0.1, 0), (0.11, 1), (1.0, 1), (0.0, 0)], "p double, y int")
    got = {r.bin: r.n for r in M.reliability_curve(df.withColumn("m", F.lit(1)), ["m"]).collect()}
    assert got == {0: 2, 1: 1, 9: 1}
