"""Classification metrics over long score tables.

A score table has one row per scored example with a 0/1 outcome column and a
probability column, plus any grouping columns ``by`` (cell, model, horizon,
...), so one job evaluates every group at once.

Curves and areas are exact. They are built from per-distinct-score counts with
prefix sums computed in two levels: totals of fixed score buckets first (small:
groups x buckets), then a running sum inside each (group, bucket). No task ever
holds all distinct scores of a large group, and every area is a plain sum of
per-point terms, so no lag over the curve is needed.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from climhaz.functions.columns import safe_ratio

CUTOFF = 0.5
SCORE_BUCKETS = 256
RELIABILITY_EDGES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def confusion(scores: DataFrame, by: list[str], p: str = "p", y: str = "y", cutoff: float = CUTOFF) -> DataFrame:
    """tp, fp, fn, tn per group; a row is predicted positive when ``p > cutoff``."""
    pred = _c(p) > F.lit(cutoff)
    pos = _c(y) == 1
    return scores.groupBy(*by).agg(
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )


def normalized_confusion(conf: DataFrame) -> DataFrame:
    """Adds rates normalised by the true class; NULL when the class is absent."""
    return conf.withColumn("tpr_norm", safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"), None)).withColumn(
        "tnr_norm", safe_ratio(F.col("tn"), F.col("tn") + F.col("fp"), None)
    )


def cutoff_metrics(conf: DataFrame) -> DataFrame:
    """Accuracy, precision, recall (= sensitivity), F1, specificity, balanced
    accuracy and MCC from confusion counts; a zero denominator gives 0."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    recall = safe_ratio(tp, tp + fn)
    specificity = safe_ratio(tn, tn + fp)
    has_pos = (tp + fn) > 0
    has_neg = (tn + fp) > 0
    balanced = (
        F.when(has_pos & has_neg, (recall + specificity) / 2)
        .when(has_pos, recall)
        .when(has_neg, specificity)
        .otherwise(F.lit(0.0))
    )
    product = (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)
    mcc = F.when(product == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / F.sqrt(product))
    return conf.select(
        "*",
        safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        safe_ratio(tp, tp + fp).alias("precision"),
        recall.alias("recall"),
        recall.alias("sensitivity"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        specificity.alias("specificity"),
        balanced.alias("balanced_accuracy"),
        mcc.alias("mcc"),
    )


def brier(scores: DataFrame, by: list[str], p: str = "p", y: str = "y") -> DataFrame:
    """Rows and mean squared difference between probability and outcome."""
    return scores.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(_c(p) - _c(y).cast("double"), 2)).alias("brier"),
    )


def score_points(scores: DataFrame, by: list[str], p: str = "p", y: str = "y",
                 buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One row per group and distinct score with:

    ``pos``/``neg`` rows at that score, ``tp``/``fp`` rows scoring at least
    that much, and the group's class totals ``P``/``N``.

    Scores are expected in [0, 1]; values outside fall into the end buckets,
    which keeps the result exact.
    """
    pts = scores.groupBy(*by, F.col(p).alias("score")).agg(
        F.sum(_c(y)).cast("long").alias("pos"),
        (F.count(F.lit(1)) - F.sum(_c(y))).cast("long").alias("neg"),
    )
    bucket = F.least(F.greatest(F.floor(F.col("score") * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int")
    pts = pts.withColumn("bucket", bucket)
    totals = pts.groupBy(*by, "bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    higher = Window.partitionBy(*by).orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "bucket",
        F.coalesce(F.sum("bpos").over(higher), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("bneg").over(higher), F.lit(0)).alias("neg_above"),
        F.sum("bpos").over(whole).alias("P"),
        F.sum("bneg").over(whole).alias("N"),
    )
    inside = Window.partitionBy(*by, "bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return pts.join(offsets, [*by, "bucket"]).select(
        *by, "score", "pos", "neg",
        (F.col("pos_above") + F.sum("pos").over(inside)).alias("tp"),
        (F.col("neg_above") + F.sum("neg").over(inside)).alias("fp"),
        "P", "N",
    )


def _roc_term() -> Column:
    # trapezoid slice between this point and the previous one
    # (as doubles: products of counts overflow BIGINT in groups of billions of rows)
    number = lambda name: F.col(name).cast("double")
    return (number("neg") / number("N")) * ((2 * number("tp") - number("pos")) / (2 * number("P")))


def _pr_kept() -> Column:
    # thresholds down to the first one that reaches full recall
    return (F.col("tp") - F.col("pos")) < F.col("P")


def _precision() -> Column:
    return F.col("tp") / (F.col("tp") + F.col("fp"))


def _previous_precision() -> Column:
    prev_tp = F.col("tp") - F.col("pos")
    prev_all = prev_tp + F.col("fp") - F.col("neg")
    return F.when(prev_all == 0, F.lit(1.0)).otherwise(prev_tp / prev_all)


def _pr_term() -> Column:
    return (F.col("pos") / F.col("P")) * (_precision() + _previous_precision()) / 2.0


def _ap_term() -> Column:
    return (F.col("pos") / F.col("P")) * _precision()


def areas(points: DataFrame, by: list[str]) -> DataFrame:
    """ROC-AUC (trapezoid, ties count half), trapezoid PR-AUC anchored at
    (recall 0, precision 1), and step-wise average precision, per group.
    Areas are 0 when a needed class is absent."""
    both = (F.col("P") > 0) & (F.col("N") > 0)
    has_pos = F.col("P") > 0
    agg = points.groupBy(*by).agg(
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(F.when(both, _roc_term()).otherwise(0.0)).alias("roc_auc"),
        F.sum(F.when(has_pos & _pr_kept(), _pr_term()).otherwise(0.0)).alias("pr_auc"),
        F.sum(F.when(has_pos, _ap_term()).otherwise(0.0)).alias("average_precision"),
    )
    return agg


def roc_curve(points: DataFrame, by: list[str]) -> DataFrame:
    """Points (threshold, fpr, tpr) per distinct score plus the origin with a
    NULL threshold; the group's ROC-AUC on every row."""
    auc = areas(points, by).select(*by, "roc_auc")
    curve = points.select(
        *by, F.col("score").alias("threshold"),
        safe_ratio(F.col("fp"), F.col("N")).alias("fpr"),
        safe_ratio(F.col("tp"), F.col("P")).alias("tpr"),
    )
    origin = points.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return curve.unionByName(origin).join(auc, by)


def pr_curve(points: DataFrame, by: list[str]) -> DataFrame:
    """Precision-recall points down to full recall plus the (recall 0,
    precision 1) anchor; the group's trapezoid PR-AUC on every row. Groups
    without positives have no curve."""
    with_pos = points.filter(F.col("P") > 0)
    auc = areas(with_pos, by).select(*by, "pr_auc")
    curve = with_pos.filter(_pr_kept()).select(
        *by, F.col("score").alias("threshold"),
        (F.col("tp") / F.col("P")).alias("recall"),
        _precision().alias("precision"),
    )
    anchor = with_pos.select(*by).distinct().select(
        *by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision")
    )
    return curve.unionByName(anchor).join(auc, by)


SCOREBOARD_METRICS = [
    "accuracy", "precision", "recall", "f1", "balanced_accuracy", "specificity", "sensitivity",
    "roc_auc", "pr_auc", "average_precision", "mcc", "brier",
]


def scoreboard_from_points(points: DataFrame, by: list[str], cutoff: float = CUTOFF) -> DataFrame:
    """The scoreboard from a ``score_points`` table: confusion counts, Brier
    score and the three areas are all sums over distinct scores, so one
    aggregate produces the whole row."""
    above = F.col("score") > F.lit(cutoff)
    zero = F.lit(0).cast("long")
    both = (F.col("P") > 0) & (F.col("N") > 0)
    has_pos = F.col("P") > 0
    squared = F.col("pos") * F.pow(F.col("score") - 1.0, 2) + F.col("neg") * F.pow(F.col("score"), 2)
    agg = points.groupBy(*by).agg(
        F.sum(F.when(above, F.col("pos")).otherwise(zero)).alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(zero)).alias("fp"),
        F.sum(F.when(~above, F.col("pos")).otherwise(zero)).alias("fn"),
        F.sum(F.when(~above, F.col("neg")).otherwise(zero)).alias("tn"),
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(F.when(both, _roc_term()).otherwise(0.0)).alias("roc_auc"),
        F.sum(F.when(has_pos & _pr_kept(), _pr_term()).otherwise(0.0)).alias("pr_auc"),
        F.sum(F.when(has_pos, _ap_term()).otherwise(0.0)).alias("average_precision"),
        (F.sum(squared) / F.sum(F.col("pos") + F.col("neg"))).alias("brier"),
    )
    return cutoff_metrics(agg).select(*by, "positives", "negatives", *SCOREBOARD_METRICS)


def scoreboard(scores: DataFrame, by: list[str], p: str = "p", y: str = "y", cutoff: float = CUTOFF) -> DataFrame:
    """The full metric row per group: class counts, cutoff metrics, areas and Brier."""
    return scoreboard_from_points(score_points(scores, by, p, y), by, cutoff)


def reliability_curve(scores: DataFrame, by: list[str], p: str = "p", y: str = "y",
                      edges: list[float] = RELIABILITY_EDGES) -> DataFrame:
    """Mean score and positive rate per right-closed bin; the bin is the
    number of inner edges strictly below the score. Empty bins give no row."""
    bin_no = sum((_c(p) > F.lit(e)).cast("int") for e in edges)
    return scores.groupBy(*by, bin_no.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(_c(p)).alias("mean_p"),
        F.avg(_c(y).cast("double")).alias("positive_rate"),
    )


@pandas_udf(T.DoubleType())
def chi2_upper_tail_1df(chi2: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return chi2.map(lambda v: 1.0 if v is None or pd.isna(v) else math.erfc(math.sqrt(v / 2.0)))


def mcnemar(paired: DataFrame, by: list[str], p_a: str, p_b: str, y: str = "y",
            cutoff: float = CUTOFF, name_a: str = "a", name_b: str = "b") -> DataFrame:
    """McNemar test of two models scored on the same rows: b = rows only
    model a gets right, c = rows only model b gets right, continuity-corrected
    chi-square with one degree of freedom; p = 1 when b + c = 0."""
    right_a = (_c(p_a) > F.lit(cutoff)).cast("int") == _c(y)
    right_b = (_c(p_b) > F.lit(cutoff)).cast("int") == _c(y)
    counts = paired.groupBy(*by).agg(
        F.count_if(right_a & ~right_b).alias("b"),
        F.count_if(~right_a & right_b).alias("c"),
    )
    chi2 = F.when(
        (F.col("b") + F.col("c")) > 0,
        F.pow(F.abs(F.col("b") - F.col("c")) - 1, 2).cast("double") / (F.col("b") + F.col("c")),
    )
    staged = counts.select(*by, F.lit(name_a).alias("model_a"), F.lit(name_b).alias("model_b"), "b", "c",
                           chi2.alias("chi2"))
    p_value = F.when(F.col("chi2").isNull(), F.lit(1.0)).otherwise(chi2_upper_tail_1df(F.col("chi2")))
    return staged.withColumn("p_value", p_value).withColumn("significant", F.col("p_value") < 0.05)
