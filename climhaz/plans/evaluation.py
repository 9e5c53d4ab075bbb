"""Evaluation jobs over formula-made scores.

The evaluation suite is exercised on two transparent "stand-in" models whose
probabilities are simple functions of the atmosphere table, so every metric
can be checked exactly without a trained model:

* outcome ``y``: daily maximum temperature above 35 degrees;
* model ``a``: ``clip((temperature_avg_C - 10) / 30, 0, 1)``;
* model ``b``: ``clip((dewpoint_C + 20) / 40, 0, 1)``;

both rounded half up to two decimals. The same metric operators evaluate the
real models' score tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climhaz.functions.columns import clean_measure, clip01, date_between, parse_day
from climhaz.operators import calibration as cal
from climhaz.operators import metrics as M
from climhaz.operators.common import series_window
from climhaz.sources.tables import read_table

HOT_DAY_C = 35.0
MODELS = ["a", "b"]
TEST = ("2016-01-01", "2018-12-31")
VALIDATION = ("2013-01-01", "2015-12-31")

# Risk bands per hazard: lower bounds of Low, Medium and High.
RISK_BANDS = {
    "flood": (0.3, 0.6, 0.85),
    "heatwave": (0.2, 0.5, 0.8),
    "compound": (0.1, 0.3, 0.6),
}


def _clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    atmos = read_table(spark, base_dir, "atmos_daily").dropDuplicates()
    rows = atmos.select(
        "cell_id", parse_day("date", strict=True).alias("date"),
        clean_measure("temperature_max_C").alias("tmax"),
        clean_measure("temperature_avg_C").alias("tavg"),
        clean_measure("dewpoint_C").alias("dew"),
    )
    return rows.filter(F.col("tmax").isNotNull() & F.col("tavg").isNotNull() & F.col("dew").isNotNull())


def _with_scores(rows: DataFrame) -> DataFrame:
    return rows.select(
        "cell_id", "date",
        (F.col("tmax") > HOT_DAY_C).cast("int").alias("y"),
        F.round(clip01((F.col("tavg") - 10.0) / 30.0), 2).alias("p_a"),
        F.round(clip01((F.col("dew") + 20.0) / 40.0), 2).alias("p_b"),
    )


def wide_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per surviving atmosphere row: cell_id, date, y, p_a, p_b.
    Exact repeated rows are dropped; other repeated keys are kept."""
    return _with_scores(_clean_rows(spark, base_dir))


def standin_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long score table: cell_id, date, model, p, y."""
    wide = wide_scores(spark, base_dir)
    return wide.select(
        "cell_id", "date", "y",
        F.explode(F.array(
            F.struct(F.lit("a").alias("model"), F.col("p_a").alias("p")),
            F.struct(F.lit("b").alias("model"), F.col("p_b").alias("p")),
        )).alias("s"),
    ).select("cell_id", "date", "s.model", "s.p", "y")


def _one_row_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (cell_id, date): the largest temperature_max_C, then the
    largest temperature_avg_C, then the largest dewpoint_C."""
    best = _clean_rows(spark, base_dir).groupBy("cell_id", "date").agg(
        F.max(F.struct("tmax", "tavg", "dew")).alias("r")
    )
    return _with_scores(best.select("cell_id", "date", "r.tmax", "r.tavg", "r.dew"))


def _test_rows(df: DataFrame) -> DataFrame:
    return df.filter(date_between("date", *TEST))


# ---- jobs -----------------------------------------------------------------

def pair_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both models' probabilities side by side per cell and day."""
    return _one_row_per_day(spark, base_dir).select("cell_id", "date", "y", "p_a", "p_b")


def classify_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class prediction at 0.5 and flood risk band per scored row."""
    s = standin_scores(spark, base_dir)
    return s.select(
        "cell_id", "date", "model", "p",
        (F.col("p") > M.CUTOFF).cast("int").alias("pred"),
        risk_level(F.col("p"), RISK_BANDS["flood"]).alias("band"),
    )


def risk_level(p, bands) -> F.Column:
    """Highest band whose lower bound ``p`` reaches, else 'Minimal'."""
    low, medium, high = bands
    return (
        F.when(p >= high, "High").when(p >= medium, "Medium").when(p >= low, "Low").otherwise("Minimal")
    )


def risk_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model a's probability read as each hazard's, mapped to its risk level."""
    wide = wide_scores(spark, base_dir)
    per_hazard = wide.select(
        "cell_id", "date", F.col("p_a").alias("p"),
        F.explode(F.array(*[F.lit(h) for h in RISK_BANDS])).alias("hazard"),
    )
    level = F.lit(None).cast("string")
    for hazard, bands in RISK_BANDS.items():
        level = F.when(F.col("hazard") == hazard, risk_level(F.col("p"), bands)).otherwise(level)
    return per_hazard.select("cell_id", "date", "hazard", "p", level.alias("level"))


BY = ["cell_id", "model"]


def confusion_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    conf = M.confusion(standin_scores(spark, base_dir), BY)
    return M.normalized_confusion(conf).select(*BY, "tp", "fp", "fn", "tn", "tpr_norm", "tnr_norm")


def threshold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    conf = M.cutoff_metrics(M.confusion(standin_scores(spark, base_dir), BY))
    return conf.select(*BY, "accuracy", "precision", "recall", "sensitivity", "f1", "specificity",
                       "balanced_accuracy", "mcc")


def brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.brier(standin_scores(spark, base_dir), BY)


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = M.score_points(standin_scores(spark, base_dir), BY)
    return M.roc_curve(pts, BY).select(*BY, "threshold", "fpr", "tpr", "roc_auc")


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = M.score_points(standin_scores(spark, base_dir), BY)
    return M.pr_curve(pts, BY).select(*BY, "threshold", "recall", "precision", "pr_auc")


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = M.score_points(standin_scores(spark, base_dir), BY)
    return M.areas(pts, BY).select(*BY, "average_precision")


def model_scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.scoreboard(standin_scores(spark, base_dir), BY)


def reliability_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.reliability_curve(standin_scores(spark, base_dir), ["model"])


def rank_models(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Best and runner-up model per cell by (F1 + ROC-AUC) / 2, ties by name."""
    board = model_scoreboard(spark, base_dir).select(
        "cell_id", "model", ((F.col("f1") + F.col("roc_auc")) / 2).alias("score")
    )
    w = Window.partitionBy("cell_id").orderBy(F.col("score").desc(), F.col("model").asc())
    ranked = board.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("cell_id", "rank", "model", "score")


def target_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean F1, ROC-AUC and recall of each model over cells."""
    return model_scoreboard(spark, base_dir).groupBy("model").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("f1").alias("mean_f1"),
        F.avg("roc_auc").alias("mean_roc_auc"),
        F.avg("recall").alias("mean_recall"),
    )


def melt_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The scoreboard as (cell_id, model, metric, value) rows."""
    board = model_scoreboard(spark, base_dir)
    return board.unpivot(BY, M.SCOREBOARD_METRICS, "metric", "value")


def around_first_event(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Test rows within ``days`` of each group's first positive test day, or
    the whole group when it has none."""
    test = _test_rows(standin_scores(spark, base_dir))
    w = Window.partitionBy(*BY)
    first = F.min(F.when(F.col("y") == 1, F.col("date"))).over(w)
    staged = test.withColumn("first", first)
    keep = F.col("first").isNull() | F.col("date").between(
        F.date_sub("first", days), F.date_add("first", days)
    )
    return staged.filter(keep).select("cell_id", "model", "date", "p", "y")


def probability_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-period probabilities with an event marker on positive days."""
    test = _test_rows(standin_scores(spark, base_dir))
    return test.select(
        "cell_id", "date", "model", "p", "y",
        F.when(F.col("y") == 1, F.lit(1.0)).alias("event_marker"),
    )


LEAD_HORIZONS = (1, 3, 5, 7)


def lead_time_skill(spark: SparkSession, base_dir: str, horizons=LEAD_HORIZONS) -> DataFrame:
    """Same-day scores at row t against the outcome at row t + h, pooled over
    cells, per model and horizon."""
    daily = _one_row_per_day(spark, base_dir)
    w = series_window("cell_id")
    shifted = daily.select(
        "cell_id", "date", "p_a", "p_b", *[F.lead("y", h).over(w).alias(f"y_{h}") for h in horizons]
    )
    test = _test_rows(shifted)
    pairs = test.select(
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("model"), F.lit(h).cast("int").alias("horizon"),
                     F.col(f"p_{m}").alias("p"), F.col(f"y_{h}").alias("y"))
            for m in MODELS for h in horizons
        ])).alias("s")
    ).select("s.*").filter(F.col("y").isNotNull())
    return M.scoreboard(pairs, ["model", "horizon"])


def mcnemar_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether models a and b differ in correctness at 0.5, per cell."""
    return M.mcnemar(wide_scores(spark, base_dir), ["cell_id"], "p_a", "p_b")


def _calibration_rows(spark: SparkSession, base_dir: str):
    wide = wide_scores(spark, base_dir).select("cell_id", "date", "y", F.col("p_a").alias("p"))
    return wide.filter(date_between("date", *VALIDATION)), _test_rows(wide)


def platt_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model a calibrated by a logistic fit on validation rows, on test rows."""
    fit_rows, test = _calibration_rows(spark, base_dir)
    return cal.apply_platt(test, cal.fit_platt(fit_rows)).select("cell_id", "date", "y", "p", "p_platt")


def isotonic_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model a calibrated by an isotonic fit on validation rows, on test rows."""
    fit_rows, test = _calibration_rows(spark, base_dir)
    return cal.apply_isotonic(test, cal.fit_isotonic(fit_rows)).select("cell_id", "date", "y", "p", "p_iso")


def calibration_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test Brier score of model a: raw, Platt and isotonic."""
    fit_rows, test = _calibration_rows(spark, base_dir)
    both = cal.apply_isotonic(cal.apply_platt(test, cal.fit_platt(fit_rows)), cal.fit_isotonic(fit_rows))
    long = both.select(
        "y", F.explode(F.array(
            F.struct(F.lit("uncalibrated").alias("method"), F.col("p").alias("q")),
            F.struct(F.lit("platt").alias("method"), F.col("p_platt").alias("q")),
            F.struct(F.lit("isotonic").alias("method"), F.col("p_iso").alias("q")),
        )).alias("s"),
    ).select("s.method", "s.q", "y")
    return M.brier(long, ["method"], p="q")
