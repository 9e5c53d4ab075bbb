"""Hazard classifiers on MLlib.

Training rows are imputed and scaled with statistics fitted on the training
period only, assembled into one vector column and cached once; every model
family, fold and setting then fits on that cached table. Class imbalance is
handled with a weight column (balanced weights, or positive-class weights
for the boosters). Only fitted parameters ever reach the Spark driver.

Model families and their MLlib stand-ins:

* logistic: ``LogisticRegression`` with L2 penalty, inverse strength C = 1;
* forest: ``RandomForestClassifier`` with square-root feature sampling;
* boosted (depth) and boosted (leaves): trees limited by depth or by leaf count (``leaf_boosting``). MLlib's
  ``GBTClassifier`` runs several Spark jobs for every tree of every model; here all models of a search or a stack share their passes.
"""

from __future__ import annotations

import json
import random
import threading
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml.classification import (
    GBTClassificationModel, LogisticRegression, LogisticRegressionModel,
    RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climhaz.functions.columns import is_train
from climhaz.operators import features as FE
from climhaz.operators.leaf_boosting import LeafBoosted, fit_leaf_boosted_together
from climhaz.operators.parallel import current_session, run_all

TARGETS = {"flood": "flood_target", "heatwave": "heatwave_target", "compound": "compound_target"}
SEED = 42
POS_WEIGHT_EPS = 1e-5

# MLlib's trees send statistics of every node from every task, so what they shuffle grows with the number of tasks.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 50_000, 2_000_000
# A fit on so many rows keeps the cluster busy by itself, and holds them in memory: few run at once.
LARGE_FIT_ROWS = 500_000
_large_fits = threading.BoundedSemaphore(2)


def feature_set(target: str) -> list[str]:
    """Heatwave models never see features derived from the labelled variable."""
    return FE.feature_columns(FE.HEAT_PROXY) if target == "heatwave" else list(FE.FEATURES)


# ---- preparation ----------------------------------------------------------

@dataclass
class Preparation:
    """Fitted preparation state: fill means, scaler and column order."""
    means: dict[str, float | None]
    scaler: dict[str, tuple[float | None, float | None]]
    columns: list[str] = field(default_factory=lambda: list(FE.FEATURES))

    def apply(self, rows: DataFrame, forward_fill: bool = True, key: str = "cell_id") -> DataFrame:
        """Forward fill (optional), fill means, scale; remaining NULLs
        (features never seen in training) become 0 for the model input."""
        df = FE.forward_fill(rows, self.columns, key) if forward_fill else rows
        out = []
        for c in df.columns:
            if c in self.columns:
                m = self.means.get(c)
                x = F.col(c).cast("double")
                if m is not None:
                    x = F.coalesce(x, F.lit(float(m)))
                mean, std = self.scaler[c]
                if mean is not None:
                    x = (x - F.lit(mean)) / F.lit(std) if std else x - F.lit(mean)
                out.append(F.coalesce(x, F.lit(0.0)).alias(c))
            else:
                out.append(F.col(c))
        return df.select(*out)

    def to_json(self) -> str:
        return json.dumps({"means": self.means, "scaler": self.scaler, "columns": self.columns})

    @staticmethod
    def from_json(text: str) -> "Preparation":
        d = json.loads(text)
        return Preparation(d["means"], {k: tuple(v) for k, v in d["scaler"].items()}, d["columns"])


def fit_preparation(rows: DataFrame, key: str = "cell_id", train=None, filled: bool = False) -> Preparation:
    """Fill means (after a forward fill) and the population-std scaler, both
    from training rows only, in one pass. ``filled`` says the rows are
    already forward filled, so the per-series window is not run again."""
    filled = rows if filled else FE.forward_fill(rows, FE.FEATURES, key)
    means, scaler = FE.fill_and_scale_stats(filled, FE.FEATURES, train)
    return Preparation(means, scaler)


def assemble(rows: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="keep").transform(rows)


def positive_probability(scored: DataFrame, out: str = "p") -> DataFrame:
    return scored.withColumn(out, vector_to_array("probability")[1])


# ---- weights --------------------------------------------------------------

def class_counts(rows: DataFrame, label: str) -> tuple[int, int]:
    r = rows.agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")).collect()[0]
    return int(r.pos), int(r.neg)


def balanced_weight(label: str, pos: int, neg: int) -> F.Column:
    n = pos + neg
    wp = n / (2.0 * pos) if pos else 0.0
    wn = n / (2.0 * neg) if neg else 0.0
    return F.when(F.col(label) == 1, F.lit(wp)).otherwise(F.lit(wn))


def positive_weight(label: str, pos: int, neg: int) -> F.Column:
    return F.when(F.col(label) == 1, F.lit(neg / (pos + POS_WEIGHT_EPS))).otherwise(F.lit(1.0))


# ---- families -------------------------------------------------------------

FOREST_GRID = [{"trees": t, "depth": d} for t in (50, 100) for d in (5, 10)]
DEPTH_GRID = [{"rounds": r, "depth": d, "rate": a} for r in (50, 100) for d in (3, 5) for a in (0.01, 0.1)]
LEAVES_GRID = [{"rounds": r, "leaves": l, "rate": a} for r in (50, 100) for l in (15, 31) for a in (0.01, 0.1)]
FAMILY_GRIDS = {"forest": FOREST_GRID, "boosted_depth": DEPTH_GRID, "boosted_leaves": LEAVES_GRID}
BOOSTED = ("boosted_depth", "boosted_leaves")


def boosting(family: str, setting: dict | None) -> dict:
    """A boosted family's setting in the terms of ``leaf_boosting``. Depth-limited trees may have leaves of
    any number of rows, if their curvature is at least 1."""
    s = dict(setting or {})
    if family == "boosted_depth":
        s = {"depth": 5} | s
        s |= {"leaves": 2 ** s["depth"], "least_rows": 1, "least_curvature": 1.0}
    return s


def estimator(family: str, setting: dict | None, label: str, features: str = "features"):
    """An unfitted MLlib estimator of a family with one setting."""
    s = setting or {}
    if family == "logistic":
        return LogisticRegression(featuresCol=features, labelCol=label, weightCol="w", maxIter=1000,
                                  elasticNetParam=0.0, standardization=False, regParam=s.get("reg", 0.0))
    if family == "forest":
        return RandomForestClassifier(featuresCol=features, labelCol=label, weightCol="w", seed=SEED,
                                      numTrees=s.get("trees", 100), maxDepth=s.get("depth", 5),
                                      featureSubsetStrategy="sqrt")
    raise ValueError(f"unknown model family {family}")


def weighted(rows: DataFrame, family: str, label: str) -> tuple[DataFrame, int, int]:
    pos, neg = class_counts(rows, label)
    w = positive_weight(label, pos, neg) if family in BOOSTED else balanced_weight(label, pos, neg)
    return rows.withColumn("w", w), pos, neg


def fit_tasks(n: int, cores: int) -> int:
    """How many tasks learn from ``n`` rows: one a core, fewer for small tables, more only where a task's rows would be too many."""
    return max(min(cores, 1 + n // LEAST_TASK_ROWS), -(-n // MOST_TASK_ROWS))


def fit(rows: DataFrame, family: str, label: str, setting: dict | None = None):
    """Fit one family on ``rows`` (with an assembled ``features`` column).
    Returns None when the rows hold a single class."""
    data, pos, neg = weighted(rows, family, label)
    if pos == 0 or neg == 0:
        return None
    s = dict(setting or {})
    if family == "logistic":
        # scikit-learn's C = 1 objective divided by the weight total
        s["reg"] = 1.0 / float(pos + neg)
    if family in BOOSTED:
        return fit_leaf_boosted_together([data], label, [boosting(family, s)])[0][0]
    data = data.coalesce(fit_tasks(pos + neg, rows.sparkSession.sparkContext.defaultParallelism))
    with _large_fits if pos + neg > LARGE_FIT_ROWS else nullcontext():
        return estimator(family, s, label).fit(data.withColumn(label, F.col(label).cast("double")))


def fit_all(tables: list[DataFrame], bases: list[tuple[str, dict | None]], label: str) -> list[list]:
    """``fit`` for each table and each family with its setting. Boosted models share their passes over the rows."""
    fitted = [[None] * len(bases) for _ in tables]
    boosted = [b for b, (family, _) in enumerate(bases) if family in BOOSTED]
    others = [(t, b) for t in range(len(tables)) for b in range(len(bases)) if b not in boosted]
    for (t, b), model in zip(others, run_all(lambda task: fit(tables[task[0]], bases[task[1]][0], label, bases[task[1]][1]), others)):
        fitted[t][b] = model
    counted = run_all(lambda table: weighted(table, BOOSTED[0], label), tables) if boosted else []
    both = [t for t, (_, pos, neg) in enumerate(counted) if pos and neg]  # tables with both classes
    if both:
        models = fit_leaf_boosted_together([counted[t][0] for t in both], label, [boosting(*bases[b]) for b in boosted])
        for t, row in zip(both, models):
            for b, model in zip(boosted, row):
                fitted[t][b] = model
    return fitted


@dataclass
class ConstantScore:
    """Served for a target whose training rows hold a single class: every row
    gets the training positive rate."""
    p: float


def score(model, rows: DataFrame, out: str = "p") -> DataFrame:
    if isinstance(model, ConstantScore):
        return rows.withColumn(out, F.lit(float(model.p)))
    if isinstance(model, LeafBoosted):
        return rows.withColumn(out, model.probability(F.col("features")))
    scored = model.transform(rows)
    return positive_probability(scored, out).drop("rawPrediction", "probability", "prediction")


# ---- search ---------------------------------------------------------------

def sample_settings(family: str, k: int = 2, seed: int = SEED) -> list[dict]:
    grid = FAMILY_GRIDS[family]
    return random.Random(seed).sample(grid, min(k, len(grid)))


def f1_of(scored: DataFrame, label: str, p: str = "p") -> float:
    r = scored.agg(
        F.count_if((F.col(p) > 0.5) & (F.col(label) == 1)).alias("tp"),
        F.count_if((F.col(p) > 0.5) & (F.col(label) == 0)).alias("fp"),
        F.count_if((F.col(p) <= 0.5) & (F.col(label) == 1)).alias("fn"),
    ).collect()[0]
    den = 2 * r.tp + r.fp + r.fn
    return 2 * r.tp / den if den else 0.0


def expanding_splits(rows: DataFrame, folds: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Training and validation rows of each expanding fold. Both cover unbroken spans of dates, so a filter finds them:
    a join would move all rows again for every fit and score."""
    spans = {(r.fold, r.role): (r.first, r.last) for r in folds.groupBy("fold", "role").agg(F.min("date").alias("first"), F.max("date").alias("last")).collect()}

    def part(fold: int, role: str) -> DataFrame:
        return rows.filter(F.col("date").between(*spans[fold, role])) if (fold, role) in spans else rows.limit(0)

    return [(part(fold, "train"), part(fold, "validation")) for fold in sorted({fold for fold, _ in spans})]


def tune(train_rows: DataFrame, folds: DataFrame, family: str, label: str, k: int = 2,
         refit: bool = False) -> dict:
    """Sample ``k`` settings; keep the one with the best mean positive-class
    F1 over the expanding folds (the first sampled wins ties).

    With ``refit``, the kept setting's model of all ``train_rows`` is returned under ``model``. Boosted models
    are fitted on all rows along with the folds, for every setting: sharing passes costs less than a second run."""
    splits = expanding_splits(train_rows, folds)
    settings = sample_settings(family, k)
    together = refit and family in BOOSTED
    fitted = fit_all([train for train, _ in splits] + [train_rows] * together, [(family, s) for s in settings], label)

    def run(task: tuple[int, int]) -> float:
        s, i = task
        return f1_of(score(fitted[i][s], splits[i][1]), label) if fitted[i][s] is not None else 0.0

    tasks = [(s, i) for s in range(len(settings)) for i in range(len(splits))]
    results = dict(zip(tasks, run_all(run, tasks)))
    best, best_f1, report = 0, -1.0, []
    for s, setting in enumerate(settings):
        scores = [results[(s, i)] for i in range(len(splits))]
        mean_f1 = sum(scores) / len(scores) if scores else 0.0
        report.append({"setting": setting, "mean_f1": mean_f1, "fold_f1": scores})
        if mean_f1 > best_f1:
            best, best_f1 = s, mean_f1
    model = None
    if refit:
        model = fitted[-1][best] if together else fit(train_rows, family, label, settings[best])
    return {"best": settings[best], "mean_f1": best_f1, "candidates": report, "model": model}


# ---- stacks ---------------------------------------------------------------

STACK_BASES = (("boosted_depth", {"rounds": 50, "depth": 3, "rate": 0.1}),
               ("boosted_leaves", {"rounds": 50, "leaves": 15, "rate": 0.1}))
DEFAULT_BASES = (("boosted_depth", None), ("boosted_leaves", None))
BASE_COLUMNS = ("xgb_p", "lgbm_p")


@dataclass
class Stack:
    bases: list
    meta: LogisticRegressionModel | None

    def score(self, rows: DataFrame, out: str = "p") -> DataFrame:
        if isinstance(self.meta, ConstantScore):
            return rows.withColumn(BASE_COLUMNS[0], F.lit(self.meta.p)).withColumn(
                BASE_COLUMNS[1], F.lit(self.meta.p)).withColumn(out, F.lit(self.meta.p))
        scored = rows
        for model, col in zip(self.bases, BASE_COLUMNS):
            scored = score(model, scored, col)
        meta_in = assemble(scored, list(BASE_COLUMNS), "meta_features")
        return score_meta(self.meta, meta_in, out).drop("meta_features")


def score_meta(meta, rows: DataFrame, out: str) -> DataFrame:
    m = meta.copy()
    m.setFeaturesCol("meta_features")
    return positive_probability(m.transform(rows), out).drop("rawPrediction", "probability", "prediction")


def fit_meta(oof: DataFrame, label: str) -> LogisticRegressionModel | None:
    rows = assemble(oof, list(BASE_COLUMNS), "meta_features")
    data, pos, neg = weighted(rows, "logistic", label)
    if pos == 0 or neg == 0:
        return None
    lr = LogisticRegression(featuresCol="meta_features", labelCol=label, weightCol="w", maxIter=1000,
                            regParam=1.0 / float(pos + neg), standardization=False)
    return lr.fit(data.withColumn(label, F.col(label).cast("double")))


def with_base_scores(rows: DataFrame, models: list, label: str) -> DataFrame:
    for model, col in zip(models, BASE_COLUMNS):
        rows = score(model, rows, col)
    return rows.select("cell_id", "date", label, *BASE_COLUMNS)


def out_of_fold(splits: list[tuple[DataFrame, DataFrame]], label: str, bases, all_rows: DataFrame) -> tuple[DataFrame | None, list]:
    """Base-model scores for each fold's held-out rows, fitted on its other rows (``splits`` holds
    both, these first), and the bases fitted on ``all_rows`` in the same passes."""
    *by_fold, whole = fit_all([train for train, _ in splits] + [all_rows], bases, label)
    parts = [with_base_scores(held_out, models, label) for (_, held_out), models in zip(splits, by_fold) if None not in models]
    return (reduce(DataFrame.unionByName, parts) if parts else None), whole


def fit_stack(oof: DataFrame | None, fitted: list, label: str) -> Stack | None:
    """Meta-model on out-of-fold scores of the bases; ``fitted`` are the bases of all rows."""
    if oof is None or None in fitted:
        return None
    meta = fit_meta(oof, label)
    return Stack(fitted, meta) if meta is not None else None


# ---- persistence ----------------------------------------------------------

MODEL_LOADERS = {
    "logistic": LogisticRegressionModel,
    "forest": RandomForestClassificationModel,
    "boosted_depth": GBTClassificationModel,  # as saved by earlier versions
}


def save_model(model, path: str) -> None:
    if isinstance(model, ConstantScore):
        write_json(current_session(), json.dumps({"constant": model.p}), f"{path}_constant")
        return
    if isinstance(model, LeafBoosted):
        write_json(current_session(), model.to_json(), path)
        return
    model.write().overwrite().save(path)


def load_model(family: str, path: str):
    text = read_json(current_session(), f"{path}_constant")
    if text is not None:
        return ConstantScore(json.loads(text)["constant"])
    if family in BOOSTED and read_json(current_session(), f"{path}/metadata") is None:
        return LeafBoosted.from_json(read_json(current_session(), path))
    return MODEL_LOADERS[family].load(path)


def fit_or_constant(rows: DataFrame, family: str, label: str, setting: dict | None = None):
    """``fit``, or the training positive rate when one class is missing."""
    model = fit(rows, family, label, setting)
    if model is not None:
        return model
    pos, neg = class_counts(rows, label)
    return ConstantScore(pos / (pos + neg) if pos + neg else 0.0)


def write_json(spark: SparkSession, text: str, path: str) -> None:
    """A small JSON document written through Spark, so it lands on the same
    shared storage as the models."""
    spark.createDataFrame([(text,)], "doc string").coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str) -> str | None:
    """The text written by ``write_json``; None if the path does not exist."""
    try:
        return spark.read.text(path).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
