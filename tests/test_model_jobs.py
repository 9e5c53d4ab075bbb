"""Model jobs on a small copy of the tables with flood events made up for the test, so
that all three hazards can be trained."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from climhaz.operators import metrics as M
from climhaz.operators.labels import TARGET_COLUMNS
from climhaz.plans import  models
from climhaz.plans.labels import DEFAULT_COUNTRY, labels_of


@pytest.fixture(scope="module")
def planted(spark, sf0001) -> str:
    folder = tempfile.mkdtemp(prefix="planted-")
    for name in os.listdir(sf0001):
        if name != "flood_events.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
    events = spark.read.parquet(os.path.join(sf0001, "flood_events.parquet"))
    one = events.limit(1).drop("system_index").crossJoin(spark.range(2000, 2019).withColumnRenamed("id", "year"))
    made_up = one.select(*[
        F.format_string("DFO_9%d_From_%d0501_to_%d0720", "year", "year", "year").alias(c) if c == "system_index"
        else F.lit(DEFAULT_COUNTRY).alias(c) if c in ("country", "primary_country", "gfd_country_name") else F.col(c)
        for c in events.columns])
    events.unionByName(made_up).write.parquet(os.path.join(folder, "flood_events.parquet"))
    return folder


def _check_scores(spark, folder, scores, targets, by=("target",)):
    labels = labels_of(spark, folder).select("cell_id", "date", *TARGET_COLUMNS)
    scores = scores.cache()
    assert {r.target for r in scores.select("target").distinct().collect()} == set(targets)
    assert scores.where("p IS NULL OR p < 0 OR p > 1 OR y NOT IN (0, 1)").isEmpty()
    assert scores.groupBy("cell_id", "date", *by).count().where("count > 1").isEmpty()
    for target in targets:
        own = scores.where(F.col("target") == target)
        assert own.join(labels, ["cell_id", "date"]).where(F.col("y") != F.col(f"{target}_target")).isEmpty()
        area = M.areas(M.score_points(own, list(by)), list(by)).agg(F.max("roc_auc")).first()[0]
        assert area > 0.6, (target, area)


def test_training_serves_every_hazard(spark, planted):
    out = tempfile.mkdtemp(prefix="models-")
    scores = models.train_hazard_models(spark, planted, out)
    _check_scores(spark, planted, scores, ["flood", "heatwave", "compound"], ("target", "model"))
    run = next(os.path.join(d, "bundle") for d, names, _ in os.walk(out) if "bundle" in names)
    bundle = models.Bundle.load(spark.newSession(), run)
    rows = models.labelled_features(spark, planted).select("cell_id", "date", *models.FE.FEATURES).limit(40)
    # the same features in another cell get the same scores
    moved = rows.withColumn("cell_id", F.col("cell_id") + 1_000_000)
    found = bundle.score(rows.union(moved)).groupBy((F.col("cell_id") % 1_000_000).alias("c"), "date")
    same = found.agg(*[F.count_distinct(F.round(c, 12)).alias(c) for c in models.SCORE_COLUMNS])
    assert same.where(" OR ".join(f"{c} != 1" for c in models.SCORE_COLUMNS)).isEmpty()


def test_stratified_stack_writes_its_folds_once(spark, planted, monkeypatch):
    made, prepare = [], models.training_data
    monkeypatch.setattr(models, "training_data", lambda *args: made.append(prepare(*args)) or made[-1])
    _check_scores(spark, planted, models.stratified_stack_model(spark, planted), ["compound"])
    folds = spark.read.parquet(f"{made[0].folder}/folds")
    assert folds.count() == made[0].rows("compound", "train").count() and folds.select("fold").distinct().count() == 5


class FixedScores:
    """Stands in for a trained bundle: every row gets the same made-up scores."""

    def score(self, rows):
        return rows.withColumns({"flood_p": F.lit(0.1), "heatwave_p": F.lit(0.5), "compound_p": F.lit(0.9)})


def test_area_of_billions_of_rows(spark):
    billions = 10_000_000_000
    points = spark.createDataFrame([("g", 0.9, billions, 0, billions, 0, billions, billions), ("g", 0.1, 0, billions, billions, billions, billions, billions)],
                                   "g string, score double, pos long, neg long, tp long, fp long, P long, N long")
    assert M.areas(points, ["g"]).first().roc_auc == 1.0
