"""Model invariants: probabilities in [0, 1], keys and labels preserved,
better than chance on a planted signal, deterministic given features, and
an exact save/load round trip."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import functions as F

from climhaz.operators import calibration as CAL
from climhaz.operators import features as FE
from climhaz.operators import leaf_boosting as LB
from climhaz.operators import metrics as M
from climhaz.operators import models as MD
from climhaz.plans import models as P


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows where the label depends on the first feature."""
    rng = random.Random(7)
    rows = []
    start = dt.date(2010, 1, 1)
    for i in range(600):
        x = rng.gauss(0, 1)
        y = 1 if x + rng.gauss(0, 0.5) > 1.0 else 0
        rows.append((1, start + dt.timedelta(days=i), y, x, rng.gauss(0, 1)))
    df = spark.createDataFrame(rows, "cell_id long, date date, y int, a double, b double")
    return MD.assemble(df, ["a", "b"])


@pytest.mark.parametrize("family,setting", [
    ("logistic", None), ("forest", {"trees": 10, "depth": 3}),
    ("boosted_depth", {"rounds": 10, "depth": 3, "rate": 0.1}),
    ("boosted_leaves", {"rounds": 10, "leaves": 15, "rate": 0.1}),
])
def test_family_beats_chance(planted, family, setting):
    model = MD.fit(planted, family, "y", setting)
    scored = MD.score(model, planted)
    stats = scored.agg(F.min("p").alias("lo"), F.max("p").alias("hi")).collect()[0]
    assert 0.0 <= stats.lo <= stats.hi <= 1.0
    auc = M.scoreboard(scored.withColumn("g", F.lit(1)), ["g"]).collect()[0].roc_auc
    assert auc > 0.7


def test_single_class_is_skipped(planted):
    assert MD.fit(planted.filter(F.col("y") == 0), "logistic", "y") is None
    const = MD.fit_or_constant(planted.filter(F.col("y") == 0), "logistic", "y")
    assert isinstance(const, MD.ConstantScore) and const.p == 0.0


def test_balanced_weights(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (0,)], "y int")
    w = [r.w for r in df.select(MD.balanced_weight("y", 1, 3).alias("w")).collect()]
    assert w == pytest.approx([2.0, 4 / 6, 4 / 6, 4 / 6])


def plain_leaf_tree(x, gradient, curvature, leaves):
    """Rows of each leaf, splitting the leaf that gains most over all cuts of all features."""
    def best(rows):
        top = (0.0, None)
        for f in range(x.shape[1]):
            for cut in np.unique(x[rows, f])[:-1]:
                left, right = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                if min(len(left), len(right)) >= LB.LEAST_ROWS:
                    part = lambda r: gradient[r].sum() ** 2 / curvature[r].sum()
                    gain = part(left) + part(right) - part(rows)
                    top = max(top, (gain, (tuple(left), tuple(right))), key=lambda t: t[0])
        return top

    groups = {tuple(range(len(x))): best(np.arange(len(x)))}
    while len(groups) < leaves and (most := max(groups, key=lambda g: groups[g][0])) and groups[most][0] > 0:
        for side in groups.pop(most)[1]:
            groups[side] = best(np.array(side))
    return {frozenset(g) for g in groups}


@pytest.mark.parametrize("leaves", [2, 7, 15])
def test_trees_split_the_best_leaf_first(spark, leaves):
    draw = np.random.default_rng(6)
    x = draw.integers(0, 30, (900, 3)).astype(float)
    chance = np.where(x[:, 0] < 4, np.where(x[:, 1] < 10, 0.9, x[:, 2] / 40), 0.2 + 0.01 * x[:, 1])  # deep on one side
    y = (draw.random(900) < chance).astype(float)
    rows = spark.createDataFrame([(*map(float, r), float(t), 1.0) for r, t in zip(x, y)], "a double, b double, c double, y double, w double")
    model = LB.fit_leaf_boosted(MD.assemble(rows.repartition(4), ["a", "b", "c"]), "y", rounds=1, leaves=leaves)
    p = y.mean()
    node = model.trees[0].leaves(model.bins(x))
    found = {frozenset(np.flatnonzero(node == n).tolist()) for n in set(node.tolist())}
    assert found == plain_leaf_tree(x, p - y, np.full(900, p * (1 - p)), leaves) and len(found) == leaves


def test_bins_hold_equally_many_rows(spark):
    """Summaries of several tasks and blocks find the cuts of a skewed and of a coarse feature."""
    rows = spark.range(0, 400_000, numPartitions=3).select(
        F.exp(F.rand(1) * 9).alias("a"), F.floor(F.rand(2) * 5).alias("b"), F.lit(1.0).alias("w"), (F.col("id") % 4 == 0).cast("double").alias("y")).localCheckpoint()
    skewed = LB.fit_leaf_boosted(MD.assemble(rows, ["a", "b"]), "y", rounds=1, leaves=2)
    exact = np.sort(rows.select("a").toPandas()["a"].to_numpy())
    shares = np.searchsorted(exact, skewed.ends[0], "right") / len(exact)
    assert np.abs(shares - np.arange(1, LB.BINS) / LB.BINS).max() < 0.0006
    assert skewed.ends[1] == [0, 1, 2, 3, 4] and skewed.start == pytest.approx(np.log(1 / 3))


def _stages(spark, group, run):
    """The result of ``run`` and the number of tasks of each stage, by job."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = run()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [[tracker.getStageInfo(s) for s in tracker.getJobInfo(j).stageIds] for j in sorted(tracker.getJobIdsForGroup(group))]
    return result, [[s.numTasks for s in job if s is not None] for job in stages]


def test_models_grown_together_share_their_passes(spark, planted):
    weighted = planted.withColumn("w", F.lit(1.0) + F.col("y"))
    tables = [weighted, weighted.filter("a < 1.5"), weighted.filter("b > -1")]
    settings = [{"rounds": 6, "leaves": 7, "rate": 0.3}, {"rounds": 4, "leaves": 5, "rate": 0.1}]
    together, jobs = _stages(spark, "together", lambda: LB.fit_leaf_boosted_together(tables, "y", settings))
    alone, jobs_alone = _stages(spark, "alone", lambda: [[LB.fit_leaf_boosted(t, "y", **s) for s in settings] for t in tables])
    assert len(jobs) < len(jobs_alone) / 2
    for one, other in zip(sum(together, []), sum(alone, [])):
        assert one.ends == other.ends and [t.feature for t in one.trees] == [t.feature for t in other.trees]
        assert [v for t in one.trees for v in t.value] == pytest.approx([v for t in other.trees for v in t.value])


def test_a_search_of_depth_limited_trees_shares_its_passes(spark, planted):
    """Folds and settings (50 trees of 3 levels each) take about as many Spark jobs as one model."""
    rows = planted.localCheckpoint()
    folds = FE.expanding_folds(rows.select("date")).localCheckpoint()
    search, jobs = _stages(spark, "search", lambda: MD.tune(rows, folds, "boosted_depth", "y", refit=True))
    assert len(jobs) < 300 and search["mean_f1"] > 0.5

    def depth(tree, node=0):
        return 0 if tree.feature[node] < 0 else 1 + max(depth(tree, tree.left[node]), depth(tree, tree.right[node]))

    assert max(map(depth, search["model"].trees)) == search["best"]["depth"]


def test_a_small_search_needs_no_passes(spark, planted):
    """Models of small tables learn within tasks, however many trees they have."""
    rows = planted.localCheckpoint()
    folds = FE.expanding_folds(rows.select("date")).localCheckpoint()
    search, jobs = _stages(spark, "small search", lambda: MD.tune(rows, folds, "boosted_leaves", "y", refit=True))
    assert len(jobs) < 80 and len(search["model"].trees) == search["best"]["rounds"]


@pytest.mark.parametrize("driver_tasks", [0, 32])
def test_models_learn_alike_within_a_task_and_in_passes(spark, planted, monkeypatch, driver_tasks):
    rows = planted.withColumn("w", F.lit(1.0) + F.col("y")).repartition(3).localCheckpoint()
    settings = [{"rounds": 4, "leaves": 7, "rate": 0.3}, {"rounds": 3, "leaves": 8, "depth": 3}]
    within = LB.fit_leaf_boosted_together([rows], "y", settings)[0]
    monkeypatch.setattr(LB, "TASK_ROWS", 0)
    monkeypatch.setattr(LB, "BLOCK_ROWS", 200)
    monkeypatch.setattr(LB, "DRIVER_TASKS", driver_tasks)
    in_passes = LB.fit_leaf_boosted_together([rows], "y", settings)[0]
    for one, other in zip(within, in_passes):
        assert [(t.feature, t.cut, t.rows) for t in one.trees] == [(t.feature, t.cut, t.rows) for t in other.trees]
        assert [v for t in one.trees for v in t.value] == pytest.approx([v for t in other.trees for v in t.value])


def test_sums_of_two_features_at_once(monkeypatch):
    draw = np.random.default_rng(3)
    bins, slopes = draw.integers(0, LB.BINS, (500, 5)).astype(np.uint8), (draw.normal(size=500), draw.random(500))
    rows, codes = np.flatnonzero(draw.random(500) < 0.7), LB._coded(bins)
    want = [[np.bincount(bins[rows, f], part, LB.BINS) for f in range(5)] for part in (*(p[rows] for p in slopes), None)]
    for least in (0, 1000):
        monkeypatch.setattr(LB, "PAIR_ROWS", least)
        assert np.allclose(LB._histogram(codes, rows, slopes)[:, :5], want)


def test_fold_rows_are_found_without_a_join(planted):
    folds = FE.expanding_folds(planted.select("date")).localCheckpoint()
    splits = MD.expanding_splits(planted, folds)
    for fold, parts in enumerate(splits):
        for role, rows in zip(("train", "validation"), parts):
            dates = folds.filter((F.col("fold") == fold) & (F.col("role") == role))
            assert {r.date for r in rows.select("date").collect()} == {r.date for r in dates.collect()}
            assert "Join" not in rows._jdf.queryExecution().toString()
    assert len(splits) == 3


def test_forests_learn_in_few_tasks(spark, planted):
    """Each task sends statistics of every node, so small tables in many partitions are joined first."""
    rows = planted.repartition(30).localCheckpoint()
    model, jobs = _stages(spark, "forest", lambda: MD.fit(rows, "forest", "y", {"trees": 5, "depth": 3}))
    assert model.getNumTrees == 5 and max(jobs[-1]) == 1
    assert [MD.fit_tasks(n, 12) for n in (10, 170_000, 11_000_000, 60_000_000)] == [1, 4, 12, 30]


def test_leaf_boosted_model_survives_storage(planted, tmp_path):
    model = MD.fit(planted, "boosted_leaves", "y", {"rounds": 5, "leaves": 7, "rate": 0.3})
    assert len(model.trees) == 5 and all(tree.feature.count(-1) <= 7 for tree in model.trees)
    MD.save_model(model, str(tmp_path / "model"))
    loaded = MD.load_model("boosted_leaves", str(tmp_path / "model"))
    both = MD.score(loaded, MD.score(model, planted, "before"), "after")
    assert both.where("before != after").isEmpty() and both.select("before").distinct().count() > 5



def test_logistic_job_on_tables(spark, sf001):
    scores = P.logistic_hazard_model(spark, sf001)
    labels = P.labelled_features(spark, sf001).filter(F.col("split") == "test")
    heat = scores.filter(F.col("target") == "heatwave")
    assert heat.count() == labels.count()
    keyed = heat.join(labels.select("cell_id", "date", "heatwave_target"), ["cell_id", "date"])
    assert keyed.filter(F.col("y") != F.col("heatwave_target")).count() == 0
    assert heat.filter((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    assert M.scoreboard(heat, ["target"]).collect()[0].roc_auc > 0.5


def test_bundle_round_trip_is_exact(spark, sf001):
    out = P.model_bundle_roundtrip(spark, sf001)
    assert out.count() > 0
    assert out.filter(F.col("p_saved") != F.col("p_loaded")).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_training_table_equals_lazy_preparation(spark, request, folder):
    """The training table built from written forward-filled rows equals the
    lazy path: forward fill, mean fill and scale straight from the labelled
    features."""
    from climhaz.plans.features import labelled_features

    base = request.getfixturevalue(folder)
    data = P.training_data(spark, base)
    rows = labelled_features(spark, base)
    lazy = MD.fit_preparation(rows).apply(rows)
    cols = [*P.KEY, "split", *FE.FEATURES]
    got = data.table.select(*cols)
    want = lazy.select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


@pytest.mark.parametrize("most", [5, 60, 100_000])
def test_pooled_points_have_the_same_isotonic_fit(spark, most):
    draw = np.random.default_rng(2)
    x = np.arange(900.0)
    y, w = draw.random(900) + x / 600, draw.integers(1, 9, 900).astype(float)
    points = spark.createDataFrame(list(zip(x.tolist(), y.tolist(), w.tolist())), "x double, y double, w double").repartition(6)
    blocks = []  # pooled one by one
    for value, weight in zip(y, w):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            (a, v, n), (b, u, m) = blocks[-2:]
            blocks[-2:] = [[(a * v + b * u) / (v + u), v + u, n + m]]
    want = np.repeat([b[0] for b in blocks], [b[2] for b in blocks])
    pooled = CAL.pooled_points(points, most)
    assert most > 900 or pooled.count() < 500
    model = IsotonicRegression(featuresCol="x", labelCol="y", weightCol="w").fit(pooled)
    found = [r.p for r in CAL.apply_isotonic(points.select("x"), model, "x", "p").orderBy("x").collect()]
    assert found == pytest.approx(want)
