"""Jobs that train, tune, stack, save and score the hazard classifiers."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climhaz.operators import features as FE
from climhaz.operators import metrics as M
from climhaz.operators import models as MD
from climhaz.operators.labels import TARGET_COLUMNS
from climhaz.operators.parallel import run_all
from climhaz.plans.features import labelled_features
from climhaz.session import new_run_folder
from climhaz.sources.sinks import write_table

KEY = ["cell_id", "date"]
HEAT_VECTOR, ALL_VECTOR = "features_heat", "features_all"


@dataclass
class TrainingData:
    """The prepared training table (read back from shared storage
    and cached) with its fitted preparation and working folder."""
    table: DataFrame
    preparation: MD.Preparation
    folder: str

    def rows(self, target: str, split: str | None = None, splits: tuple[str, ...] | None = None) -> DataFrame:
        df = MD.assemble(self.table, MD.feature_set(target))
        if split:
            df = df.filter(F.col("split") == split)
        if splits:
            df = df.filter(F.col("split").isin(*splits))
        return df


def training_data(spark: SparkSession, base_dir: str, out_dir: str | None = None, job: str = "models") -> TrainingData:
    """Features joined to labels, forward filled, mean filled and scaled with
    training statistics, then written to a fresh folder and read back: later
    fits start from the written table, not from the feature lineage, and
    survive lost executors. Feature vectors are assembled on reading, as
    storing them would triple the table.

    The forward-filled rows are written once before the statistics are
    taken, so the feature lineage (joins and per-series windows) runs once
    rather than once for the statistics and again for the table."""
    folder = new_run_folder(spark, out_dir, job)
    filled = FE.forward_fill(labelled_features(spark, base_dir), FE.FEATURES)
    filled.write.mode("overwrite").parquet(f"{folder}/filled_rows")
    rows = spark.read.parquet(f"{folder}/filled_rows")
    prep = MD.fit_preparation(rows, filled=True)
    prepared = prep.apply(rows, forward_fill=False)
    keep = prepared.select(*KEY, "split", *TARGET_COLUMNS, *FE.FEATURES)
    keep.write.mode("overwrite").parquet(f"{folder}/training_table")
    table = spark.read.parquet(f"{folder}/training_table").cache()
    return TrainingData(table, prep, folder)


def _train_folds(data: TrainingData) -> DataFrame:
    dates = data.table.filter(F.col("split") == "train").select("date")
    return FE.expanding_folds(dates)


def _scores(scored: DataFrame, target: str, extra: dict | None = None) -> DataFrame:
    cols = [*KEY, F.lit(target).alias("target")]
    cols += [F.lit(v).alias(k) for k, v in (extra or {}).items()]
    return scored.select(*cols, F.col(MD.TARGETS[target]).cast("int").alias("y"), "p")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_family(data: TrainingData, family: str, target: str, tuned: bool = True) -> tuple[object, dict]:
    """Fit one family for one target on the training split: tuned over the
    expanding folds for the tree families, or with the first sampled
    setting when ``tuned`` is False."""
    label = MD.TARGETS[target]
    train = data.rows(target, "train")
    info: dict = {"family": family, "target": target}
    setting = None
    if family in MD.FAMILY_GRIDS:
        if tuned:
            search = MD.tune(train, _train_folds(data), family, label, refit=True)
            model = search.pop("model")
            info["search"] = search
            info["setting"] = search["best"]
            return model, info
        setting = MD.sample_settings(family)[0]
    info["setting"] = setting
    return MD.fit(train, family, label, setting), info


def family_job(spark: SparkSession, base_dir: str, family: str, out_dir: str | None = None) -> DataFrame:
    """Per target: fit the family on the training split, save the model and
    its chosen setting, and return test-period scores."""
    data = training_data(spark, base_dir, out_dir, family)

    def train(target: str) -> DataFrame | None:
        model, info = fit_family(data, family, target)
        if model is None:
            return None
        MD.save_model(model, f"{data.folder}/{family}/{target}")
        MD.write_json(spark, json.dumps(info, default=str), f"{data.folder}/{family}/{target}_settings")
        return _scores(MD.score(model, data.rows(target, "test")), target)

    parts = [p for p in run_all(train, list(MD.TARGETS)) if p is not None]
    return _union(parts) if parts else _empty_scores(spark)


def _empty_scores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "cell_id long, date date, target string, y int, p double")


def logistic_hazard_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balanced L2 logistic model per target; test-period scores."""
    return family_job(spark, base_dir, "logistic")


def forest_hazard_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-balanced random forest per target, settings chosen over expanding folds."""
    return family_job(spark, base_dir, "forest")


def boosted_depth_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-limited boosted trees per target with positive-class weighting."""
    return family_job(spark, base_dir, "boosted_depth")


def boosted_leaves_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees grown by leaf count per target."""
    return family_job(spark, base_dir, "boosted_leaves")


FAMILIES = ["logistic", "forest", "boosted_depth", "boosted_leaves"]


def train_hazard_models(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every family for every target: saves the bundle (preparation and
    models), writes validation and test scores and the test metric table,
    and returns the test scores."""
    data = training_data(spark, base_dir, out_dir, "train_hazard_models")
    fitted: dict[tuple[str, str], object] = {}

    def train(task: tuple[str, str]) -> DataFrame | None:
        target, family = task
        model, info = fit_family(data, family, target)
        if model is None:
            return None
        fitted[target, family] = model
        MD.save_model(model, f"{data.folder}/{family}/{target}")
        MD.write_json(spark, json.dumps(info, default=str), f"{data.folder}/{family}/{target}_settings")
        scored = MD.score(model, data.rows(target, splits=("validation", "test")))
        return scored.select(*KEY, "split", F.lit(target).alias("target"), F.lit(family).alias("model"),
                             F.col(MD.TARGETS[target]).cast("int").alias("y"), "p")

    tasks = [(target, family) for target in MD.TARGETS for family in FAMILIES]
    parts = [p for p in run_all(train, tasks) if p is not None]
    train_bundle(data, fitted).save(spark, f"{data.folder}/bundle")
    if not parts:
        return spark.createDataFrame([], "cell_id long, date date, target string, model string, y int, p double")
    written = spark.read.parquet(write_table(_union(parts), data.folder, "scores"))
    test = written.filter(F.col("split") == "test")
    write_table(M.scoreboard(test, ["target", "model"]), data.folder, "metrics")
    return test.select(*KEY, "target", "model", "y", "p")


def tuned_model_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sampled setting per tree family and target with its mean F1
    over the expanding folds and whether it was kept."""
    data = training_data(spark, base_dir, None, "tuned_model_search")
    folds = _train_folds(data)
    tasks = [(target, family) for target in MD.TARGETS for family in MD.FAMILY_GRIDS]
    searches = run_all(lambda t: MD.tune(data.rows(t[0], "train"), folds, t[1], MD.TARGETS[t[0]]), tasks)
    rows = []
    for (target, family), search in zip(tasks, searches):
        for cand in search["candidates"]:
            rows.append((family, target, json.dumps(cand["setting"], sort_keys=True), float(cand["mean_f1"]),
                         [float(x) for x in cand["fold_f1"]], cand["setting"] == search["best"]))
    schema = "family string, target string, setting string, mean_f1 double, fold_f1 array<double>, kept boolean"
    return spark.createDataFrame(rows, schema)


# ---- stacks ---------------------------------------------------------------

def stratified_stack_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compound target: out-of-fold scores of two 50-round boosters over five
    stratified folds feed a balanced logistic meta-model."""
    data = training_data(spark, base_dir, None, "stratified_stack")
    label = MD.TARGETS["compound"]
    train = data.rows("compound", "train")
    folds = FE.stratified_folds(train.select(*KEY, label), label)
    # written once: every fold's fits and scores read these rows
    train.select(*KEY, label, "features").join(folds.select(*KEY, "fold"), KEY).write.parquet(f"{data.folder}/folds")
    tagged = spark.read.parquet(f"{data.folder}/folds")
    numbers = sorted(r.fold for r in tagged.select("fold").distinct().collect())
    splits = [(tagged.filter(F.col("fold") != i), tagged.filter(F.col("fold") == i)) for i in numbers]
    stack = MD.fit_stack(*MD.out_of_fold(splits, label, MD.STACK_BASES, train), label)
    if stack is None:
        return _empty_scores(spark)
    save_stack(stack, f"{data.folder}/stack")
    return _scores(stack.score(data.rows("compound", "test")), "compound")


def expanding_stack(data: TrainingData, target: str, splits=("train", "validation")):
    """Two default boosters scored over expanding folds of the given splits;
    the never-scored first block is dropped (all rows kept if one class would
    remain); bases refit on all those rows."""
    label = MD.TARGETS[target]
    rows = data.rows(target, splits=splits)
    folds = FE.expanding_folds(rows.select("date"))
    oof, bases = MD.out_of_fold(MD.expanding_splits(rows, folds), label, MD.DEFAULT_BASES, rows)
    if None in bases:
        return None
    if oof is None or 0 in MD.class_counts(oof, label):
        oof = MD.with_base_scores(rows, bases, label)
    return MD.fit_stack(oof, bases, label)


def expanding_stack_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target: leakage-free stack fitted on train plus validation."""
    data = training_data(spark, base_dir, None, "expanding_stack")
    parts = []
    for target, stack in zip(MD.TARGETS, run_all(lambda t: expanding_stack(data, t), list(MD.TARGETS))):
        if stack is None:
            continue
        save_stack(stack, f"{data.folder}/stack/{target}")
        parts.append(_scores(stack.score(data.rows(target, "test")), target))
    return _union(parts) if parts else _empty_scores(spark)


def save_stack(stack: MD.Stack, path: str) -> None:
    for (family, _), model, name in zip(MD.DEFAULT_BASES, stack.bases, MD.BASE_COLUMNS):
        MD.save_model(model, f"{path}/{name}")
    MD.save_model(stack.meta, f"{path}/meta")


def load_stack(path: str) -> MD.Stack:
    meta = MD.load_model("logistic", f"{path}/meta")
    if isinstance(meta, MD.ConstantScore):
        return MD.Stack([], meta)
    bases = [MD.load_model(family, f"{path}/{name}") for (family, _), name in zip(MD.DEFAULT_BASES, MD.BASE_COLUMNS)]
    return MD.Stack(bases, meta)


# ---- serving bundle -------------------------------------------------------

@dataclass
class Bundle:
    """What serving needs: preparation state, column order and models."""
    preparation: MD.Preparation
    flood: object
    heatwave: object
    compound: MD.Stack

    def score(self, feature_rows: DataFrame) -> DataFrame:
        """flood_p, heatwave_p, compound_p and the stack's base scores per row,
        features selected by name in training order. Gaps take the training means, so a
        row's scores depend on that row alone."""
        prepared = self.preparation.apply(feature_rows, forward_fill=False)
        prepared = MD.assemble(prepared, MD.feature_set("flood"), ALL_VECTOR)
        prepared = MD.assemble(prepared, MD.feature_set("heatwave"), HEAT_VECTOR)
        s = MD.score(self.flood, prepared.withColumn("features", F.col(ALL_VECTOR)), "flood_p")
        s = MD.score(self.heatwave, s.withColumn("features", F.col(HEAT_VECTOR)), "heatwave_p")
        s = self.compound.score(s.withColumn("features", F.col(ALL_VECTOR)), "compound_p")
        return s.drop("features", ALL_VECTOR, HEAT_VECTOR)

    def save(self, spark: SparkSession, path: str) -> None:
        MD.write_json(spark, self.preparation.to_json(), f"{path}/preparation")
        MD.save_model(self.flood, f"{path}/flood")
        MD.save_model(self.heatwave, f"{path}/heatwave")
        save_stack(self.compound, f"{path}/compound")

    @staticmethod
    def load(spark: SparkSession, path: str, refit_rows: DataFrame | None = None) -> "Bundle":
        """Load a bundle; when its preparation state is missing it is refitted
        from ``refit_rows`` (training rows)."""
        text = MD.read_json(spark, f"{path}/preparation")
        if text is None:
            if refit_rows is None:
                raise FileNotFoundError(f"{path} has no preparation state and no rows to refit it")
            prep = MD.fit_preparation(refit_rows)
        else:
            prep = MD.Preparation.from_json(text)
        return Bundle(prep, MD.load_model("forest", f"{path}/flood"),
                      MD.load_model("boosted_depth", f"{path}/heatwave"), load_stack(f"{path}/compound"))


def train_bundle(data: TrainingData, fitted: dict[tuple[str, str], object] | None = None) -> Bundle:
    """Serving models: forest for flood, depth booster for heatwave (first
    sampled settings), and the expanding-fold stack for compound. A target
    whose training rows hold one class is served its training positive rate.
    ``fitted`` may hold models by (target, family), which are then taken as they are."""
    def served(family: str, target: str):
        if fitted and (target, family) in fitted:
            return fitted[target, family]
        setting = MD.sample_settings(family)[0]
        return MD.fit_or_constant(data.rows(target, "train"), family, MD.TARGETS[target], setting)

    def part(name: str):
        if name == "flood":
            return served("forest", "flood")
        if name == "heatwave":
            return served("boosted_depth", "heatwave")
        return expanding_stack(data, "compound", splits=("train",))

    flood, heatwave, compound = run_all(part, ["flood", "heatwave", "compound"])
    if compound is None:
        positive, negative = MD.class_counts(data.rows("compound", "train"), MD.TARGETS["compound"])
        if positive and negative:
            raise RuntimeError("the compound stack could not be fitted although both classes occur")
        compound = MD.Stack([], MD.ConstantScore(float(positive > 0)))
    return Bundle(data.preparation, flood, heatwave, compound)


SCORE_COLUMNS = ["flood_p", "heatwave_p", "compound_p", "xgb_p", "lgbm_p"]


def score_hazards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature row scored with a freshly trained and saved bundle."""
    data = training_data(spark, base_dir, None, "score_hazards")
    bundle = train_bundle(data)
    bundle.save(spark, f"{data.folder}/bundle")
    served = Bundle.load(spark, f"{data.folder}/bundle")
    rows = labelled_features(spark, base_dir).select(*KEY, *FE.FEATURES)
    return served.score(rows).select(*KEY, *SCORE_COLUMNS)


def model_bundle_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of test rows before saving the bundle and after loading it in a
    new session; they must be equal."""
    data = training_data(spark, base_dir, None, "bundle_roundtrip")
    bundle = train_bundle(data)
    path = f"{data.folder}/bundle"
    bundle.save(spark, path)
    other = spark.newSession()
    loaded = Bundle.load(other, path)
    test = labelled_features(spark, base_dir).filter(F.col("split") == "test").select(*KEY, *FE.FEATURES)
    before = bundle.score(test).select(*KEY, *SCORE_COLUMNS[:3])
    after = loaded.score(test).select(*KEY, *SCORE_COLUMNS[:3])

    def long(df: DataFrame, name: str) -> DataFrame:
        return df.select(*KEY, F.explode(F.array(*[
            F.struct(F.lit(t).alias("target"), F.col(f"{t}_p").alias(name)) for t in MD.TARGETS
        ])).alias("s")).select(*KEY, "s.target", f"s.{name}")

    return long(before, "p_saved").join(long(after, "p_loaded"), [*KEY, "target"])
