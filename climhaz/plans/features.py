"""Jobs that build, prepare and inspect the model feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climhaz.functions.columns import clean_measure, is_train, parse_day, split_of
from climhaz.operators import features as FE
from climhaz.operators.clean import side_by_side
from climhaz.operators.labels import TARGET_COLUMNS
from climhaz.operators.profile import describe_numeric
from climhaz.plans.ingest import SOURCES, stacked_climate
from climhaz.plans.labels import labels_of
from climhaz.session import output_root
from climhaz.sources.sinks import new_run_id, write_and_reload, write_table
from climhaz.sources.tables import read_table

KEY = ["cell_id", "date"]


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 45 features per cell and day (lazy). A day takes the largest value of each variable, so the
    sources need no join: everything runs in their one partitioning by cell."""
    return FE.build_features(side_by_side(stacked_climate(spark, base_dir), SOURCES))


def build_feature_table(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Build the feature table in training column order; writes it and its
    summary statistics, and returns the written table."""
    run_id = run_id or new_run_id()
    root = out_dir or output_root(spark)
    feats = write_and_reload(spark, feature_table(spark, base_dir), root, "features", run_id,
                             sort_within=KEY)
    write_table(describe_numeric(feats, FE.FEATURES), root, "feature_summary", run_id)
    return feats


def climate_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cell and variable: training-period n, mean and sample std of
    soil moisture, average temperature and surface pressure."""
    land = read_table(spark, base_dir, "land_daily").dropDuplicates()
    atmos = read_table(spark, base_dir, "atmos_daily").dropDuplicates()

    def long(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(
            "cell_id", parse_day("date", strict=True).alias("date"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("variable"), clean_measure(c).alias("x")) for c in cols]))
            .alias("v"),
        ).select("cell_id", "date", "v.*")

    rows = long(land, ["volumetric_soil_water_layer_1"]).unionByName(
        long(atmos, ["temperature_avg_C", "surface_pressure_hPa"])
    ).filter(is_train("date") & F.col("x").isNotNull())
    return rows.groupBy("cell_id", "variable").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
    )


def variable_series(spark: SparkSession, base_dir: str, keyword: str = "rainfall", n: int = 2) -> DataFrame:
    """Long series of the first ``n`` non-lag features containing ``keyword``."""
    chosen = [f for f in FE.FEATURES if keyword in f and "lag" not in f][:n]
    feats = feature_table(spark, base_dir).select("cell_id", "date", *chosen)
    return feats.unpivot(KEY, chosen, "variable", "value")


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of features, pooled over cells."""
    return FE.correlation_pairs(feature_table(spark, base_dir), FE.FEATURES)


COLLINEAR_ABS_R = 0.98


def collinear_feature_pairs(spark: SparkSession, base_dir: str, threshold: float = COLLINEAR_ABS_R) -> DataFrame:
    """Feature pairs with abs(r) above the threshold, later feature first."""
    corr = feature_correlations(spark, base_dir)
    return corr.filter(F.col("r").isNotNull() & (F.abs("r") > threshold)).select(
        F.col("feature_b").alias("later_feature"), F.col("feature_a").alias("earlier_feature"), "r"
    )


def labelled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features joined to labels, with the chronological split (lazy)."""
    labels = labels_of(spark, base_dir).select(*KEY, *TARGET_COLUMNS)
    return feature_table(spark, base_dir).join(labels, KEY, "inner").select(
        *KEY, split_of("date").alias("split"), *TARGET_COLUMNS, *FE.FEATURES
    )


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training table: features, targets and split per cell and day."""
    return labelled_features(spark, base_dir)


def filled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features forward filled per cell, written once: fitting statistics and applying them both read this table."""
    filled = FE.forward_fill(feature_table(spark, base_dir), FE.FEATURES)
    return write_and_reload(spark, filled, output_root(spark), "filled_features")


def forward_fill_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features forward filled per cell, then filled with training means."""
    filled = filled_features(spark, base_dir)
    means = FE.global_means(filled, FE.FEATURES, is_train("date"))
    return FE.fill_means(filled, means, FE.FEATURES).select(*KEY, *FE.FEATURES)


def backward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features forward filled, then leading gaps filled from later values."""
    filled = FE.backward_fill(FE.forward_fill(feature_table(spark, base_dir), FE.FEATURES), FE.FEATURES)
    return filled.select(*KEY, *FE.FEATURES)


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed features scaled by training mean and population std. Fill
    means and scaler come from one pass over the forward-filled table."""
    filled = filled_features(spark, base_dir)
    means, scaler = FE.fill_and_scale_stats(filled, FE.FEATURES)
    return FE.fill_and_scale(filled, FE.FEATURES, means, scaler).select(*KEY, *FE.FEATURES)


def sequence_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day with the standardised features of its 14 previous days in the
    same cell and split, and that day's labels."""
    scaled = standardize_features(spark, base_dir)
    labels = labels_of(spark, base_dir).select(*KEY, *TARGET_COLUMNS)
    rows = scaled.join(labels, KEY, "inner").withColumn("split", split_of("date", None)).filter(
        F.col("split").isNotNull()
    )
    return FE.sequence_windows(rows, FE.FEATURES, keep=TARGET_COLUMNS).select(
        *KEY, "split", "window", *TARGET_COLUMNS
    )


def expanding_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three expanding time folds over the training dates."""
    dates = read_table(spark, base_dir, "atmos_daily").select(parse_day("date").alias("date")).filter(
        is_train("date")
    )
    return FE.expanding_folds(dates)


def stratified_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five unshuffled class-stratified folds of the training rows for the
    compound target."""
    labels = labels_of(spark, base_dir).filter(is_train("date")).select(*KEY, "compound_target")
    return FE.stratified_folds(labels, "compound_target")
