"""Probability calibration with MLlib: Platt scaling and isotonic regression.

Both fit on one set of scored rows (validation) and apply to another (test).
The fits run as distributed MLlib jobs; only the fitted parameters (two
numbers, or the isotonic breakpoints) reach the Spark driver. Points of an isotonic fit are pooled in
tasks first, as MLlib gathers what is left of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climhaz.session import checkpoint_dir

FIT_POINTS = 100_000  # that one task fits


def fit_platt(fit_rows: DataFrame, p: str = "p", y: str = "y", tol: float = 1e-12, max_iter: int = 1000):
    """Logistic fit of ``y`` on the raw probability ``p`` (not its logit),
    minimising the summed log-loss plus ``a^2 / 2``; the intercept is not
    penalised and rows are unweighted. Returns the fitted model and its
    assembler."""
    n = fit_rows.count()
    assembler = VectorAssembler(inputCols=[p], outputCol="_platt_x")
    lr = LogisticRegression(
        featuresCol="_platt_x", labelCol="_platt_y", regParam=1.0 / max(n, 1), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, tol=tol, maxIter=max_iter,
    )
    model = lr.fit(assembler.transform(fit_rows.withColumn("_platt_y", F.col(y).cast("double"))))
    return model, assembler


def apply_platt(rows: DataFrame, fitted, p: str = "p", out: str = "p_platt") -> DataFrame:
    model, assembler = fitted
    a = float(model.coefficients[0])
    b = float(model.intercept)
    return rows.withColumn(out, 1.0 / (1.0 + F.exp(-(F.lit(a) * F.col(p) + F.lit(b)))))


def _pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool the violators among a task's points, sorted by ``x``. A block of several points is left as its two ends, each with
    half of its weight: later fits treat them as the block."""
    blocks: list[list[float]] = []  # first x, last x, mean, weight
    for batch in batches:
        for x, y, w in zip(*(batch.column(name).to_pylist() for name in ("x", "y", "w"))):
            blocks.append([x, x, y, w])
            while len(blocks) > 1 and blocks[-2][2] >= blocks[-1][2]:
                _, last, y2, w2 = blocks.pop()
                top = blocks[-1]
                top[1:] = last, (top[2] * top[3] + y2 * w2) / (top[3] + w2), top[3] + w2
    points = [point for first, last, y, w in blocks for point in ([(first, y, w)] if first == last else [(first, y, w / 2), (last, y, w / 2)])]
    yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in points], pa.float64()) for i in range(3)], ["x", "y", "w"])


def pooled_points(points: DataFrame, most: int = FIT_POINTS) -> DataFrame:
    """Points ``(x, y, w)`` with the same isotonic fit, but few enough for one task. Ranges of ``x`` are pooled
    side by side, then wider ranges of what is left, until at most ``most`` points are left or nothing more can be pooled."""
    checkpoint_dir(points.sparkSession)
    count = points.count()
    while count > most:
        ranges = points.repartitionByRange(-(-count // most), "x").sortWithinPartitions("x")
        points = ranges.mapInArrow(_pool, "x double, y double, w double").checkpoint()
        before, count = count, points.count()
        if count > 0.9 * before:
            break
    return points


def fit_isotonic(fit_rows: DataFrame, p: str = "p", y: str = "y"):
    """Non-decreasing least-squares step fit of ``y`` on ``p``. Rows with
    equal ``p`` are pooled to their mean first, weighted by their count."""
    points = fit_rows.groupBy(F.col(p).cast("double").alias("x")).agg(
        F.avg(F.col(y).cast("double")).alias("y"), F.count(F.lit(1)).cast("double").alias("w")
    )
    return IsotonicRegression(featuresCol="x", labelCol="y", weightCol="w", isotonic=True).fit(pooled_points(points))


def apply_isotonic(rows: DataFrame, model, p: str = "p", out: str = "p_iso") -> DataFrame:
    """Linear interpolation between fitted points, the end value outside them."""
    model.setFeaturesCol(p).setPredictionCol(out)
    return model.transform(rows)

