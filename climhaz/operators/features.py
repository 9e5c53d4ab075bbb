"""Model features: the 45 ordered columns, baselines, imputation, scaling,
sequence windows, folds and correlations.

Every per-series feature is computed in one ``select`` over one window
specification (partitioned by series, ordered by date), so Spark fuses them
into a single sort and window pass. Fitted statistics (baselines, fill means,
scaler) are computed from training rows only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climhaz.functions.columns import is_train, monsoon_of, safe_ratio, season_of, split_of
from climhaz.operators.common import series_window

# The 45 features in training order.
FEATURES = [
    "rainfall", "rainfall_3d", "rainfall_5d", "rainfall_7d", "rainfall_14d",
    "runoff", "surface_runoff", "runoff_3d", "runoff_7d",
    "soil_moisture_layer_1", "soil_moisture_rolling_7d", "soil_moisture_anomaly",
    "temperature_avg", "temperature_min", "temperature_max", "rolling_temperature_3d", "temperature_anomaly",
    "dewpoint", "dewpoint_min", "dewpoint_max",
    "surface_pressure", "pressure_anomaly",
    "u_component", "v_component", "wind_speed", "total_evaporation",
    "month", "day_of_year", "season", "monsoon_indicator",
    "rainfall_lag1", "rainfall_lag2", "rainfall_lag3",
    "runoff_lag1", "runoff_lag2", "runoff_lag3",
    "temperature_max_lag1", "temperature_max_lag2", "temperature_max_lag3",
    "surface_pressure_lag1", "surface_pressure_lag2", "surface_pressure_lag3",
    "soil_moisture_layer_1_lag1", "soil_moisture_layer_1_lag2", "soil_moisture_layer_1_lag3",
]
CALENDAR = ["month", "day_of_year", "season", "monsoon_indicator"]
WATER_MEASURES = ("rainfall", "runoff", "surface_runoff", "soil_moisture")
LAGGED = ["rainfall", "runoff", "temperature_max", "surface_pressure", "soil_moisture_layer_1"]
LAGS = (1, 2, 3)

def feature_group(feature: str) -> str:
    """What a feature tells about: the season, an earlier day ("lag"), water on or in
    the ground, or the weather."""
    if feature in CALENDAR:
        return "season"
    if feature[:-1].endswith("_lag"):
        return "lag"
    return "water" if feature.startswith(WATER_MEASURES) else "weather"


# Canonical daily variables and the aligned-table columns they come from.
ARCHIVE_MAPPING = {
    "rainfall": "rainfall_mm",
    "runoff": "runoff_m",
    "surface_runoff": "surface_runoff_m",
    "soil_moisture_layer_1": "volumetric_soil_water_layer_1",
    "temperature_avg": "temperature_avg_C",
    "temperature_min": "temperature_min_C",
    "temperature_max": "temperature_max_C",
    "dewpoint": "dewpoint_C",
    "dewpoint_min": "dewpoint_min_C",
    "dewpoint_max": "dewpoint_max_C",
    "surface_pressure": "surface_pressure_hPa",
    "u_component": "u_component_of_wind_10m",
    "v_component": "v_component_of_wind_10m",
    "wind_speed": "wind_speed_ms",
    "total_evaporation": "total_evaporation_m",
}
DAILY_VARIABLES = list(ARCHIVE_MAPPING)

# Variables with a training baseline: anomaly kind per variable.
BASELINE_VARIABLES = {
    "soil_moisture_layer_1": "zscore",
    "temperature_avg": "difference",
    "surface_pressure": "difference",
}
BASELINE_SOURCE_COLUMNS = {
    "soil_moisture_layer_1": "volumetric_soil_water_layer_1",
    "temperature_avg": "temperature_avg_C",
    "surface_pressure": "surface_pressure_hPa",
}
HEAT_PROXY = "temperature_max"


def feature_columns(exclude_substring: str | None = None) -> list[str]:
    """Training-order feature names, optionally without those containing a text."""
    return [f for f in FEATURES if not exclude_substring or exclude_substring not in f]


def anomaly(x: Column, mean: Column, std: Column, kind: str) -> Column:
    """z-score (NULL when the std is 0 or NULL) or plain difference from the mean."""
    if kind == "zscore":
        return F.when(std.isNull() | (std == 0), F.lit(None).cast("double")).otherwise((x - mean) / std)
    return x - mean


def daily_features(daily: DataFrame, key: str = "key", baseline_means: dict | None = None,
                   baseline_stds: dict | None = None, carry: list[str] = ()) -> DataFrame:
    """The 45 features of one row per (key, date) holding the 15 canonical
    daily variables. Windows count rows and ignore NULLs.

    Without baseline columns given, each series' training-period mean and
    sample std are computed in the same window pass (frame: the whole series).
    ``baseline_means``/``baseline_stds`` may instead name columns already on
    ``daily`` (for serving, where the baseline comes from history)."""
    w = series_window(key)
    whole = Window.partitionBy(key)

    def total(col: str, n: int) -> Column:
        return F.sum(col).over(w.rowsBetween(1 - n, 0))

    def mean(col: str, n: int) -> Column:
        return F.avg(col).over(w.rowsBetween(1 - n, 0))

    stats = {}
    for var, kind in BASELINE_VARIABLES.items():
        if baseline_means:
            m, s = F.col(baseline_means[var]), F.col(baseline_stds[var])
        else:
            train_value = F.when(is_train("date"), F.col(var))
            m, s = F.avg(train_value).over(whole), F.stddev_samp(train_value).over(whole)
        stats[var] = anomaly(F.col(var), m, s, kind)

    month = F.month("date")
    exprs = {
        "rainfall": F.col("rainfall"),
        "rainfall_3d": total("rainfall", 3),
        "rainfall_5d": total("rainfall", 5),
        "rainfall_7d": total("rainfall", 7),
        "rainfall_14d": total("rainfall", 14),
        "runoff": F.col("runoff"),
        "surface_runoff": F.col("surface_runoff"),
        "runoff_3d": total("runoff", 3),
        "runoff_7d": total("runoff", 7),
        "soil_moisture_layer_1": F.col("soil_moisture_layer_1"),
        "soil_moisture_rolling_7d": mean("soil_moisture_layer_1", 7),
        "soil_moisture_anomaly": stats["soil_moisture_layer_1"],
        "temperature_avg": F.col("temperature_avg"),
        "temperature_min": F.col("temperature_min"),
        "temperature_max": F.col("temperature_max"),
        "rolling_temperature_3d": mean("temperature_avg", 3),
        "temperature_anomaly": stats["temperature_avg"],
        "dewpoint": F.col("dewpoint"),
        "dewpoint_min": F.col("dewpoint_min"),
        "dewpoint_max": F.col("dewpoint_max"),
        "surface_pressure": F.col("surface_pressure"),
        "pressure_anomaly": stats["surface_pressure"],
        "u_component": F.col("u_component"),
        "v_component": F.col("v_component"),
        "wind_speed": F.col("wind_speed"),
        "total_evaporation": F.col("total_evaporation"),
        "month": month.cast("int"),
        "day_of_year": F.dayofyear("date").cast("int"),
        "season": season_of(month),
        "monsoon_indicator": monsoon_of(month),
    }
    for var in LAGGED:
        for k in LAGS:
            exprs[f"{var}_lag{k}"] = F.lag(var, k).over(w)
    typed = [
        (exprs[f].cast("int") if f in CALENDAR else exprs[f].cast("double")).alias(f) for f in FEATURES
    ]
    return daily.select(key, *carry, "date", *typed)


def canonical_daily(aligned: DataFrame, key: str = "cell_id") -> DataFrame:
    """One row per (key, date) of the aligned climate table with the 15
    canonical variables. A key present more than once (a revised delivery)
    keeps the largest value of each variable."""
    return aligned.groupBy(key, "date").agg(
        *[F.max(src).alias(var) for var, src in ARCHIVE_MAPPING.items()]
    )


def build_features(aligned: DataFrame, key: str = "cell_id") -> DataFrame:
    """The 45 features per (key, date) from the aligned climate table."""
    daily = canonical_daily(aligned, key).withColumnRenamed(key, "key")
    return daily_features(daily, "key").withColumnRenamed("key", key)


# ---- preparation ----------------------------------------------------------

def global_means(df: DataFrame, cols: list[str], rows: Column | None = None) -> DataFrame:
    """One row holding the mean of each column over ``rows`` (all rows when None)."""
    cond = rows if rows is not None else F.lit(True)
    return df.agg(*[F.avg(F.when(cond, F.col(c))).alias(c) for c in cols])


def forward_fill(df: DataFrame, cols: list[str], key: str = "cell_id") -> DataFrame:
    """A NULL takes the latest earlier non-NULL value of its series, without
    limit (also across split boundaries)."""
    w = series_window(key).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def backward_fill(df: DataFrame, cols: list[str], key: str = "cell_id") -> DataFrame:
    """A NULL takes the earliest later non-NULL value of its series. Written
    as a forward fill over descending dates, which keeps the frame
    incremental instead of re-scanning an unbounded following frame."""
    w = Window.partitionBy(key).orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def fill_means(df: DataFrame, means: DataFrame, cols: list[str]) -> DataFrame:
    """NULLs take the column's mean from the one-row ``means`` table. The
    means are fitted parameters (one number per column), so they are read
    once and applied as literals; column types are kept."""
    row = means.collect()[0]
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in cols and row[c] is not None:
            out.append(F.coalesce(F.col(c), F.lit(float(row[c])).cast(types[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def impute(df: DataFrame, cols: list[str], key: str = "cell_id") -> tuple[DataFrame, DataFrame]:
    """Forward fill per series, then fill what is left with training means
    (taken after the forward fill). Returns the imputed rows and the means."""
    filled = forward_fill(df, cols, key)
    means = global_means(filled, cols, is_train("date"))
    return fill_means(filled, means, cols), means


def fill_and_scale_stats(filled: DataFrame, cols: list[str], train: Column | None = None) -> tuple[dict, dict]:
    """Fill means and the scaler of the mean-filled columns from one pass
    over the forward-filled rows.

    Filling the training rows' gaps with the training mean leaves the mean
    unchanged and scales the population variance of the observed values by
    observed / total rows, so both fitted states come from one aggregate
    (count, observed count, mean and population variance per column)."""
    train = is_train("date") if train is None else train
    aggs = []
    for c in cols:
        v = F.when(train, F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"{c}__k"), F.avg(v).alias(f"{c}__m"), F.var_pop(v).alias(f"{c}__v")]
    row = filled.agg(F.count_if(train).alias("__n"), *aggs).collect()[0]
    n = row["__n"]
    means, scaler = {}, {}
    for c in cols:
        k, m, v = row[f"{c}__k"], row[f"{c}__m"], row[f"{c}__v"]
        means[c] = m
        scaler[c] = (m, (v * k / n) ** 0.5 if m is not None and n else None)
    return means, scaler


def fill_and_scale(filled: DataFrame, cols: list[str], means: dict, scaler: dict) -> DataFrame:
    """Fill NULLs with the means, then z-score (difference when std is 0);
    NULL stays NULL where no mean exists. All listed columns become DOUBLE."""
    out = []
    for c in filled.columns:
        if c in cols:
            x = F.col(c).cast("double")
            if means.get(c) is not None:
                x = F.coalesce(x, F.lit(float(means[c])))
            m, sd = scaler[c]
            if m is None:
                out.append(F.lit(None).cast("double").alias(c))
            elif not sd:
                out.append((x - F.lit(m)).alias(c))
            else:
                out.append(((x - F.lit(m)) / F.lit(sd)).alias(c))
        else:
            out.append(F.col(c))
    return filled.select(*out)


# ---- sequences and folds --------------------------------------------------

SEQUENCE_LENGTH = 14


def sequence_windows(rows: DataFrame, cols: list[str], length: int = SEQUENCE_LENGTH, key: str = "cell_id",
                     keep: list[str] | None = None) -> DataFrame:
    """Each row with at least ``length`` earlier rows in its series and split
    gets ``window``: the features of those earlier rows, oldest first, today
    excluded."""
    w = Window.partitionBy(key, "split").orderBy("date").rowsBetween(-length, -1)
    vec = F.array(*[F.col(c).cast("double") for c in cols])
    staged = rows.select(key, "date", "split", *(keep or []), F.collect_list(vec).over(w).alias("window"))
    return staged.filter(F.size("window") == length)


def expanding_folds(dates: DataFrame, k: int = 3) -> DataFrame:
    """Time-ordered folds over distinct dates: with s = n // (k + 1), fold i
    validates on the s dates starting at n - (k - i) * s and trains on all
    earlier dates.

    Positions come from one window over the distinct dates, whose number is
    bounded by the calendar span, not by the data volume."""
    d = dates.select("date").distinct()
    pos = d.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("pos"))
    n = F.count(F.lit(1)).over(Window.partitionBy())
    staged = pos.withColumn("n", n).withColumn("s", F.floor(F.col("n") / (k + 1)))
    folds = staged.select("date", "pos", "n", "s", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    start = F.col("n") - (F.lit(k) - F.col("fold")) * F.col("s")
    role = F.when(F.col("pos") < start, "train").when(F.col("pos") < start + F.col("s"), "validation")
    return folds.select(F.col("fold").cast("int").alias("fold"), "date", role.alias("role")).filter(
        F.col("role").isNotNull()
    )


def stratified_folds(rows: DataFrame, label: str, k: int = 5, key: str = "cell_id") -> DataFrame:
    """Unshuffled class-stratified folds. Rows are ordered by date then key;
    within each class the rows are dealt out in order to folds whose sizes
    follow the class's positions modulo k.

    Row ranks inside a class come from per-date counts (small: one row per
    date and class) plus a rank within each date, so no task ever holds a
    whole class."""
    y = F.col(label)
    per_date = rows.groupBy("date", y.alias("y")).agg(F.count(F.lit(1)).alias("c"))
    before = Window.partitionBy("y").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_date.select("date", "y", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("date", label).orderBy(key)
    ranked = rows.select(key, "date", y.alias(label), (F.row_number().over(within) - 1).alias("r")).join(
        offsets.withColumnRenamed("y", label), ["date", label],
    )
    totals = {r.y: r.n for r in per_date.groupBy("y").agg(F.sum("c").alias("n")).collect()}
    n0, n1 = int(totals.get(0, 0)), int(totals.get(1, 0))

    def sizes(start: int, count: int) -> list[int]:
        # positions start .. start + count - 1 falling on residue i modulo k
        return [count // k + (1 if (i - start) % k < count % k else 0) for i in range(k)]

    def fold_of(rank: Column, sz: list[int]) -> Column:
        bounds, acc = [], 0
        for s in sz[:-1]:
            acc += s
            bounds.append(acc)
        return sum((rank >= F.lit(b)).cast("int") for b in bounds) if bounds else F.lit(0)

    rank = F.col("offset") + F.col("r")
    fold = F.when(F.col(label) == 1, fold_of(rank, sizes(n0, n1))).otherwise(fold_of(rank, sizes(0, n0)))
    return ranked.select(key, "date", F.col(label), fold.cast("int").alias("fold"))


# ---- correlations ---------------------------------------------------------

_PAIR_MOMENTS = "i int, j int, n long, mx double, my double, vx double, vy double, cxy double"


def _merge_moments(a: tuple, b: tuple) -> tuple:
    """Counts, means and sums of squared and mixed deviations of two sets of rows, for every pair of columns."""
    (n, mx, my, vx, vy, cxy), (n2, mx2, my2, vx2, vy2, cxy2) = a, b
    both = np.maximum(n + n2, 1)
    dx, dy, w = mx2 - mx, my2 - my, n * n2 / both
    return n + n2, mx + dx * n2 / both, my + dy * n2 / both, vx + vx2 + dx * dx * w, vy + vy2 + dy * dy * w, cxy + cxy2 + dx * dy * w


def _pair_moments(k: int):
    """Centred moments of all pairs of k columns over the rows of a task where both are present."""
    i, j = np.triu_indices(k, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = tuple(np.zeros((k, k)) for _ in range(6))
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], axis=1)
            there = ~np.isnan(x)
            center = np.where(there, x, 0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
            x, m = np.where(there, x - center, 0.0), there.astype(float)
            n, s = m.T @ m, x.T @ m  # s[a, b]: sum of column a over the rows that have b
            some, squares = np.maximum(n, 1), (x * x).T @ m
            total = _merge_moments(total, (n, center[:, None] + s / some, center[None, :] + s.T / some, squares - s * s / some,
                                           squares.T - s.T * s.T / some, x.T @ x - s * s.T / some))
        n, *rest = (part[i, j] for part in total)
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(n.astype(np.int64)), *map(pa.array, rest)],
                                         ["i", "j", "n", "mx", "my", "vx", "vy", "cxy"])
    return run


_MERGED = """aggregate(parts, struct(0D AS n, 0D AS mx, 0D AS my, 0D AS vx, 0D AS vy, 0D AS cxy), (a, b) -> struct(
    a.n + b.n AS n, a.mx + (b.mx - a.mx) * b.n / (a.n + b.n) AS mx, a.my + (b.my - a.my) * b.n / (a.n + b.n) AS my,
    a.vx + b.vx + pow(b.mx - a.mx, 2) * a.n * b.n / (a.n + b.n) AS vx, a.vy + b.vy + pow(b.my - a.my, 2) * a.n * b.n / (a.n + b.n) AS vy,
    a.cxy + b.cxy + (b.mx - a.mx) * (b.my - a.my) * a.n * b.n / (a.n + b.n) AS cxy))"""


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every pair of columns over the rows where both are
    non-NULL, with that row count; NULL when fewer than 2 rows or a constant
    column on those rows.

    One pass: each task reduces its rows to centred moments of all pairs with matrix products, and
    these merge without loss, however large the means are. A constant column is one whose spread is within rounding of its mean."""
    numeric = df.select(*[F.col(f"`{c}`").cast("double").alias(str(i)) for i, c in enumerate(cols)])
    parts = numeric.mapInArrow(_pair_moments(len(cols)), _PAIR_MOMENTS)
    moments = F.struct(F.col("n").cast("double").alias("n"), "mx", "my", "vx", "vy", "cxy")
    pairs = parts.groupBy("i", "j").agg(F.collect_list(F.when(F.col("n") > 0, moments)).alias("parts"))  # one small row a task
    merged = pairs.select("i", "j", F.expr(_MERGED).alias("t")).select("i", "j", "t.*")

    def constant(v: str, m: str) -> Column:
        return F.sqrt(F.greatest(F.col(v), F.lit(0.0)) / F.col("n")) <= 1e-13 * F.abs(F.col(m))

    r = F.when((F.col("n") >= 2) & ~constant("vx", "mx") & ~constant("vy", "my"),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))))
    names = F.array(*[F.lit(c) for c in cols])
    return merged.select(
        F.element_at(names, F.col("i") + 1).alias("feature_a"), F.element_at(names, F.col("j") + 1).alias("feature_b"),
        F.col("n").cast("long").alias("n"), r.alias("r"),
    )
