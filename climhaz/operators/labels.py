"""Hazard labels: per-series heat thresholds, heatwave persistence, flood
intervals and compound events.

All frames count rows, not days, and every window is partitioned by the series
key, so the work spreads over series and each task holds one series at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climhaz.functions.columns import clean_measure, is_train, parse_day
from climhaz.operators.common import series_window
from climhaz.operators.events import event_days

HEAT_QUANTILE = 0.9
HEAT_PERSISTENCE_ROWS = 3
COMPOUND_RECENT_ROWS = 7
TARGETS = ["flood", "heatwave", "compound"]
TARGET_COLUMNS = ["flood_target", "heatwave_target", "compound_target"]


def daily_max_temperature(atmos: DataFrame, strict_dates: bool = True) -> DataFrame:
    """One row per (cell_id, date) with the largest clean ``temperature_max_C``.

    Exact repeated rows cannot change a maximum, so they need no separate
    de-duplication; the partial aggregate collapses repeats before the shuffle.
    """
    return (
        atmos.select(
            "cell_id",
            parse_day("date", strict=strict_dates).alias("date"),
            clean_measure("temperature_max_C").alias("tmax"),
        )
        .groupBy("cell_id", "date")
        .agg(F.max("tmax").alias("temperature_max_C"))
    )


def fit_threshold(daily: DataFrame, key: str | list[str] = "cell_id", value: str = "temperature_max_C",
                  q: float = HEAT_QUANTILE, train=None) -> DataFrame:
    """Exact linearly interpolated quantile ``q`` of ``value`` over training
    rows, per key. Every key present gets a row; ``n_train`` counts the
    non-null training values and the threshold is NULL when there are none."""
    keys = [key] if isinstance(key, str) else list(key)
    in_train = is_train("date") if train is None else train
    train_value = F.when(in_train, F.col(value))
    return daily.groupBy(*keys).agg(
        F.percentile(train_value, F.lit(q)).alias("threshold"),
        F.count(train_value).alias("n_train"),
    )


def fit_threshold_approx(daily: DataFrame, key: str = "cell_id", value: str = "temperature_max_C",
                         q: float = HEAT_QUANTILE, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantile with bounded memory per group: the rank error is
    at most ``1 / accuracy`` of the group size."""
    train_value = F.when(is_train("date"), F.col(value))
    return daily.groupBy(key).agg(
        F.percentile_approx(train_value, F.lit(q), F.lit(accuracy)).alias("threshold_approx"),
        F.count(train_value).alias("n_train"),
    )


def persistence_flag(value: F.Column, threshold: F.Column, w: Window, rows: int = HEAT_PERSISTENCE_ROWS) -> F.Column:
    """1 when ``value > threshold`` strictly on this row and the ``rows - 1``
    previous rows of the window; NULL is never above. A series' first
    ``rows - 1`` rows are 0."""
    hot = F.coalesce(value > threshold, F.lit(False)).cast("int")
    return (F.sum(hot).over(w.rowsBetween(1 - rows, 0)) == rows).cast("int")


def label_days(daily: DataFrame, clean_events: DataFrame, key: str = "cell_id") -> DataFrame:
    """Flood, heatwave and compound labels per series day.

    ``daily`` holds one row per (key, date) with ``temperature_max_C``.
    Thresholds are fitted per series inside the same window pass, so the daily
    table is shuffled once by series and never joined back to its own
    aggregate. Flood days come from the event intervals and apply to every
    series; the table of distinct event days is bounded by the calendar.
    """
    days = event_days(clean_events).select("date", F.lit(1).alias("_flood"))
    with_flood = daily.join(days, "date", "left")
    whole = Window.partitionBy(key)
    ordered = series_window(key)
    train_value = F.when(is_train("date"), F.col("temperature_max_C"))
    staged = with_flood.select(
        key, "date", "temperature_max_C",
        F.coalesce(F.col("_flood"), F.lit(0)).cast("int").alias("flood_target"),
        F.percentile(train_value, F.lit(HEAT_QUANTILE)).over(whole).alias("threshold"),
        F.count(train_value).over(whole).alias("n_train"),
    )
    heat = staged.withColumn(
        "heatwave_target", persistence_flag(F.col("temperature_max_C"), F.col("threshold"), ordered)
    )
    recent_heat = F.max("heatwave_target").over(ordered.rowsBetween(1 - COMPOUND_RECENT_ROWS, 0))
    return heat.withColumn(
        "compound_target", ((F.col("flood_target") == 1) & (recent_heat == 1)).cast("int")
    ).select(key, "date", "threshold", "n_train", *TARGET_COLUMNS)


def hazard_labels(atmos: DataFrame, clean_events: DataFrame) -> DataFrame:
    """The label table of the raw atmosphere and event tables (with each
    cell's threshold and training count kept alongside)."""
    return label_days(daily_max_temperature(atmos), clean_events)


def long_labels(labels: DataFrame, key: str = "cell_id") -> DataFrame:
    """Labels as ``(key, date, target, y)`` rows, target in flood/heatwave/compound."""
    renamed = labels.select(
        key, "date", *[F.col(c).alias(t) for c, t in zip(TARGET_COLUMNS, TARGETS)]
    )
    return renamed.unpivot([key, "date"], TARGETS, "target", "y")
