"""Jobs that label hazard days and summarise the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climhaz.functions.columns import clean_measure, parse_day, safe_ratio, split_of
from climhaz.operators.events import (
    DEFAULT_COUNTRY, flood_event_days as _flood_event_days, mentions_country, select_flood_events,
)
from climhaz.operators.labels import (
    TARGET_COLUMNS, TARGETS, daily_max_temperature, fit_threshold, fit_threshold_approx,
    hazard_labels, long_labels, persistence_flag,
)
from climhaz.operators.common import series_window
from climhaz.session import output_root
from climhaz.sources.sinks import new_run_id, write_and_reload, write_table
from climhaz.sources.tables import STATION_KEY, read_table

LABEL_COLUMNS = ["cell_id", "date", *TARGET_COLUMNS]


def labels_of(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The label table (lazy) with each cell's threshold and training count."""
    atmos = read_table(spark, base_dir, "atmos_daily")
    events = select_flood_events(read_table(spark, base_dir, "flood_events"), country)
    return hazard_labels(atmos, events)


def build_hazard_labels(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        run_id: str | None = None, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Label every cell-day with flood, heatwave and compound targets.

    Writes the label table (with thresholds alongside) and the per-cell
    threshold table, and returns the labels read back from the written files.
    """
    run_id = run_id or new_run_id()
    root = out_dir or output_root(spark)
    labels = write_and_reload(spark, labels_of(spark, base_dir, country), root, "hazard_labels",
                              run_id, sort_within=["cell_id", "date"])
    thresholds = labels.groupBy("cell_id").agg(
        F.first("threshold").alias("threshold"), F.first("n_train").alias("n_train")
    )
    write_table(thresholds, root, "heat_thresholds", run_id)
    return labels.select(*LABEL_COLUMNS)


def heat_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-cell 0.9 quantile of daily maximum temperature over 2000-2012."""
    daily = daily_max_temperature(read_table(spark, base_dir, "atmos_daily"))
    return fit_threshold(daily).select("cell_id", "threshold", "n_train")


def heat_threshold_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-cell approximate 0.9 quantile, bounded memory per cell."""
    daily = daily_max_temperature(read_table(spark, base_dir, "atmos_daily"))
    return fit_threshold_approx(daily).select("cell_id", "threshold_approx", "n_train")


def clean_flood_events(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       run_id: str | None = None, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Events mentioning ``country`` with their date interval; writes the
    clean event table and a kept/total count report."""
    run_id = run_id or new_run_id()
    raw = read_table(spark, base_dir, "flood_events")
    root = out_dir or output_root(spark)
    clean = write_and_reload(spark, select_flood_events(raw, country), root, "clean_flood_events", run_id)
    report = raw.dropDuplicates().agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(mentions_country(country)).alias("kept_events"),
    ).withColumn("country", F.lit(country))
    write_table(report, root, "flood_event_selection", run_id)
    return clean


def flood_event_days(spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Calendar days covered by selected events, with event count and split."""
    events = select_flood_events(read_table(spark, base_dir, "flood_events"), country)
    return _flood_event_days(events)


def event_day_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cell and target, the dates whose label is 1."""
    return (
        long_labels(labels_of(spark, base_dir))
        .filter(F.col("y") == 1)
        .select("cell_id", "target", "date")
    )


LEAD_HORIZONS = (1, 3, 5, 7)


def lead_targets(spark: SparkSession, base_dir: str, horizons=LEAD_HORIZONS) -> DataFrame:
    """Each label shifted ``h`` rows ahead per cell; rows without a row ``h``
    later are dropped."""
    labels = labels_of(spark, base_dir)
    w = series_window("cell_id")
    shifted = labels.select(
        "cell_id", "date",
        *[F.lead(c, h).over(w).alias(f"{c}_{h}") for h in horizons for c in TARGET_COLUMNS],
    )
    leads = [
        F.struct(F.lit(h).alias("horizon"), F.array(*[F.col(f"{c}_{h}") for c in TARGET_COLUMNS]).alias("ys"))
        for h in horizons
    ]
    staged = shifted.select("cell_id", "date", F.explode(F.array(*leads)).alias("l"))
    per_target = staged.select(
        "cell_id", "date", F.col("l.horizon").cast("int").alias("horizon"),
        F.posexplode(F.col("l.ys")).alias("i", "y_lead"),
    )
    names = F.array(*[F.lit(t) for t in TARGETS])
    return per_target.filter(F.col("y_lead").isNotNull()).select(
        "cell_id", "date", F.element_at(names, F.col("i") + 1).alias("target"),
        "horizon", F.col("y_lead").cast("int").alias("y_lead"),
    )


def hazard_day_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly labelled-day counts per cell and the share of heatwave days."""
    labels = labels_of(spark, base_dir)
    agg = labels.groupBy("cell_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("flood_target").cast("long").alias("flood_days"),
        F.sum("heatwave_target").cast("long").alias("heatwave_days"),
        F.sum("compound_target").cast("long").alias("compound_days"),
    )
    return agg.withColumn("heatwave_share", F.col("heatwave_days") / F.col("days"))


def chronological_split_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, positives and training class weights per split and target."""
    labels = labels_of(spark, base_dir).withColumn("split", split_of("date", None))
    renamed = labels.filter(F.col("split").isNotNull()).select(
        "split", *[F.col(c).alias(t) for c, t in zip(TARGET_COLUMNS, TARGETS)]
    )
    long = renamed.unpivot(["split"], TARGETS, "target", "y")
    agg = long.groupBy("split", "target").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("y").cast("long").alias("positives"),
    ).withColumn("negatives", F.col("rows") - F.col("positives"))
    return agg.select(
        "split", "target", "rows", "positives", "negatives",
        (F.col("negatives") / (F.col("positives") + F.lit(1e-5))).alias("pos_weight"),
        safe_ratio(F.col("rows"), 2 * F.col("positives"), None).alias("weight_positive"),
        safe_ratio(F.col("rows"), 2 * F.col("negatives"), None).alias("weight_negative"),
    )


def station_heatwave_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heatwave days per station with a per-station threshold from 2019-2022."""
    raw = read_table(spark, base_dir, "station_daily")
    daily = raw.select(
        *STATION_KEY, parse_day("date", strict=True).alias("date"),
        clean_measure("T2M_MAX").alias("t2m"),
    ).groupBy(*STATION_KEY, "date").agg(F.max("t2m").alias("t2m_max"))
    whole = Window.partitionBy(*STATION_KEY)
    ordered = series_window(STATION_KEY)
    train = F.when(F.col("date").between(F.lit("2019-01-01").cast("date"), F.lit("2022-12-31").cast("date")),
                   F.col("t2m_max"))
    staged = daily.withColumn("threshold", F.percentile(train, F.lit(0.9)).over(whole))
    return staged.select(
        *STATION_KEY, "date", "t2m_max", "threshold",
        persistence_flag(F.col("t2m_max"), F.col("threshold"), ordered).alias("heatwave"),
    )
