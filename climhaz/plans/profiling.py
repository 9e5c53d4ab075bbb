"""Jobs that profile the raw tables: column statistics, duplicates, domains,
quality flags, dataset tags, time extent and cadence, coordinates, stations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climhaz.functions.columns import SENTINEL, parse_day
from climhaz.operators import profile as P
from climhaz.sources.tables import (
    ALL_RAW_TABLES, ATMOS_MEASURES, FLAT_TABLES, STATION_KEY, STATION_MEASURES, read_table,
)

DAILY_TABLES = ["rain_daily", "land_daily", "atmos_daily", "station_daily"]
GRIDDED = ["rain_daily", "land_daily", "atmos_daily"]
COORDINATE_TABLES = ["grid_cells", "station_daily", "flood_events", "forecast_payloads"]


def _tables(spark: SparkSession, base_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n) for n in names}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact profile of every column of the eight flat raw tables."""
    return P.profile_columns(_tables(spark, base_dir, FLAT_TABLES), stage="raw")


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column profile with sketch-based distinct counts (about 1% error)."""
    return P.profile_columns(_tables(spark, base_dir, FLAT_TABLES), stage="raw", approximate=True)


def quality_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with missing values, -999 minimums or negative rainfall."""
    return P.quality_flags(column_profile(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of each station measure."""
    return P.describe_numeric(read_table(spark, base_dir, "station_daily"), STATION_MEASURES)


def duplicate_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows repeating an earlier row in every column, per raw table."""
    return _union([P.duplicate_rows(df, n) for n, df in _tables(spark, base_dir, ALL_RAW_TABLES).items()])


def categorical_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of small text columns, counts of all text columns."""
    return P.categorical_domains(_tables(spark, base_dir, FLAT_TABLES))


def tag_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flood, heat and event tags from table and column names."""
    return P.tag_datasets(P.table_names(spark, _tables(spark, base_dir, ALL_RAW_TABLES)))


def temporal_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, dated rows, distinct dates and date range of each daily table."""
    return _union([P.temporal_extent(df, n) for n, df in _tables(spark, base_dir, DAILY_TABLES).items()])


def infer_cadence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Modal gap and cadence name of every gridded series."""
    return _union([P.infer_cadence(df, n) for n, df in _tables(spark, base_dir, GRIDDED).items()])


def geo_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box and distinct coordinate pairs of each located table."""
    return _union([P.geo_coverage(df, n) for n, df in _tables(spark, base_dir, COORDINATE_TABLES).items()])


def station_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stations with their days, rows and first and last date."""
    raw = read_table(spark, base_dir, "station_daily")
    d = parse_day("date")
    return raw.groupBy(*STATION_KEY).agg(
        F.count_distinct(d).alias("days"), F.count(F.lit(1)).alias("rows"),
        F.min(d).alias("first_date"), F.max(d).alias("last_date"),
    )


HEAD_TAIL_ROWS = 5


def head_tail_rows(spark: SparkSession, base_dir: str, n: int = HEAD_TAIL_ROWS) -> DataFrame:
    """First and last ``n`` rows of the station panel in a stated total order
    (date text, station, then measures; NULLs first). Each end is a top-k, so
    no full sort of the table is needed."""
    raw = read_table(spark, base_dir, "station_daily")
    order = ["date", *STATION_KEY, *STATION_MEASURES]
    head = raw.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    tail = raw.orderBy(*[F.col(c).desc_nulls_last() for c in order]).limit(n)
    w_head = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    w_tail = Window.orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return head.select(F.lit("head").alias("part"), F.row_number().over(w_head).cast("int").alias("position"),
                       *order).unionByName(
        tail.select(F.lit("tail").alias("part"), F.row_number().over(w_tail).cast("int").alias("position"), *order)
    )


def missing_cell_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which atmosphere measures are NULL, NaN or -999, by cell, date and column."""
    raw = read_table(spark, base_dir, "atmos_daily")
    kind_rank = lambda c: (
        F.when(F.col(c).isNull(), 1).when(F.isnan(c), 2).when(F.col(c) == SENTINEL, 3)
    )
    cells = raw.select(
        "cell_id", parse_day("date", strict=True).alias("date"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), kind_rank(c).alias("k")) for c in ATMOS_MEASURES]))
        .alias("v"),
    ).select("cell_id", "date", "v.column", "v.k").filter(F.col("k").isNotNull())
    first = cells.groupBy("cell_id", "date", "column").agg(F.min("k").alias("k"))
    kinds = F.element_at(F.array(F.lit("null"), F.lit("nan"), F.lit("sentinel")), F.col("k"))
    return first.select("cell_id", "date", "column", kinds.alias("kind"))


def order_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell's distinct dates numbered from 0 in date order."""
    days = read_table(spark, base_dir, "atmos_daily").select(
        "cell_id", parse_day("date", strict=True).alias("date")
    ).distinct()
    w = Window.partitionBy("cell_id").orderBy("date")
    return days.select("cell_id", "date", (F.row_number().over(w) - 1).cast("long").alias("row_index"))
