"""Cleaning and alignment of the raw daily sources and the station panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climhaz.functions.columns import clean_measure, parse_day
from climhaz.sources.tables import SOURCE_MEASURES, STATION_KEY, STATION_MEASURES

SIGN_NORMALIZED = ["total_evaporation_m"]
ALWAYS_DROPPED = ["system_index"]
CONSTANT_PER_SERIES = ["geo"]


def null_sentinels(df: DataFrame, measures: list[str]) -> DataFrame:
    """NaN and -999 become NULL in every listed measure."""
    return df.select(*[clean_measure(c).alias(c) if c in measures else F.col(c) for c in df.columns])


def stack_sources(sources: dict[str, DataFrame], key: str = "cell_id") -> DataFrame:
    """The rows of all sources in one table: the series, the date and one struct column for each source, NULL in rows of
    the others. It is partitioned by series, which serves every later step by series or by series and day."""
    parts = [df.select(key, "date", F.struct(*[c for c in df.columns if c not in (key, "date")]).alias(name)) for name, df in sources.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).repartition(key)


def clean_sources(raw: dict[str, DataFrame], key: str = "cell_id") -> DataFrame:
    """Daily sources cleaned and stacked: exact repeats dropped, bookkeeping columns dropped, dates parsed strictly (bad
    text fails the job), sentinels and NaN nulled. Fluxes in ``SIGN_NORMALIZED`` whose mean over a series is negative take their absolute
    values there. Each source is read once and all of it is shuffled once, by series."""
    typed = {}
    for name, df in raw.items():
        rest = [c for c in ALWAYS_DROPPED + CONSTANT_PER_SERIES if c in df.columns]
        rest = [F.xxhash64(*rest).alias("rest")] if rest else []  # rows that differ only there are no repeats
        typed[name] = df.select(key, parse_day("date", strict=True).alias("date"), *SOURCE_MEASURES[name], *rest)
    series = Window.partitionBy(key)

    def measure(name: str, m: str) -> Column:
        x = clean_measure(F.col(f"{name}.{m}"))
        return F.when(F.avg(x).over(series) < 0, F.abs(x)).otherwise(x) if m in SIGN_NORMALIZED else x

    return stack_sources(typed, key).distinct().select(key, "date", *[
        F.when(F.col(name).isNotNull(), F.struct(*[measure(name, m).alias(m) for m in SOURCE_MEASURES[name]])).alias(name) for name in raw])


def side_by_side(stacked: DataFrame, sources: list[str], key: str = "cell_id") -> DataFrame:
    """Stacked rows as they are, with the measures of all sources as plain columns."""
    return stacked.select(key, "date", *[f"{name}.*" for name in sources])


def align_sources(stacked: DataFrame, sources: list[str], key: str = "cell_id") -> DataFrame:
    """Full outer equi-join of stacked sources on series and date: one row per key present in any source, measures of
    an absent source NULL; keys that repeat within a source multiply. Rows without a series or date match nothing.

    Each key's few rows are gathered by source and combined, in the partitioning that the stacked rows have already."""
    alone = F.when(F.col(key).isNull() | F.col("date").isNull(), F.array(*[F.col(name).isNull() for name in sources]))
    keyed = stacked.groupBy(key, "date", alone.alias("alone")).agg(*[F.collect_list(name).alias(name) for name in sources])
    for name in sources:
        keyed = keyed.select(*[c for c in keyed.columns if c != name], F.explode_outer(name).alias(name))
    return side_by_side(keyed, sources, key)


def clean_station_panel(raw: DataFrame) -> DataFrame:
    """Station panel with exact repeats dropped, dates parsed and sentinels
    nulled; station text is kept exactly as written."""
    typed = raw.dropDuplicates().select(
        parse_day("date", strict=True).alias("date"), *STATION_KEY, *STATION_MEASURES
    )
    return null_sentinels(typed, STATION_MEASURES)


def distinct_locations(panel: DataFrame) -> DataFrame:
    return panel.select(*STATION_KEY).distinct()
