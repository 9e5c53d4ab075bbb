"""Data profiling of raw tables.

Profiles are computed in long form, one row per (dataset, column, value),
so a table's width never multiplies the number of aggregate buffers, and
repeated values collapse in the map-side partial aggregate before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climhaz.functions.columns import clean_measure, parse_day

NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)
DOMAIN_LIMIT = 15


def _long_values(df: DataFrame, dataset: str) -> DataFrame:
    """(dataset, column, dtype, num, txt, missing) per cell of ``df``.
    Doubles keep their value in ``num``; every other type is compared by its
    text in ``txt``. Missing means NULL or NaN."""
    cells = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        missing = (c.isNull() | F.isnan(c)) if is_double else c.isNull()
        num = c.cast("double") if isinstance(f.dataType, NUMERIC) else F.lit(None).cast("double")
        txt = F.lit(None).cast("string") if is_double else c.cast("string")
        cells.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("dtype"),
            F.when(~missing, num).alias("num"), F.when(~missing, txt).alias("txt"), missing.alias("missing"),
        ))
    return df.select(F.lit(dataset).alias("dataset"), F.explode(F.array(*cells)).alias("v")).select(
        "dataset", "v.*"
    )


def profile_columns(tables: dict[str, DataFrame], stage: str = "raw", approximate: bool = False,
                    rsd: float = 0.01) -> DataFrame:
    """Per table and column: dtype, rows, missing (NULL or NaN), missing %,
    distinct non-missing values, numeric min and max.

    The exact variant first collapses equal values per column (partial
    aggregation), then counts them; the approximate variant uses one
    HyperLogLog++ sketch per column with relative error ``rsd``."""
    long = reduce(DataFrame.unionByName, [_long_values(df, name) for name, df in tables.items()])
    keys = ["dataset", "column", "dtype"]
    if approximate:
        value = F.coalesce(F.col("txt"), F.col("num").cast("string"))
        agg = long.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("missing").alias("missing"),
            F.approx_count_distinct(value, rsd).alias("distinct_values"),
            F.min("num").alias("min_value"),
            F.max("num").alias("max_value"),
        )
    else:
        values = long.groupBy(*keys, "num", "txt", "missing").agg(F.count(F.lit(1)).alias("n"))
        agg = values.groupBy(*keys).agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("missing"), F.col("n")).otherwise(0)).alias("missing"),
            F.count_if(~F.col("missing")).alias("distinct_values"),
            F.min("num").alias("min_value"),
            F.max("num").alias("max_value"),
        )
    return agg.select(
        "dataset", F.lit(stage).alias("stage"), "column", "dtype",
        F.col("rows").cast("long").alias("rows"), F.col("missing").cast("long").alias("missing"),
        (100.0 * F.col("missing") / F.col("rows")).alias("missing_pct"),
        F.col("distinct_values").cast("long").alias("distinct_values"), "min_value", "max_value",
    )


def quality_flags(profile: DataFrame) -> DataFrame:
    """'missing' when a column has missing values (value: missing %),
    'sentinel_min' when its minimum is -999, 'negative_rain' when a rain or
    precipitation column has another negative minimum (value: the minimum)."""
    name = F.lower("column")
    rainy = name.contains("rain") | name.contains("precip")
    flags = F.array(
        F.when(F.col("missing") > 0, F.struct(F.lit("missing").alias("flag"), F.col("missing_pct").alias("value"))),
        F.when(F.col("min_value") == -999, F.struct(F.lit("sentinel_min").alias("flag"), F.col("min_value").alias("value"))),
        F.when(rainy & (F.col("min_value") < 0) & (F.col("min_value") != -999),
               F.struct(F.lit("negative_rain").alias("flag"), F.col("min_value").alias("value"))),
    )
    return profile.select("dataset", "column", F.explode(flags).alias("f")).filter(
        F.col("f").isNotNull()
    ).select("dataset", "column", "f.flag", "f.value")


QUANTILE_ACCURACY = 10_000  # of the sketches that bracket an order statistic
QUANTILE_FINAL_VALUES = 4096  # left in a bracket when they are sorted


@dataclass
class _Bracket:
    """Where an order statistic must lie: strictly between two values, ``before`` values of the column being smaller."""
    low: float
    high: float
    before: int
    rows: int


def _columns(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    for name, column in zip(batch.schema.names, batch.columns):
        x = column.to_numpy(zero_copy_only=False).astype(float)
        yield name, x[~np.isnan(x)]


def _count_around(df: DataFrame, ends: dict[str, list[float]]) -> dict[str, np.ndarray]:
    """How many values of each column lie below, on and between the given ends, in turn."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {c: np.zeros(2 * len(e) + 1, np.int64) for c, e in ends.items()}
        for batch in batches:
            for c, x in _columns(batch):
                places = np.searchsorted(ends[c], x, "left") + np.searchsorted(ends[c], x, "right")
                counts[c] += np.bincount(places, minlength=len(counts[c]))
        rows = [(c, i, n) for c, found in counts.items() for i, n in enumerate(found.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["column", "place", "n"])

    sums = df.select(*ends).mapInArrow(run, "column string, place long, n long").groupBy("column", "place").agg(F.sum("n").alias("n"))
    counts = {c: np.zeros(2 * len(e) + 1, np.int64) for c, e in ends.items()}
    for row in sums.collect():
        counts[row.column][row.place] = row.n
    return counts


def _sorted_values(df: DataFrame, stats: list[tuple[tuple[str, int], _Bracket]]) -> dict[tuple[str, int], float]:
    """Order statistics whose brackets hold few values: these are sorted."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(_columns(batch))
            for i, ((c, _), b) in enumerate(stats):
                x = columns[c]
                x = x[(x > b.low) & (x < b.high)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), i)), pa.array(x)], ["i", "x"])

    ranks = F.array(*[F.lit(k - b.before + 1) for (_, k), b in stats])
    values = df.select(*{c: None for (c, _), _ in stats}).mapInArrow(run, "i long, x double").groupBy("i").agg(F.sort_array(F.collect_list("x")).alias("x"))
    chosen = values.select("i", F.element_at("x", F.element_at(ranks, (F.col("i") + 1).cast("int"))).alias("x")).collect()
    return {stats[row.i][0]: row.x for row in chosen}


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> DataFrame:
    """``(column, p, q)``: exact quantiles with linear interpolation between order statistics (position p * (n - 1) from 0), as
    ``percentile`` computes them. NULL and NaN do not count; infinite values do. Columns without values give no rows.

    A sketch of the values brackets each order statistic between two of them, a second pass counts what
    lies below, on and between these ends, and the next round works inside. About a five-thousandth of the values is left each time,
    until few enough remain to sort. All columns share the passes, and only ends and counts reach the driver."""
    inf = float("inf")
    df = df.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in columns])
    ends = {c: [-inf, inf] for c in columns}
    ranks: dict[str, list[int]] = {}
    live: dict[tuple[str, int], _Bracket] = {}
    found: dict[tuple[str, int], float] = {}
    totals = {}
    while ends:
        for c, counts in _count_around(df, ends).items():
            if c not in totals:
                totals[c] = n = int(counts.sum())
                ranks[c] = sorted({k for p in probs for k in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}) if n else []
            upto = np.cumsum(counts)
            for k in ranks[c]:
                if (c, k) in found:
                    continue
                place = int(np.searchsorted(upto, k, "right"))
                if place % 2:
                    found[c, k] = ends[c][place // 2]
                    live.pop((c, k), None)
                else:
                    live[c, k] = _Bracket(ends[c][place // 2 - 1], ends[c][place // 2], int(upto[place] - counts[place]), int(counts[place]))
        few = [(at, b) for at, b in live.items() if b.rows <= QUANTILE_FINAL_VALUES]
        if few:
            found |= _sorted_values(df, few)
            live = {at: b for at, b in live.items() if at not in found}
        ends = _bracketing_ends(df, live) if live else {}

    out = []
    for c, n in totals.items():
        for p in probs if n else []:
            place = p * (n - 1)
            lower, upper = found[c, math.floor(place)], found[c, math.ceil(place)]
            out.append((c, float(p), float(lower if lower == upper else lower + (place - math.floor(place)) * (upper - lower))))
    return df.sparkSession.createDataFrame(out, "column string, p double, q double")


def _bracketing_ends(df: DataFrame, live: dict[tuple[str, int], _Bracket]) -> dict[str, list[float]]:
    """By column, values close to the wanted order statistics on both sides, and the ends of their brackets so far."""
    shared: dict[tuple, list] = {}  # statistics in one bracket share its sketch
    for (c, k), b in live.items():
        shared.setdefault((c, b.low, b.high), []).extend((k - b.before) / b.rows + side for side in (-2 / QUANTILE_ACCURACY, 2 / QUANTILE_ACCURACY))
    sketches = [F.percentile_approx(F.when((F.col(f"`{c}`") > low) & (F.col(f"`{c}`") < high), F.col(f"`{c}`")), [min(max(x, 0.0), 1.0) for x in at], QUANTILE_ACCURACY)
                for (c, low, high), at in shared.items()]
    ends: dict[str, set[float]] = {}
    for (c, low, high), values in zip(shared, df.agg(*[x.alias(str(i)) for i, x in enumerate(sketches)]).first()):
        ends.setdefault(c, set()).update([low, high, *values])
    return {c: sorted(values) for c, values in ends.items()}


QUARTILES = [0.25, 0.5, 0.75]


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each column, -999 and NaN ignored. Rows are
    summarised as they are, column by column in one aggregate; ``df`` is read a few times."""
    clean = df.select(*[clean_measure(F.col(f"`{c}`").cast("double")).alias(c) for c in columns])
    x = {c: F.col(f"`{c}`") for c in columns}
    moments = clean.agg(*[F.struct(F.lit(c).alias("column"), F.count(x[c]).alias("n"), F.avg(x[c]).alias("mean"), F.stddev_samp(x[c]).alias("std"),
                                   F.min(x[c]).alias("min"), F.max(x[c]).alias("max")).alias(c) for c in columns])
    moments = moments.select(F.inline(F.array(*x.values())))
    quartiles = exact_quantiles(clean, columns, QUARTILES).groupBy("column").agg(*[
        F.max(F.when(F.col("p") == p, F.col("q"))).alias(f"q{round(p * 100)}") for p in QUARTILES
    ])
    return moments.join(F.broadcast(quartiles), "column", "left").select(  # a row for each column
        "column", "n", "mean", "std", "min", "q25", "q50", "q75", "max",
    )


def duplicate_rows(df: DataFrame, dataset: str) -> DataFrame:
    """Rows and rows minus distinct rows; NULL equals NULL and NaN equals NaN."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.sum("n").cast("long").alias("rows"), (F.sum("n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows")
    ).select(F.lit(dataset).alias("dataset"), "rows", "duplicate_rows")


def categorical_domains(tables: dict[str, DataFrame], limit: int = DOMAIN_LIMIT) -> DataFrame:
    """Per text column: the number of distinct non-NULL values, and the values
    themselves in code-point order when there are at most ``limit``.

    Values are collected only for columns already known to be small, so a
    high-cardinality column never lands in one buffer."""
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        parts.append(df.select(F.lit(name).alias("dataset"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in text_cols
        ])).alias("v")).select("dataset", "v.*"))
    long = reduce(DataFrame.unionByName, parts)
    columns = long.select("dataset", "column").distinct()
    distinct = long.filter(F.col("value").isNotNull()).distinct()
    counts = distinct.groupBy("dataset", "column").agg(F.count(F.lit(1)).alias("distinct_values"))
    counts = columns.join(counts, ["dataset", "column"], "left").select(
        "dataset", "column", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")
    )
    small = counts.filter(F.col("distinct_values") <= limit).select("dataset", "column")
    domains = distinct.join(small, ["dataset", "column"], "left_semi").groupBy("dataset", "column").agg(
        F.sort_array(F.collect_list("value")).alias("domain")
    )
    joined = counts.join(domains, ["dataset", "column"], "left")
    domain = F.when(F.col("distinct_values") == 0, F.array().cast("array<string>")).when(
        F.col("distinct_values") <= limit, F.col("domain")
    )
    return joined.select("dataset", "column", "distinct_values", domain.alias("domain"))


# Keywords that mark a table as relevant to a hazard.
FLOOD_KEYWORDS = ["flood", "rain", "precipitation", "runoff", "soil", "moisture", "prectot"]
HEAT_KEYWORDS = ["heat", "temperature", "t2m", "temp", "evaporation", "humidity", "wind", "rh2m"]


def table_names(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(dataset, columns) with the top-level column names joined by spaces."""
    rows = [(name, " ".join(df.columns)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "dataset string, columns string")


def tag_datasets(names: DataFrame) -> DataFrame:
    """Tags 'flood', 'heat' and 'event' by keywords in lower-cased table and
    column names."""
    text = F.lower(F.concat_ws(" ", "dataset", "columns"))
    any_of = lambda words: reduce(lambda a, b: a | b, [text.contains(w) for w in words])
    tags = F.array(
        F.when(any_of(FLOOD_KEYWORDS), F.lit("flood")),
        F.when(any_of(HEAT_KEYWORDS), F.lit("heat")),
        F.when(F.lower("dataset").contains("event"), F.lit("event")),
    )
    return names.select("dataset", F.explode(tags).alias("tag")).filter(F.col("tag").isNotNull())


def temporal_extent(df: DataFrame, dataset: str, col: str = "date") -> DataFrame:
    """Rows, rows with a parseable date, distinct dates, first and last date."""
    d = parse_day(col)
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count(d).alias("dated_rows"),
        F.count_distinct(d).alias("distinct_dates"), F.min(d).alias("start_date"), F.max(d).alias("end_date"),
    ).select(F.lit(dataset).alias("dataset"), "*")


def infer_cadence(df: DataFrame, dataset: str, key: str = "cell_id", col: str = "date") -> DataFrame:
    """Per series: number of distinct dates, modal gap in days between
    consecutive distinct dates (smallest on ties) and a cadence name."""
    dates = df.select(key, parse_day(col).alias("date")).filter(F.col("date").isNotNull()).distinct()
    w = Window.partitionBy(key).orderBy("date")
    gaps = dates.select(key, F.datediff("date", F.lag("date").over(w)).alias("gap"))
    per_gap = gaps.groupBy(key, "gap").agg(F.count(F.lit(1)).alias("n"))
    modal = per_gap.groupBy(key).agg(
        F.sum("n").alias("distinct_dates"),
        F.max(F.when(F.col("gap").isNotNull(), F.struct("n", (-F.col("gap")).alias("neg_gap")))).alias("best"),
    )
    gap = (-F.col("best.neg_gap")).cast("int")
    cadence = (
        F.when(gap.isNull(), "UNKNOWN").when(gap == 1, "Daily").when(gap.between(28, 31), "Monthly")
        .when(gap.isin(365, 366), "Yearly").otherwise(F.concat(gap.cast("string"), F.lit(" Days")))
    )
    return modal.select(
        F.lit(dataset).alias("dataset"), key, F.col("distinct_dates").cast("long").alias("distinct_dates"),
        gap.alias("modal_gap_days"), cadence.alias("cadence"),
    )


def geo_coverage(df: DataFrame, dataset: str, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Bounding box over non-NULL, non-NaN coordinates and the number of
    distinct (lat, lon) pairs, a pair with a NULL member included.

    Pairs are grouped first (repeats collapse map-side), then one more
    aggregate folds the per-pair rows into the box and the pair count."""
    ok = lambda c: F.when(~F.isnan(c), F.col(c))
    pairs = df.groupBy(lat, lon).agg(
        F.min(ok(lat)).alias("a"), F.max(ok(lat)).alias("b"), F.min(ok(lon)).alias("c"), F.max(ok(lon)).alias("d")
    )
    return pairs.agg(
        F.min("a").alias("lat_min"), F.max("b").alias("lat_max"), F.min("c").alias("lon_min"),
        F.max("d").alias("lon_max"), F.count(F.lit(1)).alias("distinct_pairs"),
    ).select(F.lit(dataset).alias("dataset"), "lat_min", "lat_max", "lon_min", "lon_max", "distinct_pairs")
