"""Jobs that read, clean and align the raw sources and landed files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climhaz.functions.columns import date_between, parse_day
from climhaz.operators import clean as C
from climhaz.operators.profile import profile_columns
from climhaz.session import output_root
from climhaz.sources import files as FS
from climhaz.sources.sinks import new_run_id, write_and_reload, write_table
from climhaz.sources.tables import SOURCE_MEASURES, read_table

SOURCES = ["rain_daily", "land_daily", "atmos_daily"]
HISTORY = ("2000-01-01", "2018-12-31")
HISTORY_DAYS = 6940
ALIGNED_COLUMNS = ["cell_id", "date"] + [m for s in SOURCES for m in SOURCE_MEASURES[s]]


def stacked_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned daily sources in one table, partitioned by cell (lazy)."""
    return C.clean_sources({s: read_table(spark, base_dir, s) for s in SOURCES})


def aligned_climate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide climate table (lazy): cleaned sources full-outer joined on
    (cell_id, date)."""
    return C.align_sources(stacked_climate(spark, base_dir), SOURCES).select(*ALIGNED_COLUMNS)


def date_coverage(sources: dict[str, DataFrame], cells: DataFrame | None = None,
                  start: str = HISTORY[0], end: str = HISTORY[1]) -> DataFrame:
    """Per source and cell: distinct dates within [start, end], the expected
    number of days and the number missing. With ``cells``, every listed cell
    gets a row per source, 0 when absent."""
    expected = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")) + 1
    per_source = [
        df.select(F.lit(name).alias("source"), "cell_id", parse_day("date").alias("date"))
        .filter(date_between("date", start, end))
        for name, df in sources.items()
    ]
    covered = reduce(DataFrame.unionByName, per_source).groupBy("source", "cell_id").agg(
        F.count_distinct("date").alias("covered_days")
    )
    if cells is not None:
        grid = cells.select("cell_id").distinct().withColumn(
            "source", F.explode(F.array(*[F.lit(n) for n in sources]))
        )
        covered = grid.join(covered, ["source", "cell_id"], "left")
    return covered.select(
        "source", "cell_id", F.coalesce("covered_days", F.lit(0)).cast("long").alias("covered_days"),
        expected.cast("long").alias("expected_days"),
        (expected - F.coalesce("covered_days", F.lit(0))).cast("long").alias("missing_days"),
    )


def clean_climate_sources(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          run_id: str | None = None) -> DataFrame:
    """Clean the three daily sources and align them into one wide table per
    cell and day. Writes the aligned table under the run id, column profiles
    of each source before and after cleaning, and per-source date coverage.

    Each cleaned source is written once and read back, because both the
    profiles and the alignment use it: its de-duplication shuffle and
    per-cell sign check then run once, not once per use."""
    run_id = run_id or new_run_id()
    root = out_dir or output_root(spark)
    raw = {s: read_table(spark, base_dir, s) for s in SOURCES}
    cleaned = {s: write_and_reload(spark, C.side_by_side(C.clean_sources({s: raw[s]}), [s]), root, f"cleaned_{s}", run_id) for s in SOURCES}
    before = profile_columns(raw, stage="before")
    after = profile_columns(cleaned, stage="after")
    write_table(before.unionByName(after), root, "source_profiles", run_id)
    write_table(date_coverage(raw), root, "source_date_coverage", run_id)
    aligned = C.align_sources(C.stack_sources(cleaned), SOURCES).select(*ALIGNED_COLUMNS)
    return write_and_reload(spark, aligned, root, "aligned_climate", run_id, sort_within=["cell_id", "date"])


def source_date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Covered and missing days over 2000-2018 per source and grid cell."""
    raw = {s: read_table(spark, base_dir, s) for s in SOURCES}
    return date_coverage(raw, read_table(spark, base_dir, "grid_cells"))


def common_source_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """(cell_id, date) pairs present in all three sources."""
    keys = [read_table(spark, base_dir, s).select("cell_id", parse_day("date").alias("date")) for s in SOURCES]
    return reduce(DataFrame.intersect, keys).filter(F.col("date").isNotNull())


def clean_station_panel(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        run_id: str | None = None) -> DataFrame:
    """Cleaned station panel; writes the panel, its distinct locations and
    column profiles before and after cleaning."""
    run_id = run_id or new_run_id()
    root = out_dir or output_root(spark)
    raw = read_table(spark, base_dir, "station_daily")
    panel = write_and_reload(spark, C.clean_station_panel(raw), root, "station_panel", run_id)
    write_table(C.distinct_locations(panel), root, "station_locations", run_id)
    profiles = profile_columns({"station_daily": raw}, "before").unionByName(
        profile_columns({"station_daily": panel}, "after")
    )
    write_table(profiles, root, "station_profiles", run_id)
    return panel


def ingest_point_exports(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         run_id: str | None = None) -> DataFrame:
    """Parse landed point files into one row per file and date; writes the
    point series and up to 15 preamble lines per file as metadata."""
    run_id = run_id or new_run_id()
    root = out_dir or output_root(spark)
    split = FS.split_point_files(read_table(spark, base_dir, "point_files"))
    write_table(FS.preamble_lines(split), root, "point_file_preambles", run_id)
    return write_and_reload(spark, FS.parse_point_rows(split), root, "point_series", run_id)


def catalog_files(spark: SparkSession, base_dir: str, pattern: str = "*.csv") -> DataFrame:
    """Landed files whose name matches ``pattern``, with name and size."""
    return FS.catalog_landed(read_table(spark, base_dir, "point_files"), pattern)


def verify_file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files checked against the checksum manifest."""
    return FS.verify_manifest(read_table(spark, base_dir, "point_files"),
                              read_table(spark, base_dir, "checksum_manifest"))
