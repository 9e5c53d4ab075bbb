"""Declared schemas of the raw tables and a reader that enforces them.

Every raw table is one Parquet dataset named after the table inside a base
folder. Reading with a declared schema keeps types stable across files and
lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climhaz.functions.columns import parse_day_any

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


# Measures of the three gridded daily sources, in source column order.
RAIN_MEASURES = ["rainfall_mm"]
LAND_MEASURES = [
    "runoff_m", "sub_surface_runoff_m", "surface_runoff_m",
    "volumetric_soil_water_layer_1", "volumetric_soil_water_layer_2",
    "volumetric_soil_water_layer_3", "volumetric_soil_water_layer_4",
    "total_evaporation_m",
]
ATMOS_MEASURES = [
    "temperature_avg_C", "temperature_min_C", "temperature_max_C",
    "dewpoint_C", "dewpoint_max_C", "dewpoint_min_C",
    "surface_pressure_hPa", "surface_pressure_max_hPa", "surface_pressure_min_hPa",
    "u_component_of_wind_10m", "v_component_of_wind_10m", "wind_speed_ms",
]
SOURCE_MEASURES = {"rain_daily": RAIN_MEASURES, "land_daily": LAND_MEASURES, "atmos_daily": ATMOS_MEASURES}

STATION_MEASURES = ["T2M", "T2M_MAX", "T2M_MIN", "T2MDEW", "RH2M", "WS10M", "PS", "PRECTOTCORR"]
STATION_KEY = ["state", "city", "latitude", "longitude"]

HOURLY_ARRAYS = [
    "temperature_2m", "relative_humidity_2m", "dew_point_2m", "precipitation",
    "surface_pressure", "wind_speed_10m", "wind_direction_10m",
    "soil_moisture_0_to_1cm", "runoff", "evapotranspiration",
]

SCHEMAS: dict[str, T.StructType] = {
    "grid_cells": _fields([
        ("cell_id", _L), ("country", _S), ("region", _S), ("place_name", _S),
        ("latitude", _D), ("longitude", _D), ("elevation_m", _D), ("grid_res_deg", _D),
    ]),
    "rain_daily": _fields([("cell_id", _L), ("date", _S)] + [(m, _D) for m in RAIN_MEASURES]),
    "land_daily": _fields(
        [("cell_id", _L), ("date", _S)] + [(m, _D) for m in LAND_MEASURES]
        + [("system_index", _L), ("geo", _S)]
    ),
    "atmos_daily": _fields(
        [("cell_id", _L), ("date", _S)] + [(m, _D) for m in ATMOS_MEASURES]
        + [("system_index", _L), ("geo", _S)]
    ),
    "station_daily": _fields(
        [("date", _S), ("state", _S), ("city", _S), ("latitude", _D), ("longitude", _D)]
        + [(m, _D) for m in STATION_MEASURES]
    ),
    "point_files": _fields([("file_path", _S), ("modified_at", T.TimestampType()), ("content", _S)]),
    "checksum_manifest": _fields([("file_path", _S), ("sha256", _S), ("size_bytes", _L)]),
    "flood_events": _fields([
        ("system_index", _S), ("country", _S), ("country_code", _S), ("gfd_country_name", _S),
        ("glide_index", _S), ("main_cause", _S), ("other_country", _S), ("primary_country", _S),
        ("validation_type", _S), ("geo", _S), ("event_id", _D), ("deaths", _D),
        ("displaced_people", _D), ("latitude", _D), ("longitude", _D), ("severity", _D),
    ]),
    "forecast_payloads": _fields([
        ("payload_id", _L), ("cell_id", _L), ("issued_at", T.TimestampNTZType()),
        ("received_at", T.TimestampType()), ("latitude", _D), ("longitude", _D),
        ("utc_offset_seconds", T.IntegerType()),
        ("hourly", T.StructType(
            [T.StructField("time", T.ArrayType(_S), True)]
            + [T.StructField(a, T.ArrayType(_D), True) for a in HOURLY_ARRAYS]
        )),
    ]),
}

FLAT_TABLES = [
    "grid_cells", "rain_daily", "land_daily", "atmos_daily", "station_daily",
    "point_files", "checksum_manifest", "flood_events",
]
ALL_RAW_TABLES = FLAT_TABLES + ["forecast_payloads"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Headered CSV files with a declared schema. Header names must match it, and a value of another
    type fails the job. Days in any known format become ``yyyy-MM-dd`` text; other text stays as it is."""
    rows = spark.read.schema(schema).csv(path, header=True, enforceSchema=False, mode="FAILFAST", escape='"')
    if "date" not in rows.columns:
        return rows
    return rows.withColumn("date", F.coalesce(F.date_format(parse_day_any("date"), "yyyy-MM-dd"), "date"))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base_dir`` with its declared schema. The Spark setting
    ``climhaz.tables.csv`` lists, with commas, the tables that are stored as ``<name>.csv``."""
    if name in spark.conf.get("climhaz.tables.csv", "").split(","):
        return read_csv(spark, f"{base_dir.rstrip('/')}/{name}.csv", SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
