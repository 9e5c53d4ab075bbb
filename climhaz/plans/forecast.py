"""Jobs over landed hourly forecast payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climhaz.operators import forecast as FC
from climhaz.plans.features import climate_baseline
from climhaz.session import output_root
from climhaz.sources.sinks import new_run_id, write_table
from climhaz.sources.tables import HOURLY_ARRAYS, read_table


def _payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "forecast_payloads")


def validate_payloads(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Status, first failing reason and deliveries per payload id; rejected
    payloads are written to a quarantine table with their reason."""
    run_id = run_id or new_run_id()
    payloads = _payloads(spark, base_dir)
    write_table(FC.rejected_payloads(payloads), out_dir or output_root(spark), "payload_quarantine", run_id)
    return FC.payload_status(payloads)


def explode_hourly_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per accepted payload and hour."""
    hours = FC.hourly_rows(FC.accepted_payloads(_payloads(spark, base_dir)))
    return hours.select("payload_id", "cell_id", "issued_at", "hour_index", "local_time", *HOURLY_ARRAYS)


def hourly_to_daily_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily forecast weather per accepted payload and local date."""
    return FC.payload_daily(_payloads(spark, base_dir))


def _forecast_features(spark: SparkSession, base_dir: str, keep_issued: bool) -> DataFrame:
    daily = FC.payload_daily(_payloads(spark, base_dir))
    return FC.forecast_features(daily, climate_baseline(spark, base_dir), keep_issued=keep_issued)


def forecast_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 45 training features of each accepted payload's forecast days."""
    return _forecast_features(spark, base_dir, keep_issued=False)


def forecast_horizons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast days at horizons 0, 1, 3, 5 and 7 days from issue."""
    return FC.select_horizons(_forecast_features(spark, base_dir, keep_issued=True))
