"""Streaming jobs over the landed forecast payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climhaz.operators.forecast import DAILY_COLUMNS
from climhaz.session import new_run_folder
from climhaz.streaming import payloads as S


def stream_payload_daily(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the payloads landed in ``base_dir`` as a stream, quarantine bad ones, drop
    re-deliveries and keep daily weather per payload and local date.

    Returns everything written so far. ``out_dir`` holds the output together with its
    checkpoint: a later call with the same folder goes on where the last one ended.
    """
    folder = (out_dir or new_run_folder(spark, None, "stream_payload_daily")).rstrip("/")
    S.run_payload_daily(spark, base_dir, folder, f"{folder}/checkpoint")
    daily = S.read_output(spark, folder, S.DAILY_OUTPUT)
    return daily.select("payload_id", "cell_id", "issued_at", "local_date", *DAILY_COLUMNS)
