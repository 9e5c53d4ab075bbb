"""Forecast payload jobs against their reference SQL, plus hand cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climhaz.functions.columns import wind_u, wind_v
from climhaz.plans import forecast as P
from climhaz.plans.oracles import load_sql
from climhaz.sources.tables import HOURLY_ARRAYS
from conftest import assert_same_rows

JOBS = {
    "validate_payloads": P.validate_payloads,
    "explode_hourly_payloads": P.explode_hourly_payloads,
    "hourly_to_daily_weather": P.hourly_to_daily_weather,
    "forecast_daily_features": P.forecast_daily_features,
    "forecast_horizons": P.forecast_horizons,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, base), load_sql(name), base, rel_tol=1e-7)


def _payload(pid, lat, lon, hours=2, hourly=True, short=None):
    # made-up forecast payload for the test
    if not hourly:
        return (pid, 1, dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 1, 6), lat, lon, 0, None)
    times = [f"2024-01-01T{h:02d}:00" for h in range(hours)]
    arrays = {a: [float(h) for h in range(hours)] for a in HOURLY_ARRAYS}
    arrays["temperature_2m"] = [15.5, 16.0][:hours]
    arrays["precipitation"] = [0.0, 1.2][:hours]
    if short:
        arrays[short] = arrays[short][:-1]
    return (pid, 1, dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 1, 6), lat, lon, 0,
            (times, *[arrays[a] for a in HOURLY_ARRAYS]))


def test_wind_components(spark):
    df = spark.createDataFrame([(10.0, 0.0), (10.0, 90.0)], "s double, d double")
    got = df.select(wind_u(F.col("s"), F.col("d")).alias("u"), wind_v(F.col("s"), F.col("d")).alias("v")).collect()
    assert got[0].u == pytest.approx(0.0, abs=1e-9) and got[0].v == pytest.approx(-10.0)
    assert got[1].u == pytest.approx(-10.0) and got[1].v == pytest.approx(0.0, abs=1e-9)
