"""Label jobs against their reference SQL, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climhaz.operators.events import event_days, extract_interval
from climhaz.operators.labels import label_days
from climhaz.plans import labels as L
from climhaz.plans.oracles import load_sql
from conftest import assert_same_rows

JOBS = {
    "heat_threshold": L.heat_threshold,
    "build_hazard_labels": L.build_hazard_labels,
    "event_day_list": L.event_day_list,
    "lead_targets": L.lead_targets,
    "hazard_day_climatology": L.hazard_day_climatology,
    "chronological_split_balance": L.chronological_split_balance,
    "flood_event_days": L.flood_event_days,
    "clean_flood_events": L.clean_flood_events,
    "station_heatwave_days": L.station_heatwave_days,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, base), load_sql(name), base)


def test_labels_with_events(spark):
    """Events drive flood and compound labels; the threshold comes from training rows only."""
    train = [(1, dt.date(2001, 1, i + 1), float(10 - i)) for i in range(10)]  # threshold 9.1
    d = lambda day: dt.date(2016, 1, day)
    test = [(1, d(i + 1), t) for i, t in enumerate([10.0, 31.0, 31.0, 31.0, 31.0, 5.0, 5.0, 5.0, 5.0, 5.0])]
    daily = spark.createDataFrame(train + test, "cell_id long, date date, temperature_max_C double")
    events = spark.createDataFrame(
        [(1.0, d(2), d(4)), (2.0, d(9), d(10)), (3.0, d(7), None), (4.0, d(8), d(6))],
        "event_id double, start_date date, end_date date",
    )
    out = label_days(daily, events).filter(F.year("date") == 2016).orderBy("date").collect()
    assert out[0].threshold == pytest.approx(9.1)
    assert [r.flood_target for r in out] == [0, 1, 1, 1, 0, 0, 0, 0, 1, 1]
    assert [r.heatwave_target for r in out] == [0, 0, 1, 1, 1, 0, 0, 0, 0, 0]
    assert [r.compound_target for r in out] == [0, 0, 1, 1, 0, 0, 0, 0, 1, 1]


def test_quantile_interpolates(spark):
    from climhaz.operators.labels import fit_threshold

    daily = spark.createDataFrame(
        [(1, dt.date(2001, 1, i + 1), v) for i, v in enumerate([1.0, 2.0, 10.0, 100.0])],
        "cell_id long, date date, temperature_max_C double",
    )
    assert fit_threshold(daily).collect()[0].threshold == pytest.approx(73.0)


def test_persistence_edge_case(spark):
    """Threshold 30; 31, 31, 31, 31, 30, 31, NULL, 31 gives 0, 0, 1, 1, 0, 0, 0, 0."""
    from climhaz.operators.common import series_window
    from climhaz.operators.labels import persistence_flag

    vals = [31.0, 31.0, 31.0, 31.0, 30.0, 31.0, None, 31.0]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)], "cell_id long, date int, t double")
    out = df.select("date", persistence_flag(F.col("t"), F.lit(30.0), series_window()).alias("h"))
    assert [r.h for r in out.orderBy("date").collect()] == [0, 0, 1, 1, 0, 0, 0, 0]


def test_interval_extraction(spark):
    df = spark.createDataFrame(
        [("DFO_7_From_20030104_to_20030119",), ("DFO_1_From_20000230_to_20000301",), ("DFO_2",)],
        "system_index string",
    )
    rows = extract_interval(df).collect()
    assert (rows[0].start_date, rows[0].end_date) == (dt.date(2003, 1, 4), dt.date(2003, 1, 19))
    assert rows[1].start_date is None and rows[1].end_date is None
    assert rows[2].start_date is None and rows[2].end_date is None


def test_event_days_skip_bad_intervals(spark):
    d = lambda day: dt.date(2001, 1, day)
    events = spark.createDataFrame(
        [(1.0, d(2), d(4)), (2.0, d(4), d(5)), (3.0, d(7), None), (4.0, d(8), d(6))],
        "event_id double, start_date date, end_date date",
    )
    got = {r.date.day: r.events for r in event_days(events).collect()}
    assert got == {2: 1, 3: 1, 4: 2, 5: 1}
