"""Ingest and profiling jobs against their reference SQL, plus hand cases."""

from __future__ import annotations

import datetime as dt

import pytest

from climhaz.plans import ingest as I
from climhaz.plans import profiling as P
from climhaz.plans.oracles import load_sql
from climhaz.sources import files as FS
from conftest import assert_same_rows

JOBS = {
    "clean_climate_sources": I.clean_climate_sources,
    "clean_station_panel": I.clean_station_panel,
    "ingest_point_exports": I.ingest_point_exports,
    "catalog_files": I.catalog_files,
    "verify_file_manifest": I.verify_file_manifest,
    "source_date_coverage": I.source_date_coverage,
    "common_source_dates": I.common_source_dates,
    "column_profile": P.column_profile,
    "quality_flags": P.quality_flags,
    "describe_numeric": P.describe_numeric,
    "duplicate_row_count": P.duplicate_row_count,
    "categorical_domains": P.categorical_domains,
    "tag_datasets": P.tag_datasets,
    "temporal_extent": P.temporal_extent,
    "infer_cadence": P.infer_cadence,
    "geo_coverage": P.geo_coverage,
    "station_locations": P.station_locations,
    "head_tail_rows": P.head_tail_rows,
    "missing_cell_map": P.missing_cell_map,
    "order_series": P.order_series,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, base), load_sql(name), base)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_profile_within_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = {(r.dataset, r.column): r for r in P.column_profile(spark, base).collect()}
    approx = P.approx_column_profile(spark, base).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.dataset, r.column)]
        assert (r.rows, r.missing, r.min_value, r.max_value) == (e.rows, e.missing, e.min_value, e.max_value)
        if e.distinct_values == 0:
            assert r.distinct_values == 0
        else:
            assert abs(r.distinct_values - e.distinct_values) <= 0.05 * e.distinct_values


def test_point_file_parsing(spark):
    # Made-up export files: one with a preamble and CRLF ends, one without a
    # preamble and without a final line end.
    with_pre = ("-BEGIN HEADER-\r\nsite 1\r\n-END HEADER-\r\n"
                "YEAR,DOY,T2M,T2M_MAX,T2M_MIN,T2MDEW,RH2M,WS10M,PS,PRECTOTCORR\r\n"
                "2020,366,1.5,2,1,0,50,3,95.1,-999\r\n")
    bare = ("YEAR,DOY,T2M,T2M_MAX,T2M_MIN,T2MDEW,RH2M,WS10M,PS,PRECTOTCORR\n"
            "2019,1,1,2,3,4,5,6,7,8\n2019,2,1,2,3,4,5,6,7,8")
    files = spark.createDataFrame([("a/x.csv", with_pre), ("b/y.csv", bare)], "file_path string, content string")
    split = FS.split_point_files(files)
    rows = sorted(FS.parse_point_rows(split).collect(), key=lambda r: (r.file_path, r.date))
    assert [(r.file_path, r.date) for r in rows] == [
        ("a/x.csv", dt.date(2020, 12, 31)), ("b/y.csv", dt.date(2019, 1, 1)), ("b/y.csv", dt.date(2019, 1, 2))
    ]
    assert rows[0].PRECTOTCORR is None and rows[0].PS == 95.1
    pre = FS.preamble_lines(split).orderBy("line_no").collect()
    assert [r.text for r in pre] == ["-BEGIN HEADER-", "site 1", "-END HEADER-"]


def test_glob_to_regex():
    import re

    assert re.match(FS.glob_to_regex("*.csv"), "POWER_x.csv")
    assert not re.match(FS.glob_to_regex("*.csv"), "x.CSV")
    assert not re.match(FS.glob_to_regex("*.csv"), "x.csv.bak")


@pytest.mark.parametrize("accuracy,final", [(10_000, 4096), (10_000, 3), (5, 3)])
def test_exact_quantiles_match_brute_force(spark, monkeypatch, accuracy, final):
    """Quantiles equal NumPy's linear interpolation, also when the limits
    are so small that every statistic needs several narrowing rounds."""
    import numpy as np

    from climhaz.operators import profile as OP

    monkeypatch.setattr(OP, "QUANTILE_ACCURACY", accuracy)
    monkeypatch.setattr(OP, "QUANTILE_FINAL_VALUES", final)
    rng = np.random.default_rng(7)
    inf = float("inf")
    groups = {
        "ties": [1.0, 1.0, 1.0, 2.0, 2.0, 5.0, 5.0, 5.0, 5.0],
        "single": [3.5],
        "spread": list(np.round(rng.normal(0, 10, 400), 2)),
        "outlier": [0.1 * i for i in range(50)] + [1e12],
        "negatives": [-5.0, -0.0, 0.0, -1e-9, 7.25, -3.0],
        "infinite": [-inf] * 3 + list(np.round(rng.normal(0, 10, 100), 2)) + [inf] * 40,
    }
    names = [*groups, "empty"]
    rows = [tuple(float(groups[g][i]) if g in groups and i < len(groups[g]) else [None, float("nan")][i % 2] for g in names) for i in range(401)]
    df = spark.createDataFrame(rows, ", ".join(f"{g} double" for g in names)).repartition(3)
    probs = [0.25, 0.5, 0.75]
    got = {(r.column, r.p): r.q for r in OP.exact_quantiles(df, names, probs).collect()}
    assert {g for g, _ in got} == set(groups)
    for g, xs in groups.items():
        for p in probs:
            low, high = (np.percentile(xs, p * 100, method=m) for m in ("lower", "higher"))
            want = low if low == high else np.percentile(xs, p * 100)  # NumPy gives NaN between two equal infinite values
            assert got[(g, p)] == pytest.approx(float(want), rel=1e-12, abs=1e-12)
