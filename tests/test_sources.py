"""Raw sources in other forms than the usual one give the same tables."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from climhaz.operators.clean import align_sources, stack_sources
from climhaz.plans.features import feature_table
from climhaz.plans.ingest import SOURCES, aligned_climate
from climhaz.sources import files as FS
from climhaz.sources.sinks import latest_run, write_table
from climhaz.sources.tables import read_table


def test_csv_sources_align_like_parquet(spark, sf0001, tmp_path):
    want = aligned_climate(spark, sf0001)
    for name in SOURCES:
        rows = read_table(spark, sf0001, name)
        day = F.to_date("date")  # days are written in three formats
        mixed = F.when(F.dayofmonth(day) % 3 == 0, F.date_format(day, "yyyy/MM/dd")).when(F.dayofmonth(day) % 3 == 1, F.date_format(day, "MM-dd-yyyy"))
        rows.withColumn("date", F.coalesce(mixed, "date")).write.csv(f"{tmp_path}/{name}.csv", header=True, escape='"')
    spark.conf.set("climhaz.tables.csv", ",".join(SOURCES))
    try:
        found = aligned_climate(spark, str(tmp_path)).cache()
        assert found.count() == want.count() > 0
        assert found.exceptAll(want).isEmpty()
    finally:
        spark.conf.unset("climhaz.tables.csv")


def test_preamble_ends_at_the_header_token(spark):
    # made-up export without an end marker
    text = "Title\nSource: none\nYEAR,DOY,T2M\n2020,60,1.5\n"
    files = spark.createDataFrame([("a", text), ("b", text.split("none\n")[1])], "file_path string, content string")
    split = FS.split_point_files(files, header_token="DOY")
    assert [(r.file_path, str(r.date), r.T2M) for r in FS.parse_point_rows(split, ["T2M"]).orderBy("file_path").collect()] == [
        ("a", "2020-02-29", 1.5), ("b", "2020-02-29", 1.5)]
    assert [r.text for r in FS.preamble_lines(split).orderBy("line_no").collect()] == ["Title", "Source: none"]


def test_sources_are_read_once_and_shuffled_once(spark, sf0001):
    plan = feature_table(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == len(SOURCES)
    assert plan.count("Exchange ") == 1 and "Exchange hashpartitioning(cell_id" in plan


def test_alignment_multiplies_repeated_keys(spark):
    day = dt.date(2001, 1, 1)
    left = spark.createDataFrame([(1, day, 1.0), (1, day, 2.0), (2, day, 3.0), (None, day, 4.0), (3, None, 5.0)], "cell_id long, date date, a double")
    right = spark.createDataFrame([(1, day, 6.0), (1, day, 7.0), (4, day, None), (None, day, 8.0), (3, None, 9.0)], "cell_id long, date date, b double")
    found = align_sources(stack_sources({"left": left, "right": right}), ["left", "right"])
    want = left.join(right, ["cell_id", "date"], "full")
    assert found.columns == want.columns and sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def test_readers_find_the_latest_finished_run(spark, tmp_path):
    root = str(tmp_path)
    for n in (3, 5):
        write_table(spark.range(n), root, "numbers")
        assert spark.read.parquet(latest_run(spark, root, "numbers")).count() == n
    with pytest.raises(Exception):
        write_table(spark.range(9).select(F.raise_error(F.lit("made-up failure")).cast("int").alias("id")), root, "numbers")
    assert spark.read.parquet(latest_run(spark, root, "numbers")).count() == 5
    assert spark.read.parquet(f"{root}/numbers").where("run_id IS NOT NULL").count() == 8


def test_unreadable_files_have_error_rows(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for name, text in [("a.csv", "x,1\n"), ("deep/b.csv", ""), ("deep/c.csv", "damaged"), ("d.txt", "other")]:
        (tmp_path / name).write_text(text)
    (tmp_path / "deep/.c.csv.crc").write_bytes(b"crc\0\0\0\2\0" + b"\1\2\3\4")  # a deliberately wrong checksum: reading the file fails
    found = {r.file_path.rsplit("/", 1)[1]: (r.size_bytes, r.sha256, r.error) for r in FS.folder_checksums(spark, str(tmp_path)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {"a.csv": (4, digest("x,1\n"), None), "c.csv": (7, None, "unreadable")}
