"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climhaz.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under ``spark.checkpoint.dir`` and
    read it back: later steps restart from these files when executors are lost.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def with_places(df: DataFrame, name: str) -> DataFrame:
    """``df``, a table as read from Spark's files, with each row's place (from 0) in the order in which
    it was written. Only the files' row counts are summed in one task."""
    rows = df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    part = F.length(F.regexp_extract("_file", r"^part-(\d+)", 1))  # five digits or more
    before = Window.partitionBy(F.lit(0)).orderBy(part, "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").count().select("_file", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    placed = rows.join(stored(files, "file-starts"), "_file")
    return placed.withColumn(name, F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")
