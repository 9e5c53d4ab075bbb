"""Writers for job outputs.

Tables are written under ``<root>/<name>/run_id=<run_id>``: the same layout as
``partitionBy("run_id")``. Each call is a run of its own unless it names one; a failed
job that is run again under its name replaces only its own folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def new_run_id() -> str:
    """A name for one run: later runs never replace the files it wrote."""
    return uuid.uuid4().hex[:12]


def table_location(root: str, name: str, run_id: str | None = None) -> str:
    return f"{root.rstrip('/')}/{name}/run_id={run_id or new_run_id()}"


def write_table(df: DataFrame, root: str, name: str, run_id: str | None = None,
                fmt: str = "parquet", sort_within: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` of run ``run_id``; returns the folder."""
    path = table_location(root, name, run_id)
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
    point_to_latest(df.sparkSession, path)
    return path


def point_to_latest(spark: SparkSession, path: str) -> None:
    """Make a finished run the one that ``latest_run`` finds. The pointer is replaced in one step, so
    readers see the run before or this one, never a part of either."""
    jvm, (table, run) = spark._jvm, path.rsplit("/", 1)
    files = jvm.org.apache.hadoop.fs
    context = files.FileContext.getFileContext(files.Path(table).toUri(), spark._jsc.hadoopConfiguration()) if "://" in table else \
        files.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    fresh, pointer = (files.Path(f"{table}/{name}") for name in (f"_latest-{uuid.uuid4().hex}", "_latest"))
    out = fresh.getFileSystem(spark._jsc.hadoopConfiguration()).create(fresh)
    out.write(bytearray(run.encode()))
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(files.Options.Rename, 1)
    overwrite[0] = files.Options.Rename.OVERWRITE
    context.rename(fresh, pointer, overwrite)


def latest_run(spark: SparkSession, root: str, name: str) -> str:
    """The folder of the last finished run of table ``name``."""
    table = f"{root.rstrip('/')}/{name}"
    pointer = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/_latest")
    stream = pointer.getFileSystem(spark._jsc.hadoopConfiguration()).open(pointer)
    try:
        return f"{table}/{bytes(stream.readAllBytes()).decode()}"
    finally:
        stream.close()


def write_and_reload(spark: SparkSession, df: DataFrame, root: str, name: str,
                     run_id: str | None = None, sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and return a DataFrame over the written
    files, which cuts the lineage for every later step."""
    path = write_table(df, root, name, run_id, "parquet", sort_within)
    return spark.read.parquet(path)


def write_documents(df: DataFrame, path: str) -> str:
    """Nested rows as JSON lines (one document per row)."""
    df.write.mode("overwrite").json(path)
    return path
