"""Spark session helpers: a local session for development and the shared
folders (checkpoints, job outputs) that every job writes to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def local_session(cores: str = "*", app: str = "climhaz", extra: dict | None = None) -> SparkSession:
    """A local-mode session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**_LOCAL_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because executors need a folder
    they all see. In local mode an unset value is replaced by a fresh folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="climhaz-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables when no folder is passed in.

    ``climhaz.output.dir`` wins; otherwise a ``climhaz-output`` folder beside
    the checkpoints, so outputs always land on shared storage.
    """
    configured = spark.conf.get("climhaz.output.dir", None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        checkpoint_dir(spark)
        base = spark.conf.get("spark.checkpoint.dir")
    return base.rstrip("/") + "/climhaz-output"


def new_run_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """A fresh folder for one run of ``job`` under ``out_dir`` (or the output root)."""
    root = (out_dir or output_root(spark)).rstrip("/")
    path = f"{root}/{job}/{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
