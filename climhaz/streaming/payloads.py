"""Structured Streaming over landed forecast payloads.

Payloads may arrive in any order and any number of days late, so no watermark is used. The ids seen
so far are keyed streaming state in RocksDB: a micro-batch looks up its own ids only, and adds
its changes to the checkpoint. Its results go to ``batch_id`` folders with overwrite, so a batch that is replayed
after a failure finds the state of the batch before it and replaces its own output: a restart
from the checkpoint neither loses nor repeats payloads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climhaz.operators import forecast as FC
from climhaz.sources.tables import SCHEMAS

PAYLOAD_PATTERN = "forecast_payloads*.parquet"
DAILY_OUTPUT = "payload_daily"
QUARANTINE_OUTPUT = "payload_quarantine"
FILES_PER_BATCH = 1000  # small files share a batch

_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own settings come back afterwards."""
    before = {name: spark.conf.get(name, None) for name in _STATE}
    for name, value in _STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def payload_stream(spark: SparkSession, landing_dir: str, pattern: str = PAYLOAD_PATTERN, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Landed payload files, or tables stored as folders of files, as a stream."""
    return (
        spark.readStream.schema(SCHEMAS["forecast_payloads"])
        .option("maxFilesPerTrigger", max_files)
        .parquet(f"{landing_dir.rstrip('/')}/{pattern}")
    )


def _batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


def process_landed(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str, write_accepted: Callable[[DataFrame, int], None],
                   pattern: str = PAYLOAD_PATTERN, max_files: int = FILES_PER_BATCH) -> None:
    """Process every landed payload file not yet processed, then stop. Of each payload the first delivery counts. Payloads
    that fail a check go to quarantine with the reason, the others to ``write_accepted``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = FC.with_reason(batch).persist()
        try:
            checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(_batch_path(out_root, QUARANTINE_OUTPUT, batch_id))
            write_accepted(checked.where(F.col("reason").isNull()).drop("reason"), batch_id)
        finally:
            checked.unpersist()

    first_deliveries = payload_stream(spark, landing_dir, pattern, max_files).dropDuplicates(["payload_id"])
    with keyed_state(spark):
        query = (
            first_deliveries.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def run_payload_daily(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str,
                      pattern: str = PAYLOAD_PATTERN, max_files: int = FILES_PER_BATCH) -> None:
    """Daily weather of all landed payloads; call again to pick up new files."""
    def write(accepted: DataFrame, batch_id: int) -> None:
        FC.daily_weather(FC.hourly_rows(accepted)).write.mode("overwrite").parquet(_batch_path(out_root, DAILY_OUTPUT, batch_id))

    process_landed(spark, landing_dir, out_root, checkpoint, write, pattern, max_files)


def read_output(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """All micro-batches written so far for one output table."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/{table}").drop("batch_id")
