"""Idempotent micro-batch sinks: each batch's rows go to their own ``batch_id=N`` folder.

Rewriting a batch folder with ``mode('overwrite')`` makes a replayed batch
(after a restart) replace its earlier output instead of duplicating it, and
a reader takes the latest row per key across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.sources.snapshots import path_exists

#: Keeps state in RocksDB, on the executors' disks, instead of their heap.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
#: Runs no batch without input.
NO_IDLE_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, key: str, schema=None) -> DataFrame | None:
    """The newest row per key over every written batch, or None when nothing was written."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c != "batch_id"]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in cols if c != key]), "batch_id").alias("_r"))
    return latest.select(key, "_r.*")
