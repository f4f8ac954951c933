"""Snapshot folders: a batch's tables written side by side and marked complete last.

Parquet tables cannot be updated in place, so every batch writes a new folder
``<root>/snapshot=<batch_id>/<table>`` and, only after every table is written,
a manifest ``_manifest`` holding the row count of each table.  Readers use only
snapshots that have a manifest, newest first.  Rerunning a batch id whose
snapshot has no manifest (a stopped run) overwrites its tables; a complete
snapshot is left as it is, so a rerun never duplicates rows.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"
MANIFEST_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                                T.StructField("row_count", T.LongType()),
                                T.StructField("position", T.IntegerType())])


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        fs, p = fs_path(spark, path)
    except Exception:
        # No JVM gateway (a remote session): ask the data source instead.
        try:
            spark.read.format("binaryFile").load(path).limit(1).count()
            return True
        except Exception:
            return False
    return bool(fs.exists(p))


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.steelyard.output.dir``, else under the warehouse folder."""
    configured = spark.conf.get("spark.steelyard.output.dir", None)
    if configured:
        return configured
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/steelyard"


def batch_id_for(spark: SparkSession, name: str, *inputs: str) -> str:
    """A batch id naming a job and the data it read, so only a rerun on unchanged files shares it.

    ``name`` holds the job's parameters.  The id covers the names, sizes and
    modification times of all files under ``inputs``; where files can't be
    listed (a remote session), every run is a batch of its own.
    """
    digest = hashlib.sha1()
    for path in inputs:
        digest.update(path.encode())
        try:
            fs, p = fs_path(spark, path)
        except Exception:
            return f"{name}-{uuid.uuid4().hex[:12]}"
        files, found = fs.listFiles(p, True), []
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        digest.update(repr(sorted(found)).encode())
    return f"{name}-{digest.hexdigest()[:12]}"


def snapshot_path(root: str, batch_id: str) -> str:
    return f"{root.rstrip('/')}/snapshot={batch_id}"


def is_complete(spark: SparkSession, root: str, batch_id: str) -> bool:
    """Whether a snapshot's manifest was written (its tables are all there)."""
    return path_exists(spark, f"{snapshot_path(root, batch_id)}/{MANIFEST}/_SUCCESS")


def commit_snapshot(spark: SparkSession, root: str, batch_id: str,
                    tables: Mapping[str, DataFrame]) -> DataFrame:
    """Write ``tables`` as snapshot ``batch_id`` and mark it complete; return its manifest.

    Each table is written with ``mode('overwrite')`` into its own sub-folder,
    so a rerun after a stop replaces partial output instead of appending to it.
    Row counts are read back from the written files (Parquet footers), never
    from the driver.
    """
    folder = snapshot_path(root, batch_id)
    if not is_complete(spark, root, batch_id):
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
        counts = None
        for pos, name in enumerate(tables):
            c = (spark.read.parquet(f"{folder}/{name}")
                 .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                 .select(F.lit(name).alias("table_name"), "row_count", F.lit(pos).alias("position")))
            counts = c if counts is None else counts.unionByName(c)
        counts.coalesce(1).write.mode("overwrite").json(f"{folder}/{MANIFEST}")
    return read_manifest(spark, root, batch_id)


def read_manifest(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    """Row count per table of a snapshot, in write order."""
    return (spark.read.schema(MANIFEST_SCHEMA).json(f"{snapshot_path(root, batch_id)}/{MANIFEST}")
            .orderBy("position").select("table_name", "row_count"))


def read_snapshot_table(spark: SparkSession, root: str, batch_id: str, name: str) -> DataFrame:
    """One table of a complete snapshot; fails when the snapshot is incomplete."""
    if not is_complete(spark, root, batch_id):
        raise FileNotFoundError(f"snapshot {batch_id} under {root} is not complete")
    return spark.read.parquet(f"{snapshot_path(root, batch_id)}/{name}")


def complete_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Batch ids of complete snapshots, newest (last modified manifest) first."""
    fs, p = fs_path(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("snapshot=") and is_complete(spark, root, name[len("snapshot="):]):
            marker_fs, marker = fs_path(spark, f"{status.getPath().toString()}/{MANIFEST}/_SUCCESS")
            found.append((marker_fs.getFileStatus(marker).getModificationTime(), name[len("snapshot="):]))
    return [b for _, b in sorted(found, reverse=True)]
