"""Large tables stored by id range, so that a batch rewrites only the ranges it changes.

Every batch is a folder of its own, as in :mod:`steelyard.sources.snapshots`.
Its tables hold one ``id_range=N`` folder per range written, and its manifest
names the folder of every range of every table, most of them in earlier
batches' folders:

    snapshot=monday/sales/id_range=0     <- read by monday and tuesday
    snapshot=monday/sales/id_range=1     <- read by monday
    snapshot=tuesday/sales/id_range=1    <- read by tuesday

Nothing written is changed later, and the manifest comes last.  A stopped batch
therefore leaves all earlier ones readable, and its rerun starts afresh.  A
batch's folder must stay as long as a later batch refers to it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.sources.snapshots import MANIFEST, is_complete, snapshot_path

RANGE = "id_range"
IDS_PER_RANGE = 1_000_000
FOLDERS = "table_name string, folder string, batch_id string, id_range string, ids_per_range long, row_count long"


@dataclass(frozen=True)
class Change:
    """Rows of one table that a batch changes.

    rows: new and updated rows, whole; they replace all stored rows with their ``key``.
    deleted: keys of rows to delete (one column named ``key``).
    """

    key: str
    rows: DataFrame
    deleted: DataFrame | None = None


def _range(key: str, width: int) -> Column:
    return F.coalesce(F.floor(F.col(key) / width).cast("string"), F.lit("none")).alias(RANGE)


def _write(rows: DataFrame, folder: str, batch_id: str, name: str, key: str, width: int) -> DataFrame:
    """Write one table's ranges and return their manifest rows."""
    if RANGE in rows.columns:
        raise ValueError(f"table {name} has a column named {RANGE}")
    # An empty file keeps the columns of a table without rows.
    rows.limit(0).write.mode("overwrite").parquet(f"{folder}/columns/{name}")
    (rows.select("*", _range(key, width)).repartitionByRange(key).write.mode("overwrite")
     .partitionBy(RANGE).parquet(f"{folder}/{name}"))
    spark = rows.sparkSession
    written = (spark.read.schema(f"{RANGE} string").parquet(f"{folder}/{name}")
               .groupBy(RANGE).agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.concat(F.lit(f"{name}/{RANGE}="), RANGE).alias("folder"), RANGE, "row_count"))
    columns = spark.range(1).select(F.lit(f"columns/{name}").alias("folder"), F.lit(None).cast("string").alias(RANGE),
                                    F.lit(0).cast("long").alias("row_count"))
    return written.unionByName(columns).select(
        F.lit(name).alias("table_name"), "folder", F.lit(batch_id).alias("batch_id"), RANGE,
        F.lit(width).cast("long").alias("ids_per_range"), "row_count")


def _commit(manifest: DataFrame, folder: str) -> None:
    manifest.coalesce(1).write.mode("overwrite").json(f"{folder}/{MANIFEST}")


def folders(spark: SparkSession, root: str, batch_id: str) -> DataFrame:
    """Where each range of each table of a complete batch lies; a row without a range holds a table's columns."""
    if not is_complete(spark, root, batch_id):
        raise FileNotFoundError(f"batch {batch_id} under {root} is not complete")
    return spark.read.schema(FOLDERS).json(f"{snapshot_path(root, batch_id)}/{MANIFEST}")


def _read(spark: SparkSession, root: str, places: list) -> DataFrame:
    return spark.read.parquet(*(f"{snapshot_path(root, p.batch_id)}/{p.folder}" for p in places))


def read_ranged_table(spark: SparkSession, root: str, batch_id: str, name: str) -> DataFrame:
    """One table as a batch left it."""
    places = folders(spark, root, batch_id).where(F.col("table_name") == name).collect()
    if not places:
        raise KeyError(f"batch {batch_id} has no table {name}")
    return _read(spark, root, places)


def write_ranged_tables(spark: SparkSession, root: str, batch_id: str, tables: Mapping[str, tuple[DataFrame, str]],
                        ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Write whole tables, each given with its integer key column, as a first batch; return its folders.

    A complete batch of that id is left as it is.
    """
    if not is_complete(spark, root, batch_id):
        folder = snapshot_path(root, batch_id)
        _commit(reduce(DataFrame.unionByName, [_write(rows, folder, batch_id, name, key, ids_per_range)
                                               for name, (rows, key) in tables.items()]), folder)
    return folders(spark, root, batch_id)


def change_ranged_tables(spark: SparkSession, root: str, batch_id: str, base_id: str,
                         changes: Mapping[str, Change]) -> DataFrame:
    """Apply ``changes`` to the tables of batch ``base_id`` as batch ``batch_id``; return its folders.

    Only ranges that hold a changed key are read and written.  Rows with a null
    key are added, never replaced.  A complete batch of that id is left as it is.
    """
    if is_complete(spark, root, batch_id):
        return folders(spark, root, batch_id)
    folder = snapshot_path(root, batch_id)
    manifest = folders(spark, root, base_id)
    for name, change in changes.items():
        places = manifest.where(F.col("table_name") == name).collect()
        if not places:
            raise KeyError(f"batch {base_id} has no table {name}")
        width = places[0].ids_per_range
        keys = change.rows.select(change.key)
        if change.deleted is not None:
            keys = keys.unionByName(change.deleted.select(change.key))
        # One value per range, not per row.
        touched = [r[0] for r in keys.select(_range(change.key, width)).distinct().collect()]
        old = _read(spark, root, [p for p in places if p.id_range is None or p.id_range in touched])
        rows = old.join(keys.distinct(), change.key, "left_anti").select(old.columns).unionByName(change.rows)
        written = _write(rows, folder, batch_id, name, change.key, width)
        stale = (F.col("table_name") == name) & (F.col(RANGE).isNull() | F.col(RANGE).isin(touched))
        manifest = manifest.where(~stale).unionByName(written)
    _commit(manifest, folder)
    return folders(spark, root, batch_id)
