"""Typed scans of the book tables.

A book lives in one folder with one Parquet dataset per table
(``<root>/<table>.parquet``).  Tables are read with their declared schema, so
a scan never infers types and Catalyst can push filters and column pruning into
the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail when the stored file's column names, order or types differ from the declaration.

    Only the Parquet footers are read.
    """
    stored = spark.read.parquet(table_path(root, name)).schema
    declared = SCHEMAS[name]
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"table {name}: stored columns {got} differ from declared {want}")


class Tables(Mapping[str, DataFrame]):
    """A lazily scanned book: ``tables['sale_orders']`` is a typed DataFrame.

    Frames can also be supplied directly (``Tables.of(spark, {...})``), which is
    how tests and batch changes hand derived tables to the operators.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new bundle with some tables swapped; the rest are shared."""
        merged = {n: self[n] for n in TABLE_NAMES if self.root is not None or n in self._frames}
        merged.update(frames)
        return Tables(self.spark, None, merged)


def load_tables(spark: SparkSession, root: str) -> Tables:
    """A lazily scanned book rooted at ``root``."""
    return Tables(spark, root)


def table_load_check(spark: SparkSession, root: str,
                     names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """Per table: rows, distinct first-column values and exact repeated rows.

    Every table is first checked against its declared schema; a mismatch raises
    :class:`SchemaMismatch` naming the table.  The counts are one aggregate per
    table (distinct keys and distinct rows are hash aggregates with map-side
    combine), unioned into one small frame.
    """
    frames = []
    for name in names:
        check_schema(spark, root, name)
        df = read_table(spark, root, name)
        key = SCHEMAS[name].fields[0].name
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        counts = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
        )
        frames.append(
            counts.withColumn("_j", F.lit(1)).join(distinct_rows.withColumn("_j", F.lit(1)), "_j")
            .select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint"),
                F.col("distinct_keys").cast("bigint"),
                (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
