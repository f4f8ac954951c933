"""Master sheets: header CSV files of factories, sales people and dealers loaded into typed tables.

Every field is read as text with a declared schema, trimmed, and an empty field
becomes null.  Extra columns are dropped.  Ids are assigned 1..N in file order
per sheet; nothing is de-duplicated, and case, inner spaces and Unicode are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from steelyard.functions.formatting import stripped
from steelyard.operators.scan import ordered_scan
from steelyard.sources.snapshots import path_exists

# The header of each master sheet, in file order.
SHEET_COLUMNS: dict[str, tuple[str, ...]] = {
    "factories": ("name", "contact_person", "phone", "address", "gst_number"),
    "sales_people": ("name", "phone", "area"),
    "dealers": ("name", "contact_person", "phone", "address", "area", "sales_person_id", "credit_limit",
                "credit_period_days"),
}
# Columns kept per sheet, and the id each sheet assigns.
KEPT_COLUMNS: dict[str, tuple[str, ...]] = {
    "factories": ("name", "contact_person", "phone", "address", "gst_number"),
    "sales_people": ("name", "phone", "area"),
    "dealers": ("name", "contact_person", "phone", "address", "area", "sales_person_id"),
}
ID_COLUMN = {"factories": "factory_id", "sales_people": "sales_person_id", "dealers": "dealer_id"}


def sheet_schema(entity: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in SHEET_COLUMNS[entity]])


def read_master_csv(spark: SparkSession, path: str, entity: str, fallback: str | None = None) -> DataFrame:
    """Read one sheet as text columns; a missing file fails unless a fallback path is given."""
    if not path_exists(spark, path):
        if fallback is None:
            raise FileNotFoundError(f"master sheet for {entity} not found: {path}")
        path = fallback
    return (spark.read.schema(sheet_schema(entity))
            .option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
            .csv(path)
            .withColumn("_order", F.monotonically_increasing_id()))


def load_masters(raw: DataFrame, entity: str) -> DataFrame:
    """Typed master rows with ids 1..N in file order.

    Ids come from a bucketed row numbering over the read order (partition
    index, then position), so no single task numbers the whole sheet.
    """
    cols = []
    for c in KEPT_COLUMNS[entity]:
        v = F.nullif(stripped(c), F.lit(""))
        cols.append(v.try_cast("bigint").alias(c) if c == "sales_person_id" else v.alias(c))
    rows = raw.select("_order", *cols).withColumn("_all", F.lit(0)) \
        .withColumn("_part", F.shiftright("_order", 33))
    numbered = ordered_scan(rows, ["_all"], ["_part"], ["_order"], row_numbers=["_id"])
    return numbered.select(F.col("_id").cast("bigint").alias(ID_COLUMN[entity]), *KEPT_COLUMNS[entity])
