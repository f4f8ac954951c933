"""From raw documents to packed training sequences: clean, drop near-duplicates, cut copied passages, pack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from steelyard.llm import line_quality, packing, passages, simhash
from steelyard.llm.storage import keep


def _with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The columns in ``row`` with a new text and, where there is one, its length."""
    names = rows.schema["row"].dataType.names
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(changed.get(n, F.col("row").getField(n)).alias(n) for n in names))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that break a rule, and documents that lost too much or had too little."""
    return _with_text(line_quality.clean_lines(docs).where("kept"), F.col("clean_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: one with the smallest id, or with a null id if no row has another.

    Rows are told apart by a key of their own, so repeated rows leave one, and different texts may share an id.
    """
    rows = keep(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")))
    found = simhash.near_duplicates(rows.select("key", "row.text"), id_col="key").select(F.col("doc_id").alias("key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first")
    kept = rows.select("key", "row.doc_id").join(found, "key").groupBy("component_id").agg(first).select("first.key")
    return rows.join(kept, "key", "left_semi").select("row.*")


def cut_copied_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that an earlier document holds.

    A text that loses nothing stays as it is, line breaks included; of others, the words left are joined by one space.
    """
    left = F.when(F.col("n_removed") == 0, F.col("row.text")).otherwise(F.decode("kept", "UTF-8"))
    return _with_text(passages.remove_copied_passages(docs), left)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack what is left into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs)


STAGES = [("quality rules", clean), ("near-duplicates", drop_near_duplicates),
          ("copied passages", cut_copied_passages), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; each stage's result is written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
