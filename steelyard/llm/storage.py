"""Tables between the steps of a job, kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from steelyard.session import checkpoint_dir


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return a scan of what was written.

    The scan has no lineage, so neither a lost executor nor a second reader
    runs the steps before it again.  The files stay until the folder is
    cleaned, since results read them lazily.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/kept-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
