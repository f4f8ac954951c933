"""Spark session settings used by the command line and the tests."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


#: Spark joins small shuffle partitions by their compressed size.  Ids and quantities compress so well that
#: its default of 64 MB can put tens of millions of rows into one task.
SMALL_TASKS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Queries started inside run with ``settings``; the session's own values come back afterwards."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "steelyard", **conf: str) -> SparkSession:
    """A session with the library's defaults: UTC, adaptive execution, skew joins, no UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                 **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _set_context_dir(spark: SparkSession, path: str) -> None:
    try:
        context = spark.sparkContext
    except Exception:
        return  # a remote session: the server reads spark.checkpoint.dir itself
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only when the setting is absent in a local run (or a test) is a fresh local
    folder created and set; a cluster session without it is refused, since
    executors cannot share a folder on one machine.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        _set_context_dir(spark, current)
        return current
    master = spark.conf.get("spark.master", "local")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="steelyard-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    _set_context_dir(spark, local)
    return local
