"""Session settings the jobs rely on and the shared folder they write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the results depend on.

    Event times are UTC: calendar days, weekday numbers and formatted times are
    only right when the session zone is UTC.  Adaptive execution stays on so
    that skewed joins are split and tiny shuffles coalesced at run time.

    A task reads a few megabytes of a table or a shuffle: aggregations and sorts hold
    the rows of a task, so larger tables give more tasks instead of larger ones.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    return spark


@contextmanager
def joins_keep_partitioning(spark: SparkSession) -> Iterator[None]:
    """While this lasts, tables that both lie by some of a join's keys are joined where
    they are; Spark would shuffle them anew by all keys.  Plans must run within it."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go there so that every executor sees them.
    Only a local session without that setting gets a folder of its own.
    """
    sc = spark.sparkContext
    folder = None
    try:
        folder = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        folder = None
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="eventlens-")
        sc.setCheckpointDir(folder)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for one job's tables under the shared folder."""
    return "/".join([shared_dir(spark), "eventlens", *parts])


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared folder and
    continue from the stored rows.

    Used where one result feeds several passes (a median and the rows it
    fills, a daily series and its statistics): the passes read the stored rows
    instead of recomputing the shuffles behind them, and a lost executor
    recovers from the stored copy.  One write job, unlike an RDD checkpoint,
    which computes its input a second time to save it.  Small row groups bound what
    a task holds of rows with long texts.
    """
    spark = df.sparkSession
    path = job_dir(spark, "stages", uuid.uuid4().hex)
    df.write.option("parquet.block.size", 32 << 20).option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
