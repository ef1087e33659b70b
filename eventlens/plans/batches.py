"""Commit log for tables maintained batch by batch.

A job that folds input units (pulls, landed batches) into a stored table
writes each batch's output under ``<root>/<name>/batch=N`` and then commits
the batch by writing ``<root>/log/batch=N`` with the unit ids it covered.
Readers only look at committed batches, so a stop between the two writes
leaves nothing half-applied: the restarted job finds the batch uncommitted,
recomputes it under the same number and overwrites the partial output.
Units already in the log are skipped, so replaying them changes nothing.  The
log keeps a fingerprint of each unit's rows: if one that was folded in has
changed since, the table is built anew beside the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import checkpointed


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class BatchLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/log"

    def part(self, name: str, batch: int) -> str:
        return f"{self.root}/{name}/batch={batch}"

    def written(self, name: str, batch: int) -> bool:
        """Whether the batch's part was written to its end."""
        return _exists(self.spark, self.part(name, batch) + "/_SUCCESS")

    def committed(self) -> DataFrame:
        """(batch, unit, fingerprint) of every committed batch."""
        if not _exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], "batch INT, unit BIGINT, fingerprint BIGINT")
        log = self.spark.read.parquet(self.log_path)
        return log.select(F.col("batch").cast("int").alias("batch"), "unit", "fingerprint")

    def last_batch(self) -> int:
        row = self.committed().agg(F.max("batch")).first()
        return int(row[0]) if row and row[0] is not None else 0

    def commit(self, batch: int, units: DataFrame) -> None:
        """Commit a batch over ``units`` (columns ``unit`` and ``fingerprint``)."""
        units.select("unit", "fingerprint").write.mode("overwrite").parquet(f"{self.log_path}/batch={batch}")

    def read(self, name: str, upto: int, after: int = 0, keep_batch: bool = False) -> DataFrame | None:
        """Batch outputs of ``name`` with after < batch <= upto, or None when
        there are none (batches above the last commit are never read)."""
        path = f"{self.root}/{name}"
        if upto <= after or not _exists(self.spark, path):
            return None
        try:
            df = self.spark.read.parquet(path)
        except Exception as err:
            if "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        df = df.where((F.col("batch") > after) & (F.col("batch") <= upto))
        return df if keep_batch else df.drop("batch")


def pull_units(feed: DataFrame) -> DataFrame:
    """One row per pull: ``unit``, and a fingerprint of the rows it delivered."""
    row = F.xxhash64(*feed.columns)
    mark = F.xxhash64(F.count(F.lit(1)), F.bit_xor(row), F.sum(F.shiftright(row, 20)))
    return feed.groupBy(F.col("fetch_id").alias("unit")).agg(mark.alias("fingerprint"))


def pending(spark: SparkSession, root: str, units: DataFrame) -> tuple[str, DataFrame]:
    """The folder of the table's current generation and the ``units`` that it
    does not hold yet.  A generation ends when a unit in it has changed."""
    units = checkpointed(units)
    generation = 0
    while True:
        folder = f"{root.rstrip('/')}/generation={generation}"
        done = BatchLog(spark, folder).committed().select("unit", F.col("fingerprint").alias("was"))
        if units.join(done, "unit").where("fingerprint <> was").isEmpty():
            return folder, checkpointed(units.join(done, "unit", "left_anti"))
        generation += 1
