"""The first row of every id, kept current as batches arrive in any order.

Rows are stored in buckets by a hash of the id, so a batch reads only the buckets
that its own ids fall into, not every id ever seen.  A row that comes later but
belongs earlier replaces the one held; tables built on the first rows follow by
adding up signed changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.plans.batches import BatchLog

BUCKETS = 64


class FirstRows:
    def __init__(self, log: BatchLog, order: Sequence[str]):
        self.log = log
        self.order = list(order)

    def _first(self, rows: DataFrame, row: F.Column) -> DataFrame:
        return rows.groupBy("id").agg(F.min_by(row, F.struct(*[row[c] for c in self.order])).alias("row"))

    def fold(self, batch: int, rows: DataFrame) -> DataFrame:
        """Store what the batch changes and return it: its rows that are now first
        with ``sign`` 1, those they replace with ``sign`` -1, and for both ``by``,
        the place in the order of the row that made the change.  Null is an id, too.
        """
        spark, values = rows.sparkSession, [c for c in rows.columns if c != "id"]
        rows = rows.select("id", F.struct(*values).alias("row"))
        new = self._first(rows, F.col("row")).withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int"))
        staged = self.log.part("arrived", batch)
        new.write.mode("overwrite").parquet(staged)
        new = spark.read.parquet(staged)
        held = self.log.read("firsts", batch - 1)
        if held is None:
            new = new.withColumn("was", F.lit(None).cast(new.schema["row"].dataType))
        else:
            touched = [r[0] for r in new.select("bucket").distinct().collect()]  # at most BUCKETS
            held = held.where(F.col("bucket").isin(touched)).join(new.select(F.col("id").alias("_id")), F.col("id").eqNullSafe(F.col("_id")), "left_semi")
            held = self._first(held, F.col("row")).select(F.col("id").alias("_id"), F.col("row").alias("was"))
            earlier = F.struct(*[F.col("row")[c] for c in self.order]) < F.struct(*[F.col("was")[c] for c in self.order])
            new = new.join(held, F.col("id").eqNullSafe(F.col("_id")), "left").where(F.col("was").isNull() | earlier).drop("_id")
        path = self.log.part("firsts", batch)
        new = new.select("id", "row", "was", "bucket")
        new.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        stored = spark.read.schema(new.schema).parquet(path)
        by = F.struct(*[F.col("row")[c] for c in self.order]).alias("by")
        now = stored.select("id", "row.*", F.lit(1).alias("sign"), by)
        before = stored.where("was is not null").select("id", "was.*", F.lit(-1).alias("sign"), by)
        return now.unionByName(before)
