"""Stable sharding by jump consistent hashing, in DataFrame functions only.

A key starts in shard 0 and jumps ahead as shards are added; where it stands
after the last jump below the shard count is its shard.  The jumps depend on
the key alone, so one more shard takes its share of the rows from all others
and moves nothing else, and no table of shards is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import checkpointed

#: A key jumps about ln(shards) times: the chance of more jumps than this is
#: below 1e-50 for a billion shards.
MAX_JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key of any type; a null key has one too."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11)
        ahead = F.least((state["next"] + 1) * F.lit(float(1 << 53)) / (draw + 1), F.lit(float(shards)))
        moved = F.struct(state["next"].alias("shard"), F.floor(ahead).alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    zero = F.lit(0).cast("bigint")
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, F.struct(zero.alias("shard"), zero.alias("next")), jump)["shard"].cast("int")


def add_shard(df: DataFrame, shards: int, key_col: str = "doc_id") -> DataFrame:
    """``df`` with an int column ``shard`` (replaced if it is there).  Nothing
    is shuffled.  Repeated keys share a shard, null keys too."""
    return df.withColumn("shard", jump_shard(F.col(key_col), shards))


def add_slot(df: DataFrame, key_col: str = "doc_id", parts: int = 256) -> DataFrame:
    """``df`` with a long column ``slot``: its place in its ``shard``, 0 on
    without gaps.

    A shard's rows are numbered in ``parts`` parts side by side; a table of
    their sizes (shards x parts rows) says where each part begins.  The parts
    are dealt by a hash of the whole row, so rows that repeat a key spread, too.
    """
    others = [F.col(c) for c in df.columns if c != "shard"]
    dealt = checkpointed(df.withColumn("_part", F.pmod(F.xxhash64(*others, F.lit("slot")), F.lit(parts)).cast("int")))
    sizes = dealt.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(key_col)) - 1
    return dealt.withColumn("_place", place).join(starts, ["shard", "_part"]).withColumn("slot", F.col("_start") + F.col("_place")).select(*df.columns, "slot")
