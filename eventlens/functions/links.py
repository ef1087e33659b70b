"""Rows that each name a next one, followed to the end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpointed


def last_links(links: DataFrame, node: str, to: str) -> DataFrame:
    """``(node, last)`` for every row of ``links`` that names a next node: the node
    reached by going on until one names none.

    ``node`` must be unique and the links free of circles.  Every round doubles the
    steps taken, so the longest way of n steps needs about log2(n) rounds, and rows
    at their end leave the rounds.
    """
    open_ways = checkpointed(links.select(F.col(node).alias("node"), F.col(to).alias("last")).where("last is not null"))
    ended = [open_ways.limit(0)]
    while not open_ways.isEmpty():
        # A way that has ended is still a step for others.
        known = reduce(DataFrame.unionByName, ended, open_ways)
        onward = known.select(F.col("node").alias("last"), F.col("last").alias("further"))
        moved = checkpointed(open_ways.join(onward, "last", "left"))
        ended.append(moved.where("further is null").select("node", "last"))
        open_ways = moved.where("further is not null").select("node", F.col("further").alias("last"))
    return reduce(DataFrame.unionByName, ended)
