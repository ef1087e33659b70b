"""Rows of any table told apart by a number, so that a step can drop some of them
without moving the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpointed

#: Most row numbers sent to every executor, about 100 MB there.
BROADCAST_ROWS = 2_000_000


def numbered(df: DataFrame) -> DataFrame:
    """``(row, doc)``, stored: a number for every row, and the row as a struct, whose
    columns clash with no other."""
    return checkpointed(df.select(F.monotonically_increasing_id().alias("row"), F.struct(*df.columns).alias("doc")))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``numbered`` but for those in ``dropped`` (``row``), with their
    own columns.  Up to ``BROADCAST_ROWS`` numbers go to where the rows are; with
    more, the rows are joined by a shuffle."""
    dropped = checkpointed(dropped)
    few = dropped.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(dropped) if few else dropped, "row", "left_anti").select("doc.*")
