"""Exact copies of texts, found with a Bloom filter of what may be repeated.

The first pass over the texts' hashes counts how often each cell of the filter is
hit and keeps the cells hit more than once.  The second pass looks every hash up:
if one of its cells was hit only once, no other text has that hash, and the row
passes straight through.  Only the other rows are shuffled and compared by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpointed

#: Rows per 64-bit word of the filter.  A text without a copy is taken for a
#: possible one in about one case of 150.
ROWS_PER_WORD = 2
#: Most filter words sent to every executor, about 200 MB in memory.  Spark joins
#: a larger filter by a shuffle of the hashes, still without any text.
BROADCAST_WORDS = 1 << 22


def _bits(mark: Column) -> tuple[Column, Column]:
    """The two different places of a hash in its word of the filter."""
    first = F.shiftrightunsigned(mark, 58)
    step = F.shiftrightunsigned(mark, 40).bitwiseAND(F.lit(0xFFFF)) % 63 + 1
    return first.cast("int"), ((first + step) % 64).cast("int")


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), place)


def possibly_repeated(hashes: DataFrame, words: int) -> DataFrame:
    """The filter: one row ``(word, bits)`` per word with a cell that several rows
    of ``hashes`` (column ``mark``) hit.  Tasks count the hits they see, so a hash
    that a third of all rows share costs two rows per task."""
    cell = F.explode(F.array(*_bits(F.col("mark")))).alias("place")
    hits = hashes.select(F.pmod("mark", F.lit(words)).alias("word"), cell).groupBy("word", "place").count()
    return hits.where("count > 1").groupBy("word").agg(F.bit_or(_bit(F.col("place"))).alias("bits"))


def mark_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the id of the equal text
    that stays), ``group_size`` (rows with that text), ``kept`` and ``text_sha256``.

    Texts are equal if no character differs; a null text counts as empty.  The
    row with the largest id stays, null ids last; of rows that repeat that id, one.
    Other columns are not read, whatever their names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.xxhash64(text).alias("mark"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    words = max(1, rows.count() // ROWS_PER_WORD)
    found = checkpointed(possibly_repeated(rows, words))
    small = found.count() <= BROADCAST_WORDS
    tested = rows.withColumn("word", F.pmod("mark", F.lit(words))).join(F.broadcast(found) if small else found, "word", "left")
    both = _bit(_bits(F.col("mark"))[0]).bitwiseOR(_bit(_bits(F.col("mark"))[1]))
    tested = tested.withColumn("maybe", F.coalesce(F.col("bits").bitwiseAND(both) == both, F.lit(False)))

    single = tested.where("not maybe").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "digest")
    several = checkpointed(tested.where("maybe").select("id", "digest", "row"))
    groups = several.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size"))
    compared = several.join(groups, "digest").select("id", F.col("stays.id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "digest")
    return single.union(compared).select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
