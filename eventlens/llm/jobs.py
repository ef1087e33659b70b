"""The operators applied to whole tables: each job takes a session and the
folder that holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm import copies, decontaminate, language, mixing, repeats, sharding, simhash, toxicity, urls, vectors

SHARDS = 24
URL_RULES = [
    urls.Rule("allow", "org"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


def prepare(spark: SparkSession) -> None:
    """Bound what a task holds of long texts: they are read a few hundred at a time,
    reach Python a few megabytes at a time and are written in small row groups."""
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "512")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    spark.conf.set("parquet.block.size", str(16 << 20))
    spark.conf.set("parquet.page.size", str(256 << 10))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability to be toxic and its offending sentences."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    found = toxicity.score(F.col("text"), toxicity.fit(docs, labels)).alias("found")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found)
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item's passage, with its place."""
    return decontaminate.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def language_model(docs: DataFrame) -> language.Model:
    return language.fit(docs.where(~held_out(F.col("doc_id"))))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language."""
    docs = read(spark, data_dir, "documents")
    found = language.identify(F.col("text"), language_model(docs)).alias("found")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found)
    return scored.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 in turn over the sources by name, null last."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % 3
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), turn + 1).alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(docs, source_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without strings of 400 bytes that the
    corpus holds more than once."""
    return repeats.remove_repeats(read(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, its place there, and its shard after one is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.add_slot(sharding.add_shard(docs, SHARDS))
    return placed.withColumn("grown_shard", sharding.jump_shard(F.col("doc_id"), SHARDS + 1))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL by the allow and block list."""
    pages = read(spark, data_dir, "pages").select("page_id", urls.host(F.col("url")).alias("host"), urls.path(F.col("url")).alias("path"))
    return pages.withColumn("found", urls.judge(F.col("host"), F.col("path"), URL_RULES)).select("page_id", "host", "path", "found.*")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links to near-duplicates and whether it stays."""
    found = vectors.near_duplicates(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return copies.mark_copies(read(spark, data_dir, "documents"))
