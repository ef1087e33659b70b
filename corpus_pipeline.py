"""From raw documents to a sharded training mix.

Documents without a language go, one of each group of near-duplicates stays,
documents that hold benchmark passages go, sources are mixed to target weights,
and what is taken is dealt to shards.  ``run`` applies the stages to the
``documents`` in a folder; each one's result is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, jobs, language, mixing, sharding, simhash
from eventlens.session import checkpointed


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that no language is found for; fill in missing ones."""
    jobs.prepare(spark)
    found = language.identify(F.col("text"), jobs.language_model(docs))["lang"]
    rows = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).where(F.col("found") != language.UNKNOWN)
    lang = F.coalesce("doc.lang", "found").alias("lang")
    return rows.select(*[lang if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by SimHash."""
    jobs.prepare(spark)
    return simhash.keep_one(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, jobs.read(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take whole and fractional repetitions of the sources by their weights."""
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("doc"))
    return mixing.take(mixing.mix(sized, jobs.source_weights(docs))).select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.add_shard(docs, jobs.SHARDS)


STAGES = [
    ("language identification", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = jobs.read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir))
    return docs
