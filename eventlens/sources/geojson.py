"""Read event documents as the event service returns them: a GeoJSON
``FeatureCollection`` per response, with one feature per event.

Documents are read with a fixed schema and exploded to one row per feature,
then projected like the delivered-feature table (full or dashboard profile).
A folder of pretty-printed documents is read with ``multi_line=True`` (one
document per file, each file parsed by one task); documents written one per
line are splittable and read in parallel within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.schema import FEATURE_DOCUMENT
from eventlens.sources.feed import dashboard_events, flat_events

METADATA = T.StructType(
    [
        T.StructField("generated", T.LongType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
    ]
)

FEATURE_COLLECTION = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("metadata", METADATA),
        T.StructField("features", T.ArrayType(FEATURE_DOCUMENT)),
    ]
)


def read_features(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """One row per feature: ``document`` (file), ``pos`` (position in its
    document) and ``feature``."""
    docs = (
        spark.read.schema(FEATURE_COLLECTION)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .json(path)
        .select(
            F.col("_metadata.file_path").alias("document"),
            "features",
        )
    )
    return docs.select("document", F.posexplode("features").alias("pos", "feature"))


def feature_events(features: DataFrame, profile: str = "full") -> DataFrame:
    """Flat events of the features, in the chosen profile's projection."""
    nested = features.select(
        F.col("feature.id").alias("feature_id"),
        F.lit(None).cast("long").alias("fetch_id"),
        F.col("pos").cast("int").alias("pos"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.col("feature.properties").alias("properties"),
        F.col("feature.geometry").alias("geometry"),
    )
    if profile == "full":
        return flat_events(nested).drop("fetch_id", "fetched_at")
    if profile == "dashboard":
        return dashboard_events(nested).drop("fetch_id", "fetched_at")
    raise ValueError(f"unknown profile {profile!r}")


def read_event_documents(
    spark: SparkSession, path: str, profile: str = "full", multi_line: bool = False
) -> DataFrame:
    """Event documents under ``path`` as flat events, one row per feature."""
    return feature_events(read_features(spark, path, multi_line), profile)
