"""Parse landed newline-delimited feature documents against the fixed schema.

Each line is parsed twice, both JVM-side: ``from_json`` with the feature schema
and a corrupt-record column extracts typed fields and flags wrong types (a
quoted number, a fractional integer, a truncated document); ``try_parse_json``
into a VARIANT checks what ``from_json`` is lenient about (the top-level value
is one object, ``id`` and the text fields are JSON strings, not numbers that a
string field would accept).  A line that fails any check goes to quarantine
with the first fault found; every line lands on exactly one side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.columns import nan_to_null
from eventlens.schema import FEATURE_DOCUMENT

CORRUPT = "_corrupt_record"
#: Put behind a line's value to see that the value ends where the line does.
END = "~end~"
DOCUMENT_WITH_CORRUPT = T.StructType([*FEATURE_DOCUMENT.fields, T.StructField(CORRUPT, T.StringType())])

# JSON paths that must hold a string or be null/absent (``$.id`` must be a string).
OPTIONAL_STRINGS = [
    "$.type",
    "$.properties.place",
    "$.properties.magType",
    "$.properties.status",
    "$.properties.ids",
    "$.properties.net",
    "$.properties.type",
    "$.geometry.type",
]

PARSED_COLUMNS = [
    "file_name",
    "line_no",
    "landed_at",
    "id",
    "time",
    "place",
    "magnitude",
    "mag_type",
    "felt",
    "tsunami",
    "sig",
    "status",
    "latitude",
    "longitude",
    "depth",
]
QUARANTINE_COLUMNS = ["file_name", "line_no", "landed_at", "body", "reason"]


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_number(v: Column) -> Column:
    """A JSON number, null or absent."""
    kind = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    return v.isNull() | kind.isin("BIGINT", "DECIMAL", "DOUBLE", "FLOAT", "VOID")


def _reason(body: Column, doc: Column, framed: Column) -> Column:
    """``framed`` is the body in an array, followed by ``END``."""
    v = F.variant_get(framed, "$[0]", "variant")
    alone = (F.try_variant_get(framed, "$[1]", "string") == END) & F.variant_get(framed, "$[2]", "variant").isNull()
    coordinates = F.try_variant_get(v, "$.geometry.coordinates", "array<variant>")
    blank = F.regexp_replace(body, r"\s", "") == ""
    expr = (
        F.when(body.isNull() | blank, F.lit("empty line"))
        .when(framed.isNull(), F.lit("not valid JSON"))
        .when(~F.coalesce(alone, F.lit(False)), F.lit("more than one JSON value"))
        .when(~F.schema_of_variant(v).startswith("OBJECT"), F.lit("not a JSON object"))
        .when(doc[CORRUPT].isNotNull(), F.lit("field of wrong type"))
        .when(_kind(v, "$.id").isNull(), F.lit("id missing"))
        .when((_kind(v, "$.id") != "STRING"), F.lit("id not a string"))
        .when(~F.coalesce(_kind(v, "$.properties").startswith("OBJECT"), F.lit(False)), F.lit("properties not an object"))
        .when(
            _kind(v, "$.geometry").isNotNull()
            & ~_kind(v, "$.geometry").startswith("OBJECT")
            & (_kind(v, "$.geometry") != "VOID"),
            F.lit("geometry not an object"),
        )
        .when(~_is_number(F.variant_get(v, "$.properties.mag", "variant")), F.lit("properties.mag not a number"))
        .when(~F.coalesce(F.forall(coordinates, _is_number), F.lit(True)), F.lit("a coordinate is not a number"))
    )
    for path in OPTIONAL_STRINGS:
        k = _kind(v, path)
        expr = expr.when(k.isNotNull() & ~k.isin("STRING", "VOID"), F.lit(f"{path[2:]} not a string"))
    return expr


def classify(lines: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (null when valid).

    The two parses sit in their own projection, which all checks refer to.  The
    optimizer would push a filter on ``reason`` below it and parse again for each
    check; it does not move filters past expressions that depend on where they
    run, so both parses are tied to the partition number."""
    body = F.col("body")
    doc = F.from_json(body, DOCUMENT_WITH_CORRUPT, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    framed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END}"]')))
    once = lambda parsed: F.when(F.spark_partition_id() >= 0, parsed)
    staged = lines.select("file_name", "line_no", "landed_at", "body", once(doc).alias("doc"), once(framed).alias("v"))
    return staged.select(
        "file_name", "line_no", "landed_at", "body", "doc", _reason(body, F.col("doc"), F.col("v")).alias("reason")
    )


def _flat(doc: Column) -> list[Column]:
    p = doc["properties"]
    coords = doc["geometry"]["coordinates"]
    return [
        doc["id"].alias("id"),
        F.timestamp_millis(p["time"]).alias("time"),
        p["place"].alias("place"),
        nan_to_null(p["mag"]).alias("magnitude"),
        p["magType"].alias("mag_type"),
        p["felt"].alias("felt"),
        p["tsunami"].alias("tsunami"),
        p["sig"].alias("sig"),
        p["status"].alias("status"),
        nan_to_null(F.get(coords, 1)).alias("latitude"),
        nan_to_null(F.get(coords, 0)).alias("longitude"),
        nan_to_null(F.get(coords, 2)).alias("depth"),
    ]


def valid_events(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as flat events (full profile) with their landing position."""
    doc = F.col("doc")
    return classified.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "landed_at", *_flat(doc), *[doc["properties"][e].alias(e) for e in extra]
    )


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def store(
    spark: SparkSession, lines: DataFrame, out_root: str, extra: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Parse once and write both outcomes in one pass, partitioned by outcome;
    returns (valid events, quarantine) read back from storage.  ``extra`` names
    further ``properties`` fields to keep on valid rows."""
    doc = F.col("doc")
    stored = classify(lines).select(
        "file_name",
        "line_no",
        "landed_at",
        *_flat(doc),
        *[doc["properties"][e].alias(e) for e in extra],
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
        "reason",
        F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine")).alias("outcome"),
    )
    stored.write.mode("overwrite").partitionBy("outcome").parquet(out_root)
    schema = T.StructType(
        [f for f in stored.schema.fields if f.name != "outcome"] + [T.StructField("outcome", T.StringType())]
    )
    back = spark.read.schema(schema).parquet(out_root)
    valid = back.where(F.col("outcome") == "valid").select(*PARSED_COLUMNS, *extra)
    bad = back.where(F.col("outcome") == "quarantine").select(*QUARANTINE_COLUMNS)
    return valid, bad
