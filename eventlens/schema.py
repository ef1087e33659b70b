"""Fixed schemas of the input tables and the labels the treatment writes.

Inputs are always read with these schemas: inference costs an extra pass over
the data and can type an all-null column as string.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROPERTIES = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("place", T.StringType()),
        T.StructField("mag", T.DoubleType()),
        T.StructField("magType", T.StringType()),
        T.StructField("felt", T.IntegerType()),
        T.StructField("tsunami", T.IntegerType()),
        T.StructField("sig", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("ids", T.StringType()),
        T.StructField("net", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

# One delivered feature per row, tagged with the pull that delivered it.
QUAKE_FEED = T.StructType(
    [
        T.StructField("feature_id", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("properties", PROPERTIES),
        T.StructField("geometry", GEOMETRY),
    ]
)

# One feature document as it appears on a landed JSON line.
FEATURE_DOCUMENT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("properties", PROPERTIES),
        T.StructField("geometry", GEOMETRY),
    ]
)

FEED_PULLS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("profile", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("min_magnitude", T.DoubleType()),
        T.StructField("row_limit", T.IntegerType()),
        T.StructField("order_by", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("claimed_count", T.IntegerType()),
        T.StructField("generated_ms", T.LongType()),
    ]
)

AREA_PULLS = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("area_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

VIEW_FILTERS = T.StructType(
    [
        T.StructField("filter_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date_from", T.DateType()),
        T.StructField("date_to", T.DateType()),
        T.StructField("mag_min", T.DoubleType()),
        T.StructField("mag_max", T.DoubleType()),
        T.StructField("depth_min", T.DoubleType()),
        T.StructField("depth_max", T.DoubleType()),
        T.StructField("regions", T.ArrayType(T.StringType())),
    ]
)

TABLES = {
    "quake_feed": QUAKE_FEED,
    "feed_pulls": FEED_PULLS,
    "area_pulls": AREA_PULLS,
    "feed_lines": FEED_LINES,
    "view_filters": VIEW_FILTERS,
}

# The twelve event columns of the flat event table, in artifact order.
EVENT_COLUMNS = [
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

# Columns that carry the ingestion order of a delivered row.
INGEST_COLUMNS = ["fetch_id", "pos", "fetched_at"]

# Columns of a dashboard event (id taken from properties.ids).
DASHBOARD_COLUMNS = [
    "id",
    "place",
    "magnitude",
    "depth",
    "latitude",
    "longitude",
    "time",
    "tsunami",
    "region",
]

# Labels the treatment writes into missing text fields, and the region of an
# event without a place (values as the dashboard shows them).
PLACE_MISSING = "Local não informado"
TEXT_MISSING = "não informado"
REGION_UNKNOWN = "Desconhecido"

# Numeric variables audited for interquartile-range outliers.
OUTLIER_VARIABLES = ["magnitude", "depth", "felt", "sig", "latitude", "longitude"]
OUTLIER_VARIABLES_DASHBOARD = ["magnitude", "depth"]
