"""Explicit schemas of the catalog tables and of decoded tiles.

Tables are always read with these schemas, never inferred, so that a
partition column such as ``version`` keeps its 64-bit type and a file with an
unexpected column fails loudly.
"""

from pyspark.sql import types as T

# One row per change of one tile of one layer at one catalog version.
LISTING = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("tile_id", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("data_handle", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("meta", T.StringType()),
])

# The blob store: encoded tile payloads by handle.
PAYLOADS = T.StructType([
    T.StructField("data_handle", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

LAYERS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("partitioning", T.StringType()),
    T.StructField("tile_level", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("retired", T.BooleanType()),
])

VERSIONS = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("processing", T.StringType()),
    T.StructField("parent_version", T.LongType()),
])

# A decoded road segment, in payload order.
SEGMENT = T.StructType([
    T.StructField("segment_id", T.LongType(), False),
    T.StructField("length", T.DoubleType(), False),
    T.StructField("road_class", T.IntegerType(), False),
])

SEGMENTS = T.ArrayType(SEGMENT, False)

# The schema name of layers whose payloads are road tiles.
ROAD_TILE_SCHEMA = "road_tile.v2"
