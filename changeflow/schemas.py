"""Schemas shared by the sources, operators and sinks."""

from pyspark.sql import types as T

# Records of a topic, as a broker returns them.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Saved consumer positions: topic_offset is the next offset to read.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("topic_offset", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)

# The area dimension: target columns and the record field each is bound from.
# Field names are the exact spellings of the record type; binding also accepts
# any spelling equal to them after lower-casing and removing "_" and "-".
AREA_COLUMNS = ["ID", "NAME", "CODE", "PCODE", "FIELD_KEY", "DISTRICT_ID"]
AREA_FIELDS = ["id", "name", "code", "pcode", "fieldKey", "districtId"]
AREA_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in AREA_COLUMNS])

ACTOR_TYPE = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]
)

# Documents of a search index, one row per (index, doc_id) and version.
MOVIE_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.FloatType()),
        T.StructField("actors", T.ArrayType(ACTOR_TYPE)),
        T.StructField("indexed_at", T.TimestampType()),
    ]
)
