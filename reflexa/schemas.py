"""Column layouts of the tables and results this library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of one reaction test, in message order.
TEST_FIELDS = ["medicalid", "operationissue", "age", "gender", "datetime", "type", "times"]

TEST_FIELD_TYPES = {
    "medicalid": T.StringType(),
    "operationissue": T.StringType(),
    "age": T.IntegerType(),
    "gender": T.StringType(),
    "datetime": T.TimestampType(),
    "type": T.StringType(),
    "times": T.ArrayType(T.DoubleType()),
}

# The stored archive: a test id plus the seven fields.
ARCHIVE_COLUMNS = ["test_id"] + TEST_FIELDS

ARCHIVE_SCHEMA = T.StructType(
    [T.StructField("test_id", T.LongType())]
    + [T.StructField(f, TEST_FIELD_TYPES[f]) for f in TEST_FIELDS]
)

# Broker records in Kafka's column layout.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Coordinates naming one broker record.
RECORD_KEY = ["topic", "partition", "offset"]

PARSED_TEST_COLUMNS = RECORD_KEY + TEST_FIELDS

PARSED_TEST_SCHEMA = T.StructType(
    [MESSAGE_SCHEMA[f] for f in RECORD_KEY] + [T.StructField(f, TEST_FIELD_TYPES[f]) for f in TEST_FIELDS])

HISTOGRAM_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

BIN_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("reactiontime", T.DoubleType()),
    T.StructField("usercount", T.LongType()),
])

CHANGE_SCHEMA = T.StructType(
    [T.StructField("change_id", T.LongType()),
     T.StructField("test_id", T.LongType()),
     T.StructField("action", T.StringType()),
     T.StructField("changed_at", T.TimestampType())]
    + [T.StructField(f, TEST_FIELD_TYPES[f]) for f in TEST_FIELDS]
)

REJECT_SCHEMA = T.StructType([
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Test phases as they appear in the ``type`` column.
PRE_OPERATION = "PreOperation"
IN_OPERATION = "InOperation"
POST_OPERATION = "PostOperation"
