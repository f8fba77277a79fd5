"""Loading the input tables of a data folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reflexa.schemas import ARCHIVE_SCHEMA, BIN_SCHEMA, CHANGE_SCHEMA, HISTOGRAM_LINE_SCHEMA, MESSAGE_SCHEMA
from reflexa.session import ensure_utc, table_path
from reflexa.sources.readers import read_table

SEARCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "reaction_tests": ARCHIVE_SCHEMA,
    "reaction_messages": MESSAGE_SCHEMA,
    "histogram_bins": BIN_SCHEMA,
    "histogram_lines": HISTOGRAM_LINE_SCHEMA,
    "archive_changes": CHANGE_SCHEMA,
    "search_requests": SEARCH_SCHEMA,
}


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of ``tables_dir`` with its declared schema, in a UTC session."""
    ensure_utc(spark)
    return read_table(spark, table_path(tables_dir, name), SCHEMAS.get(name))


def path_of(tables_dir: str, name: str) -> str:
    return table_path(tables_dir, name)
