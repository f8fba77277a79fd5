"""Readers for the archive, histogram files and the broker topic, batch and stream.

Readers declare schemas instead of inferring them, so a stream can start on
an empty folder and a batch read does not scan the data to learn its types.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reflexa.schemas import ARCHIVE_SCHEMA, MESSAGE_SCHEMA


def exact_file_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    File stream sources need a folder or a glob; wrapping the last character
    in a character class turns a single file path into a glob of itself.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table (file or folder), with a declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (file or folder) as a stream of the rows of its files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_file_glob(path))


def archive_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every stored test exactly once: a complete distributed scan of the archive table."""
    return read_table(spark, path, ARCHIVE_SCHEMA)


def archive_replay(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The archive as a bounded stream; run it with ``trigger(availableNow=True)``."""
    return stream_table(spark, path, ARCHIVE_SCHEMA, max_files_per_trigger)


def message_stream(spark: SparkSession, path: str | None = None, *, kafka_servers: str | None = None,
                   topic: str = "reaction-tests", starting_offsets: str = "earliest") -> DataFrame:
    """Broker records as a stream of ``key, value, topic, partition, offset, timestamp``.

    With ``kafka_servers`` it subscribes to the topic (the Kafka connector must
    be on the class path); otherwise it streams a Parquet dump of the topic in
    Kafka's column layout. Either way the checkpoint of the consuming query
    records the position, so a restart resumes where it stopped.
    """
    if kafka_servers:
        raw = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", kafka_servers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .load())
        return raw.select(
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            "topic", "partition", "offset", "timestamp", "timestampType")
    if path is None:
        raise ValueError("give a Parquet path or Kafka servers")
    return stream_table(spark, path, MESSAGE_SCHEMA)


def _numbered_lines(files: DataFrame, dataset: Column) -> DataFrame:
    """``(dataset, line_no, line)`` of whole files in column ``value``."""
    whole = files.select(dataset.alias("dataset"), F.split(F.col("value"), r"\r?\n").alias("parts"))
    # A trailing newline ends the last line; it does not start a new one.
    parts = F.when((F.size("parts") > 1) & (F.element_at("parts", -1) == ""),
                   F.slice("parts", 1, F.size("parts") - 1)).otherwise(F.col("parts"))
    return (whole.select("dataset", F.posexplode(parts).alias("i", "line"))
            .select("dataset", (F.col("i") + 1).cast("int").alias("line_no"), "line"))


def histogram_files(spark: SparkSession, folder: str) -> DataFrame:
    """All histogram files under a folder as ``(dataset, line_no, line)``; a file's path in the folder names its data set.

    Each file is read whole (histogram files are a few kilobytes) so that line
    numbers are exact; files are spread over tasks like any other input.
    """
    files = spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(folder)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    inside = re.sub(r"^\w+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    return _numbered_lines(files, F.substring(path, F.instr(path, inside) + len(inside), F.length(path)))


def stored_histogram_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``histogram_files``, for a folder that ``write_histogram_files`` laid out."""
    files = spark.read.schema("value string, file_name string").option("wholetext", "true").text(folder)
    return _numbered_lines(files, F.col("file_name"))
