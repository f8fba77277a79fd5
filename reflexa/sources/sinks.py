"""Writers: result tables, the stored histogram table, archive versions and exports.

Every writer is either idempotent (a rerun replaces what it wrote) or writes
to a new location, so a job retried after a lost executor or a failed
attempt never leaves duplicated rows behind.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reflexa.functions.parsing import utc_date
from reflexa.operators.offsets import LEDGER_SCHEMA
from reflexa.schemas import BIN_SCHEMA


def write_results(df: DataFrame, path: str | None = None, fmt: str = "parquet",
                  mode: str = "overwrite", partition_by: list[str] | None = None,
                  checkpoint: str | None = None, output_mode: str = "append",
                  console_rows: int = 20, available_now: bool = False) -> StreamingQuery | None:
    """Write any batch or streaming result to a folder, or show it on the console.

    ``path=None`` prints to the console. A streaming frame starts a query that
    needs ``checkpoint`` unless it goes to the console; the query is returned.
    ``available_now`` processes what the source holds and stops.
    """
    if df.isStreaming:
        w = df.writeStream.outputMode(output_mode)
        if available_now:
            w = w.trigger(availableNow=True)
        if path is None:
            return w.format("console").option("truncate", "false").start()
        if checkpoint is None:
            raise ValueError("a streaming sink needs a checkpoint folder")
        w = w.format(fmt).option("checkpointLocation", checkpoint)
        if partition_by:
            w = w.partitionBy(*partition_by)
        return w.start(path)
    if path is None:
        df.show(console_rows, truncate=False)
        print(f"{min(console_rows, total := df.count())} of {total} rows")
        return None
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return None


def load_histograms(bins: DataFrame, table_path: str, loaded: DataFrame | None = None) -> None:
    """Store ``(dataset, reactiontime, usercount)`` bins, partitioned by data set.

    ``loaded`` lists every ``dataset`` of the load. Each gets one row without values,
    which readers skip, so that one whose pairs are all rejected is emptied too.

    Dynamic partition overwrite replaces exactly the data sets present in
    ``bins``; other data sets stay as they were, and a rerun of the same load
    gives the same content instead of a second copy.

    Rows are range-partitioned on (dataset, reactiontime): each task writes a
    contiguous run of data sets, so the load leaves about one file per task
    plus one per data set, and a data set larger than a task's share is
    split over several tasks instead of landing in one.
    """
    rows = bins.select("dataset", "reactiontime", "usercount", F.lit(True).alias("is_bin"))
    if loaded is not None:
        rows = rows.unionByName(loaded.select("dataset", F.lit(False).alias("is_bin")).distinct(), allowMissingColumns=True)
    (rows.repartitionByRange("dataset", "reactiontime")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dataset").parquet(table_path))


def read_histograms(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored histogram table, in ``dataset, reactiontime, usercount`` order."""
    stored = spark.read.schema(T.StructType([*BIN_SCHEMA.fields, T.StructField("is_bin", T.BooleanType())])).parquet(table_path)
    return stored.where(F.coalesce("is_bin", F.lit(True))).select("dataset", "reactiontime", "usercount")


def write_histogram_files(lines: DataFrame, folder: str) -> None:
    """Write histogram lines (``dataset``, ``line_no``, ``line``) as text files, one for each data set, in a folder named by it."""
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", F.coalesce("line", F.lit("")).alias("line")))), lambda x: x["line"]), "\n")
    (lines.groupBy(F.col("dataset").alias("file_name")).agg(text.alias("value"))
     .write.partitionBy("file_name").option("lineSep", "\n").text(folder))


def new_version_path(table_root: str) -> str:
    """A folder for a new version of a table: ``<root>/version=<utc millis>-<random>``.

    Version names sort by creation time; readers take the largest.
    """
    return f"{table_root.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of a table and return the version's path."""
    path = new_version_path(table_root)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_archive(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write tests as an archive table partitioned by UTC test date."""
    (df.withColumn("test_date", utc_date(F.col("datetime")))
     .write.mode(mode).partitionBy("test_date").parquet(path))


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text column of JSON documents as a folder of JSON-lines files."""
    df.select(column).write.mode("overwrite").text(path)


# Versions of a ledger that are kept: the newest, the one it was made from, and one that is being written.
LEDGER_VERSIONS = 3


def write_ledger(ledger: DataFrame, root: str, version: int) -> None:
    """Store the ledger of offsets as it is after step ``version``, counted from 0.

    A step that is repeated after a failure replaces its own version and still
    finds the one before it, so no record is counted twice.
    """
    (ledger.withColumn("version", F.lit(version).cast("bigint"))
     .write.mode("overwrite").parquet(f"{root}/slot={version % LEDGER_VERSIONS}"))


def read_ledger(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The ledger after step ``version``, or the newest; None before the first step."""
    if version is not None and version < 0:
        return None
    stored = spark.read.schema(f"{LEDGER_SCHEMA}, version long")
    if version is None:
        ledger = stored.parquet(root)
        newest = ledger.agg(F.max("version")).first()[0]
        return ledger.where(F.col("version") == F.lit(newest)).drop("version", "slot")
    return stored.parquet(f"{root}/slot={version % LEDGER_VERSIONS}").where(F.col("version") == version).drop("version")
