"""Taking the test topic into an archive in separate runs that continue each other.

A run gets some of the topic's records and works on the folders of its ``root``:

- ``archive``: one test for each distinct content, partitioned by run and UTC test date.
  A later run looks for equal tests only in the dates that its own tests have;
- ``rejects``: records that are no valid tests, with raw text and reason;
- ``ledger``: the offsets seen so far;
- ``log``: what each run did. It is written last, so a run that fails is not in the
  log, and the next one takes its place and replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reflexa.functions.parsing import utc_date
from reflexa.operators.ingest import parse_messages, split_parsed
from reflexa.operators.offsets import counted_records, merged_runs, offset_runs, unseen_records
from reflexa.plans.common import load
from reflexa.schemas import PARSED_TEST_COLUMNS, PARSED_TEST_SCHEMA, RECORD_KEY
from reflexa.session import fresh_dir
from reflexa.sources.sinks import read_ledger, write_ledger

LOG_SCHEMA = "run int, label string, n_records long, n_rejected long, n_new long, n_resent long, archive_size long"


def content_digest() -> Column:
    """32 bytes that are equal for tests with equal fields, and for no others."""
    times = F.transform("times", lambda x: x + F.lit(0.0))  # -0.0 equals 0.0
    fields = F.struct("medicalid", "operationissue", "age", "gender", F.unix_micros("datetime").alias("datetime"), "type", times.alias("times"))
    return F.unhex(F.sha2(F.to_json(fields), 256))


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """What the finished runs of ``root`` did, one row each; without rows before the first."""
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{root}/log/part=0")
    return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")


def _archive_before(spark: SparkSession, root: str, run: int) -> DataFrame:
    """The tests that the runs before ``run`` added, with their ``test_date``."""
    stored = spark.read.schema(T.StructType([*PARSED_TEST_SCHEMA, T.StructField("run", T.IntegerType()), T.StructField("test_date", T.DateType())]))
    return stored.parquet(f"{root}/archive").where(F.col("run") < run)


def stored_tests(spark: SparkSession, root: str) -> DataFrame:
    """The archive after the last finished run."""
    runs = run_log(spark, root).agg(F.max("run")).first()[0]
    if runs is None:
        return spark.createDataFrame([], PARSED_TEST_SCHEMA)
    return _archive_before(spark, root, runs + 1).select(*PARSED_TEST_COLUMNS)


def ingest_run(records: DataFrame, root: str, label: str) -> bool:
    """Add the tests of the records that no earlier run saw to the archive; False if there are none.

    A test is added if no test of the same content is stored yet; of several new
    ones with equal content, the first by topic, partition and offset is.
    """
    spark = records.sparkSession
    last = run_log(spark, root).agg(F.max("run"), F.max("archive_size")).first()
    run, size = (0, 0) if last[0] is None else (last[0] + 1, last[1])
    seen = read_ledger(spark, f"{root}/ledger", run - 1)
    # the records are read once, for the tests and for the ledger; of those that parse, the text is not kept again
    counted = counted_records(records).persist()
    parsed = parse_messages(unseen_records(counted, seen, counted=True)).select(
        *RECORD_KEY, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "t", "reason").persist()
    n_records, n_rejected, dates = parsed.agg(
        F.count(F.lit(1)), F.count("reason"), F.collect_set(F.when(F.col("reason").isNull(), utc_date(F.col("t.datetime"))))).first()
    if n_records:
        tests, rejects = split_parsed(parsed)
        rejects.write.mode("overwrite").parquet(f"{root}/rejects/run={run}")
        new = tests.groupBy(content_digest().alias("content")).agg(F.min(F.struct(*PARSED_TEST_COLUMNS)).alias("test"))
        if run:
            # tests with equal fields have equal dates
            known = _archive_before(spark, root, run).where(F.col("test_date").isin(dates)).select(content_digest().alias("content"))
            new = new.join(known, "content", "left_anti")
        added = f"{root}/archive/run={run}"
        dated = new.select("test.*").withColumn("test_date", utc_date(F.col("datetime")))
        dated.hint("rebalance", "test_date").write.mode("overwrite").partitionBy("test_date").parquet(added)
        n_new = spark.read.schema(PARSED_TEST_SCHEMA).parquet(added).count()
        runs = offset_runs(counted, counted=True)
        write_ledger(runs if seen is None else merged_runs(runs.unionByName(seen)), f"{root}/ledger", run)
        log = (run, label, n_records, n_rejected, n_new, n_records - n_rejected - n_new, size + n_new)
        spark.createDataFrame([log], LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/log/part={run + 1}")
    parsed.unpersist()
    counted.unpersist()
    return n_records > 0


def archive_weekly_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Take in the topic week by week of arrival, one run each, and report what every week added.

    With a given ``root``, a later call continues the archive there and takes only records it has not seen.
    """
    root = root or fresh_dir(spark, "weekly-ingest")
    messages = load(spark, tables_dir, "reaction_messages")
    week = F.date_trunc("week", "timestamp")
    # one row for each week of the topic
    weeks = messages.select(week.alias("start")).distinct().select(
        F.unix_micros("start"), F.unix_micros(F.col("start") + F.expr("INTERVAL 7 DAYS")), F.date_format("start", "yyyy-MM-dd")).collect()
    for start, end, label in sorted(weeks):
        arrived = messages.where((F.col("timestamp") >= F.timestamp_micros(F.lit(start))) & (F.col("timestamp") < F.timestamp_micros(F.lit(end))))
        ingest_run(arrived, root, label)
    sums = [F.sum(c).alias(c) for c in ("n_records", "n_rejected", "n_new", "n_resent")]
    return run_log(spark, root).groupBy(F.col("label").cast("date").alias("week_start")).agg(*sums, F.max("archive_size").alias("archive_size"))
