"""Jobs over the broker topic: parsing, data quality and the streaming pipeline.

The streaming jobs read the topic's Parquet dump as a stream, run with
``trigger(availableNow=True)`` into folders under the shared folder, and
return the written result; on a live topic the same functions run with a
processing-time trigger against Kafka. With a given ``root`` folder, a later run
continues where the last one stopped and returns the result of all runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.operators import ingest as I
from reflexa.operators import predict as P
from reflexa.operators.archive import content_dedup
from reflexa.operators.offsets import ledger_report
from reflexa.operators.samples import daily_summary
from reflexa.operators.windows import DEFAULT_SIZE, DEFAULT_SLIDE, merge_partials, merge_sums, minute_summaries, rollup, window_partials, window_stats, window_sums
from reflexa.plans.common import load, path_of
from reflexa.schemas import ARCHIVE_SCHEMA, IN_OPERATION, MESSAGE_SCHEMA, PARSED_TEST_COLUMNS, PARSED_TEST_SCHEMA, PRE_OPERATION, RECORD_KEY
from reflexa.session import ensure_utc, fresh_dir
from reflexa.sources.readers import archive_replay as _archive_replay
from reflexa.sources.readers import message_stream, stream_table
from reflexa.sources.sinks import read_ledger, write_results
from reflexa.streaming import jobs as J

DEFAULT_POPULATION = "population-2025-04"


def messages_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "reaction_messages")


def _messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return message_stream(spark, path_of(tables_dir, "reaction_messages"))


# ---------------------------------------------------------------- batch jobs

def tests_parse(spark: SparkSession, tables_dir: str, quarantine: str | None = None,
                fail_fast: bool = False) -> DataFrame:
    """Valid typed tests of the topic; rejects with raw text and reason go to quarantine.

    With ``fail_fast`` the job stops at the first reject instead. The topic
    is parsed once into a staged table under the shared folder (raw text kept
    only for rejects); the quarantine and the returned tests both read it.
    """
    parsed = I.parse_messages(I.distinct_records(messages_table(spark, tables_dir)))
    staged = fresh_dir(spark, "parsed-messages")
    parsed.select(*RECORD_KEY, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
                  "t", "reason").write.parquet(staged)
    tests, rejects = I.split_parsed(spark.read.parquet(staged))
    if fail_fast:
        I.fail_fast(rejects)
    rejects.write.mode("overwrite").parquet(quarantine or fresh_dir(spark, "message-rejects"))
    return tests


def tests_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: records, valid tests, rejects and the reject share."""
    return I.reject_summary(messages_table(spark, tables_dir))


def message_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records whose key differs from the subject id inside the message."""
    return I.key_mismatch(messages_table(spark, tables_dir))


def event_arrival_lag_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per test day: how late tests reach the broker."""
    return I.arrival_lag_stats(messages_table(spark, tables_dir))


# ---------------------------------------------------------------- streaming jobs

def message_stream_source(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The topic consumed as a stream, each record once, landed as a table."""
    root = root or fresh_dir(spark, "messages")
    J.await_all([J.capture_messages(_messages_stream(spark, tables_dir), f"{root}/records", f"{root}/checkpoint")])
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{root}/records").select("topic", "partition", "offset", "timestamp", "key", "value")


def _archived(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Stream the topic's valid tests into the archive of ``root``, and its rejects beside it."""
    J.await_all(J.archive_sink(_messages_stream(spark, tables_dir), f"{root}/archive", f"{root}/checkpoint", f"{root}/rejects"))
    return spark.read.schema(PARSED_TEST_SCHEMA).parquet(f"{root}/archive").select(*PARSED_TEST_COLUMNS)


def archive_stream_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every valid test of the stream appended to a date-partitioned archive."""
    return _archived(spark, tables_dir, root or fresh_dir(spark, "stream-archive"))


def topic_offset_ledger(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Which offsets of the topic were read so far: unbroken runs, the gaps between them, and repeated rows."""
    root = root or fresh_dir(spark, "offsets")
    J.await_all([J.each_record_once(_messages_stream(spark, tables_dir), lambda records, batch_id: None, f"{root}/checkpoint")])
    return ledger_report(read_ledger(spark, f"{root}/checkpoint-ledger"))


def archive_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive replayed as a bounded stream into a table; stops after the last row."""
    ensure_utc(spark)
    root = fresh_dir(spark, "replay")
    stream = _archive_replay(spark, path_of(tables_dir, "reaction_tests"))
    q = write_results(stream, f"{root}/out", checkpoint=f"{root}/checkpoint", available_now=True)
    J.await_all([q])
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{root}/out")


def tests_content_dedup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Valid tests once per distinct content, with the number of copies.

    The stream lands every valid test (keyed by its record) in a table; the
    content grouping then runs over that whole table, so a copy arriving
    long after the first is still found, with no state kept in the stream.
    """
    return content_dedup(_archived(spark, tables_dir, root or fresh_dir(spark, "content-dedup")), RECORD_KEY)


def ingest_and_monitor(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE, root: str | None = None) -> DataFrame:
    """Archive valid tests, quarantine rejects and give exact 10-second window metrics.

    Window metrics are merged from the per-batch summaries, so late tests are
    counted in their windows however late they come.
    """
    root = root or fresh_dir(spark, "ingest")
    J.await_all([J.ingest(_messages_stream(spark, tables_dir), f"{root}/checkpoint", f"{root}/archive", f"{root}/rejects",
                          {f"{root}/metrics": lambda tests: window_partials(tests, size)})])
    return merge_partials(spark.read.parquet(f"{root}/metrics"), ("n_tests", "n_samples", "mean_rt", "median_rt", "min_rt", "max_rt"))


def arrival_time_tumbling_count(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE, root: str | None = None) -> DataFrame:
    """Valid tests per window of broker arrival time (processing-time behaviour)."""
    root = root or fresh_dir(spark, "arrival-windows")
    J.await_all([J.ingest(_messages_stream(spark, tables_dir), f"{root}/checkpoint",
                          summaries={f"{root}/counts": lambda tests: window_partials(tests, size, time_col="timestamp")})])
    return merge_partials(spark.read.parquet(f"{root}/counts"), ("n_tests",))


def window_quantile_rollup(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Minute, hour and day statistics of the stream, all from small summaries per minute that are stored and merged."""
    root = root or fresh_dir(spark, "rollup")
    J.await_all([J.ingest(_messages_stream(spark, tables_dir), f"{root}/checkpoint", summaries={f"{root}/minutes": minute_summaries})])
    minutes = spark.read.parquet(f"{root}/minutes")
    return rollup(minutes, "minute").unionByName(rollup(minutes, "hour")).unionByName(rollup(minutes, "day"))


def late_tolerant_tumbling_count(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE,
                                 watermark: str = "1 minute", runs: int = 4) -> DataFrame:
    """Event-time window counts in append mode; tests later than the watermark are dropped.

    A topic read in one piece has no late tests, so its records are replayed in
    arrival order, in ``runs`` parts that the stream takes in one after another.
    Returns every closed window with its counted tests ``n_tests`` and the
    tests that came too late for it, ``n_dropped_late``.
    """
    root = fresh_dir(spark, "late-counts")
    messages = messages_table(spark, tables_dir)
    arrived = F.unix_micros("timestamp")
    shares = F.array(*[F.lit(i / runs) for i in range(1, runs)])
    cuts = sorted(set(messages.agg(F.percentile_approx(arrived, shares)).first()[0] or [])) if runs > 1 else []
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = messages if low is None else messages.filter(F.col("timestamp") > F.timestamp_micros(F.lit(low)))
        part = part if high is None else part.filter(F.col("timestamp") <= F.timestamp_micros(F.lit(high)))
        part.write.mode("append").parquet(f"{root}/topic")
        # the stream goes on where it stopped and takes the new part as one batch, however many files it has
        J.await_all([J.late_tolerant_counts(stream_table(spark, f"{root}/topic", MESSAGE_SCHEMA), f"{root}/windows",
                                            f"{root}/checkpoint", size, watermark)])
    tests = I.valid_tests_with(messages, [])
    latest = tests.agg(F.max(F.unix_micros("datetime"))).first()[0]
    counted = spark.read.parquet(f"{root}/windows")
    arrivals = window_stats(tests, size).withColumnRenamed("n_tests", "n_arrived")
    closed = F.col("window_end") <= F.timestamp_micros(F.lit(latest)) - F.expr(f"INTERVAL {watermark}")
    n_tests = F.coalesce(F.col("n_tests"), F.lit(0)).cast("bigint")
    return (arrivals.filter(closed).join(counted, ["window_start", "window_end"], "left")
            .select("window_start", "window_end", n_tests.alias("n_tests"), (F.col("n_arrived") - n_tests).alias("n_dropped_late")))


def _stored_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, written from ``df`` only if there is none yet."""
    df.write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def next_reaction_prediction(spark: SparkSession, tables_dir: str, population: str = DEFAULT_POPULATION,
                             root: str | None = None) -> DataFrame:
    """Per method and window: blended baseline, live window value and prediction.

    The mean and median baselines are written once before the stream starts
    (a restart reuses them). One stream parses the topic and summarises tumbling and
    sliding windows; each result row joins its one-row baseline.
    """
    root = root or fresh_dir(spark, "predictions")
    bins, tests = load(spark, tables_dir, "histogram_bins"), load(spark, tables_dir, "reaction_tests")
    mean_b = _stored_once(spark, P.mean_baseline(bins, tests, population), f"{root}/baselines/mean")
    median_b = _stored_once(spark, P.median_baseline(bins, tests, population), f"{root}/baselines/median")
    J.await_all([J.ingest(_messages_stream(spark, tables_dir), f"{root}/checkpoint", summaries={
        f"{root}/tumbling": lambda tests: window_partials(tests, DEFAULT_SIZE),
        f"{root}/sliding": lambda tests: window_sums(tests, DEFAULT_SIZE, DEFAULT_SLIDE)})])

    results = None
    tumbling, sliding = spark.read.parquet(f"{root}/tumbling"), spark.read.parquet(f"{root}/sliding")
    for name, merged, stat, base in [("tumbling_mean", merge_partials(tumbling, ("n_tests", "n_samples", "mean_rt")), "mean_rt", mean_b),
                                     ("tumbling_median", merge_partials(tumbling, ("n_tests", "n_samples", "median_rt")), "median_rt", median_b),
                                     ("sliding_mean", merge_sums(sliding), "mean_rt", mean_b)]:
        pred = P.predict(merged.withColumnRenamed(stat, "window_value"), base, "window_value")
        pred = pred.select(F.lit(name).alias("method"), "window_start", "window_end", "n_tests", "n_samples",
                           "window_value", "baseline", "prediction")
        results = pred if results is None else results.unionByName(pred)
    return results


def results_sink(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write a result (the daily archive summary) as a table, batch or stream alike, and read it back."""
    out = out or fresh_dir(spark, "results")
    write_results(daily_summary(load(spark, tables_dir, "reaction_tests")), out)
    return spark.read.parquet(out)


def subject_slowdown_alerts(spark: SparkSession, tables_dir: str, baseline_phase: str = PRE_OPERATION,
                            test_phase: str = IN_OPERATION, threshold: float = 80.0, root: str | None = None) -> DataFrame:
    """Stream the topic and flag tests slower than the subject's own baseline allows.

    A test of ``test_phase`` is flagged when its speed is under ``threshold``
    percent of the subject's pooled ``baseline_phase`` mean in the archive. The
    baselines are stored before the stream starts. With a given ``root``, a
    later run keeps them and continues the stream where it stopped.
    """
    root = root or fresh_dir(spark, "slowdown-alerts")
    baseline = _stored_once(spark, P.subject_baselines(load(spark, tables_dir, "reaction_tests"), baseline_phase), f"{root}/baseline")
    def alerts(tests: DataFrame) -> DataFrame:
        return P.slowdowns(tests.filter(F.col("type") == test_phase), baseline, threshold).select(
            *RECORD_KEY, "medicalid", "datetime", "test_mean", "preop_mean", "percent_of_baseline")

    J.await_all([J.ingest(_messages_stream(spark, tables_dir), f"{root}/checkpoint", summaries={f"{root}/alerts": alerts})])
    return spark.read.parquet(f"{root}/alerts").drop("batch")
