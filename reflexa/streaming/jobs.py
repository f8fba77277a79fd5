"""Structured Streaming jobs over the broker topic and the archive.

Every job takes a streaming frame and output folders, starts checkpointed
queries and returns them. Every output of a micro-batch goes to a folder named by
the batch id, so a batch replayed after a failure replaces its own output.

Records dumped twice share their coordinates. They are recognised, however late
they come, by a ledger of the offsets seen so far, which is stored beside the
checkpoint as unbroken runs. It grows with the gaps in the topic, not with its records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reflexa.functions.parsing import utc_date
from reflexa.operators.ingest import parse_messages
from reflexa.operators.offsets import counted_records, merged_runs, offset_runs, unseen_records
from reflexa.operators.windows import DEFAULT_SIZE, window_partials
from reflexa.schemas import RECORD_KEY, TEST_FIELDS
from reflexa.sources.sinks import read_ledger, write_ledger


def _start(writer, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start(path) if path is not None else writer.start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``availableNow`` to finish; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise err


def valid_test_stream(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The valid tests of parsed records, flat, with optional record columns."""
    return parsed.filter(F.col("reason").isNull()).select(
        *RECORD_KEY, *(extra or []), *[F.col(f"t.{f}").alias(f) for f in TEST_FIELDS])


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def each_record_once(messages: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                     available_now: bool = True, read_once: bool = False) -> StreamingQuery:
    """Give every batch's records that were never seen before to ``write(records, batch_id)``.

    ``write`` must replace what it wrote for the same batch id earlier. The ledger is
    stored last, at ``<checkpoint>-ledger``, so a batch that fails half-way is given again.
    With ``read_once`` a batch's records are kept until then, not read again for the ledger.
    """
    def take(batch: DataFrame, batch_id: int) -> None:
        seen = read_ledger(batch.sparkSession, f"{checkpoint}-ledger", batch_id - 1)
        records = counted_records(batch).persist() if read_once else batch
        write(unseen_records(records, seen, counted=read_once), batch_id)
        runs = offset_runs(records, counted=read_once)
        write_ledger(runs if seen is None else merged_runs(runs.unionByName(seen)), f"{checkpoint}-ledger", batch_id)
        if read_once:
            records.unpersist()

    return _start(messages.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint), available_now)


def capture_messages(messages: DataFrame, out: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Land the topic's records once each as a Parquet table, resuming from the checkpoint."""
    def write(records: DataFrame, batch_id: int) -> None:
        (records.select("topic", "partition", "offset", "timestamp", "key", "value")
         .write.mode("overwrite").parquet(batch_folder(out, batch_id)))

    return each_record_once(messages, write, checkpoint, available_now)


# Tests of one date and one micro-batch that a task writes into the date-partitioned archive, about.
TESTS_PER_FILE = 1_000_000


def cluster_by_date(tests: DataFrame, tests_per_file: int = TESTS_PER_FILE) -> DataFrame:
    """Gather a batch's rows of each test date into a few tasks before a date-partitioned write.

    Without it every task writes a file for every date it holds, so a batch
    spanning many dates (a replay of history) leaves tasks x dates small files.
    Here the rows of a date decide how many tasks write it, picked by a hash of
    the record, so a date that holds most of a batch is written by many tasks.
    There is one count for each calendar date at most, so the counts are broadcast.
    """
    writers = tests.groupBy(F.col("test_date").alias("_date")).agg(F.ceil(F.count(F.lit(1)) / tests_per_file).alias("_writers"))
    dealt = tests.join(F.broadcast(writers), F.col("test_date").eqNullSafe(F.col("_date")))
    return dealt.repartition(F.col("test_date"), F.pmod(F.xxhash64(*RECORD_KEY), F.col("_writers"))).drop("_date", "_writers")


def ingest(messages: DataFrame, checkpoint: str, archive_path: str | None = None, rejects_path: str | None = None,
           summaries: dict[str, Callable[[DataFrame], DataFrame]] | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse the topic once, and write archive, rejects and summaries of every batch from that.

    The archive holds each valid test under its record coordinates and is
    partitioned by UTC test date; a message resent under a new offset is archived
    again. ``summaries`` maps a folder to a function of the batch's valid tests,
    which also have the arrival ``timestamp``. Restarting on the same checkpoint
    neither loses nor repeats a record.
    """
    def write(records: DataFrame, batch_id: int) -> None:
        # the text of valid tests is not kept a second time
        parsed = parse_messages(records).select(
            *RECORD_KEY, "timestamp", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "t", "reason").persist()
        tests = valid_test_stream(parsed, ["timestamp"])
        outputs = {path: summarize(tests) for path, summarize in (summaries or {}).items()}
        if rejects_path:
            outputs[rejects_path] = parsed.filter(F.col("reason").isNotNull()).select(
                *RECORD_KEY, "timestamp", F.col("value").alias("raw"), "reason")
        for path, frame in outputs.items():
            frame.write.mode("overwrite").parquet(batch_folder(path, batch_id))
        if archive_path:
            # last, as it reads the parsed records twice at once, and both would parse them if no output had yet
            dated = tests.drop("timestamp").withColumn("test_date", utc_date(F.col("datetime")))
            cluster_by_date(dated).write.mode("overwrite").partitionBy("test_date").parquet(batch_folder(archive_path, batch_id))
        parsed.unpersist()

    return each_record_once(messages, write, checkpoint, available_now, read_once=True)


def archive_sink(messages: DataFrame, archive_path: str, checkpoint: str, rejects_path: str | None = None,
                 available_now: bool = True) -> list[StreamingQuery]:
    """Append every valid test to the archive; quarantine rejects. See ``ingest``."""
    return [ingest(messages, checkpoint, archive_path, rejects_path, available_now=available_now)]


def partials_sink(stream: DataFrame, summarize: Callable[[DataFrame], DataFrame], out_root: str,
                  checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write ``summarize(batch)`` of every micro-batch to ``<out_root>/batch=<id>``.

    A replayed batch overwrites its own folder, so each batch's summary is in
    the table exactly once. The final result is a merge over all summaries,
    which is how windows receive late rows without holding state.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).write.mode("overwrite").parquet(batch_folder(out_root, batch_id))

    w = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(w, available_now)


def window_partials_sink(tests: DataFrame, out_root: str, checkpoint: str, size: str = DEFAULT_SIZE,
                         slide: str | None = None, time_col: str = "datetime",
                         available_now: bool = True) -> StreamingQuery:
    """Stream per-batch window summaries (tests and sample-value counts) for exact final metrics."""
    return partials_sink(tests, lambda b: window_partials(b, size, slide, time_col), out_root,
                         checkpoint, available_now)


def late_tolerant_counts(messages: DataFrame, out: str, checkpoint: str, size: str = DEFAULT_SIZE,
                         watermark: str = "1 minute", available_now: bool = True) -> StreamingQuery:
    """Event-time window counts of valid tests in append mode: a window is written once, when it closes.

    One watermark on the test time bounds both the deduplication of repeated
    records (copies share their test time) and the window state. Tests
    arriving after the watermark passed their window are dropped.
    """
    tests = (valid_test_stream(parse_messages(messages))
             .withWatermark("datetime", watermark)
             .dropDuplicates([*RECORD_KEY, "datetime"]))
    counts = (tests.groupBy(F.window("datetime", size).alias("w"))
              .agg(F.count(F.lit(1)).alias("n_tests"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_tests"))
    w = counts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _start(w, available_now, out)


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows dropped as late over the progress the query still remembers."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) if isinstance(p, dict) else (p.stateOperators or []):
            total += (op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict)
                      else (op.numRowsDroppedByWatermark or 0))
    return total
