"""Streaming jobs: restarts neither lose nor repeat records; streams equal batches."""

from __future__ import annotations

import json
import os
import shutil

from pyspark.sql import functions as F

from reflexa.operators.ingest import parse_tests
from reflexa.operators.windows import merge_partials, window_partials, window_stats
from reflexa.plans import message_jobs as MJ
from reflexa.plans.common import load
from reflexa.schemas import MESSAGE_SCHEMA, PARSED_TEST_COLUMNS
from reflexa.sources.readers import message_stream
from reflexa.streaming import jobs as J

from .helpers import messages_df, rows_of, same_rows, tests_df, ts


def _split_topic(spark, sf, folder):
    """Write the topic dump as two files (older and newer offsets), the second with a repeat."""
    msgs = load(spark, sf, "reaction_messages")
    cut = msgs.agg(F.expr("percentile_disc(0.5) within group (order by offset)")).collect()[0][0]
    first, second = msgs.filter(F.col("offset") <= cut), msgs.filter(F.col("offset") > cut)
    os.makedirs(folder, exist_ok=True)
    first.coalesce(1).write.parquet(os.path.join(folder, "part1"))
    # The second dump repeats the last records of the first, as a replayed producer would.
    second.unionByName(first.orderBy(F.col("offset").desc()).limit(20)).coalesce(1).write.parquet(
        os.path.join(folder, "part2"))
    return msgs


def _publish(src_dir, topic, prefix):
    """Copy the Parquet files of a written frame into the topic folder."""
    for name in os.listdir(src_dir):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src_dir, name), os.path.join(topic, prefix + name))


def test_archive_sink_restart_adds_no_duplicates(spark, sf0001, scratch):
    msgs = _split_topic(spark, sf0001, os.path.join(scratch, "staging"))
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    archive, chk = os.path.join(scratch, "archive"), os.path.join(scratch, "chk")

    _publish(os.path.join(scratch, "staging", "part1"), topic, "a-")
    J.await_all(J.archive_sink(message_stream(spark, topic), archive, chk))
    n_first = spark.read.parquet(archive).count()
    assert n_first > 0
    # Restart on the same checkpoint: nothing new, nothing written.
    J.await_all(J.archive_sink(message_stream(spark, topic), archive, chk))
    assert spark.read.parquet(archive).count() == n_first
    # New data arrives; the restarted query takes only what it has not seen.
    _publish(os.path.join(scratch, "staging", "part2"), topic, "b-")
    J.await_all(J.archive_sink(message_stream(spark, topic), archive, chk))

    got = spark.read.parquet(archive).select(*PARSED_TEST_COLUMNS)
    want, _ = parse_tests(msgs)
    assert got.count() == want.count()
    assert got.select("topic", "partition", "offset").distinct().count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert "test_date" in spark.read.parquet(archive).columns


def test_message_capture_resumes(spark, sf0001, scratch):
    msgs = load(spark, sf0001, "reaction_messages")
    out, chk = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    J.await_all([J.capture_messages(message_stream(spark, os.path.join(sf0001, "reaction_messages.parquet")), out, chk)])
    J.await_all([J.capture_messages(message_stream(spark, os.path.join(sf0001, "reaction_messages.parquet")), out, chk)])
    got = spark.read.parquet(out)
    assert got.count() == msgs.select("topic", "partition", "offset").distinct().count()
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()


def test_stream_jobs_equal_batch(spark, sf0001):
    msgs = load(spark, sf0001, "reaction_messages")
    tests, _ = parse_tests(msgs)
    stats = ("n_tests", "n_samples", "mean_rt", "median_rt", "min_rt", "max_rt")
    assert same_rows(rows_of(MJ.ingest_and_monitor(spark, sf0001)), rows_of(window_stats(tests, stats=stats)))
    assert rows_of(MJ.archive_stream_sink(spark, sf0001)) == rows_of(tests)
    arrival = tests.join(msgs.select("topic", "partition", "offset", "timestamp")
                         .dropDuplicates(["topic", "partition", "offset"]), ["topic", "partition", "offset"])
    assert rows_of(MJ.arrival_time_tumbling_count(spark, sf0001)) == rows_of(
        window_stats(arrival, time_col="timestamp", stats=("n_tests",)))
    pred = MJ.next_reaction_prediction(spark, sf0001)
    assert {r.method for r in pred.select("method").distinct().collect()} == {
        "tumbling_mean", "tumbling_median", "sliding_mean"}
    tm = pred.filter("method = 'tumbling_mean'")
    assert same_rows(rows_of(tm.select("window_start", "n_tests", "n_samples", "window_value")), rows_of(
        window_stats(tests, stats=("n_tests", "n_samples", "mean_rt")).drop("window_end")))


def test_content_dedup(spark, sf0001):
    msgs = load(spark, sf0001, "reaction_messages")
    tests, _ = parse_tests(msgs)
    dedup = MJ.tests_content_dedup(spark, sf0001)
    assert dedup.agg(F.sum("n_copies")).collect()[0][0] == tests.count()
    assert dedup.count() == tests.select(*PARSED_TEST_COLUMNS[3:]).distinct().count()


def test_replay_is_complete(spark, sf0001):
    replayed = MJ.archive_replay(spark, sf0001)
    arch = load(spark, sf0001, "reaction_tests")
    assert replayed.count() == arch.count()
    assert replayed.exceptAll(arch).count() == 0


def test_merge_of_partials_is_order_free(spark, sf0001):
    tests, _ = parse_tests(load(spark, sf0001, "reaction_messages"))
    parts = window_partials(tests.filter("offset % 2 = 0")).unionByName(window_partials(tests.filter("offset % 2 = 1")))
    stats = ("n_tests", "n_samples", "mean_rt", "median_rt")
    assert same_rows(rows_of(merge_partials(parts, stats).select("window_start", "window_end", *stats)),
                     rows_of(window_stats(tests, stats=stats)))
    assert MESSAGE_SCHEMA.fieldNames()[:2] == ["key", "value"]


def test_records_that_arrive_days_behind_are_kept(spark, scratch):
    from reflexa.schemas import MESSAGE_SCHEMA
    from reflexa.streaming.jobs import await_all, capture_messages

    newer = messages_df(spark, ["a", "b"], "2025-03-09 10:00:00")
    older = messages_df(spark, ["c", "d", "e"], "2025-03-01 10:00:00").selectExpr(
        "key", "value", "topic", "partition", "offset + 1 as offset", "timestamp", "timestampType")
    for records in (newer, older.union(older)):  # offset 1 comes again, with the older file
        records.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/topic")
        await_all([capture_messages(stream, f"{scratch}/out", f"{scratch}/checkpoint")])
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect()) == ["a", "b", "d", "e"]


def _message(subject, at, times, typ="InOperation"):
    """A made-up test message."""
    return json.dumps({"medicalid": subject, "operationissue": "x", "age": 40, "gender": "f", "datetime": at, "type": typ, "times": times})


def test_late_tests_are_counted_as_dropped(spark, scratch):
    times = ["10:00:00", "10:00:01", "10:05:00", "10:00:02", "09:00:00", "10:09:00"]
    messages = [_message("a", f"2025-03-01 {t}.000", [300.0]) for t in times]
    messages_df(spark, messages).write.parquet(f"{scratch}/reaction_messages.parquet")
    late = MJ.late_tolerant_tumbling_count(spark, scratch, runs=2)
    got = {r.start: (r.n_tests, r.n_dropped_late) for r in late.select(
        F.date_format("window_start", "HH:mm:ss").alias("start"), "n_tests", "n_dropped_late").collect()}
    assert got == {"10:00:00": (2, 1), "09:00:00": (0, 1), "10:05:00": (1, 0)}


def test_slowdown_alerts_keep_their_baseline(spark, scratch):
    archive = [(1, "a", "x", 40, "f", ts("2025-03-01 09:00:00"), "PreOperation", [200.0, 400.0])]
    tests_df(spark, archive).write.parquet(f"{scratch}/reaction_tests.parquet")
    at = "2025-03-01 10:00:00.000"
    sent = [_message("a", at, [600.0]), _message("a", at, [310.0]), _message("a", at, []), _message("b", at, [900.0]),
            _message("a", at, [600.0], "PreOperation")]
    messages_df(spark, sent).write.parquet(f"{scratch}/reaction_messages.parquet")
    first = MJ.subject_slowdown_alerts(spark, scratch, root=f"{scratch}/alerts")
    assert [(r.offset, r.preop_mean, r.percent_of_baseline) for r in first.collect()] == [(0, 300.0, 50.0)]
    tests_df(spark, [(2, *archive[0][1:-1], [9000.0])]).write.mode("append").parquet(f"{scratch}/reaction_tests.parquet")
    late = messages_df(spark, [_message("a", "2024-01-01 10:00:00.000", [500.0])]).withColumn("offset", F.lit(9).cast("bigint"))
    late.write.mode("append").parquet(f"{scratch}/reaction_messages.parquet")
    again = MJ.subject_slowdown_alerts(spark, scratch, root=f"{scratch}/alerts")
    assert sorted((r.offset, r.preop_mean) for r in again.collect()) == [(0, 300.0), (9, 300.0)]


def test_arrival_lags_by_hand(spark, scratch):
    sent = [_message("a", f"2025-03-01 {t}.000", [1.0]) for t in ("10:00:00", "09:59:01", "08:00:00")] + [_message("a", "2025-02-27 10:00:00.000", [1.0]), "{"]
    messages_df(spark, sent, "2025-03-01 10:00:10").write.parquet(f"{scratch}/reaction_messages.parquet")  # one a second
    got = rows_of(MJ.event_arrival_lag_stats(spark, scratch).withColumn("test_date", F.col("test_date").cast("string")))
    assert got == [("2025-02-27", 1, 172813.0, 172813.0, 1, 1), ("2025-03-01", 3, 70.0, 7212.0, 2, 0)]


def test_late_counts_do_not_depend_on_the_files_of_the_topic(spark, scratch):
    times = ["10:00:00", "10:05:00", "10:00:01", "10:00:02", "10:00:03", "10:09:00"]
    messages = messages_df(spark, [_message("a", f"2025-03-01 {t}.000", [300.0]) for t in times])
    found = []
    for n_files in (1, 6):
        messages.repartitionByRange(n_files, "offset").write.parquet(f"{scratch}/{n_files}/reaction_messages.parquet")
        found.append(rows_of(MJ.late_tolerant_tumbling_count(spark, f"{scratch}/{n_files}", runs=2)))
    assert found[0] == found[1] and sorted(r[2:] for r in found[0]) == [(1, 0), (2, 2)]


def test_sums_of_sliding_windows_are_one_row_each(spark, sf0001):
    from reflexa.operators.windows import merge_sums, window_sums

    tests, _ = parse_tests(load(spark, sf0001, "reaction_messages"))
    sums = window_sums(tests, "10 seconds", "3 seconds")
    assert sums.count() == sums.select("window_start").distinct().count()
    halves = window_sums(tests.filter("offset % 2 = 0"), slide="3 seconds").unionByName(window_sums(tests.filter("offset % 2 = 1"), slide="3 seconds"))
    assert same_rows(rows_of(merge_sums(halves)), rows_of(window_stats(tests, slide="3 seconds", stats=("n_tests", "n_samples", "mean_rt"))))


def test_a_batch_is_read_once(spark, scratch):
    sent = [_message("a", "2025-03-01 10:00:00.000", [1.0]), "{", None, _message("b", "2025-03-01 10:00:05.000", [])]
    records = messages_df(spark, sent)
    records.union(records.limit(1)).coalesce(1).write.parquet(f"{scratch}/topic")
    rows = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    stream = message_stream(spark, f"{scratch}/topic").mapInArrow(read, MESSAGE_SCHEMA)
    J.await_all([J.ingest(stream, f"{scratch}/checkpoint", f"{scratch}/archive", f"{scratch}/rejects", {f"{scratch}/windows": window_partials})])
    assert rows.value == 5
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/archive").collect()) == [0, 3]
    assert sorted((r.offset, r.raw) for r in spark.read.parquet(f"{scratch}/rejects").collect()) == [(1, "{"), (2, None)]
    assert [(r.n_rows, r.last_offset) for r in spark.read.parquet(f"{scratch}/checkpoint-ledger").collect()] == [(5, 3)]
