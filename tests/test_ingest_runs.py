"""Separate runs share one archive: nothing is lost, doubled or counted twice."""

from __future__ import annotations

import datetime as dt

from reflexa.operators.ingest import parse_tests
from reflexa.plans import ingest_runs as R
from reflexa.plans.common import load
from reflexa.schemas import TEST_FIELDS

from .helpers import messages_df, rows_of
from .test_streaming import _message


def test_weeks_add_up_and_a_second_call_changes_nothing(spark, sf0001, scratch):
    first = rows_of(R.archive_weekly_ingest(spark, sf0001, root=scratch))
    tests, rejects = parse_tests(load(spark, sf0001, "reaction_messages"))
    contents = tests.select(*TEST_FIELDS).distinct()
    assert all(n == bad + new + again for _, n, bad, new, again, _ in first)
    assert sum(r[2] for r in first) == rejects.count() == spark.read.parquet(f"{scratch}/rejects").count()
    assert max(first)[5] == sum(r[3] for r in first) == contents.count()
    assert all(week.weekday() == 0 for week, *_ in first)
    assert R.stored_tests(spark, scratch).select(*TEST_FIELDS).exceptAll(contents).count() == 0
    assert rows_of(R.archive_weekly_ingest(spark, sf0001, root=scratch)) == first
    assert R.run_log(spark, scratch).count() == len(first)


def test_resent_repeated_and_broken_records(spark, scratch):
    at = "2025-03-01 10:00:00.000"
    sent = [_message("a", at, [1.0, -0.0]), _message("a", at, [1.0, 0.0]), "{", _message("b", at, [1.0])]
    early = messages_df(spark, sent, "2025-03-09 23:59:58")  # two records on a Sunday, two on the Monday after
    early.union(early.limit(2)).write.parquet(f"{scratch}/in/reaction_messages.parquet")
    got = sorted(rows_of(R.archive_weekly_ingest(spark, f"{scratch}/in", root=f"{scratch}/out")))
    assert got == [(dt.date(2025, 3, 3), 2, 0, 1, 1, 1), (dt.date(2025, 3, 10), 2, 1, 1, 0, 2)]
    late = messages_df(spark, [*sent, _message("c", at, []), _message("b", at, [1.0])], "2025-03-09 23:59:58")
    late.write.mode("append").parquet(f"{scratch}/in/reaction_messages.parquet")
    got = sorted(rows_of(R.archive_weekly_ingest(spark, f"{scratch}/in", root=f"{scratch}/out")))
    assert got == [(dt.date(2025, 3, 3), 2, 0, 1, 1, 1), (dt.date(2025, 3, 10), 4, 1, 2, 1, 3)]


def test_a_failed_run_is_taken_over(spark, scratch, monkeypatch):
    at = "2025-03-01 10:00:00.000"
    records = messages_df(spark, [_message("a", at, [1.0]), _message("b", at, [1.0])])
    assert R.ingest_run(records.where("offset = 0"), scratch, "x")
    with monkeypatch.context() as broken:
        broken.setattr(R, "write_ledger", lambda *a: 1 / 0)
        try:
            R.ingest_run(records, scratch, "y")
        except ZeroDivisionError:
            pass
    assert R.stored_tests(spark, scratch).count() == 1
    assert R.ingest_run(records, scratch, "y") and not R.ingest_run(records, scratch, "z")
    assert R.stored_tests(spark, scratch).count() == 2


def test_a_run_reads_its_records_once_and_finds_late_copies(spark, scratch):
    sent = [_message("a", "2025-03-01 10:00:00.000", [1.0]), _message("b", "2025-03-08 10:00:00.000", [1.0])]
    assert R.ingest_run(messages_df(spark, sent), scratch, "x")
    again = messages_df(spark, ["{", None, *sent, _message("a", "2025-03-09 10:00:00.000", [1.0])])  # the first two offsets are known
    rows = spark.sparkContext.accumulator(0)

    def read(row):
        rows.add(1)
        return row

    assert R.ingest_run(spark.createDataFrame(again.rdd.map(read), again.schema), scratch, "y")
    assert rows.value == 5
    log = R.run_log(spark, scratch).select("run", "n_records", "n_rejected", "n_new", "n_resent", "archive_size")
    assert rows_of(log) == [(0, 2, 0, 2, 0, 2), (1, 3, 0, 1, 2, 3)]
