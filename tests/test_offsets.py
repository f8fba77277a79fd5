"""The ledger of offsets: runs, gaps and repeats, whatever the order and the batches."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from reflexa.operators import offsets as O
from reflexa.plans import message_jobs as MJ
from reflexa.sources.sinks import read_ledger, write_ledger

from .helpers import messages_df, rows_of


def _records(spark, offsets):
    """One made-up record for each (partition, offset), which arrives at its offset in seconds."""
    return spark.createDataFrame(offsets, "partition int, offset long").select(
        F.lit("t").alias("topic"), "partition", "offset", F.timestamp_seconds("offset").alias("timestamp"), F.lit("x").alias("value"))


def _brute(offsets):
    out = []
    for partition, own in itertools.groupby(sorted(set(offsets)), key=lambda x: x[0]):
        last = None
        for _, offset in own:
            if last is not None and offset == last + 1:
                out[-1][2] = offset
            else:
                out.append([partition, offset, offset, None if last is None else offset - last - 1])
            last = offset
    return [(p, a, b, gap, sum(p == q and a <= o <= b for q, o in offsets) - (b - a + 1)) for p, a, b, gap in out]


@pytest.mark.parametrize("block", [7, 20_000])
def test_runs_equal_brute_force_in_any_batches(spark, monkeypatch, block):
    monkeypatch.setattr(O, "OFFSETS_PER_BLOCK", block)
    rng = random.Random(block)
    offsets = [(rng.randrange(2), rng.randrange(60)) for _ in range(70)] + [(0, 10**9), (1, 0)]
    whole = O.ledger_report(O.offset_runs(_records(spark, offsets)))
    columns = ["partition", "first_offset", "last_offset", "n_missing_before", "n_repeats"]
    assert sorted(map(tuple, whole.select(columns).collect())) == _brute(offsets)
    halves = O.offset_runs(_records(spark, offsets[::2])), O.offset_runs(_records(spark, offsets[1::2]))
    assert rows_of(O.ledger_report(O.merged_runs(halves[0].unionByName(halves[1])))) == rows_of(whole)
    fresh = O.unseen_records(_records(spark, offsets[1::2]), halves[0])
    assert sorted((r.partition, r.offset) for r in fresh.collect()) == sorted(set(offsets[1::2]) - set(offsets[::2]))


def test_counted_records_give_the_same_runs_and_records(spark):
    offsets = [(0, 1), (0, 2), (0, 2), (0, 9), (None, 3), (None, 3), (1, None), (1, None)]
    records, ledger = _records(spark, offsets), O.offset_runs(_records(spark, [(0, 2)]))
    counted = O.counted_records(records)
    assert counted.count() == 5
    assert rows_of(O.offset_runs(counted, counted=True)) == rows_of(O.offset_runs(records))
    columns = ["partition", "offset", "value"]
    for seen in (None, ledger):
        assert rows_of(O.unseen_records(counted, seen, counted=True), columns) == rows_of(O.unseen_records(records, seen), columns)


def test_a_repeated_step_replaces_its_version(spark, scratch):
    for version in (0, 1, 2, 3, 3, 4):
        before = read_ledger(spark, scratch + "/ledger", version - 1)
        runs = O.offset_runs(_records(spark, [(0, version)]))
        write_ledger(runs if before is None else O.merged_runs(runs.unionByName(before)), scratch + "/ledger", version)
    ledger = read_ledger(spark, scratch + "/ledger").collect()
    assert [(r.first_offset, r.last_offset, r.n_rows) for r in ledger] == [(0, 4, 5)]


def test_the_stream_extends_its_ledger(spark, scratch):
    first = messages_df(spark, ["a", None, "b"])
    first.union(first.limit(1)).coalesce(1).write.parquet(f"{scratch}/reaction_messages.parquet")
    got = MJ.topic_offset_ledger(spark, scratch, root=f"{scratch}/run").first()
    assert (got.first_offset, got.last_offset, got.n_missing_before, got.n_repeats) == (0, 2, None, 1)
    later = messages_df(spark, ["a", "b", "c", "d", "e"]).where("offset <> 3")
    later.coalesce(1).write.mode("append").parquet(f"{scratch}/reaction_messages.parquet")
    for _ in range(2):  # the second run finds nothing new
        got = MJ.topic_offset_ledger(spark, scratch, root=f"{scratch}/run").orderBy("first_offset").collect()
        assert [(r.first_offset, r.last_offset, r.n_missing_before, r.n_repeats) for r in got] == [(0, 2, None, 4), (4, 4, 1, 0)]
