"""Statistics from stored minute summaries against the samples themselves."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from reflexa.plans import message_jobs as MJ

from .helpers import messages_df
from .test_streaming import _message


def test_hours_and_days_come_from_stored_minutes(spark, scratch):
    rng, start, tests = random.Random(1), dt.datetime(2025, 3, 1, 22), []
    for k in range(1500):
        times = [float(rng.randrange(100, 900)) for _ in range(rng.randrange(0, 12) if k else 0)]
        tests.append((start + dt.timedelta(minutes=2 + rng.randrange(180)) if k else start, times))
    sent = [_message("a", at.isoformat(" ", "milliseconds"), times) for at, times in tests]
    for part in (messages_df(spark, sent).where("offset < 900"), messages_df(spark, sent).where("offset >= 800")):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/reaction_messages.parquet")
        found = MJ.window_quantile_rollup(spark, scratch, root=f"{scratch}/out")
    got = {(r.span, r.at): r for r in found.withColumn("at", F.date_format("window_start", "dd HH:mm")).collect()}
    cut = {"minute": dict(second=0), "hour": dict(second=0, minute=0), "day": dict(second=0, minute=0, hour=0)}
    want: dict = {}
    for at, times in tests:
        for span, zero in cut.items():
            own = want.setdefault((span, at.replace(**zero).strftime("%d %H:%M")), [0, []])
            own[0] += 1
            own[1] += times
    assert got.keys() == want.keys()
    for key, (n, samples) in want.items():
        row = got[key]
        assert (row.n_tests, row.n_samples, row.min_rt, row.max_rt) == (n, len(samples), min(samples, default=None), max(samples, default=None))
        assert math.isclose(row.mean_rt, sum(samples) / len(samples) if samples else 0.0)
        for value, q in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            if not samples:
                assert value is None
                continue
            low, high = sum(x < value for x in samples) + 1, sum(x <= value for x in samples)
            wanted, allowed = math.ceil(q * len(samples)), max(1, 0.01 * len(samples))
            assert value in samples and low - allowed <= wanted <= high + allowed
