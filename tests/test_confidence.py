"""Median intervals against replicates listed one by one, and their coverage in a simulation."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from reflexa.operators.confidence import draws, median_intervals

from .helpers import tests_df, ts

AT = ts("2025-03-01 10:00:00")


def _tests(seed, subjects=120):
    """Made-up tests of two phases; one subject holds a third of the samples of the first."""
    rng = random.Random(seed)
    rows = []
    for k in range(subjects):
        level = rng.gauss(300, 30)
        for phase, count in (("A", 400 if k == 0 else rng.randrange(0, 14)), ("B", rng.randrange(1, 4))):
            rows.append((len(rows), f"s{k}", "x", 40, "Male", AT, phase, [float(round(rng.gauss(level, 10))) for _ in range(count)]))
    return rows


def _seeds(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    return {r.n: r.s for r in df.select("n", F.xxhash64("n").bitwiseAND((1 << 63) - 1).alias("s")).collect()}


@pytest.mark.parametrize("steps", [4, 128])
def test_interval_equals_listed_replicates(spark, steps):
    rows = _tests(1)
    seeds = _seeds(spark, {r[1] for r in rows})
    got = {r.type: r for r in median_intervals(tests_df(spark, rows), replicates=200, steps=steps).collect()}
    for phase in "AB":
        own = [(r[1], r[7]) for r in rows if r[6] == phase and r[7]]
        drawn = {s: draws(seeds[s], 200) for s, _ in own}
        medians = np.array([np.median(np.concatenate([np.tile(t, drawn[s][b]) for s, t in own])) for b in range(200)])
        pooled = sorted(x for _, t in own for x in t)
        want = [next(x for x in pooled if (medians <= x).sum() >= share * 200 - 1e-9) for share in (0.025, 0.975)]
        r = got[phase]
        assert (r.n_subjects, r.n_samples, r.median) == (len(own), len(pooled), statistics.median(pooled))
        assert [r.lower, r.upper] == want


def test_doubled_tests_change_only_the_sample_count(spark):
    rows = _tests(2)
    once, twice = (sorted(median_intervals(tests_df(spark, r), replicates=100).collect()) for r in (rows, rows + rows[::-1]))
    assert [(r.type, r.n_subjects, 2 * r.n_samples, r.median, r.lower, r.upper) for r in once] == [tuple(r) for r in twice]


def test_few_or_no_samples(spark):
    rows = [(1, "a", "x", 40, "Male", AT, "one", [5.0]), (2, "a", "x", 40, "Male", AT, "none", []), (3, "b", "x", 40, "Male", AT, "none", None),
            (4, "a", "x", 40, "Male", AT, "two", [1.0, 4.0])]
    got = {r.type: tuple(r)[1:] for r in median_intervals(tests_df(spark, rows)).collect()}
    assert got["one"] == (1, 1, 5.0, 5.0, 5.0)
    assert got["none"] == (0, 0, None, None, None)
    assert got["two"][:3] == (1, 2, 2.5) and got["two"][3] <= 2.5 <= got["two"][4]
    assert median_intervals(tests_df(spark, rows).where("false")).count() == 0


def test_intervals_hold_the_true_median(spark):
    """Each phase is a study of its own, with subjects around a true median of 300."""
    rng = random.Random(5)
    rows = []
    for study in range(150):
        for k in range(60):
            level = rng.gauss(300, 30)
            rows.append((len(rows), f"{study}-{k}", "x", 40, "Male", AT, f"study {study}", [rng.gauss(level, 10) for _ in range(5)]))
    held = [r.lower <= 300 <= r.upper for r in median_intervals(tests_df(spark, rows), replicates=300, steps=16).collect()]
    assert len(held) == 150 and 0.88 <= statistics.fmean(held) <= 1
