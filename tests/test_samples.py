"""Pooled sample statistics, approximations and the learned predictor."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reflexa.operators import predict as P
from reflexa.operators import samples as S
from reflexa.plans import model_jobs, sample_jobs, window_jobs
from reflexa.plans.common import load

from .helpers import bins, rows_of, tests_df, ts

T = ts("2016-11-03 21:00:00.000")


def _t(i, mid, times, typ="PreOperation", issue="a", gender="Male", age=40):
    return (i, mid, issue, age, gender, T, typ, [float(x) for x in times])


def test_demo_statistics(spark):
    df = tests_df(spark, [_t(1, "s1", [412, 399, 324]), _t(2, "s2", [300, 200, 400, 100]),
                          _t(3, "s3", [141, 1750, 2000]), _t(4, "s4", [])])
    r = S.describe(df).collect()[0]
    assert (r.n_tests, r.n_samples, r.median) == (4, 10, 361.5)
    assert round(r.mean, 6) == 602.6 and round(r.variance, 2) == 418503.44 and round(r.stddev, 6) == 646.918418
    empty = S.describe(df.filter("test_id = 4")).collect()[0]
    assert (empty.n_tests, empty.n_samples, empty.mean, empty.median, empty.min_rt) == (1, 0, None, None, None)


def test_issue_normalisation_law(spark):
    df = tests_df(spark, [_t(1, "a", [1.0], issue="  Knee   Arthroscopy "), _t(2, "b", [3.0], issue="knee arthroscopy"),
                          _t(3, "c", [5.0], issue="KNEE\tARTHROSCOPY"), _t(4, "d", [], issue=None),
                          _t(5, "e", [7.0], issue=""), _t(6, "f", [9.0], issue="Résection")])
    got = {r[0]: r[1:] for r in rows_of(S.by_issue(df))}
    assert got == {"knee arthroscopy": (3, 3, 3.0, 3.0), None: (1, 0, None, None), "": (1, 1, 7.0, 7.0),
                   "résection": (1, 1, 9.0, 9.0)}


def test_age_bands(spark):
    df = tests_df(spark, [_t(1, "a", [1.0], age=39), _t(2, "b", [3.0], age=30), _t(3, "c", [5.0], age=None)])
    assert rows_of(S.by_age_gender(df).select("age_band", "n_tests")) == [(30, 2), (None, 1)]


def test_population_rank_against_brute_force(spark):
    pop = [(100.0, 10), (200.0, 30), (250.0, 0), (300.0, 60), (None, 5), (300.0, -1)]
    df = tests_df(spark, [_t(1, "low", [50.0]), _t(2, "at", [200.0]), _t(3, "mid", [240.0, 260.0]),
                          _t(4, "top", [999.0]), _t(5, "none", [])])
    valid = [(v, w) for v, w in pop if v is not None and w >= 0]
    total = sum(w for _, w in valid)

    def share(m):
        return (sum(w for v, w in valid if v < m) + sum(w for v, w in valid if v == m) / 2) / total
    ranked = S.population_rank(df, bins(spark, [("p",) + b for b in pop]), "p")
    got = {r[0]: r[3] for r in rows_of(ranked)}
    assert got == {"low": share(50.0), "at": share(200.0), "mid": share(250.0), "top": share(999.0)}
    assert got["at"] == 0.25
    assert {r.medicalid: r.subject_mean for r in ranked.collect()}["mid"] == 250.0
    none = {r[0]: r[3] for r in rows_of(S.population_rank(df, bins(spark, [("q", 1.0, 0)]), "q"))}
    assert set(none.values()) == {None}


def test_percent_of_baseline(spark):
    df = tests_df(spark, [_t(1, "a", [300.0]), _t(2, "a", [400.0], typ="InOperation"),
                          _t(3, "a", [0.0], typ="InOperation"), _t(4, "b", [500.0], typ="InOperation"),
                          _t(5, "a", [], typ="InOperation")])
    got = {r[0]: r[5] for r in rows_of(P.percent_of_baseline(df))}
    assert got == {2: 75.0, 3: None, 4: None, 5: None}


def test_approximations_within_bounds(spark, sf001):
    tests = load(spark, sf001, "reaction_tests")
    approx = {r.day: r.approx_subjects for r in sample_jobs.approx_distinct_subjects_per_day(spark, sf001).collect()}
    exact = {r[0]: r[1] for r in tests.groupBy(F.to_date("datetime")).agg(F.count_distinct("medicalid")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    q = {r.type: r for r in sample_jobs.approx_samples_quantiles(spark, sf001).collect()}
    samples = {}
    for r in tests.select("type", F.explode("times").alias("x")).collect():
        samples.setdefault(r.type, []).append(r.x)
    for typ, xs in samples.items():
        xs.sort()
        n = len(xs)
        tol = max(1, 0.01 * n)
        for p, v in ((0.5, q[typ].p50), (0.9, q[typ].p90), (0.99, q[typ].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol

    med = window_jobs.approx_window_median(spark, sf001).collect()
    exact_med = {r.window_start: r.median_rt for r in window_jobs.tumbling_median(spark, sf001).collect()}
    assert len(med) == len(exact_med)
    assert all((r.approx_median_rt is None) == (exact_med[r.window_start] is None) for r in med)


def test_learned_model_beats_constant_guess(spark, sf001):
    pred = model_jobs.learned_reaction_predictor(spark, sf001)
    stats = pred.agg(F.avg(F.pow(F.col("prediction") - F.col("test_mean"), 2)).alias("mse"),
                     F.var_pop("test_mean").alias("var")).collect()[0]
    assert pred.count() > 0
    # A constant guess at the held-out mean scores the variance; the model must do better.
    assert stats.mse < stats.var


def test_exact_medians_match_a_sort(spark):
    import random
    import statistics

    from reflexa.operators.quantiles import exact_medians

    rnd = random.Random(5)
    rows = []
    # Odd rows: one hot group with fractional values, a NULL group, a group of one repeated value,
    # groups of even and odd size, and NULL values that must be ignored.
    rows += [("hot", round(rnd.uniform(100, 900), 3)) for _ in range(2001)]
    rows += [(None, float(v)) for v in (5, 1, 4, 2)]
    rows += [("same", 300.0)] * 7
    rows += [("even", float(v)) for v in (10, 40, 20, 30)]
    rows += [("odd", float(v)) for v in (3, 1, 2)]
    rows += [("odd", None), ("nulls_only", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    want = {}
    for g, v in rows:
        if v is not None:
            want.setdefault(g, []).append(v)
    want = {g: statistics.median(vs) for g, vs in want.items()}
    for kwargs in ({}, {"slices": 8}):
        got = {r.g: r.median for r in exact_medians(df, "v", ["g"], **kwargs).collect()}
        assert set(got) == set(want), kwargs
        assert all(math.isclose(got[g], want[g], rel_tol=1e-12) for g in want), (kwargs, got, want)
        whole = exact_medians(df, "v", (), **kwargs).collect()[0].median
        assert math.isclose(whole, statistics.median([v for _, v in rows if v is not None]), rel_tol=1e-12)


def test_a_later_test_leaves_earlier_features_unchanged(spark):
    def history(last):
        df = tests_df(spark, [_t(1, "a", [100.0]), _t(2, "a", [300.0, 500.0]), _t(3, "a", [last]), _t(4, "b", [])])
        feats = model_jobs.test_features(df, bins(spark, [("p", 200.0, 4)]), "p")
        return {r.test_id: r.past_mean for r in feats.collect()}
    assert history(1.0) == history(9999.0) == {1: 200.0, 2: 100.0, 3: 300.0}


def test_archive_queries_by_hand(spark, scratch):
    """Samples, lookups, daily and per-subject figures of a few made-up tests, worked out by hand."""
    import datetime as dt

    from reflexa.operators import archive as A
    from reflexa.operators import samples as S
    from reflexa.operators.predict import phase_comparison
    from reflexa.operators.windows import window_stats
    rows = [(1, "a", "x", 40, "Male", ts("2025-03-01 23:59:59"), "PreOperation", [200.0, 300.0]), (2, "a", "x", 40, "Male", ts("2025-03-02 00:00:00"), "InOperation", [500.0]),
            (3, "b", "x", 40, "Male", ts("2025-03-02 12:00:00"), "InOperation", []), (4, "b", "x", 40, "Male", ts("2025-03-02 13:00:00"), "InOperation", [100.0, 102.0, 1000.0])]
    tests = tests_df(spark, rows)
    assert [(r.test_id, r.pos, r.rt) for r in S.flatten(tests).orderBy("test_id", "pos").collect()] == [
        (1, 1, 200.0), (1, 2, 300.0), (2, 1, 500.0), (4, 1, 100.0), (4, 2, 102.0), (4, 3, 1000.0)]
    assert sorted(r.test_id for r in A.lookup(tests, tests.where("test_id in (2, 4)").select("test_id")).collect()) == [2, 4]
    days = {(r[0], r[1]): tuple(r[2:]) for r in S.daily_summary(tests).collect()}
    assert days == {(dt.date(2025, 3, 1), "PreOperation"): (1, 1, 2, 250.0), (dt.date(2025, 3, 2), "InOperation"): (3, 2, 4, 425.5)}
    compared = {r.medicalid: (r.n_preop_tests, r.n_inop_tests, r.preop_mean, r.inop_mean, r.percent) for r in phase_comparison(tests).collect()}
    assert compared == {"a": (1, 1, 250.0, 500.0, 50.0), "b": (0, 2, None, 1202.0 / 3, None)}
    daily = window_stats(tests, "1 day", stats=("n_tests", "n_samples", "mean_rt", "median_rt"), by=["medicalid"])
    assert sorted((r.medicalid, r.window_start.day, r.n_tests, r.n_samples, r.median_rt) for r in daily.collect()) == [("a", 1, 1, 2, 250.0), ("a", 2, 1, 1, 500.0), ("b", 2, 2, 3, 102.0)]


def test_population_percentile_of_windows_by_hand(spark, scratch):
    rows = [(k, "a", "x", 40, "Male", ts(f"2025-03-01 10:00:{s:02d}"), "Other", times) for k, (s, times) in enumerate([(0, [100.0, 300.0]), (9, [200.0]), (10, [50.0]), (20, []), (30, [900.0])])]
    tests_df(spark, rows).write.parquet(f"{scratch}/reaction_tests.parquet")
    bins(spark, [("population-alltime", 100.0, 3), ("population-alltime", 200.0, 2), ("population-alltime", 300.0, 5), ("other", 1.0, 9)]).write.parquet(f"{scratch}/histogram_bins.parquet")
    got = window_jobs.population_percentile_of_window(spark, scratch).orderBy("window_start").collect()
    # of 10 observations, 3 are below 200 ms and 2 equal to it, which count half
    assert [(r.n_samples, r.median_rt, r.faster_share) for r in got] == [(3, 200.0, 0.4), (1, 50.0, 0.0), (0, None, None), (1, 900.0, 1.0)]
