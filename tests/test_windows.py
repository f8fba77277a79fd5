"""Windows and predictions on a small scenario, in batch and as a stream."""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import functions as F

from reflexa.operators import predict as P
from reflexa.operators.windows import merge_partials, window_partials, window_stats
from reflexa.schemas import ARCHIVE_SCHEMA
from reflexa.sources.readers import archive_replay
from reflexa.streaming import jobs as J

from .helpers import bins, rows_of, tests_df, ts
from .test_histograms import OCTOBER_COUNTS, _hist

# Three demo tests and one without samples, on 2016-11-03 (UTC).
SCENARIO = [
    (1, "s1", "foobar", 54, "Male", ts("2016-11-03 21:00:01.000"), "PreOperation", [412.0, 399.0, 324.0]),
    (2, "s2", "no-op", 24, "Male", ts("2016-11-03 21:00:04.000"), "PreOperation", [300.0, 200.0, 400.0, 100.0]),
    (3, "s3", "italia", 33, "Male", ts("2016-11-03 21:00:12.000"), "PreOperation", [141.0, 1750.0, 2000.0]),
    (4, "s4", "empty", 40, "Female", ts("2016-11-03 21:00:25.000"), "PreOperation", []),
]


def _t(text):
    return ts(text).replace(tzinfo=None)


def _scenario(spark):
    return tests_df(spark, SCENARIO)


def _october(spark):
    return bins(spark, _hist("october", OCTOBER_COUNTS))


def test_baselines(spark):
    tests = _scenario(spark)
    mean_b = P.mean_baseline(_october(spark), tests, "october").collect()[0]
    assert round(mean_b.archive_mean, 6) == 602.6 and round(mean_b.baseline, 6) == 449.929511
    med_b = P.median_baseline(_october(spark), tests, "october").collect()[0]
    assert med_b.archive_median == 361.5 and med_b.baseline == 323.25
    empty = tests.limit(0)
    assert round(P.mean_baseline(_october(spark), empty, "october").collect()[0].baseline, 6) == 297.259022
    assert P.median_baseline(_october(spark), empty, "october").collect()[0].baseline == 285.0
    assert P.mean_baseline(_october(spark), empty, "absent").collect()[0].baseline is None


def test_tumbling_scenario(spark):
    tests = _scenario(spark)
    stats = ("n_tests", "n_samples", "mean_rt", "median_rt", "min_rt", "max_rt")
    got = rows_of(window_stats(tests, "10 seconds", stats=stats))
    assert got == [
        (_t("2016-11-03 21:00:00"), _t("2016-11-03 21:00:10"), 2, 7, 305.0, 324.0, 100.0, 412.0),
        (_t("2016-11-03 21:00:10"), _t("2016-11-03 21:00:20"), 1, 3, 1297.0, 1750.0, 141.0, 2000.0),
        (_t("2016-11-03 21:00:20"), _t("2016-11-03 21:00:30"), 1, 0, 0.0, None, None, None),
    ]
    # The per-test path (no sample rows) gives the same counts, means and extremes.
    light = rows_of(window_stats(tests, "10 seconds", stats=("n_tests", "n_samples", "mean_rt", "min_rt", "max_rt")))
    assert light == [g[:5] + g[6:] for g in got]
    mean_p = P.predict(window_stats(tests, stats=("mean_rt",)),
                       P.mean_baseline(_october(spark), tests, "october"), "mean_rt")
    assert [round(r.prediction, 6) for r in mean_p.orderBy("window_start").collect()] == [
        377.464755, 873.464755, 224.964755]
    med_p = P.predict(window_stats(tests, stats=("median_rt",)),
                      P.median_baseline(_october(spark), tests, "october"), "median_rt")
    assert [r.prediction for r in med_p.orderBy("window_start").collect()] == [323.625, 1036.625, None]


def test_sliding_scenario(spark):
    tests = _scenario(spark)
    got = window_stats(tests, "10 seconds", "3 seconds", stats=("n_tests", "mean_rt"))
    pred = P.predict(got, P.mean_baseline(_october(spark), tests, "october"), "mean_rt")
    rows = {r.window_start.strftime("%H:%M:%S"): (r.n_tests, round(r.mean_rt, 6), round(r.prediction, 6))
            for r in pred.collect()}
    assert rows == {
        "20:59:54": (1, 378.333333, 414.131422),
        "20:59:57": (2, 305.0, 377.464755), "21:00:00": (2, 305.0, 377.464755),
        "21:00:03": (2, 698.714286, 574.321898),
        "21:00:06": (1, 1297.0, 873.464755), "21:00:09": (1, 1297.0, 873.464755),
        "21:00:12": (1, 1297.0, 873.464755),
        "21:00:18": (1, 0.0, 224.964755), "21:00:21": (1, 0.0, 224.964755), "21:00:24": (1, 0.0, 224.964755),
    }


def test_partials_merge_equals_direct_aggregate(spark):
    tests = _scenario(spark)
    stats = ("n_tests", "n_samples", "mean_rt", "median_rt", "min_rt", "max_rt")
    direct = rows_of(window_stats(tests, "10 seconds", "3 seconds", stats=stats))
    # Summaries of two separate halves merge to the same result as one pass.
    halves = window_partials(tests.filter("test_id <= 2"), "10 seconds", "3 seconds").unionByName(
        window_partials(tests.filter("test_id > 2"), "10 seconds", "3 seconds"))
    merged = merge_partials(halves, stats)
    assert rows_of(merged.select("window_start", "window_end", *stats)) == direct


def _write_batches(spark, folder, batches):
    """Write each batch as its own file, in order, for a file stream to pick up one per trigger."""
    for rows in batches:
        tests_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def _late_batches():
    s = SCENARIO
    return [
        [s[0], s[1]], [s[2], s[3]],
        [(5, "s5", "x", 30, "Male", ts("2016-11-03 21:01:00.000"), "InOperation", [500.0])],
        [(6, "s6", "x", 30, "Male", ts("2016-11-03 21:00:02.000"), "InOperation", [9999.0])],
        [(7, "s7", "x", 30, "Male", ts("2016-11-03 21:10:00.000"), "InOperation", [1.0])],
    ]


def test_stream_late_rows_append_and_partials(spark, scratch):
    src = os.path.join(scratch, "in")
    _write_batches(spark, src, _late_batches())
    stream = archive_replay(spark, src, max_files_per_trigger=1)

    # Append mode with a zero-second watermark drops the late test and withholds the last window.
    appended = window_stats(stream, "10 seconds", stats=("n_tests",), watermark="0 seconds")
    q = (appended.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", os.path.join(scratch, "chk-append"))
         .trigger(availableNow=True).start(os.path.join(scratch, "append")))
    J.await_all([q])
    got = {r.window_start.strftime("%H:%M:%S"): r.n_tests for r in spark.read.parquet(os.path.join(scratch, "append")).collect()}
    assert got == {"21:00:00": 2, "21:00:10": 1, "21:00:20": 1, "21:01:00": 1}
    assert J.dropped_by_watermark(q) == 1

    # Per-batch summaries keep every row; the merge is the final result.
    pq = J.window_partials_sink(archive_replay(spark, src, max_files_per_trigger=1),
                                os.path.join(scratch, "partials"), os.path.join(scratch, "chk-partials"))
    J.await_all([pq])
    merged = merge_partials(spark.read.parquet(os.path.join(scratch, "partials")),
                            ("n_tests", "n_samples", "mean_rt"))
    first = merged.filter(F.col("window_start") == F.lit(ts("2016-11-03 21:00:00.000"))).collect()[0]
    assert (first.n_tests, first.n_samples, first.mean_rt) == (3, 8, 1516.75)
    assert merged.count() == 5
    batch = rows_of(window_stats(spark.read.schema(ARCHIVE_SCHEMA).parquet(src), "10 seconds",
                                 stats=("n_tests", "n_samples", "mean_rt")))
    assert rows_of(merged.select("window_start", "window_end", "n_tests", "n_samples", "mean_rt")) == batch


def test_stream_equals_batch_in_complete_mode(spark, scratch):
    src = os.path.join(scratch, "in")
    _write_batches(spark, src, _late_batches()[:3])
    stats = ("n_tests", "n_samples", "mean_rt", "median_rt", "min_rt", "max_rt")
    stream = window_stats(archive_replay(spark, src, max_files_per_trigger=1), "10 seconds", "3 seconds", stats=stats)
    q = (stream.writeStream.format("memory").queryName("complete_windows").outputMode("complete")
         .trigger(availableNow=True).start())
    J.await_all([q])
    got = rows_of(spark.table("complete_windows"))
    want = rows_of(window_stats(spark.read.schema(ARCHIVE_SCHEMA).parquet(src), "10 seconds", "3 seconds", stats=stats))
    assert got == want
    assert sum(r[2] for r in got if r[0].second % 3 == 0) >= 3


def test_backtest_of_all_methods_against_brute_force(spark):
    import datetime as _dt
    import random
    import statistics

    rnd = random.Random(3)
    base = _dt.datetime(2025, 2, 1, tzinfo=_dt.timezone.utc)  # a multiple of 3 and of 10 seconds since the epoch
    tests = []
    for i in range(60):
        sec = rnd.randint(0, 120)
        times = [float(rnd.randint(150, 450)) for _ in range(rnd.choice([0, 1, 2, 3]))]
        tests.append((i, f"s{i % 5}", None, 40, "Male", base + _dt.timedelta(seconds=sec, milliseconds=rnd.randint(0, 999)),
                      "InOperation", times))
    df = spark.createDataFrame(tests, ARCHIVE_SCHEMA)
    mean_b = spark.createDataFrame([(300.0,)], "baseline double")
    median_b = spark.createDataFrame([(280.0,)], "baseline double")
    got = {r.method: r for r in P.backtest_methods(df, mean_b, median_b, 10, 3).collect()}

    def pooled(lo, hi):
        return [x for _, _, _, _, _, t, _, ts_ in tests for x in ts_ if lo <= (t - base).total_seconds() < hi]

    def errors(stat, baseline, starts):
        out = []
        for s in starts:
            now, nxt = pooled(s, s + 10), pooled(s + 10, s + 20)
            if now and nxt:
                out.append((baseline + stat(now)) / 2 - stat(nxt))
        return out

    cases = {"tumbling_mean": errors(statistics.fmean, 300.0, range(0, 130, 10)),
             "tumbling_median": errors(statistics.median, 280.0, range(0, 130, 10)),
             "sliding_mean": errors(statistics.fmean, 300.0, range(-9, 130, 3))}
    assert set(got) == set(cases)
    for name, errs in cases.items():
        r = got[name]
        assert r.n_windows == len(errs) > 0, name
        assert math.isclose(r.mean_abs_error, statistics.fmean(abs(e) for e in errs), rel_tol=1e-9), name
        assert math.isclose(r.rmse, math.sqrt(statistics.fmean(e * e for e in errs)), rel_tol=1e-9), name
        assert math.isclose(r.mean_error, statistics.fmean(errs), rel_tol=1e-9), name


def test_tumbling_mean_score_equals_the_single_method_backtest(spark, sf001):
    from reflexa.plans import window_jobs as W

    scores = {r.method: r for r in W.prediction_backtest_all_methods(spark, sf001).collect()}
    one = W.prediction_backtest(spark, sf001).agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae")).first()
    assert scores["tumbling_mean"].n_windows == one.n > 0
    assert math.isclose(scores["tumbling_mean"].mean_abs_error, one.mae, rel_tol=1e-9)
