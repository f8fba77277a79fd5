"""Event-time windows over tests, for batch and streaming frames alike.

Windows are epoch-aligned and half-open, ``[start, start + size)``, on the
test time; a sliding window starts at every multiple of ``slide``. Counts are
of tests; every other statistic pools the samples of the window's tests.

Two ways to run them:

* ``window_stats`` is one aggregate that accepts a batch frame or a
  streaming frame (with ``watermark`` for append mode).
* ``window_partials`` + ``merge_partials`` split the same statistics into a
  mergeable summary: per window, the number of tests and the count of every
  distinct sample value. A stream writes one summary per micro-batch and the
  final result is the merge of all of them, so no row is ever late and no
  window state stays in executor memory. Batch and stream then share the
  merge and give identical results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reflexa.functions.stats import explode_samples, mean_or_zero, n_samples, n_tests

DEFAULT_SIZE = "10 seconds"
DEFAULT_SLIDE = "3 seconds"

STAT_EXPRS = {
    "n_tests": lambda: n_tests(),
    "n_samples": lambda: n_samples(),
    "mean_rt": lambda: mean_or_zero("rt"),
    "median_rt": lambda: F.percentile(F.col("rt"), F.lit(0.5)),
    "min_rt": lambda: F.min("rt"),
    "max_rt": lambda: F.max("rt"),
    "approx_median_rt": lambda: F.percentile_approx(F.col("rt"), F.lit(0.5), F.lit(10_000)),
}

# Statistics computable from the per-test numbers alone, without exploding samples.
_PER_TEST = {"n_tests", "n_samples", "mean_rt", "min_rt", "max_rt"}


def _window(time_col: str, size: str, slide: str | None) -> Column:
    return F.window(time_col, size, slide) if slide else F.window(time_col, size)


def window_stats(tests: DataFrame, size: str = DEFAULT_SIZE, slide: str | None = None,
                 stats: Sequence[str] = ("n_tests",), time_col: str = "datetime",
                 watermark: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per window (and ``by`` key): the chosen statistics.

    Statistics are ``n_tests``, ``n_samples``, ``mean_rt`` (0.0 without
    samples), ``median_rt`` (exact), ``min_rt``, ``max_rt`` and
    ``approx_median_rt``. Test counts, sample counts, sums and extremes are
    taken per test first (no sample rows); only medians explode samples.
    """
    src = tests.withWatermark(time_col, watermark) if watermark else tests
    w = _window(time_col, size, slide).alias("window")
    if set(stats) <= _PER_TEST:
        per_test = src.select(
            *by, w,
            F.size("times").alias("n"),
            F.aggregate("times", F.lit(0.0), lambda a, x: a + x).alias("s"),
            F.array_min("times").alias("lo"), F.array_max("times").alias("hi"))
        exprs = {
            "n_tests": F.count(F.lit(1)),
            "n_samples": F.sum("n").cast("bigint"),
            "mean_rt": F.coalesce(F.try_divide(F.sum("s"), F.sum("n")), F.lit(0.0)),
            "min_rt": F.min("lo"),
            "max_rt": F.max("hi"),
        }
        agg = per_test.groupBy(*by, "window").agg(*[exprs[s].alias(s) for s in stats])
    else:
        rows = explode_samples(src.select(*by, w, "times"), keep=[*by, "window"])
        agg = rows.groupBy(*by, "window").agg(*[STAT_EXPRS[s]().alias(s) for s in stats])
    return agg.select(*by, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), *stats)


def window_partials(tests: DataFrame, size: str = DEFAULT_SIZE, slide: str | None = None,
                    time_col: str = "datetime", by: Sequence[str] = ()) -> DataFrame:
    """Mergeable summary of a batch of tests: per window, tests and sample-value counts.

    Rows with NULL ``rt`` carry test counts; the others carry how many samples
    of value ``rt`` the window holds. Whole-millisecond samples have few
    distinct values per window, so the summary is much smaller than the input.

    Each test contributes one NULL marker ahead of its samples, so a single
    aggregate over ``(window, rt)`` counts both, and a stream's micro-batch
    is read and deduplicated once.
    """
    w = _window(time_col, size, slide).alias("window")
    marked = F.concat(F.array(F.lit(None).cast("double")), F.col("times"))
    rows = tests.select(*by, w, F.explode(marked).alias("rt"))
    counts = rows.groupBy(*by, "window", "rt").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(*by, F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "rt", "cnt")


def merge_partials(partials: DataFrame, stats: Sequence[str] = ("n_tests",),
                   by: Sequence[str] = ()) -> DataFrame:
    """Final window statistics from any number of summaries of ``window_partials``."""
    is_test = F.col("rt").isNull()
    value = F.when(~is_test, F.col("rt"))
    weight = F.when(~is_test, F.col("cnt"))
    n_s = F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")
    exprs = {
        "n_tests": F.coalesce(F.sum(F.when(is_test, F.col("cnt"))), F.lit(0)).cast("bigint"),
        "n_samples": n_s,
        "mean_rt": F.coalesce(F.try_divide(F.sum(value * weight), F.sum(weight)), F.lit(0.0)),
        "median_rt": F.percentile(value, F.lit(0.5), F.coalesce(weight, F.lit(0))),
        "min_rt": F.min(value),
        "max_rt": F.max(value),
    }
    return (partials.groupBy(*by, "window_start", "window_end")
            .agg(*[exprs[s].alias(s) for s in stats]))


def window_sums(tests: DataFrame, size: str = DEFAULT_SIZE, slide: str | None = None, time_col: str = "datetime") -> DataFrame:
    """Mergeable summary of a batch of tests for means alone: one row per window.

    Samples are summed per test first, so a test in several sliding windows
    does not repeat its samples in each of them.
    """
    per_test = tests.select(time_col, F.size("times").alias("n"), F.aggregate("times", F.lit(0.0), lambda a, x: a + x).alias("s"))
    sums = per_test.groupBy(_window(time_col, size, slide).alias("window")).agg(
        F.count(F.lit(1)).alias("n_tests"), F.sum("n").alias("n_samples"), F.sum("s").alias("sum_rt"))
    return sums.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_tests", "n_samples", "sum_rt")


def merge_sums(sums: DataFrame) -> DataFrame:
    """Test and sample counts and ``mean_rt`` (0.0 without samples) from any number of summaries of ``window_sums``."""
    return sums.groupBy("window_start", "window_end").agg(
        F.sum("n_tests").alias("n_tests"), F.sum("n_samples").alias("n_samples"),
        F.coalesce(F.try_divide(F.sum("sum_rt"), F.sum("n_samples")), F.lit(0.0)).alias("mean_rt"))


# Size of the quantile sketches: ranks are off by about a quarter of a percent of the samples.
SKETCH_SIZE = 2000
ROLLUP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def minute_summaries(tests: DataFrame) -> DataFrame:
    """Per UTC minute with a test: counts, sum and extremes of the pooled samples, and a quantile sketch of them.

    The summaries of several batches may hold the same minute; ``rollup`` merges them.
    """
    rows = explode_samples(tests.select(F.date_trunc("minute", "datetime").alias("minute"), "times"), keep=["minute"])
    return rows.groupBy("minute").agg(
        n_tests().alias("n_tests"), F.count("rt").alias("n_samples"), F.sum("rt").alias("sum_rt"), F.min("rt").alias("min_rt"),
        F.max("rt").alias("max_rt"), F.kll_sketch_agg_double("rt", F.lit(SKETCH_SIZE)).alias("sketch"))


def rollup(summaries: DataFrame, span: str) -> DataFrame:
    """Statistics per ``span`` (minute, hour or day) from stored minutes, without the samples.

    Counts, mean and extremes are exact; the quantiles are samples whose rank is within 1% of the one asked for.
    """
    merged = summaries.groupBy(F.date_trunc(span, "minute").alias("window_start")).agg(
        F.sum("n_tests").alias("n_tests"), F.sum("n_samples").alias("n_samples"),
        F.coalesce(F.try_divide(F.sum("sum_rt"), F.sum("n_samples")), F.lit(0.0)).alias("mean_rt"), F.min("min_rt").alias("min_rt"),
        F.max("max_rt").alias("max_rt"), F.kll_merge_agg_double(F.when(F.col("n_samples") > 0, F.col("sketch")), F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select(
        F.lit(span).alias("span"), "window_start", "n_tests", "n_samples", "mean_rt", "min_rt", "max_rt",
        *[F.when(F.col("n_samples") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in ROLLUP_QUANTILES.items()])
