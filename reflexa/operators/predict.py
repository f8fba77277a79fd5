"""Baselines and next-reaction predictions.

A prediction is the midpoint of a fixed baseline and the live window value.
The baseline itself is the midpoint of a population histogram statistic and
the same statistic over the archive, whatever their sample sizes: with
weights ¼ population, ¼ archive, ½ current window.

Baselines are one-row tables. The mean baseline is one aggregate over the
union of both inputs; the median baseline joins two one-row aggregates. A prediction job fixes the
baseline once: it reads the single value and attaches it to every window row
as a literal, so the window plan has no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reflexa.functions.stats import array_sum
from reflexa.operators.histogram import is_valid_bin
from reflexa.operators.quantiles import exact_medians, join_on_keys
from reflexa.operators.windows import window_stats
from reflexa.schemas import IN_OPERATION, PRE_OPERATION


def _midpoint(a: Column, b: Column) -> Column:
    """(a + b) / 2; if one side is NULL the other; NULL if both are."""
    return F.coalesce((a + b) / 2.0, a, b)


def _baseline_inputs(bins: DataFrame, tests: DataFrame, population: str) -> DataFrame:
    """Population bins and per-test sample sums and counts in one frame, tagged by side."""
    pop = (bins.filter((F.col("dataset") == population) & is_valid_bin())
           .select(F.lit("pop").alias("side"),
                   F.col("reactiontime").alias("v"), F.col("usercount").alias("w"),
                   F.lit(None).cast("double").alias("s"), F.lit(None).cast("bigint").alias("n")))
    arch = tests.select(F.lit("arch").alias("side"), F.lit(None).cast("double").alias("v"),
                        F.lit(None).cast("bigint").alias("w"),
                        array_sum(F.col("times")).alias("s"), F.size("times").cast("bigint").alias("n"))
    return pop.unionByName(arch)


def mean_baseline(bins: DataFrame, tests: DataFrame, population: str) -> DataFrame:
    """One row: population weighted mean, archive pooled mean and their midpoint."""
    u = _baseline_inputs(bins, tests, population)
    is_pop = F.col("side") == "pop"
    pop_mean = F.try_divide(F.sum(F.when(is_pop, F.col("v") * F.col("w"))), F.sum(F.when(is_pop, F.col("w"))))
    arch_mean = F.try_divide(F.sum(F.when(~is_pop, F.col("s"))), F.sum(F.when(~is_pop, F.col("n"))))
    return (u.agg(pop_mean.cast("double").alias("population_mean"), arch_mean.cast("double").alias("archive_mean"))
            .withColumn("baseline", _midpoint(F.col("population_mean"), F.col("archive_mean"))))


def median_baseline(bins: DataFrame, tests: DataFrame, population: str) -> DataFrame:
    """One row: population weighted median, archive exact median and their midpoint.

    The population side is one histogram, weighted by its counts; the archive
    median pools every sample and comes from ``exact_medians``, which never
    needs all distinct sample values in one task.
    """
    pop = (bins.filter((F.col("dataset") == population) & is_valid_bin())
           .agg(F.percentile(F.col("reactiontime"), F.lit(0.5), F.col("usercount")).alias("population_median")))
    samples = tests.select(F.explode("times").alias("rt"))
    arch = exact_medians(samples, "rt").withColumnRenamed("median", "archive_median")
    return (join_on_keys(pop, arch, ())
            .withColumn("baseline", _midpoint(F.col("population_median"), F.col("archive_median"))))


class BaselineShapeError(ValueError):
    """A baseline table did not hold exactly one row."""


def baseline_value(baseline: DataFrame) -> float | None:
    """The value of a one-row baseline table; an action over one aggregated row."""
    rows = baseline.select("baseline").limit(2).collect()
    if len(rows) != 1:
        raise BaselineShapeError(f"a baseline holds one row, not {len(rows)}")
    return rows[0][0]


def attach_baseline(windows: DataFrame, baseline: DataFrame | float | None) -> DataFrame:
    """Every window row with the fixed ``baseline`` value (a one-row table or the value itself)."""
    value = baseline_value(baseline) if isinstance(baseline, DataFrame) else baseline
    return windows.withColumn("baseline", F.lit(value).cast("double"))


def predict(windows: DataFrame, baseline: DataFrame, value: str) -> DataFrame:
    """Add ``prediction = (baseline + value) / 2``; NULL if either is NULL."""
    joined = attach_baseline(windows, baseline)
    return joined.withColumn("prediction", (F.col("baseline") + F.col(value)) / 2.0)


def backtest(windows: DataFrame, baseline: DataFrame, size_seconds: int) -> DataFrame:
    """Each window's mean prediction against the pooled mean of the window that follows.

    ``windows`` holds ``window_start, window_end, n_samples, mean_rt``. Only
    windows with samples whose immediate successor (starting at their end)
    also has samples give a row. The successor is found by an equi-join on
    the window bounds, not an ordered scan over all windows.
    """
    with_samples = windows.filter(F.col("n_samples") > 0)
    pred = predict(with_samples, baseline, "mean_rt")
    nxt = with_samples.select(F.col("window_start").alias("next_start"), F.col("mean_rt").alias("next_mean"))
    return (pred.join(nxt, pred["window_end"] == nxt["next_start"], "inner")
            .select("window_start", "prediction", "next_mean",
                    (F.col("prediction") - F.col("next_mean")).alias("error"))
            .withColumn("abs_error", F.abs("error")))


# Blending methods scored by ``backtest_methods``: name, window statistic, sliding or not.
BLEND_METHODS = (("tumbling_mean", "mean_rt", False), ("tumbling_median", "median_rt", False),
                 ("sliding_mean", "mean_rt", True))


def backtest_methods(tests: DataFrame, mean_base: DataFrame, median_base: DataFrame,
                     size_seconds: int = 10, slide_seconds: int = 3) -> DataFrame:
    """Score every blending method: per method, how far predictions fall from what followed.

    A window W with samples predicts (baseline + its statistic) / 2; it is
    scored against the same statistic over the period that follows it,
    ``[W.end, W.end + size)``, when that period has samples. The following
    period is found by windowing the tests shifted back by one window size,
    so it exists for sliding windows too, and for tumbling windows it is the
    next window. One row per method: ``n_windows`` scored, ``mean_abs_error``,
    ``rmse`` and ``mean_error`` (prediction minus observed).
    """
    size = f"{size_seconds} seconds"
    shift = F.expr(f"INTERVAL {int(size_seconds)} SECONDS")
    shifted = tests.withColumn("datetime", F.col("datetime") - shift)
    scored = None
    for name, stat, sliding in BLEND_METHODS:
        slide = f"{slide_seconds} seconds" if sliding else None
        base = median_base if stat == "median_rt" else mean_base
        current = window_stats(tests, size, slide, stats=("n_samples", stat)).filter(F.col("n_samples") > 0)
        following = (window_stats(shifted, size, slide, stats=("n_samples", stat)).filter(F.col("n_samples") > 0)
                     .select("window_start", F.col(stat).alias("observed")))
        rows = (predict(current, base, stat).join(following, "window_start")
                .select(F.lit(name).alias("method"), (F.col("prediction") - F.col("observed")).alias("error")))
        scored = rows if scored is None else scored.unionByName(rows)
    return scored.groupBy("method").agg(
        F.count("error").alias("n_windows"),
        F.avg(F.abs(F.col("error"))).alias("mean_abs_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg("error").alias("mean_error"))


def _per_test_mean() -> Column:
    return F.try_divide(array_sum(F.col("times")), F.size("times"))


def subject_baselines(tests: DataFrame, phase: str = PRE_OPERATION) -> DataFrame:
    """``(medicalid, preop_mean)``: the pooled mean of each subject's samples in one phase."""
    return (tests.filter(F.col("type") == phase).groupBy("medicalid")
            .agg(F.try_divide(F.sum(array_sum(F.col("times"))), F.sum(F.size("times"))).alias("preop_mean")))


def slowdowns(tests: DataFrame, baselines: DataFrame, threshold: float) -> DataFrame:
    """Tests whose speed is under ``threshold`` percent of their subject's baseline; batch or stream.

    Tests without samples, with a mean of 0 or of subjects without a baseline are never flagged.
    """
    percent = F.when(F.col("test_mean") != 0, F.try_divide(F.col("preop_mean") * 100.0, F.col("test_mean")))
    return (tests.withColumn("test_mean", _per_test_mean()).join(baselines, "medicalid")
            .withColumn("percent_of_baseline", percent).filter(F.col("percent_of_baseline") < threshold))


def percent_of_baseline(tests: DataFrame, baseline_phase: str = PRE_OPERATION,
                        test_phase: str = IN_OPERATION) -> DataFrame:
    """Each test of ``test_phase`` as a percentage of its subject's ``baseline_phase`` mean.

    percent = 100 * baseline mean / test mean, so under 100 means slower. The
    subject means are an aggregate keyed by subject, joined by a shuffle join;
    adaptive execution splits a subject holding many tests over several tasks.
    """
    base = subject_baselines(tests, baseline_phase)
    cur = tests.filter(F.col("type") == test_phase).select(
        "test_id", "medicalid", "datetime", _per_test_mean().alias("test_mean"))
    return (cur.join(base, "medicalid", "left")
            .select("test_id", "medicalid", "datetime", "test_mean", "preop_mean",
                    F.when(F.col("test_mean") != 0,
                           F.try_divide(F.col("preop_mean") * 100.0, F.col("test_mean"))).alias("percent_of_baseline")))


def phase_comparison(tests: DataFrame, baseline_phase: str = PRE_OPERATION,
                     test_phase: str = IN_OPERATION) -> DataFrame:
    """Per subject: tests and pooled means of both phases, and the percentage."""
    t = tests.filter(F.col("type").isin(baseline_phase, test_phase)).select(
        "medicalid", "type", array_sum(F.col("times")).alias("s"), F.size("times").alias("n"))
    pre, cur = F.col("type") == baseline_phase, F.col("type") == test_phase
    agg = t.groupBy("medicalid").agg(
        F.count_if(pre).alias("n_preop_tests"),
        F.count_if(cur).alias("n_inop_tests"),
        F.try_divide(F.sum(F.when(pre, F.col("s"))), F.sum(F.when(pre, F.col("n")))).alias("preop_mean"),
        F.try_divide(F.sum(F.when(cur, F.col("s"))), F.sum(F.when(cur, F.col("n")))).alias("inop_mean"))
    return agg.withColumn(
        "percent", F.when(F.col("inop_mean") != 0, F.col("preop_mean") * 100.0 / F.col("inop_mean")))
