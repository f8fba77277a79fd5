"""Window, baseline and prediction jobs over the archive.

The window jobs read the archive in batch; the functions in
``reflexa.operators.windows`` they call take streaming frames unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.operators import predict as P
from reflexa.operators.samples import faster_shares
from reflexa.operators.smoothing import mean_errors, smoothed_means
from reflexa.operators.windows import DEFAULT_SIZE, DEFAULT_SLIDE, window_stats
from reflexa.plans.common import load
from reflexa.schemas import IN_OPERATION, PRE_OPERATION
from reflexa.session import fresh_dir

DEFAULT_POPULATION = "population-2025-04"

# DuckDB statements over a view named reaction_tests; windows of 10 s from the epoch.
_WIN10 = "to_timestamp(floor(epoch_us(datetime) / 10000000) * 10)"

TUMBLING_COUNT_SQL = f"""
SELECT {_WIN10} AS window_start, {_WIN10} + INTERVAL 10 SECOND AS window_end, CAST(COUNT(*) AS BIGINT) AS n_tests
FROM reaction_tests GROUP BY 1, 2
"""

TUMBLING_MEAN_SQL = f"""
SELECT {_WIN10} AS window_start, {_WIN10} + INTERVAL 10 SECOND AS window_end,
       CAST(COUNT(*) AS BIGINT) AS n_tests, CAST(SUM(len(times)) AS BIGINT) AS n_samples,
       COALESCE(SUM(list_sum(times)) / NULLIF(SUM(len(times)), 0), 0.0) AS mean_rt
FROM reaction_tests GROUP BY 1, 2
"""

TUMBLING_MIN_SQL = f"""
SELECT {_WIN10} AS window_start, {_WIN10} + INTERVAL 10 SECOND AS window_end,
       CAST(SUM(len(times)) AS BIGINT) AS n_samples, MIN(list_min(times)) AS min_rt
FROM reaction_tests GROUP BY 1, 2
"""

TUMBLING_MAX_SQL = f"""
SELECT {_WIN10} AS window_start, {_WIN10} + INTERVAL 10 SECOND AS window_end,
       CAST(SUM(len(times)) AS BIGINT) AS n_samples, MAX(list_max(times)) AS max_rt
FROM reaction_tests GROUP BY 1, 2
"""

TUMBLING_MEDIAN_SQL = f"""
WITH w AS (SELECT {_WIN10} AS ws, times FROM reaction_tests)
SELECT ws AS window_start, ws + INTERVAL 10 SECOND AS window_end,
       CAST(SUM(len(times)) AS BIGINT) AS n_samples,
       (SELECT MEDIAN(x) FROM (SELECT unnest(flatten(list(times))) AS x)) AS median_rt
FROM w GROUP BY ws
"""

# Sliding windows of 10 s every 3 s: a test at t falls in the windows starting at
# floor(t / 3) * 3 - 3k for k = 0..3 that still contain t.
_SLIDES = """
SELECT to_timestamp((floor(epoch_us(datetime) / 3000000) - k) * 3) AS window_start, times
FROM reaction_tests, range(4) r(k)
WHERE epoch_us(datetime) < ((floor(epoch_us(datetime) / 3000000) - k) * 3 + 10) * 1000000
"""

SLIDING_COUNT_SQL = f"""
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, CAST(COUNT(*) AS BIGINT) AS n_tests
FROM ({_SLIDES}) GROUP BY 1, 2
"""

SLIDING_MEAN_SQL = f"""
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end,
       CAST(COUNT(*) AS BIGINT) AS n_tests, CAST(SUM(len(times)) AS BIGINT) AS n_samples,
       COALESCE(SUM(list_sum(times)) / NULLIF(SUM(len(times)), 0), 0.0) AS mean_rt
FROM ({_SLIDES}) GROUP BY 1, 2
"""

PERCENT_OF_PREOP_BASELINE_SQL = """
WITH pre AS (SELECT medicalid, SUM(list_sum(times)) / NULLIF(SUM(len(times)), 0) AS preop_mean
             FROM reaction_tests WHERE type = 'PreOperation' GROUP BY 1),
cur AS (SELECT test_id, medicalid, datetime,
               CASE WHEN len(times) > 0 THEN list_sum(times) / len(times) END AS test_mean
        FROM reaction_tests WHERE type = 'InOperation')
SELECT test_id, medicalid, datetime, test_mean, preop_mean,
       CASE WHEN test_mean <> 0 THEN 100.0 * preop_mean / test_mean END AS percent_of_baseline
FROM cur LEFT JOIN pre USING (medicalid)
"""

SUBJECT_PHASE_COMPARISON_SQL = """
SELECT medicalid,
       CAST(COUNT(*) FILTER (WHERE type = 'PreOperation') AS BIGINT) AS n_preop_tests,
       CAST(COUNT(*) FILTER (WHERE type = 'InOperation') AS BIGINT) AS n_inop_tests,
       SUM(list_sum(times)) FILTER (WHERE type = 'PreOperation')
         / NULLIF(SUM(len(times)) FILTER (WHERE type = 'PreOperation'), 0) AS preop_mean,
       SUM(list_sum(times)) FILTER (WHERE type = 'InOperation')
         / NULLIF(SUM(len(times)) FILTER (WHERE type = 'InOperation'), 0) AS inop_mean,
       CASE WHEN inop_mean <> 0 THEN 100.0 * preop_mean / inop_mean END AS percent
FROM reaction_tests WHERE type IN ('PreOperation', 'InOperation') GROUP BY medicalid
"""


_POP_BINS = """
SELECT reactiontime, usercount FROM histogram_bins
WHERE dataset = 'population-2025-04' AND reactiontime IS NOT NULL AND usercount >= 0
"""

BASELINE_BLENDED_MEAN_SQL = f"""
WITH p AS (SELECT SUM(reactiontime * usercount) / NULLIF(SUM(usercount), 0) AS population_mean FROM ({_POP_BINS})),
a AS (SELECT SUM(list_sum(times)) / NULLIF(SUM(len(times)), 0) AS archive_mean FROM reaction_tests)
SELECT CAST(population_mean AS DOUBLE) AS population_mean, CAST(archive_mean AS DOUBLE) AS archive_mean,
       CAST(COALESCE((population_mean + archive_mean) / 2, population_mean, archive_mean) AS DOUBLE) AS baseline
FROM p, a
"""

# The weighted median by cumulative counts: the mean of the values at the two middle ranks.
BASELINE_BLENDED_MEDIAN_SQL = f"""
WITH v AS (SELECT reactiontime, SUM(usercount) AS w FROM ({_POP_BINS}) GROUP BY 1 HAVING SUM(usercount) > 0),
c AS (SELECT reactiontime, SUM(w) OVER (ORDER BY reactiontime) AS cum, SUM(w) OVER () AS n FROM v),
p AS (SELECT (MIN(reactiontime) FILTER (WHERE cum >= (n + 1) // 2)
              + MIN(reactiontime) FILTER (WHERE cum >= n // 2 + 1)) / 2.0 AS population_median FROM c),
a AS (SELECT MEDIAN(rt) AS archive_median FROM (SELECT unnest(times) AS rt FROM reaction_tests))
SELECT population_median, archive_median,
       COALESCE((population_median + archive_median) / 2, population_median, archive_median) AS baseline
FROM p, a
"""

_TUMBLING_MEANS = f"""
SELECT {_WIN10} AS window_start, {_WIN10} + INTERVAL 10 SECOND AS window_end,
       CAST(COUNT(*) AS BIGINT) AS n_tests, CAST(SUM(len(times)) AS BIGINT) AS n_samples,
       COALESCE(SUM(list_sum(times)) / NULLIF(SUM(len(times)), 0), 0.0) AS mean_rt
FROM reaction_tests GROUP BY 1, 2
"""

PREDICT_TUMBLING_MEAN_SQL = f"""
SELECT w.*, b.baseline, (b.baseline + w.mean_rt) / 2 AS prediction
FROM ({_TUMBLING_MEANS}) w, ({BASELINE_BLENDED_MEAN_SQL}) b
"""

PREDICT_SLIDING_MEAN_SQL = f"""
SELECT w.*, (b.baseline + w.mean_rt) / 2 AS prediction
FROM ({SLIDING_MEAN_SQL}) w, ({BASELINE_BLENDED_MEAN_SQL}) b
"""

PREDICT_TUMBLING_MEDIAN_SQL = f"""
SELECT w.*, (b.baseline + w.median_rt) / 2 AS prediction
FROM ({TUMBLING_MEDIAN_SQL}) w, ({BASELINE_BLENDED_MEDIAN_SQL}) b
"""

PREDICTION_BACKTEST_SQL = f"""
WITH w AS (SELECT * FROM ({_TUMBLING_MEANS}) WHERE n_samples > 0),
b AS ({BASELINE_BLENDED_MEAN_SQL})
SELECT w.window_start, (b.baseline + w.mean_rt) / 2 AS prediction, nx.mean_rt AS next_mean,
       (b.baseline + w.mean_rt) / 2 - nx.mean_rt AS error, abs((b.baseline + w.mean_rt) / 2 - nx.mean_rt) AS abs_error
FROM w JOIN w nx ON nx.window_start = w.window_end, b
"""

DAILY_SUBJECT_STATS_SQL = """
WITH t AS (SELECT medicalid, to_timestamp(floor(epoch_us(datetime) / 86400000000) * 86400) AS window_start, times
           FROM reaction_tests),
s AS (SELECT medicalid, window_start, unnest(times) AS rt FROM t)
SELECT a.medicalid, a.window_start, a.window_start + INTERVAL 1 DAY AS window_end, a.n_tests,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS n_samples, COALESCE(b.mean_rt, 0.0) AS mean_rt, b.median_rt
FROM (SELECT medicalid, window_start, CAST(COUNT(*) AS BIGINT) AS n_tests FROM t GROUP BY 1, 2) a
LEFT JOIN (SELECT medicalid, window_start, COUNT(rt) AS n, AVG(rt) AS mean_rt, MEDIAN(rt) AS median_rt
           FROM s GROUP BY 1, 2) b USING (medicalid, window_start)
"""


def tests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "reaction_tests")


def tumbling_count(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE) -> DataFrame:
    """Tests per tumbling window of test time."""
    return window_stats(tests_table(spark, tables_dir), size, stats=("n_tests",))


def tumbling_mean(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE) -> DataFrame:
    """Pooled sample mean per tumbling window (0.0 without samples)."""
    return window_stats(tests_table(spark, tables_dir), size, stats=("n_tests", "n_samples", "mean_rt"))


def tumbling_median(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE) -> DataFrame:
    """Exact pooled sample median per tumbling window."""
    return window_stats(tests_table(spark, tables_dir), size, stats=("n_samples", "median_rt"))


def tumbling_min(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE) -> DataFrame:
    """Fastest sample per tumbling window."""
    return window_stats(tests_table(spark, tables_dir), size, stats=("n_samples", "min_rt"))


def tumbling_max(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE) -> DataFrame:
    """Slowest sample per tumbling window."""
    return window_stats(tests_table(spark, tables_dir), size, stats=("n_samples", "max_rt"))


def sliding_count(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE,
                  slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Tests per sliding window."""
    return window_stats(tests_table(spark, tables_dir), size, slide, stats=("n_tests",))


def sliding_mean(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE,
                 slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Pooled sample mean per sliding window (0.0 without samples)."""
    return window_stats(tests_table(spark, tables_dir), size, slide, stats=("n_tests", "n_samples", "mean_rt"))


def approx_window_median(spark: SparkSession, tables_dir: str, size: str = DEFAULT_SIZE) -> DataFrame:
    """Approximate pooled median per tumbling window, with an exact sample count."""
    return window_stats(tests_table(spark, tables_dir), size, stats=("n_samples", "approx_median_rt"))


def daily_subject_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject and UTC day: tests, samples, pooled mean (0.0 without) and median."""
    return window_stats(tests_table(spark, tables_dir), "1 day",
                        stats=("n_tests", "n_samples", "mean_rt", "median_rt"), by=["medicalid"])


def baseline_blended_mean(spark: SparkSession, tables_dir: str, population: str = DEFAULT_POPULATION) -> DataFrame:
    """Midpoint of a population histogram's weighted mean and the archive's pooled mean."""
    return P.mean_baseline(load(spark, tables_dir, "histogram_bins"), tests_table(spark, tables_dir), population)


def baseline_blended_median(spark: SparkSession, tables_dir: str, population: str = DEFAULT_POPULATION) -> DataFrame:
    """Midpoint of a population histogram's weighted median and the archive's exact median."""
    return P.median_baseline(load(spark, tables_dir, "histogram_bins"), tests_table(spark, tables_dir), population)


def predict_tumbling_mean(spark: SparkSession, tables_dir: str, population: str = DEFAULT_POPULATION,
                          size: str = DEFAULT_SIZE) -> DataFrame:
    """Per tumbling window: (mean baseline + pooled window mean) / 2."""
    windows = window_stats(tests_table(spark, tables_dir), size, stats=("n_tests", "n_samples", "mean_rt"))
    return (P.predict(windows, baseline_blended_mean(spark, tables_dir, population), "mean_rt")
            .select("window_start", "window_end", "n_tests", "n_samples", "mean_rt", "prediction"))


def predict_tumbling_median(spark: SparkSession, tables_dir: str, population: str = DEFAULT_POPULATION,
                            size: str = DEFAULT_SIZE) -> DataFrame:
    """Per tumbling window: (median baseline + exact window median) / 2."""
    windows = window_stats(tests_table(spark, tables_dir), size, stats=("n_samples", "median_rt"))
    return (P.predict(windows, baseline_blended_median(spark, tables_dir, population), "median_rt")
            .select("window_start", "window_end", "n_samples", "median_rt", "prediction"))


def predict_sliding_mean(spark: SparkSession, tables_dir: str, population: str = DEFAULT_POPULATION,
                         size: str = DEFAULT_SIZE, slide: str = DEFAULT_SLIDE) -> DataFrame:
    """Per sliding window: (mean baseline + pooled window mean) / 2."""
    windows = window_stats(tests_table(spark, tables_dir), size, slide, stats=("n_tests", "n_samples", "mean_rt"))
    return (P.predict(windows, baseline_blended_mean(spark, tables_dir, population), "mean_rt")
            .select("window_start", "window_end", "n_tests", "n_samples", "mean_rt", "prediction"))


def prediction_backtest(spark: SparkSession, tables_dir: str, population: str = DEFAULT_POPULATION,
                        size_seconds: int = 10) -> DataFrame:
    """Each window's mean prediction scored against the next window's pooled mean."""
    windows = window_stats(tests_table(spark, tables_dir), f"{size_seconds} seconds",
                           stats=("n_samples", "mean_rt"))
    return P.backtest(windows, baseline_blended_mean(spark, tables_dir, population), size_seconds)


def prediction_backtest_all_methods(spark: SparkSession, tables_dir: str, population: str = DEFAULT_POPULATION,
                                    size_seconds: int = 10, slide_seconds: int = 3) -> DataFrame:
    """Error of each blending method (tumbling mean, tumbling median, sliding mean) against what followed."""
    return P.backtest_methods(tests_table(spark, tables_dir), baseline_blended_mean(spark, tables_dir, population),
                              baseline_blended_median(spark, tables_dir, population), size_seconds, slide_seconds)


def percent_of_preop_baseline(spark: SparkSession, tables_dir: str, baseline_phase: str = PRE_OPERATION,
                              test_phase: str = IN_OPERATION) -> DataFrame:
    """Each in-operation test as a percentage of its subject's pre-operation mean."""
    return P.percent_of_baseline(tests_table(spark, tables_dir), baseline_phase, test_phase)


def subject_phase_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: pre- and in-operation pooled means and the percentage."""
    return P.phase_comparison(tests_table(spark, tables_dir))


def smoothed_prediction(spark: SparkSession, tables_dir: str, half_life_seconds: float = 86_400.0, size: str = DEFAULT_SIZE,
                        population: str = DEFAULT_POPULATION, root: str | None = None) -> DataFrame:
    """Each window's mean, predicted from all earlier samples with decaying weights, beside the fixed blending.

    The table ``errors`` in the same folder holds the mean absolute error of both predictions.
    """
    root = root or fresh_dir(spark, "smoothed")
    windows = predict_tumbling_mean(spark, tables_dir, population, size).filter(F.col("n_samples") > 0)
    windows.select("window_start", "n_samples", "mean_rt", "prediction").write.parquet(f"{root}/windows")
    smoothed_means(spark.read.parquet(f"{root}/windows"), half_life_seconds).write.parquet(f"{root}/predictions")
    found = spark.read.parquet(f"{root}/predictions")
    mean_errors(found).write.parquet(f"{root}/errors")
    return found


__all__ = [n for n in dir() if not n.startswith("_") and n not in {"F", "P", "DataFrame", "SparkSession"}]


def population_percentile_of_window(spark: SparkSession, tables_dir: str, population: str = "population-alltime",
                                    size: str = DEFAULT_SIZE) -> DataFrame:
    """Per window: the pooled median and the share of a population that reacts faster."""
    windows = window_stats(load(spark, tables_dir, "reaction_tests"), size, stats=("n_samples", "median_rt"))
    return faster_shares(windows, "median_rt", load(spark, tables_dir, "histogram_bins"), population)
