"""Jobs over the samples pooled from the archive: global, per group, approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.functions.parsing import utc_date
from reflexa.functions.stats import explode_samples, n_tests
from reflexa.operators import samples as S
from reflexa.operators.confidence import median_intervals
from reflexa.plans.common import load

DEFAULT_POPULATION = "population-alltime"
# Relative standard deviation asked of the distinct-count sketch; 5 of them stay under 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# DuckDB statements over a view named reaction_tests.
SAMPLES_MEAN_SQL = """
SELECT CAST(COUNT(rt) AS BIGINT) AS n_samples, AVG(rt) AS mean
FROM (SELECT unnest(times) AS rt FROM reaction_tests)
"""

SAMPLES_MEDIAN_SQL = """
SELECT CAST(COUNT(rt) AS BIGINT) AS n_samples, MEDIAN(rt) AS median
FROM (SELECT unnest(times) AS rt FROM reaction_tests)
"""

SAMPLES_VARIANCE_SQL = """
SELECT CAST(COUNT(rt) AS BIGINT) AS n_samples, VAR_POP(rt) AS variance
FROM (SELECT unnest(times) AS rt FROM reaction_tests)
"""

SAMPLES_STDDEV_SQL = """
SELECT CAST(COUNT(rt) AS BIGINT) AS n_samples, STDDEV_POP(rt) AS stddev
FROM (SELECT unnest(times) AS rt FROM reaction_tests)
"""

SAMPLES_FLATTEN_SQL = """
SELECT test_id, CAST(p AS INTEGER) AS pos, medicalid, type, datetime, times[p] AS rt
FROM (SELECT *, unnest(range(1, len(times) + 1)) AS p FROM reaction_tests)
"""

SUBJECT_SAMPLE_STATS_SQL = """
WITH t AS (SELECT medicalid, test_id, times FROM reaction_tests),
s AS (SELECT medicalid, unnest(times) AS rt FROM t)
SELECT a.medicalid, a.n_tests, CAST(COALESCE(b.n, 0) AS BIGINT) AS n_samples, b.mean, b.variance, b.stddev,
       b.median, b.min_rt, b.max_rt
FROM (SELECT medicalid, CAST(COUNT(*) AS BIGINT) AS n_tests FROM t GROUP BY 1) a
LEFT JOIN (SELECT medicalid, COUNT(rt) AS n, AVG(rt) AS mean, VAR_POP(rt) AS variance, STDDEV_POP(rt) AS stddev,
                  MEDIAN(rt) AS median, MIN(rt) AS min_rt, MAX(rt) AS max_rt FROM s GROUP BY 1) b USING (medicalid)
"""

PHASE_SAMPLE_STATS_SQL = """
WITH s AS (SELECT type, unnest(times) AS rt FROM reaction_tests)
SELECT a.type, a.n_tests, CAST(COALESCE(b.n, 0) AS BIGINT) AS n_samples, b.mean, b.stddev, b.median
FROM (SELECT type, CAST(COUNT(*) AS BIGINT) AS n_tests FROM reaction_tests GROUP BY 1) a
LEFT JOIN (SELECT type, COUNT(rt) AS n, AVG(rt) AS mean, STDDEV_POP(rt) AS stddev, MEDIAN(rt) AS median
           FROM s GROUP BY 1) b ON a.type IS NOT DISTINCT FROM b.type
"""

AGE_GENDER_STATS_SQL = """
WITH t AS (SELECT gender, CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, times FROM reaction_tests),
s AS (SELECT gender, age_band, unnest(times) AS rt FROM t)
SELECT a.gender, a.age_band, a.n_tests, CAST(COALESCE(b.n, 0) AS BIGINT) AS n_samples, b.mean, b.median
FROM (SELECT gender, age_band, CAST(COUNT(*) AS BIGINT) AS n_tests FROM t GROUP BY 1, 2) a
LEFT JOIN (SELECT gender, age_band, COUNT(rt) AS n, AVG(rt) AS mean, MEDIAN(rt) AS median FROM s GROUP BY 1, 2) b
  ON a.gender IS NOT DISTINCT FROM b.gender AND a.age_band IS NOT DISTINCT FROM b.age_band
"""

SAMPLES_TO_HISTOGRAM_SQL = """
SELECT 'archive-' || type AS dataset, CAST(floor(rt / 5.0) * 5.0 AS DOUBLE) AS reactiontime,
       CAST(COUNT(*) AS BIGINT) AS usercount
FROM (SELECT type, unnest(times) AS rt FROM reaction_tests) GROUP BY 1, 2
"""

ARCHIVE_DAILY_SUMMARY_SQL = """
WITH t AS (SELECT CAST(datetime AT TIME ZONE 'UTC' AS DATE) AS day, type, medicalid, times FROM reaction_tests),
s AS (SELECT day, type, unnest(times) AS rt FROM t)
SELECT a.day, a.type, a.n_tests, a.n_subjects, CAST(COALESCE(b.n, 0) AS BIGINT) AS n_samples, b.mean_rt
FROM (SELECT day, type, CAST(COUNT(*) AS BIGINT) AS n_tests, CAST(COUNT(DISTINCT medicalid) AS BIGINT) AS n_subjects
      FROM t GROUP BY 1, 2) a
LEFT JOIN (SELECT day, type, COUNT(rt) AS n, AVG(rt) AS mean_rt FROM s GROUP BY 1, 2) b
  ON a.day = b.day AND a.type IS NOT DISTINCT FROM b.type
"""


ISSUE_SAMPLE_STATS_SQL = r"""
WITH t AS (SELECT trim(regexp_replace(lower(operationissue), '\s+', ' ', 'g')) AS issue, times FROM reaction_tests),
s AS (SELECT issue, unnest(times) AS rt FROM t)
SELECT a.issue, a.n_tests, CAST(COALESCE(b.n, 0) AS BIGINT) AS n_samples, b.mean, b.median
FROM (SELECT issue, CAST(COUNT(*) AS BIGINT) AS n_tests FROM t GROUP BY 1) a
LEFT JOIN (SELECT issue, COUNT(rt) AS n, AVG(rt) AS mean, MEDIAN(rt) AS median FROM s GROUP BY 1) b
  ON a.issue IS NOT DISTINCT FROM b.issue
"""

SUBJECT_POPULATION_RANK_SQL = """
WITH p AS (SELECT reactiontime, usercount FROM histogram_bins
           WHERE dataset = 'population-alltime' AND reactiontime IS NOT NULL AND usercount >= 0),
tot AS (SELECT SUM(usercount) AS total FROM p),
m AS (SELECT medicalid, CAST(COUNT(rt) AS BIGINT) AS n_samples, AVG(rt) AS subject_mean
      FROM (SELECT medicalid, unnest(times) AS rt FROM reaction_tests) GROUP BY 1)
SELECT m.medicalid, m.n_samples, m.subject_mean,
       CASE WHEN tot.total > 0 THEN
         (COALESCE((SELECT SUM(usercount) FROM p WHERE p.reactiontime < m.subject_mean), 0)
          + COALESCE((SELECT SUM(usercount) FROM p WHERE p.reactiontime = m.subject_mean), 0) / 2.0) / tot.total
       END AS faster_share
FROM m, tot
"""


def tests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "reaction_tests")


def samples_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per archived sample, with position and test context."""
    return S.flatten(tests_table(spark, tables_dir))


def samples_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled mean of all archived samples."""
    return S.describe(tests_table(spark, tables_dir), stats=("n_samples", "mean"))


def samples_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population variance of all archived samples."""
    return S.describe(tests_table(spark, tables_dir), stats=("n_samples", "variance"))


def samples_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population standard deviation of all archived samples."""
    return S.describe(tests_table(spark, tables_dir), stats=("n_samples", "stddev"))


def samples_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of all archived samples."""
    return S.describe(tests_table(spark, tables_dir), stats=("n_samples", "median"))


def subject_sample_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: tests, samples and the pooled sample statistics."""
    return S.describe(tests_table(spark, tables_dir), by=["medicalid"])


def phase_sample_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phase: tests, samples, mean, population standard deviation and median."""
    return S.describe(tests_table(spark, tables_dir), by=["type"],
                      stats=("n_tests", "n_samples", "mean", "stddev", "median"))


def issue_sample_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised operation issue: tests, samples, mean and median."""
    return S.by_issue(tests_table(spark, tables_dir))


def age_gender_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gender and ten-year age band: tests, samples, mean and median."""
    return S.by_age_gender(tests_table(spark, tables_dir))


def archive_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and phase: tests, distinct subjects, samples and pooled mean."""
    return S.daily_summary(tests_table(spark, tables_dir))


def samples_to_histogram(spark: SparkSession, tables_dir: str, width: float = 5.0) -> DataFrame:
    """Archived samples binned per phase into ``archive-<type>`` histograms."""
    return S.to_histogram(tests_table(spark, tables_dir), width)


def subject_population_rank(spark: SparkSession, tables_dir: str, population: str = DEFAULT_POPULATION) -> DataFrame:
    """Each subject's mean placed in a population histogram: the share reacting faster."""
    return S.population_rank(tests_table(spark, tables_dir), load(spark, tables_dir, "histogram_bins"), population)


def approx_distinct_subjects_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact test count and a sketch estimate of distinct subjects."""
    return approx_distinct_subjects(tests_table(spark, tables_dir))


def approx_distinct_subjects(tests: DataFrame) -> DataFrame:
    """HyperLogLog++ distinct subjects per UTC day; batch or streaming input."""
    return (tests.groupBy(utc_date(F.col("datetime")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_tests"),
                 F.approx_count_distinct("medicalid", DISTINCT_RSD).cast("bigint").alias("approx_subjects")))


def approx_samples_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phase: exact sample count and approximate 50th, 90th and 99th percentiles."""
    rows = explode_samples(tests_table(spark, tables_dir).select("type", "times"), keep=["type"])
    q = F.percentile_approx("rt", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), QUANTILE_ACCURACY)
    return (rows.groupBy("type").agg(F.count("rt").alias("n_samples"), q.alias("q"), n_tests().alias("_t"))
            .select("type", "n_samples",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def median_confidence(spark: SparkSession, tables_dir: str, level: float = 0.95) -> DataFrame:
    """How far each phase's median can be trusted: its confidence interval, with subjects as the unit of chance."""
    return median_intervals(load(spark, tables_dir, "reaction_tests"), level)
