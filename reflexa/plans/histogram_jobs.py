"""Histogram jobs: scans, parsing, loading and per-data-set statistics.

Each job takes the session and the folder holding the input tables and
returns a DataFrame; jobs that must store output write it under the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.operators import histogram as H
from reflexa.operators.ingest import histogram_lines, parse_histogram_elements
from reflexa.plans.common import load
from reflexa.session import fresh_dir
from reflexa.sources.readers import histogram_files, stored_histogram_files
from reflexa.sources.sinks import load_histograms, read_histograms, write_histogram_files

DEFAULT_EXPAND_DATASET = "population-2025-04"
DEFAULT_REFERENCE = "population-alltime"

# DuckDB statement of the stored-histogram statistics, over a view named histogram_bins.
HISTOGRAM_TOTALS_SQL = """
SELECT dataset,
       CAST(COALESCE(SUM(usercount) FILTER (WHERE reactiontime IS NOT NULL AND usercount >= 0), 0) AS BIGINT) AS total_count,
       CAST(COUNT(*) FILTER (WHERE reactiontime IS NOT NULL AND usercount >= 0) AS BIGINT) AS n_bins
FROM histogram_bins GROUP BY dataset
"""

HISTOGRAM_WEIGHTED_MEAN_SQL = """
SELECT dataset,
       CAST(COALESCE(SUM(usercount) FILTER (WHERE reactiontime IS NOT NULL AND usercount >= 0), 0) AS BIGINT) AS total_count,
       CAST(SUM(reactiontime * usercount) FILTER (WHERE reactiontime IS NOT NULL AND usercount >= 0) AS DOUBLE)
         / NULLIF(SUM(usercount) FILTER (WHERE reactiontime IS NOT NULL AND usercount >= 0), 0) AS weighted_mean
FROM histogram_bins GROUP BY dataset
"""

HISTOGRAM_RAREST_BIN_SQL = """
SELECT dataset, reactiontime, usercount FROM (
  SELECT dataset, reactiontime, usercount,
         row_number() OVER (PARTITION BY dataset ORDER BY usercount ASC, reactiontime DESC) AS r
  FROM histogram_bins WHERE reactiontime IS NOT NULL AND usercount >= 0) WHERE r = 1
"""

HISTOGRAM_MODAL_BIN_SQL = """
SELECT dataset, reactiontime, usercount FROM (
  SELECT dataset, reactiontime, usercount,
         row_number() OVER (PARTITION BY dataset ORDER BY usercount DESC, reactiontime DESC) AS r
  FROM histogram_bins WHERE reactiontime IS NOT NULL AND usercount >= 0) WHERE r = 1
"""

HISTOGRAM_COLUMN_MAX_SQL = """
SELECT dataset, max(reactiontime) AS max_reactiontime, max(usercount) AS max_usercount
FROM histogram_bins WHERE reactiontime IS NOT NULL AND usercount >= 0 GROUP BY dataset
"""

HISTOGRAM_WEIGHTED_TERMS_SQL = """
SELECT dataset, reactiontime, usercount, CAST(reactiontime * usercount AS DOUBLE) AS weighted
FROM histogram_bins WHERE reactiontime IS NOT NULL AND usercount >= 0
"""

# The median of the expanded multiset, by cumulative counts: the values at ranks
# floor((n+1)/2) and ceil((n+1)/2), averaged.
HISTOGRAM_WEIGHTED_MEDIAN_SQL = """
WITH v AS (SELECT dataset, reactiontime, SUM(usercount) AS w FROM histogram_bins
           WHERE reactiontime IS NOT NULL AND usercount >= 0 GROUP BY 1, 2),
c AS (SELECT dataset, reactiontime, w,
             SUM(w) OVER (PARTITION BY dataset ORDER BY reactiontime) AS cum,
             SUM(w) OVER (PARTITION BY dataset) AS n FROM v),
m AS (SELECT dataset, n,
             MIN(reactiontime) FILTER (WHERE cum >= (n + 1) // 2) AS lo,
             MIN(reactiontime) FILTER (WHERE cum >= n // 2 + 1) AS hi
      FROM c WHERE w > 0 GROUP BY dataset, n)
SELECT d.dataset, CAST(COALESCE(m.n, 0) AS BIGINT) AS total_count,
       CASE WHEN m.n > 0 THEN (m.lo + m.hi) / 2.0 END AS weighted_median
FROM (SELECT DISTINCT dataset FROM histogram_bins) d LEFT JOIN m USING (dataset)
"""

HISTOGRAM_WEIGHTED_QUANTILES_SQL = """
WITH v AS (SELECT dataset, reactiontime, SUM(usercount) AS w FROM histogram_bins
           WHERE reactiontime IS NOT NULL AND usercount >= 0 GROUP BY 1, 2),
c AS (SELECT dataset, reactiontime, w,
             SUM(w) OVER (PARTITION BY dataset ORDER BY reactiontime) AS cum,
             SUM(w) OVER (PARTITION BY dataset) AS n FROM v),
levels AS (SELECT CAST(p AS DOUBLE) AS p, name
           FROM (VALUES (0.1, 'p10'), (0.25, 'p25'), (0.5, 'p50'), (0.75, 'p75'), (0.9, 'p90')) t(p, name)),
r AS (SELECT dataset, name, (n - 1) * p AS x
      FROM (SELECT DISTINCT dataset, n FROM c WHERE n > 0) s, levels),
q AS (SELECT dataset, name, x, FLOOR(x) AS fx, CEIL(x) AS cx,
             (SELECT MIN(reactiontime) FROM c WHERE c.dataset = r.dataset AND c.w > 0 AND c.cum >= FLOOR(r.x) + 1) AS lo,
             (SELECT MIN(reactiontime) FROM c WHERE c.dataset = r.dataset AND c.w > 0 AND c.cum >= CEIL(r.x) + 1) AS hi
      FROM r),
val AS (SELECT dataset, name, CASE WHEN cx = fx THEN lo ELSE (cx - x) * lo + (x - fx) * hi END AS v FROM q),
t AS (SELECT dataset, CAST(COALESCE(SUM(usercount) FILTER (WHERE reactiontime IS NOT NULL AND usercount >= 0), 0)
                           AS BIGINT) AS total_count
      FROM histogram_bins GROUP BY dataset)
SELECT t.dataset, t.total_count,
       MAX(v) FILTER (WHERE name = 'p10') AS p10, MAX(v) FILTER (WHERE name = 'p25') AS p25,
       MAX(v) FILTER (WHERE name = 'p50') AS p50, MAX(v) FILTER (WHERE name = 'p75') AS p75,
       MAX(v) FILTER (WHERE name = 'p90') AS p90
FROM t LEFT JOIN val USING (dataset)
GROUP BY t.dataset, t.total_count
"""

HISTOGRAM_SCAN_SQL = """
SELECT file_name AS dataset, line_no, any_value(line) AS line
FROM histogram_lines GROUP BY file_name, line_no
"""


HISTOGRAM_DATASET_COMPARE_SQL = f"""
WITH m AS ({HISTOGRAM_WEIGHTED_MEAN_SQL}), d AS ({HISTOGRAM_WEIGHTED_MEDIAN_SQL}),
s AS (SELECT m.dataset, m.weighted_mean, d.weighted_median FROM m JOIN d USING (dataset)),
r AS (SELECT weighted_mean AS rm, weighted_median AS rd FROM s WHERE dataset = 'population-alltime')
SELECT s.dataset, s.weighted_mean, s.weighted_median, s.weighted_mean - r.rm AS mean_diff,
       s.weighted_median - r.rd AS median_diff
FROM s LEFT JOIN r ON TRUE
"""


def bins_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "histogram_bins")


def histogram_total_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations per stored histogram (sum of counts) and its number of valid bins."""
    return H.total_count(bins_table(spark, tables_dir))


def histogram_rarest_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least observed bin of each stored histogram."""
    return H.rarest_bin(bins_table(spark, tables_dir))


def histogram_modal_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most observed bin of each stored histogram."""
    return H.modal_bin(bins_table(spark, tables_dir))


def histogram_column_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest reaction time and largest count of each histogram, independently."""
    return H.column_max(bins_table(spark, tables_dir))


def histogram_weighted_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-weighted mean reaction time of each stored histogram."""
    return H.weighted_mean(bins_table(spark, tables_dir))


def histogram_weighted_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each stored histogram's observations."""
    return H.weighted_median(bins_table(spark, tables_dir))


def histogram_weighted_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 10th, 25th, 50th, 75th and 90th percentiles of each stored histogram's observations."""
    return H.weighted_quantiles(bins_table(spark, tables_dir))


def histogram_weighted_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid bin with reactiontime * usercount."""
    return H.weighted_terms(bins_table(spark, tables_dir))


def histogram_expand(spark: SparkSession, tables_dir: str, dataset: str = DEFAULT_EXPAND_DATASET) -> DataFrame:
    """One row per observation of one stored histogram."""
    return H.expand(bins_table(spark, tables_dir), dataset)


def histogram_dataset_compare(spark: SparkSession, tables_dir: str, reference: str = DEFAULT_REFERENCE) -> DataFrame:
    """Every histogram's weighted mean and median against a reference histogram."""
    return H.compare_datasets(bins_table(spark, tables_dir), reference)


def histogram_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram file lines, each once, tagged with their data set."""
    return histogram_lines(load(spark, tables_dir, "histogram_lines"))


def histogram_parse(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Bins parsed from the histogram lines; rejects with raw text and reason go to ``quarantine``.

    The lines are parsed once into a staged table that both outputs read.
    """
    elements = _staged_elements(spark, tables_dir)
    (elements.filter(F.col("reason").isNotNull()).select("dataset", "line_no", "pos", "raw", "reason")
     .write.mode("overwrite").parquet(quarantine or fresh_dir(spark, "histogram-rejects")))
    return elements.filter(F.col("reason").isNull()).select("dataset", "line_no", "pos", "reactiontime", "usercount")


def _staged_elements(spark: SparkSession, tables_dir: str, keep_empty: bool = False, lines: DataFrame | None = None) -> DataFrame:
    """Parse every histogram line once into a staged table under the shared folder.

    Both the bins and the rejects are then read from the staged table, so the
    source is read once and the lineage is cut.
    """
    staged = fresh_dir(spark, "histogram-elements")
    parse_histogram_elements(histogram_scan(spark, tables_dir) if lines is None else lines, keep_empty=keep_empty) \
        .write.parquet(staged)
    return spark.read.parquet(staged)


def histogram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set: total, rarest, modal, maximal bins, weighted mean and median.

    The lines are read and parsed once; rejects are quarantined from the staged
    parse and every data set is aggregated in the same single aggregate.
    """
    elements = _staged_elements(spark, tables_dir, keep_empty=True)
    quarantine = fresh_dir(spark, "histogram-rejects")
    elements.filter(F.col("reason").isNotNull()).write.parquet(quarantine)
    ok = F.col("reason").isNull()
    # Rejected elements stay as value-less rows so that every data set with a line is reported.
    return H.report(elements.select("dataset", F.when(ok, F.col("reactiontime")).alias("reactiontime"),
                                    F.when(ok, F.col("usercount")).alias("usercount")))


def histogram_load(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load parsed histogram files into the stored histogram table; reruns replace data sets."""
    elements = _staged_elements(spark, tables_dir, keep_empty=True)
    elements.filter(F.col("reason").isNotNull()).write.parquet(fresh_dir(spark, "histogram-rejects"))
    bins = elements.filter(F.col("reason").isNull() & F.col("pos").isNotNull()).select("dataset", "reactiontime", "usercount")
    table = table or fresh_dir(spark, "histogram-store")
    load_histograms(bins, table, elements)
    return read_histograms(spark, table)


def site_histograms_combine(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Monthly histograms summed over site files, stored under ``sites-<month>``."""
    elements = _staged_elements(spark, tables_dir)
    combined = H.combine_by_month(elements.filter(F.col("reason").isNull())
                                  .select("dataset", "reactiontime", "usercount"))
    table = table or fresh_dir(spark, "histogram-store")
    load_histograms(combined, table)
    return read_histograms(spark, table)


def site_drift_report(spark: SparkSession, tables_dir: str, files: str | None = None, quarantine: str | None = None) -> DataFrame:
    """How far each site's monthly histograms lie from the population's, read from the sites' files on disk.

    ``files`` is a folder of histogram files, ``<site>/<month>...``. Without one, the lines of
    ``histogram_lines`` are laid out as files first. Rejected pairs and lines go to ``quarantine``.
    """
    if files:
        lines = histogram_files(spark, files)
    else:
        files = fresh_dir(spark, "histogram-files")
        write_histogram_files(histogram_scan(spark, tables_dir), files)
        lines = stored_histogram_files(spark, files)
    elements = _staged_elements(spark, tables_dir, lines=lines)
    elements.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine or fresh_dir(spark, "histogram-rejects"))
    return H.site_drift(elements.filter(F.col("reason").isNull()), bins_table(spark, tables_dir))
