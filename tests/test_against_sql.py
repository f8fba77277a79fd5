"""Jobs compared with their DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from reflexa.plans import archive_jobs as AJ
from reflexa.plans import histogram_jobs as HJ
from reflexa.plans import sample_jobs as SJ
from reflexa.plans import window_jobs as WJ

TABLES = ["reaction_messages", "reaction_tests", "histogram_lines", "histogram_bins", "archive_changes",
          "search_requests"]

CASES = [
    (HJ.histogram_scan, HJ.HISTOGRAM_SCAN_SQL),
    (HJ.histogram_total_count, HJ.HISTOGRAM_TOTALS_SQL),
    (HJ.histogram_rarest_bin, HJ.HISTOGRAM_RAREST_BIN_SQL),
    (HJ.histogram_modal_bin, HJ.HISTOGRAM_MODAL_BIN_SQL),
    (HJ.histogram_column_max, HJ.HISTOGRAM_COLUMN_MAX_SQL),
    (HJ.histogram_weighted_mean, HJ.HISTOGRAM_WEIGHTED_MEAN_SQL),
    (HJ.histogram_weighted_median, HJ.HISTOGRAM_WEIGHTED_MEDIAN_SQL),
    (HJ.histogram_weighted_quantiles, HJ.HISTOGRAM_WEIGHTED_QUANTILES_SQL),
    (HJ.histogram_weighted_terms, HJ.HISTOGRAM_WEIGHTED_TERMS_SQL),
    (AJ.archive_scan, AJ.ARCHIVE_SCAN_SQL),
    (AJ.archive_subject_filter, AJ.ARCHIVE_SUBJECT_FILTER_SQL),
    (AJ.archive_lookup, AJ.ARCHIVE_LOOKUP_SQL),
    (AJ.archive_delete, AJ.ARCHIVE_DELETE_SQL),
    (AJ.archive_patch, AJ.ARCHIVE_PATCH_SQL),
    (AJ.archive_duplicate_tests, AJ.ARCHIVE_DUPLICATE_TESTS_SQL),
    (AJ.archive_deduplicate, AJ.ARCHIVE_DEDUPLICATE_SQL),
    (AJ.archive_match_count, AJ.ARCHIVE_MATCH_COUNT_SQL),
    (AJ.tests_to_documents, AJ.TESTS_TO_DOCUMENTS_SQL),
    (SJ.samples_flatten, SJ.SAMPLES_FLATTEN_SQL),
    (SJ.samples_mean, SJ.SAMPLES_MEAN_SQL),
    (SJ.samples_variance, SJ.SAMPLES_VARIANCE_SQL),
    (SJ.samples_stddev, SJ.SAMPLES_STDDEV_SQL),
    (SJ.samples_median, SJ.SAMPLES_MEDIAN_SQL),
    (SJ.subject_sample_stats, SJ.SUBJECT_SAMPLE_STATS_SQL),
    (SJ.phase_sample_stats, SJ.PHASE_SAMPLE_STATS_SQL),
    (SJ.issue_sample_stats, SJ.ISSUE_SAMPLE_STATS_SQL),
    (SJ.age_gender_stats, SJ.AGE_GENDER_STATS_SQL),
    (SJ.archive_daily_summary, SJ.ARCHIVE_DAILY_SUMMARY_SQL),
    (SJ.samples_to_histogram, SJ.SAMPLES_TO_HISTOGRAM_SQL),
    (WJ.tumbling_count, WJ.TUMBLING_COUNT_SQL),
    (WJ.tumbling_mean, WJ.TUMBLING_MEAN_SQL),
    (WJ.tumbling_median, WJ.TUMBLING_MEDIAN_SQL),
    (WJ.tumbling_min, WJ.TUMBLING_MIN_SQL),
    (WJ.tumbling_max, WJ.TUMBLING_MAX_SQL),
    (WJ.sliding_count, WJ.SLIDING_COUNT_SQL),
    (WJ.sliding_mean, WJ.SLIDING_MEAN_SQL),
    (WJ.percent_of_preop_baseline, WJ.PERCENT_OF_PREOP_BASELINE_SQL),
    (WJ.subject_phase_comparison, WJ.SUBJECT_PHASE_COMPARISON_SQL),
    (WJ.baseline_blended_mean, WJ.BASELINE_BLENDED_MEAN_SQL),
    (WJ.baseline_blended_median, WJ.BASELINE_BLENDED_MEDIAN_SQL),
    (WJ.daily_subject_stats, WJ.DAILY_SUBJECT_STATS_SQL),
    (WJ.predict_tumbling_mean, WJ.PREDICT_TUMBLING_MEAN_SQL),
    (WJ.predict_sliding_mean, WJ.PREDICT_SLIDING_MEAN_SQL),
    (WJ.predict_tumbling_median, WJ.PREDICT_TUMBLING_MEDIAN_SQL),
    (WJ.prediction_backtest, WJ.PREDICTION_BACKTEST_SQL),
    (HJ.histogram_dataset_compare, HJ.HISTOGRAM_DATASET_COMPARE_SQL),
    (SJ.subject_population_rank, SJ.SUBJECT_POPULATION_RANK_SQL),
    (AJ.archive_match_search, AJ.ARCHIVE_MATCH_SEARCH_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, sf001, duck, job, sql):
    df = job(spark, sf001)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    res = duck.execute(sql)
    names = [d[0] for d in res.description]
    want = sorted((tuple(_norm(r[names.index(c)]) for c in cols) for r in res.fetchall()), key=repr)
    assert len(got) == len(want)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:3]
