"""Physical plans: no Python in the hot path, pushdown and pruning at the scan, no needless joins."""

from __future__ import annotations

import pytest

from reflexa.plans import archive_jobs as AJ
from reflexa.plans import histogram_jobs as HJ
from reflexa.plans import message_jobs as MJ
from reflexa.plans import sample_jobs as SJ
from reflexa.plans import window_jobs as WJ

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    HJ.histogram_total_count, HJ.histogram_rarest_bin, HJ.histogram_modal_bin, HJ.histogram_weighted_median,
    HJ.histogram_expand, HJ.histogram_dataset_compare, HJ.histogram_scan, HJ.histogram_parse,
    MJ.tests_reject_summary, MJ.message_key_mismatch, MJ.event_arrival_lag_stats,
    AJ.archive_lookup, AJ.archive_duplicate_tests, AJ.archive_match_count, AJ.tests_to_documents,
    SJ.subject_sample_stats, SJ.issue_sample_stats, SJ.subject_population_rank, SJ.approx_samples_quantiles,
    WJ.tumbling_median, WJ.sliding_mean, WJ.daily_subject_stats, WJ.predict_tumbling_mean,
    WJ.prediction_backtest, WJ.percent_of_preop_baseline, WJ.subject_phase_comparison,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_subject_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(AJ.archive_subject_filter(spark, sf0001))
    assert "PushedFilters: [IsNotNull(medicalid), EqualTo(medicalid,QA-000000)]" in plan


def test_sample_statistics_read_only_the_samples(spark, sf0001):
    plan = _plan(SJ.samples_mean(spark, sf0001))
    assert "ReadSchema: struct<times:array<double>>" in plan


def test_window_counts_read_two_columns(spark, sf0001):
    plan = _plan(WJ.tumbling_count(spark, sf0001))
    assert "ReadSchema: struct<datetime:timestamp,times:array<double>>" in plan or \
           "ReadSchema: struct<datetime:timestamp>" in plan


def test_prediction_fixes_the_baseline_without_a_join(spark, sf0001):
    plan = _plan(WJ.predict_tumbling_mean(spark, sf0001))
    assert "Join" not in plan and "CartesianProduct" not in plan


def test_medians_keep_no_group_in_one_task(spark, sf0001):
    plan = _plan(SJ.subject_sample_stats(spark, sf0001))
    assert "percentile" not in plan and "median(" not in plan
    # rows are only sorted within a slice of a group
    assert "hashpartitioning(medicalid" in plan and "_slice" in plan


def test_population_rank_compares_no_pairs(spark, sf0001):
    plan = _plan(SJ.subject_population_rank(spark, sf0001))
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_messages_are_parsed_once(spark, sf0001):
    from reflexa.operators.ingest import parse_tests
    tests, rejects = parse_tests(MJ.messages_table(spark, sf0001))
    for df in (tests, rejects):
        assert _optimized(df).count("from_json(") == 1


def test_histogram_elements_are_parsed_once(spark, sf0001):
    from reflexa.operators.ingest import parse_histogram_lines
    bins, _ = parse_histogram_lines(HJ.histogram_scan(spark, sf0001))
    plan = _optimized(bins)
    # The line is parsed once, then each of its elements once. Only a line that may hold a
    # quoted array is parsed again, to tell strings from arrays.
    assert plan.count("from_json(") == 3
    assert plan.count("CASE WHEN RLIKE(line") + plan.count("CASE WHEN line#") == 1


def test_window_summary_reads_each_batch_once(spark, sf0001):
    from reflexa.operators.windows import window_partials
    plan = _plan(window_partials(WJ.tests_table(spark, sf0001), slide="3 seconds"))
    assert plan.count("FileScan") == 1
