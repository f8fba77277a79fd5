"""Jobs over each subject's tests in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reflexa.operators.series import change_points, compare_with_latest
from reflexa.plans.common import load
from reflexa.schemas import IN_OPERATION, PRE_OPERATION


def preop_asof_comparison(spark: SparkSession, tables_dir: str, baseline_phase: str = PRE_OPERATION, test_phase: str = IN_OPERATION) -> DataFrame:
    """Each in-operation test against the subject's latest pre-operation test before it."""
    return compare_with_latest(load(spark, tables_dir, "reaction_tests"), baseline_phase, test_phase)


def subject_change_points(spark: SparkSession, tables_dir: str, slack: float = 0.5, threshold: float = 5.0) -> DataFrame:
    """When each subject's reaction level shifted for a while, per phase."""
    return change_points(load(spark, tables_dir, "reaction_tests"), slack, threshold)
