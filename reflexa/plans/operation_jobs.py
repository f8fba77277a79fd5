"""Jobs over tests that belong to monitored operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reflexa.operators import operations
from reflexa.plans.common import load
from reflexa.session import fresh_dir
from reflexa.sources.sinks import write_results


def subject_test_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, operation and phase: whether tests become slower over time."""
    return operations.test_trend(load(spark, tables_dir, "operation_tests"))


def operation_effect_by_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per operation issue: the mean slowing against each operation's own baseline."""
    return operations.effect_by_issue(load(spark, tables_dir, "operation_tests"))


def operation_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per operation: speed against its baseline, slowest moment and recovery, stored as a table.

    Tests without an operation, and operations booked on several subjects, are
    listed in the tables ``unbooked`` and ``several_subjects`` of the same folder.
    """
    root = root or fresh_dir(spark, "operations")
    tests = load(spark, tables_dir, "operation_tests")
    write_results(tests.where("operation_id is null"), f"{root}/unbooked")
    write_results(operations.booked_on_several_subjects(tests), f"{root}/several_subjects")
    write_results(operations.operation_report(tests), f"{root}/report")
    return spark.read.parquet(f"{root}/report")
