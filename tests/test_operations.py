"""Tests that belong to operations: trends and paired effects, with results worked out by hand."""

import math

from reflexa.operators import operations
from tests.helpers import rows_of, same_rows, ts

SCHEMA = "operation_id bigint, medicalid string, operationissue string, datetime timestamp, type string, times array<double>"


def test_trend_is_a_slope_per_hour(spark):
    rows = [(1, "a", "x", ts("2025-03-01 10:00:00"), "InOperation", [300.0]),
            (1, "a", "x", ts("2025-03-01 10:30:00"), "InOperation", [300.0, 320.0]),
            (1, "a", "x", ts("2025-03-01 11:00:00"), "InOperation", [320.0]),
            (1, "a", "x", ts("2025-03-01 09:00:00"), "InOperation", []),
            (2, "a", "x", ts("2025-03-01 11:00:00"), "InOperation", [320.0]),
            (None, "a", "x", ts("2025-03-01 11:00:00"), "InOperation", [320.0])]
    got = rows_of(operations.test_trend(spark.createDataFrame(rows, SCHEMA)))
    assert same_rows(got, [("a", 1, "InOperation", 4, 3, 20.0), ("a", 2, "InOperation", 1, 1, None)])


def test_effect_pairs_each_operation_with_its_own_baseline(spark):
    at = ts("2025-03-01 10:00:00")
    rows = []
    for op, text, slower in ((1, "Knee ", 10.0), (2, "knee", 30.0), (3, None, 5.0)):
        rows += [(op, "a", text, at, "PreOperation", [300.0]), (op, "a", text, at, "InOperation", [300.0 + slower])]
    rows += [(4, "a", "knee", at, "InOperation", [900.0])]  # has no baseline
    got = rows_of(operations.effect_by_issue(spark.createDataFrame(rows, SCHEMA)))
    sd = math.sqrt(200.0)
    assert same_rows(got, [("knee", 2, 20.0, sd, 20.0 / (sd / math.sqrt(2))), (None, 1, 5.0, None, None)])


def test_operation_report_by_hand(spark, scratch):
    from reflexa.plans.operation_jobs import operation_report
    at = lambda hour: ts(f"2025-03-01 {hour:02d}:00:00")
    rows = [(1, 7, "a", "x", at(1), "PreOperation", [200.0, 300.0]), (2, 7, "a", "x", at(4), "InOperation", [500.0]), (3, 7, "a", "x", at(3), "InOperation", [400.0, 600.0]),
            (4, 7, "a", "x", at(5), "InOperation", [250.0]), (5, 7, "a", "x", at(9), "PostOperation", [250.0]), (6, 7, "a", "x", at(8), "PostOperation", [251.0]),
            (7, 7, "a", "x", at(7), "PostOperation", []), (8, 7, "b", "x", at(1), "InOperation", [0.0]), (9, 8, "a", "x", at(1), "Other", [1.0]), (10, None, "a", "x", at(1), "InOperation", [1.0]),
            (11, 9, "c", "x", at(1), "PostOperation", [1.0])]
    spark.createDataFrame(rows, "test_id bigint, " + SCHEMA).write.parquet(f"{scratch}/operation_tests.parquet")
    got = rows_of(operation_report(spark, scratch, root=f"{scratch}/out"))
    plain = lambda hour: at(hour).replace(tzinfo=None)
    assert got == [(7, "a", 1, 3, 3, 250.0, 437.5, 100 * 250.0 / 437.5, 500.0, plain(3), plain(9)), (7, "b", 0, 1, 0, None, 0.0, None, 0.0, plain(1), None),
                   (9, "c", 0, 0, 1, None, None, None, None, None, None)]
    assert rows_of(spark.read.parquet(f"{scratch}/out/several_subjects")) == [(7, 2, "a", 7), (7, 2, "b", 1)]
    assert spark.read.parquet(f"{scratch}/out/unbooked").count() == 1
