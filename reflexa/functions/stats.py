"""Pooled-sample building blocks shared by the aggregate operators.

A test holds an array of samples. Statistics "pool" samples: a long test weighs
more than a short one. Counting tests and pooling samples in one aggregate is
done over ``posexplode_outer``: a test with no samples still yields one row,
with NULL ``pos`` and ``rt``, so it counts as a test but adds no sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_samples(tests: DataFrame, keep: list[str] | None = None, outer: bool = True) -> DataFrame:
    """One row per sample (``pos`` 0-based, ``rt``); with ``outer``, one row for an empty test."""
    keep = list(keep) if keep is not None else [c for c in tests.columns if c != "times"]
    gen = F.posexplode_outer("times") if outer else F.posexplode("times")
    return tests.select(*keep, gen.alias("pos", "rt"))


def n_tests() -> Column:
    """Tests counted over exploded rows: each test's first row (or its only row)."""
    return F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0)


def n_samples() -> Column:
    return F.count("rt")


def array_sum(times: Column) -> Column:
    """Sum of an array of doubles (0.0 for an empty array)."""
    return F.aggregate(times, F.lit(0.0), lambda acc, x: acc + x)


def exact_median(col: str = "rt") -> Column:
    """Exact median; the mean of the middle two for an even count.

    ``percentile`` keeps one counter per distinct value and merges partial
    buffers map-side, so a hot group does not need all its rows in one task.
    """
    return F.percentile(F.col(col), F.lit(0.5))


def weighted_median(value: str, weight: str) -> Column:
    """Median of the multiset holding each value ``weight`` times."""
    return F.percentile(F.col(value), F.lit(0.5), F.col(weight))


def mean_or_zero(col: str = "rt") -> Column:
    """Mean, or 0.0 where there is nothing to average."""
    return F.coalesce(F.avg(col), F.lit(0.0))
