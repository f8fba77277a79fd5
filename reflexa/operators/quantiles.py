"""Exact medians and ordered running sums over groups of any size.

``percentile`` merges one counter per distinct value of a group in one task,
in memory. A group holding a large share of all samples would need all its
values there. Here the samples are first counted per (group, value) by a
distributed aggregate, then a prefix sum over the counts in value order
(``running_sums``, on range-partitioned slices so that no group needs to fit
in one task) shows which value or values stand in the middle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reflexa.session import fresh_dir

_ALL = "_all_rows"


def exact_medians(rows: DataFrame, value: str, by: Sequence[str] = (), slices: int | None = None) -> DataFrame:
    """``(*by, median)`` for every group with at least one non-null ``value``.

    The median is the middle value, or the mean of the middle two for an even
    count. ``slices`` fixes the number of ordered slices; by default adaptive
    execution sizes them.
    """
    keys = list(by) or [_ALL]
    src = rows if by else rows.withColumn(_ALL, F.lit(0))
    counts = src.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = running_sums(counts, [value], ["cnt"], keys, slices)
    pos, n = F.col("running_cnt"), F.col("total_cnt")
    picks = ranked.groupBy(*keys).agg(
        F.min(F.when(pos >= F.floor((n + 1) / 2), F.col(value))).alias("low"),
        F.min(F.when(pos >= F.floor(n / 2) + 1, F.col(value))).alias("high"))
    return picks.select(*by, (F.col("low") + (F.col("high") - F.col("low")) * 0.5).alias("median"))


def running_sums(rows: DataFrame, order: Sequence[str], weights: Sequence[str], keys: Sequence[str] = (),
                 slices: int | None = None) -> DataFrame:
    """Each row with ``running_<w>`` (the sum of weight ``w`` up to and including it in ``order``
    within its ``keys`` group) and ``total_<w>`` of the whole group, for every one of ``weights``.
    """
    return running(rows, order, weights, keys, slices, F.sum, lambda local, before: local + F.coalesce(before, F.lit(0)))


def running_largest(rows: DataFrame, order: Sequence[str], values: Sequence[str], keys: Sequence[str] = (),
                    slices: int | None = None) -> DataFrame:
    """Like ``running_sums``, with the largest value so far in place of the sum; NULL counts for nothing."""
    return running(rows, order, values, keys, slices, F.max, F.greatest)


def running(rows: DataFrame, order: Sequence[str], weights: Sequence[str], keys: Sequence[str], slices: int | None,
            merge: Callable[[str], Column], combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Each row with ``running_<w>``, what ``merge`` makes of the rows up to it, and ``total_<w>`` of its group.

    ``combine`` joins the value within a slice with that of all slices before, which may be NULL.

    Rows tied in ``order`` are summed in any order among themselves. The rows
    are range-partitioned on (keys, order) into slices pinned in a staged
    table: the range bounds are sampled over the whole order, so a large group
    spans several slices. Sums run within each (group, slice); one summary row
    per (group, slice) carries the slice totals into later slices, so no group
    needs to fit in one task. ``slices`` fixes the number of slices; by
    default adaptive execution sizes them.
    """
    spark = rows.sparkSession
    keys = list(keys)
    staged = fresh_dir(spark, "ordered-slices")
    (rows.repartitionByRange(*([slices] if slices else []), *keys, *order)
     .withColumn("_slice", F.spark_partition_id())
     .write.parquet(staged))
    sliced = spark.read.parquet(staged)
    within = (Window.partitionBy(*keys, "_slice").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.select("*", *[merge(w).over(within).alias(f"_local_{w}") for w in weights])
    summary = sliced.groupBy(*keys, "_slice").agg(*[merge(w).alias(f"_sum_{w}") for w in weights])
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *[F.col(k).alias(f"_c_{k}") for k in keys], F.col("_slice").alias("_c_slice"),
        *[merge(f"_sum_{w}").over(earlier).alias(f"_offset_{w}") for w in weights],
        *[merge(f"_sum_{w}").over(Window.partitionBy(*keys)).alias(f"total_{w}") for w in weights])
    on = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys] + [F.col("_slice") == F.col("_c_slice")]
    return local.join(carry, on).select(
        *rows.columns,
        *[combine(F.col(f"_local_{w}"), F.col(f"_offset_{w}")).alias(f"running_{w}") for w in weights],
        *[f"total_{w}" for w in weights])


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal, keeping the left key columns."""
    if not keys:
        return left.withColumn(_ALL, F.lit(0)).join(right.withColumn(_ALL, F.lit(0)), _ALL, how).drop(_ALL)
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    on = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, on, how).drop(*[f"_r_{k}" for k in keys])
