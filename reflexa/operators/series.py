"""Each subject's tests as a series in time: as-of baselines and lasting shifts.

Series are put in order in range-partitioned slices (see ``quantiles.running``), so
a subject who holds much of the archive is spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reflexa.functions.stats import array_sum
from reflexa.operators.quantiles import running_largest, running_sums
from reflexa.schemas import IN_OPERATION, PRE_OPERATION


def _own_mean() -> Column:
    return F.try_divide(array_sum(F.col("times")), F.size("times"))


def _own_median() -> Column:
    times, n = F.array_sort("times"), F.size("times")
    low, high = (F.get(times, F.floor((n + k) / 2).cast("int")) for k in (-1, 0))
    return low + (high - low) * 0.5


def compare_with_latest(tests: DataFrame, baseline_phase: str = PRE_OPERATION, test_phase: str = IN_OPERATION,
                        slices: int | None = None) -> DataFrame:
    """Every test of ``test_phase`` beside the subject's latest ``baseline_phase`` test before it.

    Only baseline tests with samples count; of several at the latest moment, the one with the
    smallest id. ``percent_of_baseline`` under 100 means slower. The baseline's columns are
    NULL for a test without an earlier one.
    """
    own = tests.select("medicalid", "type", "test_id", F.unix_micros("datetime").alias("at"), _own_mean().alias("test_mean"))
    latest = F.struct("at", (-F.col("test_id")).alias("id"), F.col("test_mean").alias("mean"))
    # at one moment, tests stand before baselines, which only count for later tests
    current = own.where(F.col("type") == test_phase).select("medicalid", "at", F.lit(0).alias("kind"), "test_id", "test_mean", F.lit(None).cast("struct<at:bigint,id:bigint,mean:double>").alias("latest"))
    earlier = own.where((F.col("type") == baseline_phase) & F.col("test_mean").isNotNull()).select("medicalid", "at", F.lit(1).alias("kind"), "test_id", "test_mean", latest.alias("latest"))
    found = running_largest(current.unionByName(earlier), ["at", "kind"], ["latest"], ["medicalid"], slices).where("kind = 0")
    mean = F.col("running_latest.mean")
    return found.select(
        "test_id", "medicalid", F.timestamp_micros("at").alias("datetime"), "test_mean", (-F.col("running_latest.id")).alias("preop_test_id"),
        F.timestamp_micros("running_latest.at").alias("preop_at"), mean.alias("preop_mean"), F.try_divide(100.0 * mean, F.col("test_mean")).alias("percent_of_baseline"))


def change_points(tests: DataFrame, slack: float = 0.5, threshold: float = 5.0, slices: int | None = None) -> DataFrame:
    """When a subject's level shifted for a while, by a cumulative sum of deviations per phase.

    The deviation of a test is its median's distance from the mean of the series, in standard
    deviations. Deviations above ``slack`` add up, those below use the sum up, and it never falls under 0. A
    stretch of tests with a sum above 0 is reported if the sum passes ``threshold``; once for
    slower and once for faster reactions.

    The sum up to a test is the running total of ``deviation - slack`` less the smallest total so
    far, so it comes from two passes over ordered slices instead of a loop over each series.
    """
    keys = ["medicalid", "type"]
    points = tests.where(F.size("times") > 0).select(*keys, "test_id", F.unix_micros("datetime").alias("at"), _own_median().alias("x"))
    usual = points.groupBy(*keys).agg(F.avg("x").alias("usual_rt"), F.stddev_pop("x").alias("s"), (F.min("x") < F.max("x")).alias("varies")).where("varies")
    directions = F.explode(F.array(*[F.struct(F.lit(name).alias("direction"), F.lit(sign).alias("sign")) for name, sign in (("slower", 1.0), ("faster", -1.0))]))
    steps = points.join(usual, keys).select("*", directions.alias("d")).select(
        *keys, F.col("d.direction").alias("direction"), "at", "test_id", "x", "usual_rt", (F.col("d.sign") * (F.col("x") - F.col("usual_rt")) / F.col("s") - slack).alias("step"))
    series, order = [*keys, "direction"], ["at", "test_id"]
    kept = [*series, *order, "x", "usual_rt"]
    totals = running_sums(steps, order, ["step"], series, slices).select(*kept, "running_step", (-F.col("running_step")).alias("fallen"))
    sums = running_largest(totals, order, ["fallen"], series, slices).select(
        *kept, (F.col("running_step") + F.greatest(F.lit(0.0), F.col("running_fallen"))).alias("sum"))
    numbered = running_sums(sums.withColumn("rests", (F.col("sum") <= 0).cast("bigint")), order, ["rests"], series, slices)
    # a test at rest ends the stretch before it
    stretch = F.explode(F.when(F.col("sum") > 0, F.array("running_rests")).otherwise(F.array(F.col("running_rests") - 1)))
    rising = F.col("sum") > 0
    found = numbered.select(*kept, "sum", stretch.alias("stretch")).groupBy(*series, "stretch").agg(
        F.min(F.when(rising, F.struct("at", "test_id"))).alias("first"), F.min(F.when(F.col("sum") > threshold, F.col("at"))).alias("detected"),
        F.min(F.when(~rising, F.col("at"))).alias("ended"), F.max("sum").alias("peak"), F.first("usual_rt").alias("usual_rt"), F.avg(F.when(rising, F.col("x"))).alias("episode_rt"))
    return found.where(F.col("peak") > threshold).select(
        *series, F.col("first.test_id").alias("first_test_id"), F.timestamp_micros("first.at").alias("started_at"),
        F.timestamp_micros("detected").alias("detected_at"), F.timestamp_micros("ended").alias("ended_at"), "peak", "usual_rt", "episode_rt")
