"""Predictions from all earlier samples, of which recent ones weigh more."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reflexa.operators.quantiles import running_largest, running_sums

# Weights double with every half-life. They are taken from the start of a block, so that they stay in the range of a double.
HALF_LIVES_PER_BLOCK = 500


def smoothed_means(windows: DataFrame, half_life_seconds: float, slices: int | None = None) -> DataFrame:
    """For each window, the weighted mean of all samples in earlier ones, and the ``prediction`` made in the latest of them.

    ``windows`` has ``window_start``, ``n_samples`` (1 at least), ``mean_rt`` and ``prediction``. A sample loses half its weight
    every ``half_life_seconds``. Adds ``smoothed`` and ``blended``; both are NULL in the first window.

    A weight that decays is a constant factor between two times, so the weighted sums are
    running sums over ordered slices of the archive. Samples of the two blocks before a
    window's own are carried into it; older ones weigh less than a double can tell.
    """
    micros = half_life_seconds * 1e6
    at = F.unix_micros("window_start")
    block = F.floor(at / (micros * HALF_LIVES_PER_BLOCK))
    weight = F.pow(F.lit(2.0), at / micros - block * HALF_LIVES_PER_BLOCK) * F.col("n_samples")
    timed = windows.select("*", at.alias("at"), block.alias("block"), weight.alias("weight"))
    # each window asks first and then counts for those after it
    counts = timed.select("block", "at", F.lit(1).alias("kind"), "weight", (F.col("weight") * F.col("mean_rt")).alias("weighted"), F.struct("at", "prediction").alias("latest"))
    asks = timed.select("block", "at", F.lit(0).alias("kind"), F.lit(0.0).alias("weight"), F.lit(0.0).alias("weighted"), "window_start", "n_samples", "mean_rt")
    rows = asks.unionByName(counts, allowMissingColumns=True)
    summed = running_sums(rows, ["at", "kind"], ["weight", "weighted"], ["block"], slices).drop("total_weight", "total_weighted")
    found = running_largest(summed, ["at", "kind"], ["latest"], (), slices).where("kind = 0")

    # one row for each block with samples; what it and the one before it hold, as seen from its own start
    blocks, order = counts.groupBy("block").agg(F.sum("weight").alias("w"), F.sum("weighted").alias("v")), Window.orderBy("block")
    fade = F.pow(F.lit(2.0), (F.lag("block").over(order) - F.col("block")) * float(HALF_LIVES_PER_BLOCK))
    held = blocks.select("block", *[(F.col(c) + F.coalesce(F.lag(c).over(order) * fade, F.lit(0.0))).alias(c) for c in ("w", "v")])
    carried = held.select("block", *[F.lag(c).over(order).alias(f"before_{c}") for c in ("block", "w", "v")])
    gap = F.pow(F.lit(2.0), (F.col("before_block") - F.col("block")) * float(HALF_LIVES_PER_BLOCK))

    def total(own: str, before: str):
        # the first window of a block has only the carried samples, whose common factor does not matter
        return F.when(F.col("running_weight") > 0, F.col(own) + F.coalesce(F.col(before) * gap, F.lit(0.0))).otherwise(F.col(before))

    return found.join(carried, "block").select(
        "window_start", "n_samples", "mean_rt", F.try_divide(total("running_weighted", "before_v"), total("running_weight", "before_w")).alias("smoothed"),
        F.col("running_latest.prediction").alias("blended"))


def mean_errors(predicted: DataFrame) -> DataFrame:
    """The mean absolute error of both predictions, over the windows that have them."""
    return predicted.agg(*[F.avg(F.abs(F.col(c) - F.col("mean_rt"))).alias(f"{c}_error") for c in ("smoothed", "blended")])
