"""Confidence intervals of pooled medians, by drawing subjects anew.

A subject's samples resemble each other, so subjects, not samples, are what chance
deals out. Each replicate draws every subject a Poisson(1) number of times, which
for many subjects equals drawing as many as there are with replacement, and needs no
other subject's draw. The draws are seeded by the subject alone: they are the same in
every task and every run.

The replicates' medians are never listed. A value lies at or above a replicate's median
if more than half of its drawn samples reach no further, so shares of replicates are
sums over subjects, and the wanted percentile is found by narrowing a range of values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reflexa.operators.quantiles import exact_medians, running_sums
from reflexa.session import fresh_dir

REPLICATES = 1000
#: Parts into which one pass over the samples divides the range of values that is left.
STEPS = 128
#: A task hands on its sums once it holds this many phases.
HELD_PHASES = 16


def draws(seed: int, replicates: int) -> np.ndarray:
    """How many times each replicate draws the subject with this seed."""
    return np.random.default_rng(seed).poisson(1.0, replicates)


def _sums(replicates: int, steps: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    width = steps + 2

    def margins(held: dict[str, np.ndarray]) -> Iterator[pd.DataFrame]:
        for phase, sums in held.items():
            reached = sums.reshape(replicates, 2, width).cumsum(axis=2)
            margin = (2 * reached - reached[:, :, -1:]).transpose(1, 2, 0).reshape(2 * width, replicates)
            yield pd.DataFrame({"type": phase, "side": np.repeat([0, 1], width), "step": np.tile(np.arange(width), 2), "margins": list(margin)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for phase, rows in batch.groupby("type"):
                seeds, subject = np.unique(rows["seed"].to_numpy(), return_inverse=True)
                for first in range(0, len(seeds), 1000):
                    part = (subject >= first) & (subject < first + 1000)
                    count = min(1000, len(seeds) - first)
                    cells, weights = (subject[part] - first) * 2 * width, rows["cnt"].to_numpy()[part]
                    samples = sum(np.bincount(cells + side * width + rows[f"step_{side}"].to_numpy()[part], weights, count * 2 * width) for side in (0, 1))
                    drawn = np.stack([draws(int(s), replicates) for s in seeds[first:first + 1000]], axis=1).astype(float)
                    held[phase] = held.get(phase, 0) + drawn @ samples.reshape(count, 2 * width)
            if len(held) > HELD_PHASES:
                yield from margins(held)
                held = {}
        yield from margins(held)

    return run


def median_intervals(tests: DataFrame, level: float = 0.95, replicates: int = REPLICATES, steps: int = STEPS) -> DataFrame:
    """Per phase: subjects and samples, the exact pooled median, and the interval ``lower`` to ``upper``.

    The interval holds the middle ``level`` of the medians that arise when the phase's
    subjects are drawn anew, each with all its samples. Storing every test twice changes
    ``n_samples`` alone. A phase without samples has a NULL median and interval; tests
    without a phase are left out.
    """
    spark = tests.sparkSession
    folder = fresh_dir(spark, "median-intervals")
    phases = tests.where("type IS NOT NULL").select("type").distinct()
    samples = tests.where("type IS NOT NULL").select("type", "medicalid", F.explode("times").alias("rt")).where("rt IS NOT NULL")
    counts = samples.groupBy("type", "medicalid", "rt").agg(F.count("*").alias("cnt"))

    values = counts.select("type", "rt").distinct().withColumn("one", F.lit(1).cast("bigint"))
    running_sums(values, ["rt"], ["one"], ["type"]).select("type", "rt", F.col("running_one").alias("place")).write.parquet(f"{folder}/values")
    values = spark.read.parquet(f"{folder}/values")
    # a subject's rows stay together, but one with many may span several files
    seed = F.xxhash64("medicalid").bitwiseAND((1 << 63) - 1)
    (counts.join(values, ["type", "rt"]).select("type", seed.alias("seed"), "place", "cnt")
     .repartitionByRange("type", "seed", "place").sortWithinPartitions("type", "seed").write.parquet(f"{folder}/samples"))
    placed = spark.read.parquet(f"{folder}/samples")

    # the wanted value of each side lies above place ``low`` and at or below place ``high``
    tail = (1 - level) / 2
    sides = F.explode(F.array(*[F.struct(F.lit(k).alias("side"), F.lit(share).alias("share")) for k, share in enumerate((tail, 1 - tail))]))
    ranges = values.groupBy("type").agg(F.max("place").alias("high")).select("type", sides.alias("s"), F.lit(0).cast("bigint").alias("low"), "high").select("type", "s.*", "low", "high")
    left, turn = values.agg(F.max("place")).first()[0] or 0, 0
    while left > 1:
        ranges = _narrowed(placed, ranges, replicates, steps)
        ranges.write.parquet(f"{folder}/{turn}")
        ranges = spark.read.parquet(f"{folder}/{turn}")
        left, turn = -(-left // steps), turn + 1

    found = ranges.join(values, (ranges["type"] == values["type"]) & (ranges["high"] == values["place"])).select(ranges["type"], "side", "rt")
    ends = found.groupBy("type").agg(*[F.max(F.when(F.col("side") == k, F.col("rt"))).alias(name) for k, name in enumerate(("low_end", "high_end"))])
    sizes = counts.groupBy("type").agg(F.count_distinct("medicalid").alias("n_subjects"), F.sum("cnt").alias("n_samples"))
    none = F.lit(0).cast("bigint")
    # few subjects may leave the median itself outside
    return phases.join(sizes, "type", "left").join(exact_medians(samples, "rt", ["type"]), "type", "left").join(ends, "type", "left").select(
        "type", F.coalesce("n_subjects", none).alias("n_subjects"), F.coalesce("n_samples", none).alias("n_samples"), "median",
        F.least("low_end", "median").alias("lower"), F.greatest("high_end", "median").alias("upper"))


def _narrowed(placed: DataFrame, ranges: DataFrame, replicates: int, steps: int) -> DataFrame:
    """``ranges`` cut to the one of their ``steps`` parts in which the wanted share of replicates is reached."""
    size = F.ceil((F.col("high") - F.col("low")) / steps)
    sized = ranges.withColumn("size", size)
    both = sized.groupBy("type").agg(*[F.max(F.when(F.col("side") == k, F.col(c))).alias(f"{c}_{k}") for k in (0, 1) for c in ("low", "size")])
    step = [F.greatest(F.lit(0), F.least(F.lit(steps + 1), F.ceil((F.col("place") - F.col(f"low_{k}")) / F.col(f"size_{k}")))).cast("int").alias(f"step_{k}") for k in (0, 1)]
    sums = placed.join(both, "type").select("type", "seed", "cnt", *step).mapInPandas(_sums(replicates, steps), "type string, side int, step int, margins array<double>")
    margins = sums.select("type", "side", "step", F.posexplode("margins").alias("replicate", "margin")).groupBy("type", "side", "step", "replicate").agg(F.sum("margin").alias("margin"))
    reached = margins.groupBy("type", "side", "step").agg(F.count_if(F.col("margin") > 0).alias("reached"))
    # the last step holds all samples, so only replicates without any miss it
    drawn = F.max("reached").over(Window.partitionBy("type", "side"))
    enough = reached.withColumn("drawn", drawn).join(sized, ["type", "side"]).where((F.col("step") > 0) & (F.col("reached") >= F.col("share") * F.col("drawn")))
    return enough.groupBy("type", "side", "share", "low", "high", "size").agg(F.min("step").alias("step")).select(
        "type", "side", "share", (F.col("low") + (F.col("step") - 1) * F.col("size")).alias("low"), F.least("high", F.col("low") + F.col("step") * F.col("size")).alias("high"))
