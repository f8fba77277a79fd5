"""Connected components of a distributed list of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reflexa.session import fresh_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").where("a <> b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    joined = down.join(least, "a").select(F.explode(F.array("a", "b")).alias("b"), F.col("least").alias("a"))
    return joined.select("a", "b").where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of ``links`` (``a``, ``b``).

    Each round is written to the shared folder, which cuts the lineage. Rounds stop
    when the links no longer change, after about the logarithm of the nodes' number.
    """
    spark = links.sparkSession
    folder, state, step = fresh_dir(spark, "components"), None, 0
    links = links.where("a <> b").select("a", "b")
    while True:
        path = f"{folder}/{step}"
        (_small_star(_large_star(links)) if step else links).write.parquet(path)
        links = spark.read.parquet(path)
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state or not now[0]:
            return links.select(F.col("b").alias("id"), F.col("a").alias("component")).union(links.select("a", "a")).distinct()
        state, step = now, step + 1


def components_within(count: int, row: Callable[[int], np.ndarray]) -> np.ndarray:
    """Component labels of ``count`` items that one task holds; ``row(k)`` tells which items link to item k.

    A row is asked for only while items without one lie in different components, so
    a group around a few hubs takes few rows and yet no link is missed.
    """
    labels, open_ = np.arange(count), np.ones(count, bool)
    draw = np.random.default_rng(count).permutation(count)
    while True:
        waiting = draw[open_[draw]]
        if not len(waiting):
            return labels
        own = labels[waiting]
        others = waiting[own != np.bincount(own).argmax()]
        if not len(others):
            return labels
        open_[others[0]] = False
        linked = np.unique(labels[row(int(others[0]))])
        labels[np.isin(labels, linked)] = linked[0] if len(linked) else others[0]


def in_blocks(members: DataFrame, group: str, size: str, limit: int) -> DataFrame:
    """Spread each group over tasks so that any two of its members meet in one of them.

    A group whose ``size`` is within ``limit`` stays whole. A larger one is dealt to
    blocks of half the limit, and each pair of blocks is a group of its own. The
    column ``meeting`` names the task's group.
    """
    blocks = F.greatest(F.lit(1), F.ceil(F.col(size) * 2 / limit)).cast("int")
    blocks = F.when(F.col(size) <= limit, 1).otherwise(blocks)
    dealt = members.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).where("_blocks = 1 or _other <> _own")
    meeting = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.withColumn("meeting", meeting).drop("_blocks", "_own", "_other")
