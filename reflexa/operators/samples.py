"""Statistics over samples pooled from archived tests.

Samples are the elements of each test's ``times``; tests stored twice give
their samples twice. All statistics run as hash aggregates with partial
aggregation before the shuffle: a subject holding a large share of all tests
reaches the final aggregate as one partial buffer per map task, not as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reflexa.functions.parsing import utc_date
from reflexa.functions.stats import exact_median, explode_samples, mean_or_zero, n_samples, n_tests
from reflexa.functions.text import normalize_space
from reflexa.operators.histogram import is_valid_bin
from reflexa.operators.quantiles import exact_medians, join_on_keys, running_sums

SAMPLE_STATS = ("n_tests", "n_samples", "mean", "variance", "stddev", "median", "min_rt", "max_rt")

_EXPRS = {
    "n_tests": lambda: n_tests(),
    "n_samples": lambda: n_samples(),
    "mean": lambda: F.avg("rt"),
    "mean_or_zero": lambda: mean_or_zero("rt"),
    "variance": lambda: F.var_pop("rt"),
    "stddev": lambda: F.stddev_pop("rt"),
    "median": lambda: exact_median("rt"),
    "min_rt": lambda: F.min("rt"),
    "max_rt": lambda: F.max("rt"),
}


def flatten(tests: DataFrame) -> DataFrame:
    """One row per sample with its 1-based position and the test's context."""
    return tests.select(
        "test_id", "medicalid", "type", "datetime",
        F.posexplode("times").alias("p", "rt"),
    ).select("test_id", (F.col("p") + 1).cast("int").alias("pos"), "medicalid", "type", "datetime", "rt")


def describe(tests: DataFrame, by: Sequence[Column | str] = (),
             stats: Sequence[str] = SAMPLE_STATS, names: dict[str, str] | None = None) -> DataFrame:
    """Pooled sample statistics per group (one global row for ``by=()``).

    ``stats`` picks from n_tests, n_samples, mean, mean_or_zero, variance,
    stddev, median, min_rt and max_rt; ``names`` renames output columns.
    Variance and standard deviation are population figures (divide by n).
    The median comes from ``exact_medians``, which stays exact and
    distributed for groups of any size and any number of distinct values.
    """
    names = names or {}
    by_cols = [F.col(b) if isinstance(b, str) else b for b in by]
    rows = explode_samples(tests.select(*by_cols, "times"), keep=[c for c in tests.select(*by_cols).columns])
    group_names = rows.columns[:-2]
    others = [s for s in stats if s != "median"] or ["n_tests"]
    agg = rows.groupBy(*group_names).agg(*[_EXPRS[s]().alias(f"_s_{s}") for s in others])
    if "median" in stats:
        agg = join_on_keys(agg, exact_medians(rows, "rt", group_names).withColumnRenamed("median", "_s_median"),
                           group_names)
    return agg.select(*group_names, *[F.col(f"_s_{s}").alias(names.get(s, s)) for s in stats])


def by_issue(tests: DataFrame) -> DataFrame:
    """Statistics per operation issue, normalised for case and white space."""
    return describe(tests, by=[normalize_space(F.col("operationissue")).alias("issue")],
                    stats=("n_tests", "n_samples", "mean", "median"))


def by_age_gender(tests: DataFrame, band: int = 10) -> DataFrame:
    """Statistics per gender and age band (``floor(age / band) * band``)."""
    age_band = (F.floor(F.col("age") / band) * band).cast("int").alias("age_band")
    return describe(tests, by=["gender", age_band], stats=("n_tests", "n_samples", "mean", "median"))


def daily_summary(tests: DataFrame) -> DataFrame:
    """Per UTC day and phase: tests, distinct subjects, samples and pooled mean."""
    rows = explode_samples(tests.select(utc_date(F.col("datetime")).alias("day"), "type", "medicalid", "times"))
    return rows.groupBy("day", "type").agg(
        n_tests().alias("n_tests"),
        F.count_distinct("medicalid").alias("n_subjects"),
        n_samples().alias("n_samples"),
        F.avg("rt").alias("mean_rt"))


def to_histogram(tests: DataFrame, width: float = 5.0, prefix: str = "archive-") -> DataFrame:
    """Histograms of archived samples per phase, in the stored histogram layout."""
    rows = tests.select(F.concat(F.lit(prefix), F.col("type")).alias("dataset"), F.explode("times").alias("rt"))
    return (rows.select("dataset", (F.floor(F.col("rt") / width) * width).cast("double").alias("reactiontime"))
            .groupBy("dataset", "reactiontime").agg(F.count(F.lit(1)).alias("usercount")))


def subject_means(tests: DataFrame) -> DataFrame:
    """Pooled sample count and mean per subject, for subjects with samples."""
    rows = tests.select("medicalid", F.explode("times").alias("rt"))
    return rows.groupBy("medicalid").agg(F.count("rt").alias("n_samples"), F.avg("rt").alias("subject_mean"))


def population_rank(tests: DataFrame, bins: DataFrame, population: str) -> DataFrame:
    """Share of a population histogram that reacts faster than each subject's mean.

    NULL for every subject if the histogram has no observations; see ``faster_shares``.
    """
    return faster_shares(subject_means(tests), "subject_mean", bins, population)


def faster_shares(rows: DataFrame, value: str, bins: DataFrame, population: str) -> DataFrame:
    """``rows`` with ``faster_share``: how much of a population histogram lies below ``value``.

    faster_share = (count below the value + half the count equal to it) / total,
    NULL where the value is. Rows and histogram are put in one order, rows ahead
    of histogram counts of an equal time and weighing nothing, so a row's running
    sum is the count strictly below it. The count equal to it comes from an
    equi-join on the time, which matches at most one histogram row.
    """
    pop = (bins.filter((F.col("dataset") == population) & is_valid_bin())
           .groupBy(F.col("reactiontime").alias("_v")).agg(F.sum("usercount").alias("_w")))
    both = (rows.select(F.struct("*").alias("_row"), F.col(value).cast("double").alias("_v"), F.lit(0).alias("_tag"),
                        F.lit(0).cast("bigint").alias("_w"))
            .unionByName(pop.select("_v", F.lit(1).alias("_tag"), "_w"), allowMissingColumns=True))
    below = running_sums(both, ["_v", "_tag"], ["_w"]).filter(F.col("_tag") == 0).drop("_w")
    hit = below.join(pop, "_v", "left")
    share = F.when(F.col("_v").isNotNull() & (F.col("total__w") > 0),
                   (F.col("running__w") + F.coalesce(F.col("_w"), F.lit(0)) / 2.0) / F.col("total__w"))
    return hit.select("_row.*", share.cast("double").alias("faster_share"))
