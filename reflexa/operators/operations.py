"""How single operations change their subjects' reaction times.

The input holds tests that name the operation they belong to. An operation is
one ``(operation_id, medicalid)``; tests without an operation id are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reflexa.functions.stats import array_sum
from reflexa.functions.text import normalize_space
from reflexa.schemas import IN_OPERATION, POST_OPERATION, PRE_OPERATION

MICROS_PER_HOUR = 3_600_000_000


def test_trend(tests: DataFrame) -> DataFrame:
    """Least-squares slope of test means over test time, in ms per hour, per subject, operation and phase.

    Every test with samples is one point. Times are taken from the group's first
    test, as hours since the epoch would leave few digits for the differences.
    The slope is NULL when all points share one time.
    """
    keys = ["medicalid", "operation_id", "type"]
    points = tests.filter(F.col("operation_id").isNotNull()).select(
        *keys, F.unix_micros("datetime").alias("at"), F.try_divide(array_sum(F.col("times")), F.size("times")).alias("y"))
    first = points.groupBy(*keys).agg(F.min("at").alias("first"))
    hours = F.when(F.col("y").isNotNull(), (F.col("at") - F.col("first")) / F.lit(MICROS_PER_HOUR))
    return (points.join(first, keys).withColumn("x", hours).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_tests"), F.count("y").alias("n_fitted"),
        F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")).alias("slope")))


def effect_by_issue(tests: DataFrame) -> DataFrame:
    """Per operation issue: how much operations slow their subjects against their own baselines.

    An operation's difference is its in-operation mean minus its pre-operation
    mean. ``t_value`` tells how clearly the mean difference stands out from
    chance. An operation's issue is its commonest text, normalised for case and
    white space; the smallest text wins a tie.
    """
    pre, cur = F.col("type") == PRE_OPERATION, F.col("type") == IN_OPERATION
    total, n = array_sum(F.col("times")), F.size("times")
    per_text = (tests.filter(F.col("operation_id").isNotNull())
                .groupBy("operation_id", "medicalid", normalize_space(F.col("operationissue")).alias("text"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(pre, total)).alias("pre_s"), F.sum(F.when(pre, n)).alias("pre_n"),
                     F.sum(F.when(cur, total)).alias("cur_s"), F.sum(F.when(cur, n)).alias("cur_n")))
    named = F.when(F.col("text") != "", F.struct((-F.col("n")).alias("rank"), "text"))
    diffs = (per_text.groupBy("operation_id", "medicalid")
             .agg(F.min(named)["text"].alias("issue"),
                  (F.try_divide(F.sum("cur_s"), F.sum("cur_n")) - F.try_divide(F.sum("pre_s"), F.sum("pre_n"))).alias("diff"))
             .filter(F.col("diff").isNotNull()))
    stats = diffs.groupBy("issue").agg(
        F.count(F.lit(1)).alias("n_operations"), F.avg("diff").alias("mean_diff"), F.stddev_samp("diff").alias("sd_diff"),
        (F.min("diff") < F.max("diff")).alias("differ"))
    t_value = F.when(F.col("differ"), F.try_divide(F.col("mean_diff"), F.col("sd_diff") / F.sqrt("n_operations")))
    return stats.select("issue", "n_operations", "mean_diff", "sd_diff", t_value.alias("t_value"))


def operation_report(tests: DataFrame) -> DataFrame:
    """Per operation: its speed against its own baseline, its slowest moment, and when the subject had recovered.

    ``percent`` is the pre-operation mean as a percentage of the in-operation mean;
    under 100 means slower. The slowest moment is the in-operation test with the largest
    mean, the earliest on ties. The subject has recovered with the first
    post-operation test whose mean is no larger than the pre-operation mean.
    """
    keys = ["operation_id", "medicalid"]
    phases = {"preop": PRE_OPERATION, "inop": IN_OPERATION, "postop": POST_OPERATION}
    total, n = array_sum(F.col("times")), F.size("times")
    booked = tests.filter(F.col("operation_id").isNotNull() & F.col("type").isin(*phases.values())).select(
        *keys, "type", F.unix_micros("datetime").alias("at"), total.alias("total"), n.alias("n"), F.try_divide(total, n).alias("own_mean"))

    def pooled(phase: str) -> Column:
        return F.try_divide(F.sum(F.when(F.col("type") == phase, F.col("total"))), F.sum(F.when(F.col("type") == phase, F.col("n"))))

    slow = F.when((F.col("type") == IN_OPERATION) & F.col("own_mean").isNotNull(), F.struct("own_mean", (-F.col("at")).alias("at")))
    summary = booked.groupBy(*keys).agg(
        *[F.count_if(F.col("type") == phase).alias(f"n_{name}_tests") for name, phase in phases.items()],
        pooled(PRE_OPERATION).alias("preop_mean"), pooled(IN_OPERATION).alias("inop_mean"), F.max(slow).alias("slowest"))
    recovered = (booked.filter(F.col("type") == POST_OPERATION).join(summary.select(*keys, "preop_mean"), keys)
                 .filter(F.col("own_mean") <= F.col("preop_mean")).groupBy(*keys).agg(F.min("at").alias("recovered")))
    return summary.join(recovered, keys, "left").select(
        *keys, *[f"n_{name}_tests" for name in phases], "preop_mean", "inop_mean",
        F.try_divide(100 * F.col("preop_mean"), F.col("inop_mean")).alias("percent"), F.col("slowest.own_mean").alias("slowest_mean"),
        F.timestamp_micros(-F.col("slowest.at")).alias("slowest_at"), F.timestamp_micros("recovered").alias("recovered_at"))


def booked_on_several_subjects(tests: DataFrame) -> DataFrame:
    """Operations whose tests name more than one subject, with the number of tests of each."""
    per_subject = tests.filter(F.col("operation_id").isNotNull()).groupBy("operation_id", "medicalid").agg(F.count(F.lit(1)).alias("n_tests"))
    several = per_subject.groupBy("operation_id").agg(F.count(F.lit(1)).alias("n_subjects")).filter("n_subjects > 1")
    return per_subject.join(several, "operation_id").select("operation_id", "n_subjects", "medicalid", "n_tests")
