"""Aggregates over stored population histograms.

A histogram is a set of bins ``(dataset, reactiontime, usercount)``: the
usercount is how many observations fell on that reaction time. All aggregates
group by ``dataset`` (pass ``by=[]`` for one global histogram) and run as one
hash aggregate with map-side partial aggregation, so a data set of any size
is combined without moving its rows to one task.

Only valid bins take part: a non-null reaction time and a non-null count of at
least 0. Repeated rows are separate bins and count each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

V, W = "reactiontime", "usercount"

# Observations per generated chunk when a histogram is expanded to rows.
EXPAND_CHUNK = 10_000
# Observations that one task generates.
EXPAND_TASK = 2_000_000


def is_valid_bin() -> Column:
    return F.col(V).isNotNull() & F.col(W).isNotNull() & (F.col(W) >= 0)


def valid_bins(bins: DataFrame) -> DataFrame:
    return bins.filter(is_valid_bin())


def _valid(col: Column) -> Column:
    return F.when(is_valid_bin(), col)


def total_count(bins: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Sum of counts (not the number of bins), 0 for a group without valid bins."""
    return bins.groupBy(*by).agg(
        F.coalesce(F.sum(_valid(F.col(W))), F.lit(0)).cast("bigint").alias("total_count"),
        F.count_if(is_valid_bin()).alias("n_bins"),
    )


def rarest_bin(bins: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """The bin with the smallest count; ties go to the largest reaction time."""
    best = F.min(F.struct(F.col(W).alias("w"), (-F.col(V)).alias("neg_v")))
    return (valid_bins(bins).groupBy(*by).agg(best.alias("b"))
            .select(*by, (-F.col("b.neg_v")).alias(V), F.col("b.w").alias(W)))


def modal_bin(bins: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """The bin with the largest count; ties go to the largest reaction time."""
    best = F.max(F.struct(F.col(W).alias("w"), F.col(V).alias("v")))
    return (valid_bins(bins).groupBy(*by).agg(best.alias("b"))
            .select(*by, F.col("b.v").alias(V), F.col("b.w").alias(W)))


def column_max(bins: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Largest reaction time and largest count, taken independently."""
    return valid_bins(bins).groupBy(*by).agg(
        F.max(V).alias("max_reactiontime"), F.max(W).alias("max_usercount"))


def weighted_mean_expr() -> Column:
    return F.try_divide(F.sum(_valid(F.col(V) * F.col(W))), F.sum(_valid(F.col(W))))


def weighted_mean(bins: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Sum of reactiontime * usercount over the sum of counts; NULL for a zero total."""
    return bins.groupBy(*by).agg(
        F.coalesce(F.sum(_valid(F.col(W))), F.lit(0)).cast("bigint").alias("total_count"),
        weighted_mean_expr().alias("weighted_mean"),
    )


def weighted_median_expr() -> Column:
    """Median of the expanded multiset, without expanding it.

    ``percentile`` with a frequency keeps one counter per distinct reaction time,
    so a histogram with billions of observations costs as much as its bins.
    """
    return F.percentile(_valid(F.col(V)), F.lit(0.5), F.coalesce(_valid(F.col(W)), F.lit(0)))


def weighted_median(bins: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Exact median of each histogram as if every observation were listed; any bin order."""
    return bins.groupBy(*by).agg(
        F.coalesce(F.sum(_valid(F.col(W))), F.lit(0)).cast("bigint").alias("total_count"),
        weighted_median_expr().alias("weighted_median"),
    )


# Levels of ``weighted_quantiles`` by default: deciles and quartiles around the median.
QUANTILE_LEVELS = (0.1, 0.25, 0.5, 0.75, 0.9)


def quantile_name(level: float) -> str:
    """Column name of a quantile level: 0.25 -> ``p25``."""
    return f"p{round(level * 100):d}"


def weighted_quantiles(bins: DataFrame, levels: Sequence[float] = QUANTILE_LEVELS,
                       by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Exact quantiles of each histogram's observations, without expanding it.

    As ``percentile`` does, the quantile at level p sits at 0-based position
    p * (n - 1) of the sorted observations, interpolated linearly between the
    two observations around it. NULL for a histogram without observations.
    """
    q = F.percentile(_valid(F.col(V)), F.array(*[F.lit(float(p)) for p in levels]),
                     F.coalesce(_valid(F.col(W)), F.lit(0)))
    agg = bins.groupBy(*by).agg(
        F.coalesce(F.sum(_valid(F.col(W))), F.lit(0)).cast("bigint").alias("total_count"), q.alias("q"))
    return agg.select(*by, "total_count", *[F.col("q")[i].alias(quantile_name(p)) for i, p in enumerate(levels)])


def weighted_terms(bins: DataFrame) -> DataFrame:
    """Each valid bin with its weighted term reactiontime * usercount."""
    return valid_bins(bins).select(
        "dataset", V, W, (F.col(V) * F.col(W)).cast("double").alias("weighted"))


def expand(bins: DataFrame, dataset: str | None = None, chunk: int = EXPAND_CHUNK,
           per_task: int = EXPAND_TASK) -> DataFrame:
    """One row ``(dataset, reactiontime, one=1)`` per observation of a histogram.

    A bin is first cut into chunks of at most ``chunk`` observations and the
    chunks are spread over partitions, so a bin holding billions of
    observations is generated by many tasks, never by one. The number of
    partitions is set from the total count: the chunk rows themselves are so
    small that adaptive execution would merge them into one task.
    """
    b = valid_bins(bins)
    if dataset is not None:
        b = b.filter(F.col("dataset") == dataset)
    b = b.filter(F.col(W) > 0)
    n_chunks = ((F.col(W) + (chunk - 1)) / chunk).cast("bigint")
    chunks = b.select(
        "dataset", V, W,
        F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("chunk"))
    sized = chunks.select(
        "dataset", V, "chunk",
        F.least(F.lit(chunk).cast("bigint"), F.col(W) - F.col("chunk") * chunk).cast("int").alias("n"))
    total = b.agg(F.sum(W)).first()[0] or 0
    spread = sized.repartition(int(total // per_task) + 1, "dataset", V, "chunk")
    return spread.select("dataset", V, F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("one"))


def histogram_stats(bins: DataFrame, by: Sequence[str] = ("dataset",)) -> DataFrame:
    """Weighted mean and weighted median per histogram, in one aggregate."""
    return bins.groupBy(*by).agg(
        weighted_mean_expr().alias("weighted_mean"),
        weighted_median_expr().alias("weighted_median"),
    )


def compare_datasets(bins: DataFrame, reference: str = "population-alltime") -> DataFrame:
    """Every histogram's weighted mean and median next to a reference histogram's.

    The reference statistics are one row (the aggregate is keyed by dataset),
    so the join broadcasts a side whose size is fixed at one row.
    """
    stats = histogram_stats(bins)
    ref = (stats.filter(F.col("dataset") == reference)
           .select(F.col("weighted_mean").alias("ref_mean"),
                   F.col("weighted_median").alias("ref_median"),
                   F.lit(1).alias("_k")))
    return (stats.withColumn("_k", F.lit(1))
            .join(F.broadcast(ref), "_k", "left")
            .select("dataset", "weighted_mean", "weighted_median",
                    (F.col("weighted_mean") - F.col("ref_mean")).alias("mean_diff"),
                    (F.col("weighted_median") - F.col("ref_median")).alias("median_diff")))


def report(bins: DataFrame) -> DataFrame:
    """Total, rarest, modal and maximal bins, weighted mean and median per data set, in one pass.

    ``bins`` may carry rows with a NULL reaction time for data sets that have
    lines but no valid pair; such data sets report a total of 0 and NULL
    statistics, as does any data set whose counts are all zero.
    """
    valid = is_valid_bin()
    total = F.coalesce(F.sum(F.when(valid, F.col(W))), F.lit(0)).cast("bigint")
    rarest = F.min(F.when(valid, F.struct(F.col(W).alias("w"), (-F.col(V)).alias("neg_v"))))
    modal = F.max(F.when(valid, F.struct(F.col(W).alias("w"), F.col(V).alias("v"))))
    agg = bins.groupBy("dataset").agg(
        total.alias("total_count"),
        rarest.alias("r"), modal.alias("m"),
        F.max(F.when(valid, F.col(V))).alias("mx_v"),
        F.max(F.when(valid, F.col(W))).alias("mx_w"),
        weighted_mean_expr().alias("wm"),
        weighted_median_expr().alias("wmed"),
    )

    def stat(c: Column) -> Column:
        return F.when(F.col("total_count") > 0, c)

    return agg.select(
        "dataset", "total_count",
        stat(-F.col("r.neg_v")).alias("rarest_reactiontime"),
        stat(F.col("r.w")).alias("rarest_usercount"),
        stat(F.col("m.v")).alias("modal_reactiontime"),
        stat(F.col("m.w")).alias("modal_usercount"),
        stat(F.col("mx_v")).alias("max_reactiontime"),
        stat(F.col("mx_w")).alias("max_usercount"),
        stat(F.col("wm")).alias("weighted_mean"),
        stat(F.col("wmed")).alias("weighted_median"),
    )


def combine_by_month(bins: DataFrame) -> DataFrame:
    """Sum counts per reaction time over all site files of a month.

    The month is the first seven characters of the file's last path segment,
    and the combined data set is ``sites-<month>``.
    """
    month = F.substring(F.substring_index(F.col("dataset"), "/", -1), 1, 7)
    return (bins.select(F.concat(F.lit("sites-"), month).alias("dataset"), V, W)
            .groupBy("dataset", V).agg(F.sum(W).cast("bigint").alias(W)))


def site_drift(bins: DataFrame, population: DataFrame) -> DataFrame:
    """How far each site's monthly distribution lies from that month's population histogram.

    ``bins`` are valid and named by their file, ``<site>/<month>...``; all files of a site and
    month are pooled. ``distance`` is the largest difference between the two shares of
    observations at or below any reaction time (the Kolmogorov-Smirnov distance), and
    ``median_shift`` the site's weighted median minus the population's. Both are NULL
    if either side has no observations.

    Counts are summed per reaction time before they are put in order, so a site
    costs as much as its distinct times and the population's, however many files it has.
    """
    keys = ["site", "month"]
    named = bins.select(
        F.regexp_extract("dataset", "(?s)^(.*)/[^/]*$", 1).alias("site"), F.substring(F.substring_index("dataset", "/", -1), 1, 7).alias("month"), "dataset", V, W)
    sites = named.groupBy(*keys).agg(F.count_distinct("dataset").alias("n_files"), F.sum(W).alias("total_count"))
    usual = (valid_bins(population).withColumn("month", F.regexp_extract("dataset", "(?s)^population-(.*)$", 1))
             .where(F.col("dataset") == F.concat(F.lit("population-"), F.col("month"))).groupBy("month", V).agg(F.sum(W).alias("usual")))
    both = (named.groupBy(*keys, V).agg(F.sum(W).alias("own")).select(*keys, V, "own", F.lit(0).cast("bigint").alias("usual"))
            .unionByName(sites.select(*keys).join(usual, "month").select(*keys, V, F.lit(0).cast("bigint").alias("own"), "usual")))
    both = both.groupBy(*keys, V).agg(F.sum("own").alias("own"), F.sum("usual").alias("usual"))
    upto, whole = Window.partitionBy(*keys).orderBy(V), Window.partitionBy(*keys)
    shares = [F.try_divide(F.sum(c).over(upto), F.sum(c).over(whole)) for c in ("own", "usual")]
    compared = both.withColumn("gap", F.abs(shares[0] - shares[1])).groupBy(*keys).agg(
        F.max("gap").alias("distance"), (F.percentile(V, F.lit(0.5), F.col("own")) - F.percentile(V, F.lit(0.5), F.col("usual"))).alias("median_shift"))
    return sites.join(compared, keys).select(*keys, "n_files", "total_count", "distance", "median_shift")
