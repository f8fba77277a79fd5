"""Histogram statistics: published golden values, tie and order rules, parsing."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reflexa.operators import histogram as H
from reflexa.operators.ingest import parse_histogram_lines

from .helpers import bins, rows_of

# Bin counts of two published reaction-time histograms (one October and one all-time
# population), for reaction times 100, 105, ..., 500 ms in that order.
OCTOBER_COUNTS = """
338 151 100 149 84 78 68 66 119
197 163 269 417 735 805 1121 1873 2904
4235 5529 7334 9769 12704 18115 21249 26287 31914
39017 40763 46361 50192 53152 56207 55960 57749 56210
55269 53791 50482 46808 43672 40188 37640 34167 30735
29333 25793 24057 21973 20142 18013 17475 16243 15387
13542 12968 12638 11408 11546 9744 9612 8343 7979
7395 7489 7063 6460 5812 5306 5670 4987 4623
5064 4381 4232 4427 3666 3382 3187 3018 970
"""

ALLTIME_COUNTS = """
80201 18455 10217 7781 6355 6026 5986 8963 9925
15298 22586 35473 51445 73139 102246 132269 180255 235619
300522 371517 420460 501366 591397 677830 795365 891100 999298
1119176 1192771 1282757 1317806 1368831 1380123 1353430 1354647 1281001
1224684 1161013 1062865 982801 888019 791501 721401 645532 596883
541740 494679 455769 415787 385232 359904 334012 315589 291507
277109 260117 244639 227225 215775 207686 190340 177611 166198
158994 151706 145786 138129 129380 126695 117398 109515 105343
102115 98027 90377 88823 83287 79512 76634 73088 28522
"""


def _hist(name: str, counts: str) -> list[tuple]:
    values = [int(x) for x in counts.split()]
    return [(name, 100.0 + 5 * i, c) for i, c in enumerate(values)]


def _golden(spark):
    # Stored in descending order on purpose: no statistic may depend on row order.
    rows = _hist("october", OCTOBER_COUNTS) + _hist("alltime", ALLTIME_COUNTS)
    return bins(spark, list(reversed(rows)))


def test_golden_values(spark):
    df = _golden(spark)
    stats = {r["dataset"]: r for r in H.report(df).collect()}
    oct_, all_ = stats["october"], stats["alltime"]
    assert oct_["total_count"] == 1_368_464 and all_["total_count"] == 33_740_585
    assert round(oct_["weighted_mean"], 6) == 297.259022
    assert round(all_["weighted_mean"], 6) == 283.985685
    assert oct_["weighted_median"] == 285.0 and all_["weighted_median"] == 270.0
    assert (oct_["rarest_reactiontime"], oct_["rarest_usercount"]) == (135.0, 66)
    assert (all_["rarest_reactiontime"], all_["rarest_usercount"]) == (130.0, 5986)
    assert (oct_["modal_reactiontime"], oct_["modal_usercount"]) == (270.0, 57749)
    assert (all_["modal_reactiontime"], all_["modal_usercount"]) == (260.0, 1380123)
    assert (oct_["max_reactiontime"], oct_["max_usercount"]) == (500.0, 57749)
    terms = {r["dataset"]: r["s"] for r in H.weighted_terms(df).groupBy("dataset").agg(F.sum("weighted").alias("s")).collect()}
    assert terms == {"october": 406_788_270.0, "alltime": 9_581_843_150.0}


def test_expansion_matches_weighted_statistics(spark):
    df = _golden(spark)
    rows = H.expand(df, "october", chunk=1000)
    got = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("reactiontime").alias("m"),
                   F.median("reactiontime").alias("med")).collect()[0]
    assert got["n"] == 1_368_464
    assert round(got["m"], 6) == 297.259022 and got["med"] == 285.0


def test_ties_go_to_largest_reaction_time(spark):
    df = bins(spark, [("d", 300.0, 5), ("d", 100.0, 1), ("d", 400.0, 5), ("d", 200.0, 1)])
    assert rows_of(H.rarest_bin(df)) == [("d", 200.0, 1)]
    assert rows_of(H.modal_bin(df)) == [("d", 400.0, 5)]


def test_column_max_is_taken_per_column(spark):
    df = bins(spark, [("d", 100.0, 9), ("d", 200.0, 1)])
    assert rows_of(H.column_max(df)) == [("d", 200.0, 9)]


def test_median_ignores_order_and_zero_counts(spark):
    df = bins(spark, [("d", 300.0, 2), ("d", 100.0, 1), ("d", 200.0, 1), ("d", 210.0, 0)])
    assert rows_of(H.weighted_median(df)) == [("d", 4, 250.0)]


def test_counts_beyond_32_bits(spark):
    df = bins(spark, [("d", 100.0, 2_000_000_000), ("d", 200.0, 2_000_000_000)])
    assert rows_of(H.weighted_median(df)) == [("d", 4_000_000_000, 150.0)]


def test_invalid_bins_and_empty_datasets(spark):
    # Odd rows: NULL value, NULL count, negative count, a data set with only invalid rows.
    df = bins(spark, [("d", None, 3), ("d", 100.0, None), ("d", 100.0, -2), ("d", 150.0, 4),
                      ("d", 150.0, 4), ("empty", 120.0, -1), ("zero", 120.0, 0)])
    totals = {r[0]: (r[1], r[2]) for r in rows_of(H.total_count(df))}
    assert totals == {"d": (8, 2), "empty": (0, 0), "zero": (0, 1)}
    means = {r[0]: r[2] for r in rows_of(H.weighted_mean(df))}
    assert means == {"d": 150.0, "empty": None, "zero": None}
    assert {r[0] for r in rows_of(H.rarest_bin(df))} == {"d", "zero"}
    rep = {r["dataset"]: r for r in H.report(df).collect()}
    assert rep["zero"]["total_count"] == 0 and rep["zero"]["rarest_reactiontime"] is None


def test_compare_with_reference(spark):
    df = bins(spark, [("ref", 100.0, 1), ("ref", 300.0, 1), ("a", 250.0, 2), ("none", 1.0, -1)])
    got = {r[0]: r[1:] for r in rows_of(H.compare_datasets(df, "ref"))}
    assert got["ref"] == (200.0, 200.0, 0.0, 0.0)
    assert got["a"] == (250.0, 250.0, 50.0, 50.0)
    assert got["none"] == (None, None, None, None)


def _lines(spark, texts):
    return spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "dataset string, line_no int, line string")


def test_bad_pair_rejects_only_itself(spark):
    good, rejects = parse_histogram_lines(_lines(spark, [
        '[[100.0,3],[105.0,"x"],[110.0,2]]',
        '[[100.0,3],7,[110.0,2]]',
    ]))
    assert rows_of(good.select("line_no", "pos", "reactiontime", "usercount")) == [
        (1, 1, 100.0, 3), (1, 3, 110.0, 2), (2, 1, 100.0, 3), (2, 3, 110.0, 2)]
    assert rows_of(rejects.select("line_no", "pos")) == [(1, 2), (2, 2)]


def test_unreadable_lines_and_bad_counts(spark):
    good, rejects = parse_histogram_lines(_lines(spark, [
        '[[100.0,3],[105', '[[100.0]]', '[[100.0,3.5]]', '', '   ', '[[1,2]] trailing', '[["NaN",3]]', '[[1,-3]]',
    ]))
    assert good.count() == 0
    assert rejects.count() == 8
    assert rejects.filter(F.col("reason").isNull() | F.col("raw").isNull()).count() == 0


def test_quoted_numbers_and_extra_elements(spark):
    good, rejects = parse_histogram_lines(_lines(spark, ['  [["105.0","7",9], [110, 0]]  ', '[]']))
    assert rows_of(good.select("reactiontime", "usercount")) == [(105.0, 7), (110.0, 0)]
    assert rejects.count() == 0


def test_sites_combine_by_month(spark):
    b = bins(spark, [("histograms/site-1/2025-03-00001.json", 100.0, 2),
                     ("histograms/site-2/2025-03-00002.json", 100.0, 3),
                     ("histograms/site-2/2025-04-00003.json", 100.0, 0)])
    assert rows_of(H.combine_by_month(b)) == [("sites-2025-03", 100.0, 5), ("sites-2025-04", 100.0, 0)]


def test_load_replaces_only_the_loaded_data_sets(spark, scratch):
    from reflexa.sources.sinks import load_histograms, read_histograms

    table = f"{scratch}/histograms"
    first = bins(spark, [("x", 100.0, 1), ("x", 100.0, 1), ("y", 200.0, 2)])
    load_histograms(first, table)
    second = bins(spark, [("y", 300.0, 3), ("z", 400.0, 4)])
    load_histograms(second, table)
    want = [("x", 100.0, 1), ("x", 100.0, 1), ("y", 300.0, 3), ("z", 400.0, 4)]
    assert rows_of(read_histograms(spark, table)) == want
    load_histograms(second, table)
    assert rows_of(read_histograms(spark, table)) == want


def test_weighted_quantiles_equal_quantiles_of_the_expanded_histogram(spark):
    # Odd rows: a repeated reaction time, a zero count, an invalid bin, and a set with no observations.
    rows = [("a", 300.0, 3), ("a", 100.0, 1), ("a", 200.0, 0), ("a", 300.0, 2), ("a", 250.0, 4),
            ("a", None, 9), ("b", 50.0, 0)]

    def brute(values, p):
        xs = sorted(values)
        pos = p * (len(xs) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return xs[lo] if lo == hi else (hi - pos) * xs[lo] + (pos - lo) * xs[hi]

    expanded = [v for d, v, w in rows if d == "a" and v is not None for _ in range(w)]
    got = {r["dataset"]: r for r in H.weighted_quantiles(bins(spark, rows)).collect()}
    assert got["a"]["total_count"] == 10
    for p in H.QUANTILE_LEVELS:
        assert math.isclose(got["a"][H.quantile_name(p)], brute(expanded, p), rel_tol=1e-12), p
    assert got["b"]["total_count"] == 0 and got["b"]["p50"] is None


def test_expanded_rows_are_spread_over_tasks(spark):
    rows = H.expand(bins(spark, [("a", 250.0, 40_000)]), chunk=100, per_task=5_000)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and len(sizes) > 4 and max(sizes) < 20_000


def test_a_reload_with_rejects_only_empties_its_data_set(spark, scratch):
    from reflexa.plans.histogram_jobs import histogram_load
    from reflexa.schemas import HISTOGRAM_LINE_SCHEMA
    for step, first in enumerate(["[[200, 3], [210, 4]]", '[[200, "x"]]', "[]"]):
        lines = [("a.json", 1, first), ("b.json" if step == 0 else "c.json", 1, "[[300, 1]]")]
        spark.createDataFrame(lines, HISTOGRAM_LINE_SCHEMA).write.parquet(f"{scratch}/{step}/histogram_lines.parquet")
        got = rows_of(histogram_load(spark, f"{scratch}/{step}", table=f"{scratch}/store"))
        want = [("a.json", 200.0, 3), ("a.json", 210.0, 4), ("b.json", 300.0, 1)] if step == 0 else [("b.json", 300.0, 1), ("c.json", 300.0, 1)]
        assert got == want


def test_site_drift_by_hand(spark, scratch):
    from reflexa.operators.histogram import site_drift
    own = [("s/1/2025-03-a.json", 100.0, 1), ("s/1/2025-03-b.json", 300.0, 3), ("2025-04-a.json", 100.0, 1), ("s/2/2025-03.json", 200.0, 0)]
    usual = [("population-2025-03", 100.0, 2), ("population-2025-03", 200.0, 1), ("population-2025-03", 200.0, 1), ("population-2025-03", None, 9), ("other", 1.0, 1)]
    got = rows_of(site_drift(bins(spark, own), bins(spark, usual)))
    # at 200 ms, 1 of 4 against 4 of 4; medians 300 and 150
    assert got == [("", "2025-04", 1, 1, None, None), ("s/1", "2025-03", 2, 4, 0.75, 150.0), ("s/2", "2025-03", 1, 0, None, None)]
    doubled = site_drift(bins(spark, [(d, t, 2 * n) for d, t, n in own]), bins(spark, usual))
    assert [r[4:] for r in rows_of(doubled)] == [r[4:] for r in got]


def test_site_drift_reads_files_from_disk(spark, sf0001, scratch):
    import os

    from reflexa.plans import histogram_jobs as HJ
    from reflexa.sources.readers import histogram_files, stored_histogram_files
    from reflexa.sources.sinks import write_histogram_files
    lines = HJ.histogram_scan(spark, sf0001)
    write_histogram_files(lines, f"{scratch}/laid-out")
    assert rows_of(stored_histogram_files(spark, f"{scratch}/laid-out").select("dataset", "line_no")) == rows_of(lines.select("dataset", "line_no"))
    texts = {}
    for r in lines.orderBy("dataset", "line_no").collect():
        texts.setdefault(r.dataset, []).append(r.line or "")
    texts["odd name+1%/2025-03 é.json"] = ["[[200, 3]]", "[[210, 1]]"]
    for name, own in texts.items():
        os.makedirs(os.path.dirname(f"{scratch}/files/{name}"), exist_ok=True)
        with open(f"{scratch}/files/{name}", "w") as out:
            out.write("\n".join(own) + "\n")
    assert {r.dataset for r in histogram_files(spark, f"{scratch}/files").collect()} == set(texts)
    got = rows_of(HJ.site_drift_report(spark, sf0001, files=f"{scratch}/files"))
    assert [r for r in got if r[0] != "odd name+1%"] == rows_of(HJ.site_drift_report(spark, sf0001))
    assert [r[:4] for r in got if r[0] == "odd name+1%"] == [("odd name+1%", "2025-03", 1, 4)]
