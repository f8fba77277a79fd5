"""As-of baselines and change points against loops over each series."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from reflexa.operators.series import change_points, compare_with_latest

from .helpers import approx, tests_df, ts

START = ts("2025-03-01 10:00:00")


def _tests(seed, count=300):
    """Made-up tests; half of them belong to one subject, many share a moment, some have no samples."""
    rng = random.Random(seed)
    rows = []
    for k in range(count):
        subject, level = rng.choice(["hot", "hot", "a", "b", "c"]), 380.0 if 100 < k < 130 else 300.0
        times = [round(rng.gauss(level, 12)) * 1.0 for _ in range(rng.randrange(0, 6))]
        at = START + dt.timedelta(seconds=k // 3 + rng.randrange(3))
        rows.append((k, subject, "x", 40, "Male", at, rng.choice(["PreOperation", "InOperation", "Other"]), times))
    return rows + [(900, "still", "x", 40, "Male", START, "Other", [5.0]), (901, "still", "x", 40, "Male", START, "Other", [5.0])]


def _rows(df):
    return sorted((tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in df.collect()), key=repr)


def _equal(got, want):
    want = sorted((tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in r) for r in want), key=repr)
    return [r[:3] for r in got] == [r[:3] for r in want] and all(approx(a, b, 1e-9) for a, b in zip(got, want))


@pytest.mark.parametrize("slices", [1, 7])
def test_latest_baseline_equals_brute_force(spark, slices):
    rows = _tests(1)
    want = []
    for k, subject, *_, at, phase, times in rows:
        if phase == "InOperation":
            earlier = [(t[5], -t[0], statistics.fmean(t[7])) for t in rows if t[1] == subject and t[6] == "PreOperation" and t[7] and t[5] < at]
            mean = statistics.fmean(times) if times else None
            base = max(earlier, default=None)
            percent = 100 * base[2] / mean if base and mean else None
            want.append((k, subject, at, mean, *((-base[1], base[0], base[2]) if base else (None,) * 3), percent))
    assert _equal(_rows(compare_with_latest(tests_df(spark, rows), slices=slices)), want)


def _episodes(rows, slack, threshold):
    out = []
    for subject, phase in sorted({(r[1], r[6]) for r in rows}):
        series = sorted((r[5], r[0], statistics.median(r[7])) for r in rows if (r[1], r[6]) == (subject, phase) and r[7])
        levels = [x for *_, x in series]
        if len(set(levels)) < 2:
            continue
        usual, spread = statistics.fmean(levels), statistics.pstdev(levels)
        for direction, sign in (("slower", 1), ("faster", -1)):
            total, episode = 0.0, []
            for at, k, x in [*series, (None, None, None)]:
                total = max(0.0, total + sign * (x - usual) / spread - slack) if x is not None else 0.0
                if total > 0:
                    episode.append((at, k, x, total))
                    continue
                if episode and max(e[3] for e in episode) > threshold:
                    detected = next(e[0] for e in episode if e[3] > threshold)
                    out.append((subject, phase, direction, episode[0][1], episode[0][0], detected, at, max(e[3] for e in episode), usual, statistics.fmean(e[2] for e in episode)))
                episode = []
    return out


@pytest.mark.parametrize("slices", [1, 7])
def test_change_points_equal_a_loop(spark, slices):
    rows = _tests(2)
    want = _episodes(rows, 0.5, 3.0)
    assert any(r[0] == "hot" and r[2] == "slower" for r in want)  # the shift that the test puts in
    assert _equal(_rows(change_points(tests_df(spark, rows), 0.5, 3.0, slices)), want)
