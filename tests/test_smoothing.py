"""Time-decayed means against a loop over all earlier windows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from reflexa.operators.smoothing import mean_errors, smoothed_means

from .helpers import approx, ts


@pytest.mark.parametrize("slices", [1, 5])
def test_equals_a_loop_over_gaps_of_any_length(spark, slices):
    rng, at, rows = random.Random(slices), ts("2025-03-01 00:00:00"), []
    for _ in range(60):
        at += dt.timedelta(seconds=rng.choice([10, 10, 10, 50, 3000, 4990, 20000, 900000]))
        mean = rng.uniform(200, 400)
        rows.append((at, rng.randrange(1, 50), mean, mean + 1))
    schema = "window_start timestamp, n_samples long, mean_rt double, prediction double"
    found = smoothed_means(spark.createDataFrame(rows, schema), 10.0, slices)
    got = found.orderBy("window_start").collect()
    assert (got[0].smoothed, got[0].blended) == (None, None)
    for k in range(1, len(rows)):
        # seen from the latest earlier window, so that nothing vanishes
        weights = [n * 0.5 ** min(1070, (rows[k - 1][0] - t).total_seconds() / 10) for t, n, *_ in rows[:k]]
        want = sum(w * r[2] for w, r in zip(weights, rows)) / sum(weights)
        assert approx(got[k].smoothed, want, 1e-9) and got[k].blended == rows[k - 1][3]
    errors = mean_errors(found).first()
    assert approx(errors.blended_error, sum(abs(a[3] - b[2]) for a, b in zip(rows, rows[1:])) / (len(rows) - 1))
