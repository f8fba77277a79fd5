"""Exact inner-product search and hard negatives against plain Python loops."""

import math

import numpy as np

from reflexa.llm import exact_search as es
from reflexa.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int"


def scaled(row):
    return [math.floor(256 * x) for x in row]


def stored(spark, path, rows, keep=("label",)):
    es.scaled_vectors(spark.createDataFrame(rows, SCHEMA), keep=keep).write.parquet(path)
    return spark.read.parquet(path)


def brute_top(vectors, queries, k):
    out = []
    for q in queries:
        near = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(near[:k], 1)]
    return sorted(out)


def brute_negatives(vectors, labels, anchors, positives=5, negatives=10, window=(30, 90)):
    out = []
    for a in anchors:
        near = sorted((-sum(x * y for x, y in zip(vectors[a], v, strict=True)), i) for i, v in vectors.items() if i != a)
        for p_score, p in [x for x in near if labels[x[1]] == labels[a]][:positives]:
            fits = [(s, i) for s, i in near if labels[i] != labels[a] and window[0] * -p_score <= 100 * -s <= window[1] * -p_score]
            out += [(a, p, rank, i, -p_score, -s) for rank, (s, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def random_rows(count, dimensions, seed):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(count, dimensions)).round(1) / 2  # rounded, so that scores tie
    vectors[count // 2 : count * 3 // 4] = vectors[0]  # and many copies
    return [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]


def test_top_products_equal_brute_force_over_many_tiles(spark, scratch, monkeypatch):
    monkeypatch.setattr(es, "TILE_COMPONENTS", 40)
    monkeypatch.setattr(es, "FAN_IN", 3)
    rows = random_rows(200, 4, 1)
    vectors = stored(spark, f"{scratch}/v", rows)
    got = es.top_products(vectors.drop("label"), vectors.drop("label").where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == brute_top({i: scaled(v) for i, v, _ in rows}, range(0, 200, 10), 5)


def test_hard_negatives_equal_brute_force_over_many_tiles(spark, scratch, monkeypatch):
    monkeypatch.setattr(es, "TILE_COMPONENTS", 160)
    monkeypatch.setattr(es, "FAN_IN", 2)
    rows = random_rows(200, 4, 2)
    vectors = stored(spark, f"{scratch}/v", rows)
    got = hn.hard_negatives(vectors, vectors.where("vec_id % 9 = 0"), positives=3, negatives=4)
    want = brute_negatives({i: scaled(v) for i, v, _ in rows}, {i: x for i, _, x in rows}, range(0, 200, 9), 3, 4)
    assert len(want) > 50
    assert sorted(map(tuple, got.collect())) == want


def test_residue_products_are_exact_up_to_the_limit():
    rng = np.random.default_rng(4)
    for size, dimensions in ((3, 5), (1 << 12, 64), (1 << 20, 3000), (1 << 24, 7)):
        a, b = (rng.integers(-size, size, (6, dimensions)) for _ in range(2))
        b[0] = a[0]
        assert np.array_equal(hn.residue_products(a, b), a @ b.T)


def test_very_long_vectors_are_exact_and_held_at_64_bits():
    a = np.array([[1 << 40, 3], [2, -5], [-(1 << 62), 1]])
    b = np.array([[1 << 10, 1], [1 << 62, 7]])
    want = [[max(-es._LARGEST, min(es._LARGEST, sum(int(x) * int(y) for x, y in zip(p, q, strict=True)))) for q in b] for p in a]
    for multiply in (es.float_products, hn.residue_products):
        assert es.exact_products(a, b, multiply).tolist() == want


def test_odd_vectors(spark, scratch):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [0.5, 0.0], 1), (2, [-0.001, 0.0], 2), (3, None, 1), (4, [math.nan, 1.0], 1), (5, [None, 1.0], 1),
            (6, [math.inf, 0.0], 1), (7, [1.0, 2.0, 3.0], 1), (8, [], 1), (9, [0.8, 0.0], None), (10, [0.4, 0.1], 2), (None, [1.0, 1.0], 1), (11, [1e300, 0.0], 3)]
    vectors = stored(spark, f"{scratch}/v", rows)
    assert {r.vec_id for r in vectors.collect()} == {0, 1, 2, 7, 8, 10, 11}
    got = es.top_products(vectors, vectors).where("query_id in (0, 7, 8)").orderBy("query_id", "rank")
    assert [(r.vec_id, r.score) for r in got.collect()] == [(11, es._LARGEST), (1, 256 * 128), (10, 256 * 102), (2, -256)]
    got = hn.hard_negatives(vectors, vectors.where("vec_id in (0, 2, 7, 8, 11)")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 10, 256 * 128, 256 * 102)]


def test_empty_table(spark, scratch):
    vectors = stored(spark, f"{scratch}/v", [])
    assert es.top_products(vectors, vectors).count() == 0
    assert hn.hard_negatives(vectors, vectors).count() == 0
