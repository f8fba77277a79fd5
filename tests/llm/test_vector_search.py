"""Approximate neighbours against brute force."""

import math

import numpy as np

from reflexa.llm import vector_search as vs


def brute(ids, vectors, queries, k):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = units @ units[list(ids).index(q)]
        ranked = sorted((-round(float(s), 12), int(i)) for i, s in zip(ids, scores) if i != q)
        out[q] = [i for _, i in ranked[:k]]
    return out


def found(result):
    out = {}
    for r in result.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_the_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    ids, vectors = table["vec_id"].to_numpy(), np.array(table["embedding"].tolist(), float)
    want = brute(ids, vectors, [i for i in ids.tolist() if i % 50 == 0], 5)
    got = found(vs.embedding_neighbours(spark, sf001))
    assert got.keys() == want.keys()
    assert all(len(x) == 5 for x in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= 0.9


def test_odd_vectors_and_ties(spark, scratch):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [5.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [math.nan, 1.0]),
            (7, [None, 1.0]), (8, [math.inf, 0.0]), (9, []), (10, [1.0, 2.0, 3.0])]
    vs.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).write.parquet(f"{scratch}/v")
    stored = spark.read.parquet(f"{scratch}/v")
    assert found(vs.nearest_neighbours(stored, stored)) == {0: [1, 2, 3], 1: [0, 2, 3], 2: [0, 1, 3], 3: [0, 1, 2]}


def test_many_copies_are_sliced(spark, scratch, monkeypatch):
    monkeypatch.setattr(vs, "SLICE_ROWS", 50)
    vectors = np.random.default_rng(3).normal(size=(400, 8))
    vectors[:250] = vectors[0]
    vs.usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).write.parquet(f"{scratch}/v")
    stored = spark.read.parquet(f"{scratch}/v")
    got = found(vs.nearest_neighbours(stored, stored))
    assert got[0] == [1, 2, 3, 4, 5] and got[7] == [0, 1, 2, 3, 4]
    want = brute(range(400), vectors, range(400), 5)
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= 0.9


def test_isolated_vectors_among_near_copies(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 16))
    vectors[600:] = vectors[rng.integers(0, 4, 3400)] + rng.normal(size=(3400, 16)) * 1e-3
    vs.usable_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")).write.parquet(f"{scratch}/v")
    stored = spark.read.parquet(f"{scratch}/v")
    isolated = range(4, 204)
    got = found(vs.nearest_neighbours(stored, stored.where("vec_id between 4 and 203")))
    want = brute(range(4000), vectors, isolated, 5)
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in isolated]) >= 0.9


def test_empty_table(spark, scratch):
    vs.usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).write.parquet(f"{scratch}/v")
    stored = spark.read.parquet(f"{scratch}/v")
    assert vs.nearest_neighbours(stored, stored).count() == 0
