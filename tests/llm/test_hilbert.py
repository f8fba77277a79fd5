"""Hilbert sharding: the curve itself, even shards, gapless slots and small boxes."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest

from reflexa.llm import hilbert


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_neighbours(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    index = hilbert.hilbert_index(points, bits)
    assert sorted(index) == list(range(len(points)))
    path = points[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def check(rows, texts, shards):
    assert Counter(r.doc_id for r in rows) == Counter(d for d, _ in texts)
    counts = Counter(r.shard for r in rows)
    sizes = [counts.get(s, 0) for s in range(shards)]
    assert sum(sizes) == len(rows)
    for s in range(shards):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s]))
    return sizes


def test_corpus_shards(spark, sf001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = hilbert.document_shards(spark, sf001).collect()
    sizes = check(rows, texts, 40)
    assert max(sizes) - min(sizes) <= 1
    order = sorted(rows, key=lambda r: (r.curve, r.doc_id))
    starts = [s * len(rows) // 40 for s in range(41)]
    assert [(r.shard, r.slot) for r in order] == [(s, slot) for s in range(40) for slot in range(starts[s + 1] - starts[s])]
    by_id = dict(texts)
    for r in rows:
        assert (r.size, r.text_crc32) == (len(by_id[r.doc_id].encode()) + 16, zlib.crc32(by_id[r.doc_id].encode()))


def test_shards_prune(spark, sf001, scratch):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    hilbert.write_shards(documents, f"{scratch}/s")
    rows = hilbert.read_shards(spark, f"{scratch}/s", documents).collect()
    langs = {}
    for r in rows:
        langs.setdefault(r.shard, set()).add(r.lang)
    assert np.mean([len(x) for x in langs.values()]) < 2.5


def test_pieces_equal_a_loop_over_cuts():
    rng = np.random.default_rng(3)
    curve, ids = rng.integers(0, 9, 500), rng.integers(-4, 5, 500)
    cuts = sorted(zip(rng.integers(0, 12, 30).tolist(), rng.integers(-4, 5, 30).tolist(), strict=True))
    want = [sum(cut <= point for cut in cuts) for point in zip(curve.tolist(), ids.tolist(), strict=True)]
    assert hilbert.piece_of(curve, ids, *np.array(cuts).T).tolist() == want


def test_one_hot_point_in_pieces(spark, scratch, monkeypatch):
    monkeypatch.setattr(hilbert, "PIECE_BYTES", 200)
    texts = [(i, "same text") for i in range(500)]
    documents = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, source string, size int")
    hilbert.write_shards(documents, f"{scratch}/s", 7)
    sizes = check(hilbert.read_shards(spark, f"{scratch}/s", documents).collect(), texts, 7)
    assert max(sizes) - min(sizes) <= 1


def test_odd_rows(spark, scratch):
    texts = [(None, None), (None, "a"), (3, ""), (3, ""), (-5, "é" * 9999), (1 << 60, "b")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    hilbert.write_shards(documents, f"{scratch}/s", 3)
    check(hilbert.read_shards(spark, f"{scratch}/s", documents).collect(), texts, 3)
    empty = documents.where("false")
    hilbert.write_shards(empty, f"{scratch}/e", 3)
    assert hilbert.read_shards(spark, f"{scratch}/e", empty).count() == 0
