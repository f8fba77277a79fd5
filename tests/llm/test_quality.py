"""Quality: recovered rule accuracies, agreement with held labels, odd texts."""

import numpy as np

from reflexa.llm import quality


def test_estimate_recovers_rules():
    rng = np.random.default_rng(1)
    good = rng.random(40_000) < 0.8
    right = np.array([0.95, 0.9, 0.8, 0.7])
    votes = np.where(rng.random((40_000, 4)) < right, good[:, None], ~good[:, None]).astype(np.int8)
    votes[rng.random(votes.shape) < 0.2] = -1
    patterns, back, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    share, accuracies, posterior = quality.estimate(patterns, counts.astype(float), 300)
    assert abs(share - 0.8) < 0.03
    assert np.allclose(accuracies, right, atol=0.04)
    assert ((posterior[back.ravel()] > 0.5) == good).mean() > 0.95


def test_agrees_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg({"quality": "min"})
    rows = quality.document_quality(spark, folder).join(labels, "doc_id").collect()
    good = [r.kept for r in rows if r[-1] == 1]
    bad = [r.kept for r in rows if r[-1] == 0]
    assert np.mean(good) > 0.97
    assert np.mean(bad) < 0.15


def test_odd_texts(spark):
    texts = [None, "", " \n", "one good word", "%%% $$$ ### " * 2000, "Plain words in a plain sentence, as people write them."]
    documents = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, quality int")
    rows = {r.doc_id: r for r in quality.score(documents, quality.fit(documents)).collect()}
    assert len(rows) == 6 and all(0 <= r.quality <= 1 for r in rows.values())
    assert not any(rows[k].kept for k in (0, 1, 2))
    empty = documents.where("false")
    assert quality.score(empty, quality.fit(empty)).count() == 0


def test_scorer_learns_from_a_share_of_many_copies(spark):
    copies = spark.range(2000).selectExpr("id doc_id", "'a plain line that occurs again and again' text")
    assert quality.fit(copies, 100).weights.any()
