"""Benchmark passages: the index against plain search, whole results against brute force."""

import hashlib
import pickle
import re

import numpy as np
import pytest

from reflexa.llm import decontaminate
from reflexa.llm.fm_index import FMIndex
from reflexa.llm.text_arrays import without_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(texts, items):
    phrases = {}
    for name, text in items:
        w = words(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            phrases.setdefault(n, {}).setdefault(tuple(w[k : k + n]), set()).add(str(name))
    out = {}
    for doc_id, text in texts:
        w, found = words(text), set()
        hit = [False] * len(w)
        for n, known in phrases.items():
            for k in range(len(w) - n + 1):
                if names := known.get(tuple(w[k : k + n])):
                    found |= names
                    hit[k : k + n] = [True] * n
        out[doc_id] = (len(w), sum(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), any(hit))
    return out


@pytest.mark.parametrize("size", [5, 60, 3000])
def test_index_locates_all(size):
    rng = np.random.default_rng(size)
    symbols = rng.integers(0, 4, size)
    symbols[-1] = 0
    index = FMIndex(symbols)
    for length in (1, 2, 4):
        phrases = np.array(np.meshgrid(*[[1, 2, 3, 9]] * length)).reshape(length, -1).T
        for phrase, first, last in zip(phrases, *index.search(phrases), strict=True):
            want = [k for k in range(size - length + 1) if (symbols[k : k + length] == phrase).all()]
            assert sorted(index.locate(np.arange(first, last))) == want


def test_corpus_against_brute_force(spark, sf001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in decontaminate.document_contamination(spark, sf001).collect()}
    assert got == brute(texts, items)
    assert any(x[4] for x in got.values())


LONG = "one two three four five six seven eight nine ten eleven twelve"


def test_odd_texts_in_several_blocks(spark, monkeypatch):
    texts = [(0, None), (1, ""), (2, " -- "), (3, f"Say: {LONG.upper()}; {LONG}!"), (4, "short ITEM"), (5, "a short item here, two three four five six seven eight nine ten eleven"),
             (6, "Été 12 x"), (7, f"{LONG} " * 4000), (8, "one two three four five six seven eight nine")]
    items = [(10, LONG), (2, "short item"), (3, "ÉtÉ 12"), (4, None), (5, "..."), (2, "short item"), (33, "ten eleven twelve one")]
    documents = spark.createDataFrame([(i, t, "mine") for i, t in texts], "doc_id long, text string, spans string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = brute(texts, [x for x in items if x[1]])
    for size in (1 << 20, 40):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", size)
        got = {r.doc_id: r for r in decontaminate.find_passages(documents, benchmark).collect()}
        assert {i: (r.n_words, r.n_hit, len(r["items"])) for i, r in got.items()} == {i: x[:3] for i, x in want.items()}
        assert without_spans(texts[5][1], [tuple(s) for s in got[5].spans]) == "a  here, "
        assert without_spans(texts[7][1], [tuple(s) for s in got[7].spans]).strip() == ""


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, LONG)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_passages(documents, none).first().n_hit == 0
    assert decontaminate.find_passages(documents.where("false"), none).count() == 0


def test_phrases_take_few_times_the_benchmark():
    rng = np.random.default_rng(1)
    items = [(k, " ".join(f"w{n}" for n in rng.integers(0, 60_000, 200))) for k in range(3000)]
    size = sum(len(text) for _, text in items)
    found = decontaminate.phrases_of(items)
    assert sum(len(rows) for _, rows in found.rows(10)) == 3000 * 191
    assert len(pickle.dumps(found)) < 5 * size
