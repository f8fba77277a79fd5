"""Repeated passages against brute force over every string of 100 bytes."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reflexa.llm import repeated_passages
from reflexa.llm.repeat_intervals import maximal_repeats


def brute(texts):
    seen, out = set(), {}
    for doc_id, text in sorted(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            string = hashlib.blake2b(data[k : k + 100], digest_size=12).digest()
            if string in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def result(frame):
    return {r.doc_id: tuple(r)[1:] for r in frame.collect()}


def test_corpus_against_brute_force(spark, sf0001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    want = brute(texts)
    assert result(repeated_passages.document_repeats(spark, sf0001)) == want
    assert sum(x[1] for x in want.values()) > 10_000


@pytest.mark.parametrize("contexts", [5000, 3])
def test_odd_texts(spark, contexts):
    rng = random.Random(8)
    draw = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passage, phrase = draw(160), draw(60)
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 1000, "ab" * 700, passage, passage[30:150], passage[:99]]
    texts += [draw(rng.randrange(80)) + passage[rng.randrange(50) : 100 + rng.randrange(60)] + draw(30) for _ in range(40)]
    texts += [draw(90) + phrase + draw(90) for _ in range(30)] + [passage * 3, texts[-1], "\0" * 250, passage[:120] + "\0" * 110, passage[:120] + "\0" * 105 + "x"]
    rows = list(enumerate(texts))
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, data string")
    found = repeated_passages.find_repeats(documents.withColumn("source", F.concat("data", "doc_id")), contexts, 3000)
    assert result(repeated_passages.repeat_digests(found)) == brute(rows)
    assert all(r.source == f"x{r.doc_id}" for r in found.select("doc_id", "source").collect())


def test_more_buckets_of_text_than_a_table_may_have(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 500)
    monkeypatch.setattr(repeated_passages, "TABLE_BUCKETS", 5)
    rng = random.Random(9)
    texts = ["".join(rng.choice("abcdefgh") for _ in range(400)) for _ in range(20)]
    rows = list(enumerate(texts + [t[50:300] for t in texts]))
    found = repeated_passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), chunk_bytes=900)
    assert result(repeated_passages.repeat_digests(found)) == brute(rows)


def test_empty_table(spark):
    assert repeated_passages.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_any_column_names_are_kept(spark):
    documents = spark.createDataFrame([(k, "one two three " * 20, f"x{k}") for k in range(2)], ["doc_id", "text", "a`b c"])
    found = repeated_passages.find_repeats(documents)
    assert sorted((r.doc_id, r["a`b c"]) for r in found.collect()) == [(0, "x0"), (1, "x1")]


def test_maximal_repeats_with_all_occurrences():
    text = b"xabcabcd|yabcabce|zabcabcd|"
    data = np.frombuffer(text, np.uint8)
    starts = np.array([k for k in range(len(text)) if b"|" not in text[k : k + 3] and k + 3 <= len(text)])
    ends = np.array([text.index(b"|", k) for k in starts])
    groups = np.array([int.from_bytes(text[k : k + 3], "big") for k in starts])
    first = np.array([k == 0 or text[k - 1 : k] == b"|" for k in starts])
    got = {text[starts[own[0]] : starts[own[0]] + size]: sorted(starts[own].tolist()) for size, own in maximal_repeats(data, starts, ends, groups, 3, first)}
    assert got == {b"abc": [1, 4, 10, 13, 19, 22], b"abcabc": [1, 10, 19], b"abcabcd": [1, 19]}
