"""Near-duplicate groups against brute force over all pairs."""

import random
import re
from collections import defaultdict

import pytest

from reflexa.llm import near_duplicates
from reflexa.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def brute(texts):
    sets = {d: shingles(t) for d, t in texts}
    parent = {d: d for d in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            holders[x].append(d)
    for d, s in sets.items():
        shared = defaultdict(int)
        for x in s:
            for o in holders[x]:
                shared[o] += 1
        for o, n in shared.items():
            if 100 * n >= 75 * (len(s) + len(sets[o]) - n):
                a, b = sorted((top(d), top(o)))
                parent[b] = a
    return {d: (len(s), top(d), top(d) == d) for d, s in sets.items()}


def result(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def test_corpus_against_brute_force(spark, sf001):
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    want = brute(texts)
    assert result(near_duplicates.document_near_duplicates(spark, sf001)) == want
    assert sum(not x[2] for x in want.values()) > 10


@pytest.mark.parametrize("limit", [4_000_000, 600])
def test_family_of_edited_copies_and_odd_texts(spark, monkeypatch, limit):
    monkeypatch.setattr(near_duplicates, "MEETING_SHINGLES", limit)
    monkeypatch.setattr(near_duplicates, "MEETING_SIGNATURES", limit // 20)
    rng = random.Random(4)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    texts = []
    for k in range(90):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(120)] = f"x{rng.randrange(10**6)}"
        texts.append((100 + k * 3 % 90 + 90 * (k % 3 == 0) * 2 + k, " ".join(words)))
    texts = list(dict(texts).items())
    texts += [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE two"), (6, "one  two three"), (7, "a b c d e f g h"), (8, "A B C D E F G H"), (9, "a " * 3000), (10, "a " * 5)]
    documents = spark.createDataFrame([(d, t, 1) for d, t in texts], "doc_id long, text string, id int")
    assert result(near_duplicates.near_duplicates(documents)) == brute(texts)


def test_empty_table_and_null_id(spark):
    documents = spark.createDataFrame([(None, "a b c"), (5, "a b c")], "doc_id long, text string")
    assert result(near_duplicates.near_duplicates(documents)) == {None: (1, None, True), 5: (1, 5, True)}
    assert near_duplicates.near_duplicates(documents.where("false")).count() == 0


def test_different_texts_that_share_an_id(spark):
    one, two = (" ".join(f"{x}{k}" for k in range(100)) for x in "ab")
    rows = [(1, one), (1, two), (5, one + " end"), (6, two + " end"), (0, one + " more")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got) == [(0, 0, True), (1, 0, False), (1, 1, True), (5, 0, False), (6, 1, False)]


def test_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(200)] + [(900, 1000), (1000, 950), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(201)} | {900: 900, 950: 900, 1000: 900}
