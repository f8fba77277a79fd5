"""Collocations against plain counting of every phrase."""

import re
import tracemalloc
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from reflexa.llm import collocations as co
from reflexa.llm.text_arrays import chunks

SCHEMA = "doc_id long, text string, lang string"


def brute(rows, least, longest=5, limit=2000):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = defaultdict(list)
    kept = {(lang, p): n for (lang, p), n in counts.items() if len(p) > 1 and n >= least}
    for (lang, p), a in kept.items():
        if any(lang == other and len(q) > len(p) and n >= a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for (other, q), n in kept.items()):
            continue
        cuts = [(int(Fraction(1000 * a * totals[lang], counts[lang, p[:k]] * counts[lang, p[k:]])), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return sorted((lang, rank, p.decode(), -a, x, y, totals[lang], -s) for lang, found in out.items() for rank, (s, a, p, x, y) in enumerate(sorted(found)[:limit], 1))


def texts(count, seed):
    rng = np.random.default_rng(seed)
    words = np.array(["a", "B", "b", "New", "new", "York", "é", "ß", "x y", "the"])
    gaps = np.array([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", ""])
    return [(i, "".join(w + g for w, g in zip(rng.choice(words, 40), rng.choice(gaps, 40), strict=True)), ["en", "de", None][i % 3]) for i in range(count)]


@pytest.mark.parametrize("filter_bits", [28, 9, 3])  # in the small filters, different phrases share bits
def test_equals_brute_force(spark, filter_bits):
    rows = texts(90, 1) + [(None, "New York New York New York", "en"), (7, None, "en"), (8, "", None), (9, " .,\n", "fr"), (7, "the new york", "en")] * 3
    want = brute(rows, 6)
    assert len(want) > 50
    got = co.collocations(co.frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=6, filter_bits=filter_bits)).drop("doc_id")
    assert sorted(map(tuple, got.collect())) == want


def test_scores_beyond_64_bits_are_exact(spark):
    rows = [("en", "", 0, 10**15 + 7, 1), ("en", "p", 1, 10**13 + 1, 1), ("en", "q", 1, 10**12 + 3, 1), ("en", "p q", 2, 10**12 + 1, 1)]
    got = co.collocations(spark.createDataFrame(rows, "lang string, phrase string, size int, n long, doc_id long")).first()
    assert got.score == 1000 * (10**12 + 1) * (10**15 + 7) // ((10**13 + 1) * (10**12 + 3))


def test_limit_and_empty_table(spark):
    rows = texts(60, 3)
    phrases = co.frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=5)
    assert sorted(map(tuple, co.collocations(phrases, 4).drop("doc_id").collect())) == brute(rows, 5, limit=4)
    assert co.collocations(co.frequent_phrases(spark.createDataFrame([], SCHEMA))).count() == 0


def test_memory_of_a_task_does_not_follow_its_batches():
    text = " ".join(f"word{i % 997}" for i in range(250))
    batch = pa.record_batch({"lang": ["en"] * 3000, "text": [text] * 3000})
    tracemalloc.start()
    try:
        for part in chunks([batch], limit=co.CHUNK_BYTES):
            co.ChunkWords(part).fingerprints(3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert batch.nbytes > 5_000_000
    assert peak < 40_000_000


def test_counts_are_whole_when_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(co, "COUNTED", 50)
    monkeypatch.setattr(co, "HANDED_ON", 7)
    rng = np.random.default_rng(2)
    found = [rng.integers(0, 40, n).astype(np.uint64) for n in (30, 0, 30, 200, 3)]
    batches = list(co._counted(iter(found)))
    assert max(b.num_rows for b in batches) == 7
    got = Counter()
    for b in batches:
        got.update(dict(zip(b["print"].to_pylist(), b["n"].to_pylist(), strict=True)))
    assert got == Counter(np.concatenate(found).tolist())
    assert list(co._counted(iter([]))) == []


def test_each_phrase_is_written_once_for_any_number_of_tasks(spark, monkeypatch):
    documents = spark.createDataFrame([(i, "the new york times of new york", "en") for i in range(64)], SCHEMA).repartition(8)
    written = spark.sparkContext.accumulator(0)
    plain = type(documents).mapInArrow

    def counting(frame, func, schema):
        def run(batches):
            for batch in func(batches):
                if "phrase" in batch.schema.names:
                    written.add(pc.sum(pc.greater(batch.column("size"), 1)).as_py() or 0)
                yield batch

        return plain(frame, run, schema)

    monkeypatch.setattr(type(documents), "mapInArrow", counting)
    phrases = co.frequent_phrases(documents, least=5).where("size > 1").count()
    assert phrases == 5 + 5 + 4 + 3
    assert written.value == phrases


def test_words_with_equal_fingerprints_are_told_apart(monkeypatch):
    plain = co.ChunkWords.fingerprints

    def weak(words, width):
        at, prints = plain(words, width)
        return at, prints & np.uint64(1)

    monkeypatch.setattr(co.ChunkWords, "fingerprints", weak)
    known = [("en", "new"), ("de", "new"), ("en", "york"), ("en", "times"), ("de", "neu")]
    vocabulary = co.Vocabulary(pa.table({"lang": [lang for lang, _ in known], "text": [text for _, text in known]}))
    words = co.ChunkWords(pa.record_batch({"lang": ["en", "de", "fr"], "text": ["New York neu times new", "neu york NEW", "new"]}))
    got = vocabulary.numbers(words).tolist()
    assert [n > 0 for n in got] == [True, True, False, True, True, True, False, True, False]
    assert got[0] == got[4]
    assert len({got[0], got[1], got[3], got[5], got[7]}) == 5


def test_no_pass_makes_more_rows_than_the_text_has_words(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(list("abcdefghij"), 50)), "en") for i in range(60)]
    passes = []
    plain = type(spark.range(0)).mapInArrow

    def noting(frame, func, schema):
        passes.append(plain(frame, func, schema))
        return passes[-1]

    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", noting)
    phrases = co.frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=3)
    assert phrases.where("size = 5").count() < phrases.where("size = 3").count()
    assert max(frame.count() for frame in passes) <= 60 * 50


@pytest.mark.parametrize("largest", [0, 1, 90_000, 5_000_000, 2**31 - 1])
def test_packed_words_keep_order_and_beginnings(largest):
    packing = co.WordPacking(largest, 5)
    rng = np.random.default_rng(3)
    numbers = rng.integers(largest // 2, largest + 1, (5, 200))
    packed = np.zeros((len(packing.columns), 200), np.int64)
    for (column, shift), word in zip(packing.places, numbers, strict=True):
        packed[column] |= word << shift
    batch = pa.RecordBatch.from_arrays(list(map(pa.array, packed)), packing.columns)
    assert np.array_equal(packing.numbers(batch), numbers)
    assert np.array_equal(np.lexsort(packed[::-1]), np.lexsort(numbers[::-1]))
    for size in range(1, 6):
        cut = pa.RecordBatch.from_arrays(list(map(pa.array, packing.beginnings(batch, np.arange(200), size))), packing.columns)
        assert np.array_equal(packing.numbers(cut), np.where(np.arange(5)[:, None] < size, numbers, 0))


def test_phrases_that_go_on_in_the_next_batch_are_counted_whole(spark):
    rows = texts(90, 4)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        got = co.collocations(co.frequent_phrases(spark.createDataFrame(rows, SCHEMA), least=6)).drop("doc_id").collect()
    finally:
        spark.conf.set(size, before)
    assert sorted(map(tuple, got)) == brute(rows, 6)
