"""Find and remove benchmark passages in training documents.

Every run of ten words of a benchmark item is a test phrase; an item with fewer words
is one phrase. Each task indexes the words of its documents (an FM-index for each
chunk of text), looks up all phrases at once, and merges the places found to spans.
Words that no item holds cannot be part of a phrase, so they only separate segments
in the index, and segments shorter than the shortest phrase are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.llm.fm_index import FMIndex
from reflexa.llm.text_arrays import ALPHANUMERIC_WORD, SubstringHashes, chunks, mix, text_bytes, without_spans, word_spans
from reflexa.session import fresh_dir, table_path

WINDOW = 10
#: Benchmark text that tasks hold at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 16 << 20
#: Phrases that are looked up at once.
PART = 200_000
#: Text that one index covers, about.
INDEX_BYTES = 1 << 20
ADDED = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


@dataclass(frozen=True)
class Phrases:
    """The different test phrases of some benchmark items, as places in the items' words."""

    vocabulary: np.ndarray  #: sorted hashes of the items' words; a word's id is its place from 1 on
    words: np.ndarray  #: word ids of all items, one after the other
    starts: dict[int, np.ndarray]  #: by length: where each phrase stands first
    bounds: dict[int, np.ndarray]  #: by length: where the holders of each phrase begin, and the end
    holders: dict[int, np.ndarray]  #: by length: places in ``names`` of the items that hold each phrase
    names: list[str | None]

    def rows(self, length: int) -> Iterator[tuple[int, np.ndarray]]:
        """The phrases of one length as rows of word ids, in parts, each with the number of its first phrase."""
        starts = self.starts[length]
        for first in range(0, len(starts), PART):
            yield first, self.words[starts[first : first + PART, None] + np.arange(length)].astype(np.int64)

    def held_by(self, length: int, phrase: int) -> set[str]:
        first, last = self.bounds[length][phrase : phrase + 2]
        return {self.names[k] for k in self.holders[length][first:last]} - {None}


def phrases_of(items: list[tuple[object, str | None]], window: int = WINDOW) -> Phrases:
    """Test phrases of (item id, text) pairs; a null id is searched for but not listed."""
    texts = pa.RecordBatch.from_arrays([pa.array([text for _, text in items], pa.string())], ["text"])
    hashed, counted = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in chunks([texts], limit=INDEX_BYTES):
        data, offsets = text_bytes(part.column("text"))
        starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC_WORD)
        hashed.append(SubstringHashes(data, fold_case=True).of(starts, ends))
        counted.append(np.diff(firsts))
    hashes, sizes = np.concatenate(hashed), np.concatenate(counted)
    begins = np.cumsum(sizes) - sizes
    vocabulary = np.unique(hashes)
    words = (np.searchsorted(vocabulary, hashes) + 1).astype(np.int32)
    lengths = np.minimum(sizes, window)
    found = Phrases(vocabulary, words, {}, {}, {}, [None if name is None else str(name) for name, _ in items])
    for length in np.unique(lengths[lengths > 0]).tolist():
        own = np.flatnonzero(lengths == length)
        count = sizes[own] - length + 1
        start = np.repeat(begins[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
        key = np.zeros(len(start), np.uint64)
        for k in range(length):
            key = mix(key + words[start + k].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.concatenate(([True], key[order][1:] != key[order][:-1])))
        found.starts[length] = start[order[first]]
        found.bounds[length] = np.append(first, len(order))
        found.holders[length] = np.repeat(own, count)[order].astype(np.int32)
    return found


def _segments(ids: np.ndarray, firsts: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of known words of one document that are long enough, with a zero after each, and their places."""
    known = ids > 0
    opens, closes = known.copy(), known.copy()
    opens[1:] &= ~known[:-1]
    closes[:-1] &= ~known[1:]
    edges = firsts[:-1][firsts[:-1] < firsts[1:]]
    opens[edges] = known[edges]
    closes[edges[1:] - 1] = known[edges[1:] - 1]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    long = stop - start >= shortest
    start, length = start[long], (stop - start)[long] + 1
    place = np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())
    symbols = ids[np.minimum(place, len(ids) - 1)]
    symbols[np.cumsum(length) - 1] = 0
    return symbols, place


def find_in_chunk(column: pa.Array, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[set[str]]]:
    """Word starts, word ends, first word of each text, words that a phrase covers, and items found in each text."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC_WORD)
    hit, items = np.zeros(len(starts), bool), [set() for _ in range(len(column))]
    if not len(starts) or not phrases.starts:
        return starts, ends, firsts, hit, items
    hashes = SubstringHashes(data, fold_case=True).of(starts, ends)
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    ids = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
    symbols, place = _segments(ids, firsts, min(phrases.starts))
    if not len(symbols):
        return starts, ends, firsts, hit, items
    index = FMIndex(symbols)
    change = np.zeros(len(starts) + 1, np.int64)
    for length in phrases.starts:
        for number, rows in phrases.rows(length):
            first, last = index.search(rows)
            count = last - first
            phrase = np.repeat(np.arange(len(rows)), count)
            row = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            word = place[index.locate(row)]
            np.add.at(change, word, 1)
            np.add.at(change, word + length, -1)
            text = np.searchsorted(firsts, word, side="right") - 1
            for pair in np.unique(text * len(rows) + phrase).tolist():
                items[pair // len(rows)].update(phrases.held_by(length, number + pair % len(rows)))
    return starts, ends, firsts, np.cumsum(change)[:-1] > 0, items


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _search(documents: DataFrame, phrases: Phrases) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(phrases)
    added = ["n_words", "n_hit", "items", "spans"]
    kept = [c for c in documents.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=INDEX_BYTES):
            column = batch.column("text")
            starts, ends, firsts, hit, items = find_in_chunk(column, shared.value)
            offsets = text_bytes(column)[1]
            earlier = batch.column("spans").to_pylist()
            known = batch.column("items").to_pylist()
            n_hit, spans, listed = [], [], []
            for row in range(batch.num_rows):
                own = slice(firsts[row], firsts[row + 1])
                start, end, covered = starts[own] - offsets[row], ends[own] - offsets[row], hit[own]
                if covered.any() or earlier[row]:
                    if earlier[row]:
                        low, high = (np.array([s[k] for s in earlier[row]]) for k in ("start", "end"))
                        covered = covered | (np.searchsorted(low, start, side="right") > np.searchsorted(high, start, side="right"))
                    opens = np.flatnonzero(covered & ~np.concatenate(([False], covered[:-1])))
                    closes = np.flatnonzero(covered & ~np.concatenate((covered[1:], [False])))
                    spans.append([{"start": int(s), "end": int(e)} for s, e in zip(start[opens], end[closes], strict=True)])
                else:
                    spans.append([])
                n_hit.append(int(covered.sum()))
                listed.append(sorted(items[row].union(known[row])))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(firsts)), pa.array(n_hit, pa.int64()), pa.array(listed, pa.list_(pa.string())), pa.array(spans, pa.list_(_SPAN))],
                [*kept, *added])

    schema = ", ".join([f"{_quoted(c)} {documents.schema[c].dataType.simpleString()}" for c in kept] + [ADDED])
    return documents.mapInArrow(run, schema)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Mark the words of each ``text`` that a test phrase of ``benchmark`` (``item_id``, ``text``) covers.

    Adds ``n_words``, ``n_hit`` (words covered), ``items`` (ids of the items found, as
    sorted strings) and ``spans`` (byte ranges from the first to the last word of each
    covered run); columns of those names are replaced. Null has no words. Words are
    runs of ASCII letters, digits and non-ASCII characters, without regard to case.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = documents.drop("n_words", "n_hit").withColumns({"items": F.array().cast("array<string>"), "spans": F.array().cast("array<struct<start:long,end:long>>")})
    for block in range(blocks):
        if block:
            stored = fresh_dir(spark, "passages")
            found.write.parquet(stored)
            found = spark.read.parquet(stored)
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        found = _search(found, phrases_of([(r["item_id"], r["text"]) for r in rows]))
    return found


def cut_spans(documents: DataFrame) -> DataFrame:
    """The documents without the byte ranges in ``spans``, which is dropped; ``text`` may hold text or bytes.

    A character that loses a byte goes as a whole. Null text stays null.
    """
    kept = [f for f in documents.schema if f.name != "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts = batch.column("text").to_pylist()
            for row, spans in enumerate(batch.column("spans").to_pylist()):
                texts[row] = without_spans(texts[row], [(s["start"], s["end"]) for s in spans or ()])
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if f.name == "text" else batch.column(f.name) for f in kept], [f.name for f in kept])

    return documents.mapInArrow(run, ", ".join(f"{_quoted(f.name)} {'string' if f.name == 'text' else f.dataType.simpleString()}" for f in kept))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats items of the ``benchmark`` table, and which."""
    documents, benchmark = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    found = find_passages(documents.select("doc_id", "text"), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
