"""Phrases whose words stand together more often than chance, per language.

Counting every n-gram as text would shuffle the corpus several times over. Instead:

1. Words are counted by their text. Those that occur often enough get numbers.
2. Each frequent word opens a window: the numbers of the words from there on, up to the longest
   phrase, the end of the piece or a rare word. Every phrase begins a window wherever it stands, so
   in sorted windows its occurrences lie side by side. One row for a word counts phrases of all
   lengths, so the rows shuffled follow the text, however many of its phrases are frequent.
3. Only phrases that turn out frequent are written as text, once each.

Fingerprints (Rabin-Karp, from prefix sums of a polynomial over a chunk's words) find the
numbers of words. A word's text is compared, so colliding fingerprints are told apart. A filter of
fixed size leaves out most rare words before that. It never misses a frequent one; the more of its
bits are set, the more rare words are looked up in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reflexa.llm.text_arrays import SubstringHashes, byte_class, chunks, mix, text_bytes, word_spans
from reflexa.session import fresh_dir, table_path

LEAST_COUNT = 100
LONGEST = 5
#: Phrases returned for each language.
RETURNED = 2000
#: Text bytes that a task takes apart at once. Arrays of 8 bytes for each of them are most of its memory.
CHUNK_BYTES = 1 << 19
#: N-grams that a task counts at once; more of them have more in common.
COUNTED = 1 << 20
#: Phrases that a task gathers before it hands them on.
GATHERED = 1 << 19
#: Rows that a task hands on at once, as Spark holds each batch outside its heap.
HANDED_ON = 1 << 16
#: The filter has 2 to this power bits, 2 MB on the driver and in every worker.
FILTER_BITS = 24

_BREAKS = byte_class([*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~(_BREAKS | byte_class(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15
#: Stands for a missing ``doc_id`` while the smallest is sought.
_NO_ID = np.iinfo(np.int64).max
_PHRASES = "lang string, phrase string, size int, n long, doc_id long"


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class ChunkWords:
    """The words of a chunk of documents (``lang``, ``text``) and the fingerprints of their n-grams."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.data, offsets = text_bytes(batch.column("text"))
        self.starts, ends, firsts = word_spans(self.data, offsets, _WORD)
        self.sizes = ends - self.starts
        self.rows = np.repeat(np.arange(batch.num_rows), np.diff(firsts))
        # the same for two words of a document without a break between them
        self._pieces = np.cumsum(_BREAKS[self.data])[self.starts] + self.rows
        languages = batch.column("lang").dictionary_encode()
        self.language_names = languages.dictionary
        self.languages = languages.indices.to_numpy()[self.rows]
        names, bounds = text_bytes(languages.dictionary)
        self._seeds = SubstringHashes(names).of(bounds[:-1], bounds[1:])
        hashes = SubstringHashes(self.data, fold_case=True).of(self.starts, ends)
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * _powers(_BASE, len(hashes))[:-1], out=self._sums[1:])
        self._back = _powers(pow(_BASE, -1, 1 << 64), len(hashes))

    def ngrams(self, width: int) -> np.ndarray:
        """First words of all n-grams of ``width`` words."""
        return np.flatnonzero(self._pieces[width - 1 :] == self._pieces[: max(0, len(self._pieces) - width + 1)])

    def fingerprints(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all n-grams of ``width`` words, and their fingerprints, which differ by language."""
        at = self.ngrams(width)
        return at, mix((self._sums[at + width] - self._sums[at]) * self._back[at] + self._seeds[self.languages[at]])

    def different(self, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Where each different word of a language first stands, which of them every word is, and their lower-cased texts.

        If only some words are looked ``among``, places count in these.
        """
        offsets = np.concatenate(([0], np.cumsum(self.sizes)))
        packed = _LOWER[self.data[_WORD[self.data]]]
        words = pa.Array.from_buffers(pa.large_binary(), len(self.sizes), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
        words = (words if among is None else words.take(pa.array(among))).dictionary_encode()
        numbers = words.indices.to_numpy().astype(np.int64)
        languages = self.languages if among is None else self.languages[among]
        _, first, which = np.unique(languages.astype(np.int64) * len(words.dictionary) + numbers, return_index=True, return_inverse=True)
        return first, which, words.dictionary.take(pa.array(numbers[first]))


class WordPacking:
    """Numbers of up to ``longest`` words in few columns of 63 bits, the first word in the highest bits and 0 after the last."""

    def __init__(self, largest: int, longest: int) -> None:
        bits = max(1, largest.bit_length())
        each = 63 // bits
        self.columns = [f"words{k}" for k in range(-(-longest // each))]
        #: Column and lowest bit of each word.
        self.places = [(k // each, bits * (min(longest, k // each * each + each) - 1 - k)) for k in range(longest)]
        self._mask = (1 << bits) - 1

    def numbers(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """The first words of all phrases, their second words and so on."""
        packed = [batch.column(name).to_numpy() for name in self.columns]
        return [packed[column] >> shift & self._mask for column, shift in self.places]

    def beginnings(self, batch: pa.RecordBatch, rows: np.ndarray, size: int) -> list[np.ndarray]:
        """The phrases of these rows without the words after the first ``size``."""
        last, shift = self.places[size - 1]
        packed = [batch.column(name).to_numpy()[rows] for name in self.columns[: last + 1]]
        packed[last] = packed[last] >> shift << shift
        return packed + [np.zeros(len(rows), np.int64)] * (len(self.columns) - len(packed))


class Vocabulary:
    """Numbers from 1, in the order given, for the frequent words of each language: ``lang`` and ``text``."""

    def __init__(self, words: pa.Table, filter_bits: int = FILTER_BITS) -> None:
        prints = [ChunkWords(part).fingerprints(1)[1] for part in chunks(words.to_batches(), limit=CHUNK_BYTES)]
        prints = np.concatenate([np.zeros(0, np.uint64), *prints])
        self._order = np.argsort(prints)
        self._prints = prints[self._order]
        self._filter = FingerprintFilter(prints, filter_bits)
        self._languages = pa.concat_arrays(words["lang"].cast(pa.string()).chunks or [pa.array([], pa.string())])
        self._texts = pa.concat_arrays(words["text"].cast(pa.large_binary()).chunks or [pa.array([], pa.large_binary())])
        _, alike = np.unique(prints, return_counts=True)
        self._most_alike = int(alike.max(initial=0))

    def __len__(self) -> int:
        return len(self._prints)

    def numbers(self, words: ChunkWords) -> np.ndarray:
        """The number of each word of a chunk, 0 for words that are not in here."""
        prints = words.fingerprints(1)[1]
        known = np.flatnonzero(self._filter.holds(prints))
        first, which, texts = words.different(known)
        languages = words.language_names.take(pa.array(words.languages[known[first]]))
        prints = prints[known[first]]
        start = np.searchsorted(self._prints, prints)
        found = np.zeros(len(first), np.int64)
        for k in range(self._most_alike):
            near = np.flatnonzero(start + k < len(self._prints))
            near = near[self._prints[start[near] + k] == prints[near]]
            word = self._order[start[near] + k]
            at, here = pa.array(word), pa.array(near)
            same = pc.and_(pc.equal(self._texts.take(at), texts.take(here)), pc.equal(self._languages.take(at), languages.take(here)))
            same = same.to_numpy(zero_copy_only=False)
            found[near[same]] = word[same] + 1
        out = np.zeros(len(words.starts), np.int64)
        out[known] = found[which]
        return out

    def phrases(self, batches: Iterator[pa.RecordBatch], packing: WordPacking) -> Iterator[pa.RecordBatch]:
        """Counted phrases with their texts in place of the numbers of their words."""
        for batch in batches:
            numbers = packing.numbers(batch)
            sizes = np.count_nonzero(numbers, axis=0)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                words = [pa.array(part[rows] - 1) for part in numbers[:size]]
                text = pc.binary_join_element_wise(*(self._texts.take(w) for w in words), pa.scalar(b" ", pa.large_binary()))
                counted = batch.take(pa.array(rows))
                yield _phrase_rows(self._languages.take(words[0]), text, size, counted.column("n"), counted.column("doc_id"))


def _phrase_rows(languages: pa.Array, texts: pa.Array, size: int, counts: pa.Array, ids: pa.Array) -> pa.RecordBatch:
    texts = texts.cast(pa.large_string()).cast(pa.string())
    return pa.RecordBatch.from_arrays([languages, texts, pa.array(np.full(len(texts), size, np.int32)), counts, ids], ["lang", "phrase", "size", "n", "doc_id"])


class FingerprintFilter:
    """A set of fingerprints by their leading bits: it may hold more than was put in, never less."""

    def __init__(self, prints: np.ndarray, size: int) -> None:
        self._unused = np.uint64(64 - size)
        bit = np.unique(prints >> self._unused)
        self._bits = np.zeros(1 << (size - 3), np.uint8)
        np.bitwise_or.at(self._bits, bit >> np.uint64(3), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))

    def holds(self, prints: np.ndarray) -> np.ndarray:
        bit = prints >> self._unused
        return (self._bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _gathered(counted: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of several chunks with one row for each phrase."""
    waiting: list[pa.Table] = []
    added = 0
    for batch in counted:
        waiting.append(pa.table(batch))
        added += batch.num_rows
        if added > GATHERED // 4:
            waiting, added = [_summed(waiting)], 0
            if waiting[0].num_rows > GATHERED // 2:
                yield from waiting.pop().to_batches(HANDED_ON)
    if waiting:
        yield from _summed(waiting).to_batches(HANDED_ON)


def _summed(counts: list[pa.Table]) -> pa.Table:
    keys = ["lang", "phrase", "size"]
    sums = pa.concat_tables(counts).group_by(keys).aggregate([("n", "sum"), ("doc_id", "min")])
    return sums.select([*keys, "n_sum", "doc_id_min"]).rename_columns([*keys, "n", "doc_id"])


def _counted(found: Iterator[np.ndarray], columns: tuple[str, ...] = ("print",)) -> Iterator[pa.RecordBatch]:
    """Different n-grams and their counts, for about ``COUNTED`` n-grams at a time.

    An array has a row for each of the ``columns``, which tell n-grams apart, but for ``doc_id``: its smallest value is kept.
    """
    keys = [c for c in columns if c != "doc_id"]
    smallest = [("doc_id", "min")] if "doc_id" in columns else []
    waiting, size = [], 0
    for ngrams in chain(found, [None]):
        if ngrams is not None:
            waiting.append(np.atleast_2d(ngrams))
            size += waiting[-1].shape[1]
        if size >= COUNTED or (ngrams is None and size):
            table = pa.table(list(np.concatenate(waiting, axis=1).view(np.int64)), names=list(columns))
            waiting, size = [], 0
            counts = table.group_by(keys, use_threads=False).aggregate([([], "count_all"), *smallest])
            counts = counts.select([*keys, *("doc_id_min" for _ in smallest), "count_all"])
            yield from counts.rename_columns([*keys, *("doc_id" for _ in smallest), "n"]).to_batches(HANDED_ON)


def _document_ids(batch: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(batch.column("doc_id"), _NO_ID).to_numpy()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk's different words with their counts, and a row of size 0 for all words of a language."""
    for batch in chunks(batches, limit=CHUNK_BYTES):
        words = ChunkWords(batch)
        totals = np.bincount(words.languages, minlength=len(words.language_names))
        yield _phrase_rows(words.language_names, pa.array([""] * len(totals), pa.string()), 0, pa.array(totals), pa.array(np.full(len(totals), _NO_ID)))
        first, which, texts = words.different()
        ids = np.full(len(first), _NO_ID)
        np.minimum.at(ids, which, _document_ids(batch)[words.rows])
        yield _phrase_rows(words.language_names.take(pa.array(words.languages[first])), texts, 1, pa.array(np.bincount(which, minlength=len(first))), pa.array(ids))


def _often(counted: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Sums of the tasks' counts that reach ``least``, and all totals of languages."""
    sums = counted.groupBy(*keys).agg(F.sum("n").alias("n"), F.nullif(F.min("doc_id"), F.lit(int(_NO_ID))).alias("doc_id"))
    return sums.where((F.col("n") >= least) | (F.col("size") == 0) if "size" in keys else F.col("n") >= least)


def _windows(words: ChunkWords, numbers: np.ndarray, ids: np.ndarray, packing: WordPacking) -> np.ndarray:
    """A column for each frequent word with another behind it: the packed numbers from there on, and the ``doc_id``."""
    at = words.ngrams(2)
    goes_on = np.zeros(len(numbers), bool)
    goes_on[at] = (numbers[at] > 0) & (numbers[at + 1] > 0)
    at = np.flatnonzero(goes_on)
    found = np.zeros((len(packing.columns) + 1, len(at)), np.int64)
    found[-1] = ids[words.rows[at]]
    window = np.arange(len(at))
    for column, shift in packing.places:
        found[column, window] |= numbers[at] << shift
        more = goes_on[at]
        at, window = at[more] + 1, window[more]
    return found


def _beginnings(batches: Iterator[pa.RecordBatch], packing: WordPacking, least: int) -> Iterator[pa.RecordBatch]:
    """Phrases of two or more words that begin ``least`` windows, from sorted windows.

    Those at either end of a batch may go on in another, so they are handed on with any count, to be summed.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        counts, ids = batch.column("n").to_numpy(), batch.column("doc_id").to_numpy()
        differs = np.zeros(batch.num_rows, bool)
        differs[0] = True
        found = []
        for size, word in enumerate(packing.numbers(batch), 1):
            differs[1:] |= word[1:] != word[:-1]
            if size > 1:
                first = np.flatnonzero(differs)
                n = np.add.reduceat(counts, first)
                kept = n >= least
                kept[[0, -1]] = True
                kept &= word[first] > 0
                found.append([*packing.beginnings(batch, first[kept], size), np.minimum.reduceat(ids, first)[kept], n[kept]])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in np.concatenate(found, axis=1)], [*packing.columns, "doc_id", "n"])


def _frequent_ngrams(documents: DataFrame, packing: WordPacking, vocabulary, least: int) -> DataFrame:
    """Phrases of two or more words that occur ``least`` times."""
    keys = packing.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in chunks(batches, limit=CHUNK_BYTES):
            words = ChunkWords(batch)
            yield _windows(words, vocabulary.value.numbers(words), _document_ids(batch), packing)

    schema = ", ".join(f"{c} long" for c in (*keys, "doc_id", "n"))
    windows = documents.mapInArrow(lambda batches: _counted(run(batches), (*keys, "doc_id")), schema)
    # shuffled rows are smaller if the first words stand last
    windows = windows.select(*reversed(keys), "doc_id", "n").orderBy(*keys)
    counted = windows.mapInArrow(lambda batches: _beginnings(batches, packing, least), schema)
    return _often(counted, keys, least).mapInArrow(lambda batches: vocabulary.value.phrases(batches, packing), _PHRASES)


def frequent_phrases(documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Exact counts of all phrases of one to ``longest`` words that occur at least ``least`` times in a language.

    ``documents`` has ``doc_id``, ``text`` and ``lang``, null for texts without language, which
    count as ``und``. A-Z are lower-cased. Phrases end at ``.,;:!?`` and line ends; words at spaces
    and tabs. Null and empty texts have no words. Returns ``lang``, ``phrase`` (words joined by one
    space), ``size`` (its words), ``n`` and ``doc_id`` (the smallest id of the documents
    that hold it). A row of size 0 for each language counts all its words.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "phrases")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parts = [f"{folder}/words"]
    _often(texts.mapInArrow(lambda batches: _gathered(_words(batches)), _PHRASES), ["lang", "phrase", "size"], least).write.parquet(parts[0])
    words = spark.read.parquet(parts[0]).where("size = 1").select("lang", F.col("phrase").alias("text"), "n").toArrow()
    # small numbers for common words make smaller rows
    frequent = Vocabulary(words.sort_by([("n", "descending")]), filter_bits)
    vocabulary = spark.sparkContext.broadcast(frequent)
    if longest > 1:
        parts.append(f"{folder}/longer")
        _frequent_ngrams(texts, WordPacking(len(frequent), longest), vocabulary, least).write.parquet(parts[-1])
    vocabulary.unpersist()
    return spark.read.parquet(*parts)


def collocations(phrases: DataFrame, limit: int = RETURNED) -> DataFrame:
    """Each language's phrases of two or more words that stand out most from chance, from ``frequent_phrases``.

    A phrase is cut in two where that explains it best: its ``score`` is the smallest
    ``floor(1000 * a * n / (l * r))``, with ``a``, ``l`` and ``r`` the counts of the phrase and its
    parts and ``n`` the words of the language. Phrases that only occur inside a longer one are left
    out. Returns the first ``limit`` by score, count and text, with ``rank`` from 1 and the ``doc_id`` of an example.
    """
    totals = phrases.where("size = 0").select("lang", F.col("n").alias("all"))
    counts = phrases.where("size > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ", -1)
    longer = phrases.where("size > 1").withColumn("words", words)

    cut = longer.select("lang", "phrase", F.col("n").alias("a"), "doc_id", "words", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cut = cut.select("lang", "phrase", "a", "doc_id", "k", F.array_join(F.slice("words", 1, F.col("k")), " ").alias("left"),
                     F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "all", "l", "r")}
    cut = cut.join(totals, "lang").withColumns({"over": F.lit(1000).cast("decimal(4,0)") * wide["a"] * wide["all"], "under": wide["l"] * wide["r"]})
    best = cut.groupBy("lang", "phrase").agg(F.min_by(F.struct("a", "l", "r", F.col("all").alias("n"), F.expr("over div under").alias("score"), "doc_id"), F.struct(F.expr("over div under"), "k")).alias("best"))

    # a phrase inside a longer one is also inside one that has a single word more
    inside = longer.where("size > 2").select("lang", "n", F.explode(F.array(
        F.array_join(F.slice("words", 1, F.col("size") - 1), " "), F.array_join(F.slice("words", 2, F.col("size") - 1), " "))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("n").alias("n")).join(counts, ["lang", "phrase", "n"]).select("lang", "phrase")

    found = best.join(inside, ["lang", "phrase"], "left_anti").select("lang", "phrase", "best.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return found.withColumn("rank", rank).where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "doc_id")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the ``documents`` table."""
    return collocations(frequent_phrases(spark.read.parquet(table_path(tables_dir, "documents"))))
