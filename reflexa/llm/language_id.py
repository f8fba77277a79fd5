"""Language identification by nearest centroid over hashed n-gram TF-IDF vectors.

A text becomes a unit vector of its letter bigrams and trigrams, weighted by their
rarity in the training texts. Each language has several centroids, found by
spherical k-means, and a text gets the language of the centroid nearest by cosine.
A text further from every centroid than nearly all training texts is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.llm.sampling import row_draw
from reflexa.llm.text_arrays import chunks, text_bytes
from reflexa.session import table_path

FEATURES = 4096
CENTROIDS = 3
#: Training texts for each language, about; fitting needs no more, prediction covers every text.
TRAINING_TEXTS = 600
UNDETERMINED = "und"

_SPACE = 0x20
_FOLDED = np.full(256, _SPACE, np.uint8)
_FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLDED[0x80:] = np.arange(0x80, 0x100)
_LETTER = regex.compile(r"\p{L}")


def _features(grams: np.ndarray, factor: int) -> np.ndarray:
    """The hashed feature of each n-gram, given as a number."""
    return (grams * np.uint32(factor)) >> np.uint32(20)  # the upper 12 bits: FEATURES values


def count_features(column: pa.Array) -> np.ndarray:
    """A row of n-gram feature counts per text; bytes outside letters only mark word ends."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), FEATURES), np.float32)
    if not len(data):
        return out
    folded = _FOLDED[data]
    before, after = np.empty_like(folded), np.empty_like(folded)
    before[1:], after[:-1] = folded[:-1], folded[1:]
    full = offsets[:-1] < offsets[1:]
    before[offsets[:-1][full]] = _SPACE
    after[offsets[1:][full] - 1] = _SPACE
    at = np.flatnonzero(folded != _SPACE)
    two = before[at].astype(np.uint32) << np.uint32(8) | folded[at]
    three = _features(two << np.uint32(8) | after[at], 0x9E3779B1)
    two = _features(two, 0x85EBCA6B)
    ends = np.searchsorted(at, offsets)
    for row in np.flatnonzero(np.diff(ends)):
        part = slice(ends[row], ends[row + 1])
        out[row] = np.bincount(two[part], minlength=FEATURES) + np.bincount(three[part], minlength=FEATURES)
    return out


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights, centroids and the languages they stand for."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    reject_below: float

    def cosines(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights) @ self.centroids.T


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(units: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Centroids by spherical k-means, started from texts far apart."""
    rng = np.random.default_rng(seed)
    centres = units[[rng.integers(len(units))]]
    while len(centres) < min(count, len(units)):
        centres = np.vstack([centres, units[np.argmin((units @ centres.T).max(axis=1))]])
    for _ in range(15):
        own = np.argmax(units @ centres.T, axis=1)
        centres = _unit(np.array([units[own == k].sum(axis=0) if (own == k).any() else c for k, c in enumerate(centres)]))
    return centres


def fit(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit from ``text`` and ``lang``; rows without either are skipped.

    About ``texts_per_language`` whole texts of each language are used, drawn by row
    and not by text, so the driver holds a bounded sample even if a text has many copies.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang", row_draw(labelled, 17).alias("draw"))
    totals = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel(np.zeros(FEATURES, np.float32), np.zeros((0, FEATURES), np.float32), (), 0.0)
    share = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, texts_per_language / n))))
    drawn = usable.where(F.col("draw") < share[F.col("lang")]).select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(_few_rows(batches)):
            counts = np.minimum(count_features(batch.column("text")), 65535).astype("<u2")
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([row.tobytes() for row in counts], pa.binary())], ["lang", "counts"])

    rows = drawn.mapInArrow(run, "lang string, counts binary").toPandas().sort_values(["lang", "counts"])
    counts = np.frombuffer(b"".join(map(bytes, rows["counts"])), "<u2").reshape(-1, FEATURES).astype(np.float32)
    known = counts.any(axis=1)
    counts, langs = counts[known], rows["lang"].to_numpy()[known]
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    units = _unit(np.log1p(counts) * weights)
    centres, names = [np.zeros((0, FEATURES), np.float32)], []
    for seed, lang in enumerate(sorted(set(langs))):
        found = _cluster(units[langs == lang], CENTROIDS, seed)
        centres.append(found)
        names += [lang] * len(found)
    centroids = np.vstack(centres).astype(np.float32)
    nearest = (units @ centroids.T).max(axis=1) if len(names) else np.zeros(1)
    # half the cosine of the farthest training texts: only what resembles no language is rejected
    return LanguageModel(weights, centroids, tuple(names), float(np.quantile(nearest, 0.002)) / 2 if len(nearest) else 0.0)


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine of the nearest centroid, 0 to 1) and ``rejected``.

    Columns of those names are replaced; all others are kept and none but ``text`` is
    read. A text that is null or has no letter is ``und``, with score 0 and rejected.
    A text with letters always gets the nearest language, even if it is rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = ["lang_pred", "score", "rejected"]
    kept = [c for c in documents.columns if c not in added]
    documents = documents.select(*(F.col(f"`{c.replace('`', '``')}`") for c in kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in chunks(_few_rows(batches)):
            counts = count_features(batch.column("text"))
            lettered = _has_letter(batch.column("text"))
            if model.languages:
                cosines = model.cosines(counts)
                best = np.argmax(cosines, axis=1)
                score = np.where(lettered, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
                names = [model.languages[k] if has else UNDETERMINED for k, has in zip(best.tolist(), lettered.tolist(), strict=True)]
            else:
                score, names = np.zeros(len(counts)), [UNDETERMINED] * len(counts)
            rejected = ~lettered | (score < model.reject_below)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(score), pa.array(rejected)], [*kept, *added])

    schema = ", ".join([f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in documents.schema] + ["lang_pred string", "score double", "rejected boolean"])
    return documents.mapInArrow(run, schema)


def _has_letter(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    folded = _FOLDED[data]
    ascii_letters = np.concatenate(([0], np.cumsum((folded != _SPACE) & (data < 0x80))))
    out = np.diff(ascii_letters[offsets]) > 0
    for row in np.flatnonzero(~out & (np.diff(offsets) > 0)):
        out[row] = _LETTER.search(column[int(row)].as_py()) is not None
    return out


def held_out(id_column: str = "doc_id"):
    """True for the third of the documents that takes no part in training."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of the ``documents`` table."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    model = fit(documents.where(~held_out()))
    return identify(documents.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
