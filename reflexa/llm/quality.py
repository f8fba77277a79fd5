"""Quality scores learnt without labelled documents.

Six simple rules each vote that a text is bad, or do not vote, and a seventh votes that
a text is good if nothing about it stands out. No rule is always right, and they
overlap, so expectation-maximisation estimates how often each is right from how they
agree over all documents. The resulting probabilities train a
linear scorer on hashed features, which also judges texts on which no rule votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.llm.sampling import row_draw
from reflexa.llm.text_arrays import SPACED_WORD, SubstringHashes, byte_class, chunks, text_bytes, word_spans
from reflexa.session import table_path

FEATURES = 2048
#: Documents from which the linear scorer is fitted, about; votes are counted over all.
TRAINING_TEXTS = 3000

#: Documents of at least this quality stay: a text goes only if it is much more likely bad than good.
KEPT_FROM = 0.3

#: Per rule: the measure it reads, the bound of a good text, the bound of a bad one.
RULES = (
    ("symbols", 0.035, 0.06),
    ("capitals", 0.12, 0.3),
    ("words like the one before", 0.02, 0.1),
    ("most frequent word", 0.2, 0.3),
    ("separators", 0.02, 0.08),
    ("words without letters", 0.05, 0.1),
)
_CAPITAL, _SMALL = byte_class(range(0x41, 0x5B)), byte_class([*range(0x61, 0x7B), *range(0x80, 0x100)])
_SYMBOL = byte_class([b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in """.,;:'"-()?"""])
_LETTER = _CAPITAL | _SMALL


def measures(column: pa.Array) -> np.ndarray:
    """A row of the rules' measures for each text; NaN without words."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = word_spans(data, offsets, SPACED_WORD)
    out = np.full((len(column), len(RULES)), np.nan)
    if not len(starts):
        return out
    words = SubstringHashes(data, fold_case=True).of(starts, ends)
    count = lambda inside: np.concatenate(([0], np.cumsum(inside[data])))
    symbols, capitals, letters = count(_SYMBOL), count(_CAPITAL), count(_LETTER)
    lettered = letters[ends] > letters[starts]
    short = (ends - starts == 1) & ~lettered & _SYMBOL[data[starts]]
    for row in np.flatnonzero(np.diff(firsts)):
        own, (a, b) = slice(firsts[row], firsts[row + 1]), offsets[row : row + 2]
        total = own.stop - own.start
        _, times = np.unique(words[own], return_counts=True)
        out[row] = ((symbols[b] - symbols[a]) / (b - a), (capitals[b] - capitals[a]) / max(1, letters[b] - letters[a]), (words[own][1:] == words[own][:-1]).sum() / total,
                    times.max() / total * (total >= 20), short[own].mean(), 1 - lettered[own].mean())
    return out


def votes(found: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad and -1 for no vote, per text and rule; all rules call a text without words bad."""
    out = np.full((len(found), len(RULES) + 1), -1, np.int8)
    for k, (_, _, bad) in enumerate(RULES):
        out[found[:, k] >= bad, k] = 0
    out[(found <= [good for _, good, _ in RULES]).all(axis=1), -1] = 1
    out[np.isnan(found).all(axis=1)] = 0
    return out


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 60) -> tuple[float, np.ndarray, np.ndarray]:
    """Share of good texts, how often each rule's votes are right, and each pattern's chance to be good.

    Expectation-maximisation over patterns of votes and how often they occur. A rule has
    a chance of each vote, and of none, for good and for bad texts. At the start a bad
    vote weighs more than a good one, since a fault shows in one measure and merit in all.
    """
    good, bad = (patterns == 1).sum(axis=1), (patterns == 0).sum(axis=1)
    posterior = np.clip((good + 0.5) / (good + 4 * bad + 0.6), 0.02, 0.98)
    rules, share = np.arange(patterns.shape[1]), 0.5
    chances = np.zeros((2, patterns.shape[1], 3))
    for _ in range(rounds):
        for c, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            chances[c] = np.stack([((patterns == vote) * weight[:, None]).sum(axis=0) + 0.5 for vote in (-1, 0, 1)], axis=1)
            chances[c] /= chances[c].sum(axis=1, keepdims=True)
        share = float(np.clip((counts * posterior).sum() / max(1, counts.sum()), 1e-3, 1 - 1e-3))
        odds = (np.log(chances[1][rules, patterns + 1]) - np.log(chances[0][rules, patterns + 1])).sum(axis=1) + np.log(share / (1 - share))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    right = share * chances[1, :, 2] + (1 - share) * chances[0, :, 1]
    return share, right / (right + share * chances[1, :, 1] + (1 - share) * chances[0, :, 2]), posterior


def features(column: pa.Array, found: np.ndarray) -> np.ndarray:
    """Hashed byte pairs of each text, by share, and its binned measures."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), FEATURES), np.float32)
    pairs = ((data[:-1].astype(np.uint32) << np.uint32(8) | data[1:]) * np.uint32(0x9E3779B1) >> np.uint32(21)) if len(data) > 1 else np.zeros(0, np.uint32)
    for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b - a > 1:
            out[row] = np.sqrt(np.bincount(pairs[a : b - 1], minlength=FEATURES) / (b - a - 1))
    for k in range(found.shape[1]):
        bins = np.where(np.isnan(found[:, k]), 31, np.clip(np.nan_to_num(found[:, k]) * 30, 0, 30)).astype(np.uint32)
        out[np.arange(len(column)), (bins + np.uint32(32 * k + 1)) * np.uint32(0x85EBCA6B) >> np.uint32(21)] += 1
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights of the linear scorer, and what was learnt about the rules."""

    weights: np.ndarray
    bias: float
    share_good: float
    rule_accuracies: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -50, 50)))


def fit(documents: DataFrame, texts: int = TRAINING_TEXTS) -> QualityModel:
    """Learn from ``text`` alone: votes of all documents, and about ``texts`` whole texts for the scorer."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in votes(measures(batch.column("text")))], pa.binary())], ["votes"])

    # at most two votes to the power of the number of rules
    rows = documents.select("text").mapInArrow(vote, "votes binary").groupBy("votes").count().orderBy("votes").collect()
    if not rows:
        return QualityModel(np.zeros(FEATURES), 0.0, 0.5, np.zeros(len(RULES) + 1))
    patterns = np.array([np.frombuffer(r["votes"], np.int8) for r in rows])
    counts = np.array([r["count"] for r in rows], float)
    share, right, posterior = estimate(patterns, counts)
    known = {r["votes"]: p for r, p in zip(((dict(votes=bytes(r["votes"]))) for r in rows), posterior.tolist(), strict=True)}

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = measures(batch.column("text"))
            rows = features(batch.column("text"), found).astype("<f2")
            yield pa.RecordBatch.from_arrays([pa.array([known[v.tobytes()] for v in votes(found)]), pa.array([r.tobytes() for r in rows], pa.binary())], ["good", "features"])

    drawn = documents.select("text", row_draw(documents, 5).alias("draw")).where(F.col("draw") <= min(1.0, texts / float(counts.sum()))).select("text")
    table = drawn.mapInArrow(sample, "good double, features binary").toPandas().sort_values(["good", "features"])
    x = np.frombuffer(b"".join(map(bytes, table["features"])), "<f2").reshape(-1, FEATURES).astype(np.float32)
    target = table["good"].to_numpy()
    weights, bias, speed = np.zeros(FEATURES), float(np.log(share / (1 - share))), np.full(FEATURES + 1, 1e-8)
    for _ in range(400 if len(x) else 0):
        error = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -50, 50))) - target
        step = np.append(error @ x / len(x) + 1e-5 * weights, error.mean())
        speed += step * step
        weights -= 0.5 * step[:-1] / np.sqrt(speed[:-1])
        bias -= 0.5 * step[-1] / np.sqrt(speed[-1])
    return QualityModel(weights, bias, share, right)


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``quality`` (0 to 1) and ``kept`` (``KEPT_FROM`` or more) of each whole text; one without words has quality 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = measures(batch.column("text"))
            quality = np.where(np.isnan(found).all(axis=1), 0, shared.value.scores(features(batch.column("text"), found)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality), pa.array(quality >= KEPT_FROM)], ["doc_id", "quality", "kept"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, quality double, kept boolean")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document of the ``documents`` table."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return score(documents, fit(documents))
