"""Near-duplicate documents: MinHash with banding, verified on full shingle sets.

1. Each document gets its set of five-word shingles, and ``HASHES`` minima of
   universal hash functions. Documents with equal sets are one class from here on.
2. Minima are cut into bands. Classes that agree in a whole band meet, and those whose
   signatures are similar enough form candidate groups.
3. In each candidate group the similarity is computed on the full sets, and links of
   ``SIMILARITY`` or more give the final groups.

Groups of steps 2 and 3 are joined by alternating large-star and small-star. A task
never lists all pairs of a group: it asks for an item's links only while the rest is
not yet in one component. Groups too large for a task are dealt in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.llm.components import components_within, connected_components, in_blocks
from reflexa.llm.text_arrays import SPACED_WORD, SubstringHashes, chunks, mix, text_bytes, windows, word_spans
from reflexa.session import fresh_dir, table_path

SHINGLE_WORDS = 5
SIMILARITY = (75, 100)
BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Equal minima, of ``HASHES``, from which a pair is a candidate: 4.5 standard deviations below 0.75.
LEAST_EQUAL = 74
#: Signatures, and shingles, that meet in one task at most, about.
MEETING_SIGNATURES = 20_000
MEETING_SHINGLES = 2_000_000

_rng = np.random.default_rng(75)
_FACTORS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted 64-bit hashes of the different shingles of each text; empty without words."""
    data, offsets = text_bytes(column)
    starts, ends, firsts = word_spans(data, offsets, SPACED_WORD)
    hashes, bounds = windows(SubstringHashes(data, fold_case=True).of(starts, ends), firsts, SHINGLE_WORDS)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        minima = np.zeros((len(sets), HASHES), np.uint64)
        keys = np.zeros((2, len(sets)), np.int64)
        if len(full):
            joined = np.concatenate([sets[k] for k in full])
            bounds = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
            for k in range(HASHES):
                minima[full, k] = np.minimum.reduceat(joined * _FACTORS[k] + _SHIFTS[k], bounds)
            for k in range(2):
                keys[k, full] = np.add.reduceat(mix(joined + np.uint64(k)), bounds).view(np.int64)
        bands = np.zeros((len(sets), BANDS), np.uint64)
        for k in range(ROWS):
            bands = mix(bands + minima[:, k::ROWS] + np.arange(1, BANDS + 1, dtype=np.uint64))
        signature = (minima >> np.uint64(40)).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("print"), pa.array(sizes, pa.int64()), pa.array(keys[0]), pa.array(keys[1]), pa.array(bands.view(np.int64).tolist(), pa.list_(pa.int64())), pa.array([s.tobytes() for s in signature], pa.binary())],
            ["doc_id", "print", "n_shingles", "key1", "key2", "bands", "signature"])


def _stars(meetings: DataFrame, payload: str, linker: Callable[[list[bytes]], Callable[[int], np.ndarray]]) -> DataFrame:
    """Links that join each component of each meeting; ``linker`` compares the payloads of one meeting."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close(ids: list[int], values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            ids = np.array(ids)
            labels = components_within(len(ids), linker(values))
            least = np.full(len(ids), np.iinfo(np.int64).max)
            np.minimum.at(least, labels, ids)
            linked = least[labels] != ids
            return least[labels][linked], ids[linked]

        meeting, ids, values = None, [], []
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 2]
            for key, own, value in zip(*(batch.column(c).to_pylist() for c in ("meeting", "id", payload)), strict=True):
                if key != meeting:
                    if len(ids) > 1:
                        found.append(close(ids, values))
                    meeting, ids, values = key, [], []
                ids.append(own)
                values.append(value)
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        if len(ids) > 1:
            a, b = close(ids, values)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return meetings.select("meeting", "id", payload).repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a long, b long")


def similar_signatures(values: list[bytes]) -> Callable[[int], np.ndarray]:
    """Which signatures of a meeting agree in at least ``LEAST_EQUAL`` minima."""
    signatures = np.frombuffer(b"".join(values), np.uint8).reshape(len(values), HASHES)
    return lambda k: (signatures == signatures[k]).sum(axis=1) >= LEAST_EQUAL


def similar_sets(values: list[bytes]) -> Callable[[int], np.ndarray]:
    """Which shingle sets of a meeting have an exact similarity of at least ``SIMILARITY``."""
    sizes = np.array([len(v) // 8 for v in values])
    _, ids = np.unique(np.frombuffer(b"".join(values), "<u8"), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    inside = np.zeros(int(ids.max(initial=0)) + 1, np.int64)

    def row(k: int) -> np.ndarray:
        own = ids[bounds[k] : bounds[k + 1]]
        inside[own] = 1
        shared = np.add.reduceat(inside[ids], bounds[:-1])
        inside[own] = 0
        return SIMILARITY[1] * shared >= SIMILARITY[0] * (sizes + sizes[k] - shared)

    return row


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose texts are nearly the same.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the group)
    and ``kept`` (true for that document). A null text, or one without words, has no
    shingles and is alone. A null id is alone and kept. Different texts that share an id
    have a row and a group each. ``documents`` is read twice.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("print"))
    texts.mapInArrow(_profiles, "doc_id long, print long, n_shingles long, key1 long, key2 long, bands array<long>, signature binary").write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")

    known = profiles.where("n_shingles > 0 and doc_id is not null")
    # a class is named by its content, as texts of different classes may share an id; its first row stands for it
    classes = known.groupBy("key1", "key2").agg(F.min(F.struct("doc_id", "print")).alias("first")).select("key1", "key2", F.xxhash64("key1", "key2").alias("id"), F.col("first.doc_id").alias("least"), F.col("first.print").alias("least_print"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    members = known.join(classes, ["key1", "key2"]).where("doc_id = least and print = least_print").dropDuplicates(["id"]).select("id", "least", "least_print", "n_shingles", "bands", "signature")
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    banded = members.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    meeting = in_blocks(banded.join(shared, "band"), "band", "size", MEETING_SIGNATURES).join(members.select("id", "signature"), "id")
    candidates = connected_components(_stars(meeting, "signature", similar_signatures).distinct())
    candidates.write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("component"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())], ["id", "component", "shingles"])

    chosen = candidates.join(members.select("id", F.col("least").alias("doc_id"), F.col("least_print").alias("print")), "id")
    full = texts.dropna().join(chosen, ["doc_id", "print"]).select("id", "component", "text").mapInArrow(sets, "id long, component long, shingles binary")
    full.write.parquet(f"{folder}/sets")
    full = spark.read.parquet(f"{folder}/sets")
    sizes = candidates.join(members.select("id", "n_shingles"), "id").groupBy("component").agg(F.sum("n_shingles").alias("size"))
    links = _stars(in_blocks(full.join(sizes, "component"), "component", "size", MEETING_SHINGLES), "shingles", similar_sets)
    groups = connected_components(links)

    linked = groups.join(classes.select("id", "least"), "id")
    linked = linked.select("id", "component").join(linked.groupBy("component").agg(F.min("least").alias("smallest")), "component")
    grouped = classes.join(linked, "id", "left").select("key1", "key2", F.coalesce("smallest", "least").alias("component"))
    alone = F.col("n_shingles") == 0
    result = profiles.select("doc_id", "n_shingles", "key1", "key2").join(grouped, ["key1", "key2"], "left")
    component = F.when(alone, F.col("doc_id")).otherwise(F.coalesce("component", "doc_id"))
    result = result.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
