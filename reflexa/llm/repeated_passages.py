"""Remove passages that repeat an earlier part of the corpus, byte for byte.

A byte goes if a string of ``LEAST`` bytes that covers it also starts earlier: in a
document with a smaller id, or earlier in the same one. Sorting every suffix of the
corpus would move it many times over, so only contexts that can hold a repeat travel:

1. Documents are stored in order of id, as chunks of text. Each string of ``LEAST``
   bytes is named by an anchor, the ``ANCHOR`` bytes in it with the smallest hash, so
   equal strings have equal anchors. Strings that follow one another with one anchor
   form a context.
2. Contexts are compared by hash. One that is equal to an earlier one repeats as a whole.
3. Different contexts of one anchor meet in a task, which builds their enhanced suffix
   array and reads all maximal repeats from its interval tree. An anchor with very many
   contexts, such as a common phrase, is settled by hashes of its strings instead, which
   each chunk sends once.
4. Each chunk gathers its spans and cuts them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.llm.repeat_intervals import maximal_repeats
from reflexa.llm.text_arrays import CHUNK_BYTES, SubstringHashes, chunks, merged, text_bytes
from reflexa.session import fresh_dir, table_path

LEAST = 100
ANCHOR = 32
#: An anchor with more different contexts than this is settled by string hashes.
CONTEXTS_PER_ANCHOR = 5_000
#: Buckets of the table of chunks at most; Spark allows 100,000.
TABLE_BUCKETS = 50_000
#: Text whose contexts are compared in one task, about.
BUCKET_BYTES = 8 << 20

_POSITION = np.uint64((1 << 31) - 1)
_WHOLE, _COMPARE, _BY_HASH = 1, 2, 3


class Contexts:
    """The contexts of a chunk: first and last string start, anchor hash and hash of the whole context."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.hashes = SubstringHashes(data)
        self.first = self.last = np.zeros(0, np.int64)
        self.anchor = self.whole = np.zeros(0, np.uint64)
        if len(data) < LEAST:
            return
        key = self.hashes.sliding(ANCHOR)
        key &= ~_POSITION
        key |= np.arange(len(key), dtype=np.uint64)
        span, width = LEAST - ANCHOR + 1, 1
        while 2 * width <= span:
            key = np.minimum(key[:-width], key[width:])
            width *= 2
        key = np.minimum(key[: len(data) - LEAST + 1], key[span - width :][: len(data) - LEAST + 1])
        place = (key & _POSITION).astype(np.int64)
        inside = np.zeros(len(data) + 1, np.int64)
        long = np.diff(offsets) >= LEAST
        np.add.at(inside, offsets[:-1][long], 1)
        np.add.at(inside, offsets[1:][long] - LEAST + 1, -1)
        starts = np.flatnonzero(np.cumsum(inside)[: len(place)] > 0)
        if not len(starts):
            return
        place = place[starts]
        new = np.concatenate(([True], (np.diff(place) != 0) | (np.diff(starts) != 1)))
        # strings of two documents never share an anchor position, so a change of document is a change of anchor
        self.first, self.last = starts[new], starts[np.concatenate((new[1:], [True]))]
        self.anchor = self.hashes.of(place[new], place[new] + ANCHOR)
        self.whole = self.hashes.of(self.first, self.last + LEAST)


def _store_chunks(documents: DataFrame, folder: str, buckets: int, chunk_bytes: int) -> DataFrame:
    """Chunks of whole texts, numbered in order of ``doc_id``, stored by chunk so that joins do not move them."""
    table = "repeats_" + folder.rpartition("-")[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in chunks(batches, limit=chunk_bytes):
            data, offsets = text_bytes(batch.column("text"))
            others = pa.BufferOutputStream()
            with pa.ipc.new_stream(others, (rest := batch.drop_columns(["text"])).schema) as stream:
                stream.write_batch(rest)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([others.getvalue().to_pybytes()], pa.binary()), pa.array([offsets.tolist()], pa.list_(pa.int64())), pa.array([data.tobytes()], pa.binary())],
                ["chunk", "others", "offsets", "data"])
            number += 1

    ordered = documents.repartitionByRange(buckets, "doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(run, "chunk long, others binary, offsets array<long>, data binary")
    rows.write.bucketBy(min(buckets, TABLE_BUCKETS), "chunk").option("compression", "zstd").option("path", f"{folder}/chunks").format("parquet").saveAsTable(table)
    return documents.sparkSession.table(table)


def _chunk(batch: pa.RecordBatch, row: int) -> tuple[int, np.ndarray, np.ndarray]:
    return batch.column("chunk")[row].as_py(), np.frombuffer(batch.column("data")[row].as_buffer() or b"", np.uint8), np.array(batch.column("offsets")[row].as_py())


def _split(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    bounds = np.flatnonzero(np.concatenate(([True], np.diff(bucket[order]) != 0))) if len(order) else []
    for part in np.split(order, bounds[1:]) if len(order) else []:
        yield int(bucket[part[0]]), part


def _per_bucket(rows: DataFrame, names: list[str], partitions: int, handle, schema: str) -> DataFrame:
    """Bring the packed rows of each bucket together and give them to ``handle`` as lists of columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ["bucket", *names]), strict=True):
                if row[0] != bucket:
                    if held:
                        yield from handle([list(x) for x in zip(*held, strict=True)])
                    bucket, held = row[0], []
                held.append(row[1:])
        if held:
            yield from handle([list(x) for x in zip(*held, strict=True)])

    return rows.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(run, schema)


def _joined(values: list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def _sketch(buckets: int):
    """Anchors and context hashes of each chunk, each different context once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, data, offsets = _chunk(batch, row)
                found = Contexts(data, offsets)
                whole, at = np.unique(found.whole, return_index=True)
                anchor = found.anchor[at]
                parts = list(_split((anchor % np.uint64(buckets)).astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _ in parts], pa.int64()), pa.array([chunk] * len(parts), pa.int64()), pa.array([anchor[p].tobytes() for _, p in parts], pa.binary()), pa.array([whole[p].tobytes() for _, p in parts], pa.binary())],
                    ["bucket", "chunk", "anchors", "wholes"])

    return run


def _judge(contexts_per_anchor: int, columns: list[list]) -> Iterator[pa.RecordBatch]:
    """Per chunk, the contexts that repeat as a whole, and those to compare with others of their anchor."""
    chunk, anchors, wholes = columns
    chunk = np.repeat(np.array(chunk), [len(x) // 8 for x in anchors])
    anchor, whole = _joined(anchors, "<u8"), _joined(wholes, "<u8")
    order = np.lexsort((chunk, whole))
    chunk, anchor, whole = chunk[order], anchor[order], whole[order]
    earliest = np.concatenate(([True], whole[1:] != whole[:-1]))
    verdict = np.where(earliest, 0, _WHOLE).astype(np.uint8)
    first = np.flatnonzero(earliest)
    _, back, contexts = np.unique(anchor[first], return_inverse=True, return_counts=True)
    contexts = contexts[back]
    verdict[first] = np.where(contexts > contexts_per_anchor, _BY_HASH, np.where(contexts > 1, _COMPARE, 0))
    told = np.flatnonzero(verdict)
    parts = [(c, told[p]) for c, p in _split(chunk[told])]
    yield pa.RecordBatch.from_arrays(
        [pa.array([c for c, _ in parts], pa.int64()), pa.array([whole[p].tobytes() for _, p in parts], pa.binary()), pa.array([verdict[p].tobytes() for _, p in parts], pa.binary())],
        ["chunk", "wholes", "verdicts"])


def _verdicts(found: Contexts, told: list[dict] | None) -> np.ndarray:
    """The verdict on each context of a chunk; a later copy within the chunk repeats as a whole."""
    out = np.zeros(len(found.whole), np.uint8)
    if told:
        known, verdict = _joined([x["wholes"] for x in told], "<u8"), _joined([x["verdicts"] for x in told], np.uint8)
        order = np.argsort(known)
        at = np.minimum(np.searchsorted(known, found.whole, sorter=order), len(known) - 1)
        out = np.where(known[order[at]] == found.whole, verdict[order[at]], 0)
    later = np.ones(len(out), bool)
    later[np.unique(found.whole, return_index=True)[1]] = False
    return np.where(later, _WHOLE, out)


def _send(buckets: int):
    """Contexts to compare, as text or as hashes of their strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, data, offsets = _chunk(batch, row)
                found = Contexts(data, offsets)
                verdict = _verdicts(found, batch.column("told")[row].as_py())
                sent = np.flatnonzero(verdict == _COMPARE)
                out = []
                for bucket, part in _split((found.anchor[sent] % np.uint64(buckets)).astype(np.int64)):
                    own = sent[part]
                    first, end = found.first[own], found.last[own] + LEAST
                    out.append((bucket, chunk, first.astype("<i8").tobytes(), (end - first).astype("<i8").tobytes(), b"".join(data[a:b].tobytes() for a, b in zip(first, end, strict=True)), False))
                own = np.flatnonzero(verdict == _BY_HASH)
                starts = _ranges(found.first[own], found.last[own] + 1)
                strings, at = np.unique(found.hashes.of(starts, starts + LEAST), return_index=True)
                for bucket, part in _split((strings % np.uint64(buckets)).astype(np.int64)):
                    out.append((bucket, chunk, starts[at[part]].astype("<i8").tobytes(), b"", strings[part].tobytes(), True))
                yield pa.RecordBatch.from_arrays([pa.array(list(x), k) for x, k in zip(zip(*out, strict=True) if out else [[]] * 6, _SENT, strict=True)], ["bucket", "chunk", "starts", "lengths", "data", "hashed"])

    return run


_SENT = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()]


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    length = ends - starts
    return np.repeat(starts - np.cumsum(length) + length, length) + np.arange(length.sum())


def _compare(columns: list[list]) -> Iterator[pa.RecordBatch]:
    """Spans of each chunk that repeat an earlier place: all occurrences of a repeat but the first."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for hashed in (True, False):
        chunk, starts, lengths, data = ([x for x, h in zip(c, columns[4], strict=True) if h == hashed] for c in columns[:4])
        if not chunk:
            continue
        chunk, start = np.repeat(np.array(chunk), [len(x) // 8 for x in starts]), _joined(starts, "<i8")
        if hashed:
            strings = _joined(data, "<u8")
            order = np.lexsort((start, chunk, strings))
            later = order[1:][strings[order[1:]] == strings[order[:-1]]]
            found.append((chunk[later], start[later], start[later] + LEAST))
            continue
        length, text = _joined(lengths, "<i8"), _joined(data, np.uint8)
        begin = np.cumsum(length) - length
        suffix = _ranges(begin, begin + length - LEAST + 1)
        context = np.repeat(np.arange(len(length)), length - LEAST + 1)
        groups = SubstringHashes(text).of(suffix, suffix + LEAST)
        for size, own in maximal_repeats(text, suffix, (begin + length)[context], groups, LEAST, suffix == begin[context]):
            place = start[context[own]] + suffix[own] - begin[context[own]]
            later = np.lexsort((place, chunk[context[own]]))[1:]
            found.append((chunk[context[own]][later], place[later], place[later] + size))
    if found:
        chunk, start, end = (np.concatenate(x) for x in zip(*found, strict=True))
        parts = [(c, *merged(start[p], end[p])) for c, p in _split(chunk)]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in parts], pa.int64()), *(pa.array([x[k].astype("<i8").tobytes() for x in parts], pa.binary()) for k in (1, 2))], ["chunk", "starts", "ends"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            _, data, offsets = _chunk(batch, row)
            found = Contexts(data, offsets)
            verdict = _verdicts(found, batch.column("told")[row].as_py())
            whole, own = verdict == _WHOLE, verdict == _BY_HASH
            again = _ranges(found.first[own], found.last[own] + 1)  # strings that the chunk sent once and holds several times
            again = np.delete(again, np.unique(found.hashes.of(again, again + LEAST), return_index=True)[1])
            spans = batch.column("spans")[row].as_py() or []
            starts = np.concatenate([found.first[whole], again, *(np.frombuffer(x["starts"], "<i8") for x in spans)])
            ends = np.concatenate([found.last[whole] + LEAST, again + LEAST, *(np.frombuffer(x["ends"], "<i8") for x in spans)])
            # spans never cross texts; those that only touch at a text's edge must stay apart
            text = np.searchsorted(offsets, starts, side="right") - 1
            starts, ends = merged(starts + text, ends + text)
            text = np.searchsorted(offsets + np.arange(len(offsets)), starts, side="right") - 1
            own = np.searchsorted(text, np.arange(len(offsets)))
            starts, ends = starts - text, ends - text
            out = [[{"start": int(a), "end": int(b)} for a, b in zip((starts[i:j] - o).tolist(), (ends[i:j] - o).tolist(), strict=True)] for i, j, o in zip(own[:-1], own[1:], offsets[:-1], strict=True)]
            texts = [data[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            (others,) = pa.ipc.open_stream(batch.column("others")[row].as_buffer())
            yield pa.RecordBatch.from_arrays([*others.columns, pa.array(texts, pa.binary()), pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], [*others.schema.names, "data", "spans"])


def find_repeats(documents: DataFrame, contexts_per_anchor: int = CONTEXTS_PER_ANCHOR, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Find in each ``text`` the byte ranges that repeat an earlier place of the corpus.

    Returns ``data`` (the text's UTF-8 bytes) and ``spans`` in place of ``text``, beside
    all other columns; columns of those two names are replaced.

    Judged on the texts as given, not on what is left of them. Spans are maximal, in
    order and never cross texts. A null text counts as empty. Null ids come first, and
    rows that share an id come in any order, but always the same one within a run.
    """
    spark = documents.sparkSession
    documents = documents.drop("data", "spans").withColumn("doc_id", F.col("doc_id").cast("long"))
    folder = fresh_dir(spark, "repeats")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    # mapInArrow refuses names with a backtick, so other columns travel under plain names
    names = [f.name for f in documents.schema if f.name != "text"] + ["data", "spans"]
    documents = documents.toDF(*[c if c in ("doc_id", "text") else f"given_{k}" for k, c in enumerate(documents.columns)])
    stored = _store_chunks(documents, folder, buckets, chunk_bytes)

    sketch = stored.select("chunk", "offsets", "data").mapInArrow(_sketch(buckets), "bucket long, chunk long, anchors binary, wholes binary")
    _per_bucket(sketch, ["chunk", "anchors", "wholes"], buckets, partial(_judge, contexts_per_anchor), "chunk long, wholes binary, verdicts binary").write.parquet(f"{folder}/verdicts")
    told = spark.read.parquet(f"{folder}/verdicts").groupBy("chunk").agg(F.collect_list(F.struct("wholes", "verdicts")).alias("told"))

    sent = stored.select("chunk", "offsets", "data").join(told, "chunk").mapInArrow(_send(buckets), "bucket long, chunk long, starts binary, lengths binary, data binary, hashed boolean")
    _per_bucket(sent, ["chunk", "starts", "lengths", "data", "hashed"], buckets, _compare, "chunk long, starts binary, ends binary").write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans").groupBy("chunk").agg(F.collect_list(F.struct("starts", "ends")).alias("spans"))

    kept = [f"{f.name} {f.dataType.simpleString()}" for f in documents.schema if f.name != "text"] + ["data binary", "spans array<struct<start:long,end:long>>"]
    return stored.join(told, "chunk", "left").join(spans, "chunk", "left").mapInArrow(_cut, ", ".join(kept)).toDF(*names)


def repeat_digests(found: DataFrame) -> DataFrame:
    """Per document, its size, the bytes and spans removed, and the SHA-256 of the bytes left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, spans in zip(batch.column("data").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                kept, at = hashlib.sha256(), 0
                for span in spans:
                    kept.update(data[at : span["start"]])
                    at = span["end"]
                kept.update(data[at:])
                rows.append((len(data), sum(s["end"] - s["start"] for s in spans), len(spans), kept.hexdigest()))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(list(x), k) for x, k in zip(columns, [pa.int64()] * 3 + [pa.string()], strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return found.select("doc_id", "data", "spans").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document of the ``documents`` table without its repeated passages."""
    return repeat_digests(find_repeats(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")))
