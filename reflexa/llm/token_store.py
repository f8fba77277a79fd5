"""A compressed store of token ids: encode texts, write blocks in document order, read them back.

The store is a folder of Parquet files. Each row of ``blocks`` is one independent
rANS block of whole documents, and ``frequencies`` holds the table that all blocks
share. Blocks follow one another in ascending ``doc_id`` order.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reflexa.llm.range_coder import RangeCoder, Table, scaled_frequencies
from reflexa.llm.text_arrays import chunks, text_bytes
from reflexa.session import fresh_dir, table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: A block closes once it holds this many ids; a longer document fills a block alone.
BLOCK_TOKENS = 1 << 18
#: Encoded words that a Python worker remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 500_000

#: The split pattern of the tokenizer, for lower-case text without white space.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
#: Byte-level tokenizers write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_NAMES = {byte: 0x100 + k for k, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class _Words(dict):
    """Ids of space-separated words, found on first use; a full memory is emptied by its owner."""

    def __init__(self, tokenizer, kind: str) -> None:
        self._tokenizer, self._model, self._kind = tokenizer, tokenizer.model, kind
        self._pieces: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if not word:
            found = b""
        elif word.isprintable() and max(word) < "\u0100":
            # normal form C and without white space, so only lower case and splitting come before the model
            low = word.lower()
            if low.isalpha():
                found = self._pieces.get(low) or self._piece(low)
            else:
                found = b"".join([self._pieces.get(piece) or self._piece(piece) for piece in _PIECES(low)])
        else:
            found = array(self._kind, self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def _piece(self, piece: str) -> bytes:
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_NAMES)
        found = self._pieces[piece] = array(self._kind, [token.id for token in self._model.tokenize(written)]).tobytes()
        return found

    def trim(self) -> None:
        for known in (self, self._pieces):
            if len(known) > REMEMBERED_WORDS:
                known.clear()


_remembered: dict[int, _Words] = {}


class WordEncoder:
    """Token ids of whole texts by a tokenizer whose words never cross a space or a line break.

    The library encodes each different space-separated word once; a text's ids are
    those of its words in order, exactly as the library gives for the whole text.
    """

    def __init__(self, definition: str) -> None:
        key = zlib.crc32(definition.encode())
        if key not in _remembered:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(definition)
            tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
            _remembered[key] = _Words(tokenizer, "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I")
        self._words = _remembered[key]
        self.id_bytes = array(self._words._kind).itemsize

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Per text, its ids as little-endian unsigned integers of ``id_bytes`` bytes."""
        self._words.trim()
        find = self._words.__getitem__
        return [b"".join(map(find, (text or "").replace("\n", " ").split(" "))) for text in texts]


def encode_words(documents: DataFrame, tokenizer_file: str | None = None, end_id: int = END_ID) -> DataFrame:
    """``doc_id``, ``id_bytes`` and ``ids``: the ids of each whole text and ``end_id``, as little-endian integers of that width.

    A null or empty text gives the end id alone. ``tokenizer_file`` defaults to the
    49,000-token word vocabulary in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        end = int(end_id).to_bytes(encoder.id_bytes, "little")
        for batch in chunks(batches):
            ids = [found + end for found in encoder.encode(batch.column("text").to_pylist())]
            width = pa.array([encoder.id_bytes] * len(ids), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), width, pa.array(ids, pa.binary())], ["doc_id", "id_bytes", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, id_bytes int, ids binary")


def _id_counts(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as long as the vocabulary, whatever the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                ids = text_bytes(batch.column("ids"))[0].view(f"<u{batch.column('id_bytes')[0]}")
                more = np.bincount(ids, minlength=len(counts))
                more[: len(counts)] += counts
                counts = more
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    rows = encoded.select("id_bytes", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_store(encoded: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write ``doc_id``, ``id_bytes`` (one width for all rows) and ``ids`` as a store of rANS blocks at ``path``.

    ``encoded`` is read twice, so pass a stored table. Documents are ordered by
    ``doc_id``, nulls first; rows that share an id stand together in any order.
    """
    spark = encoded.sparkSession
    table = Table(scaled_frequencies(_id_counts(encoded)))
    shared = spark.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = RangeCoder(shared.value), TaskContext.get().partitionId()
        block, before = 0, 0
        held: list[bytes] = []
        names: list[int | None] = []

        def close() -> pa.RecordBatch:
            nonlocal block, before, held, names
            lengths = [len(ids) // width for ids in held]
            payload = coder.encode(np.frombuffer(b"".join(held), f"<u{width}"))
            row = {"part": [part], "block": [block], "tokens_before": [before], "n_tokens": [sum(lengths)], "doc_ids": [names], "lengths": [lengths], "payload": [payload]}
            block, before, held, names = block + 1, before + sum(lengths), [], []
            return pa.RecordBatch.from_pydict(row, schema=_BLOCK_ARROW)

        size, width = 0, 4
        for batch in batches:
            width = batch.column("id_bytes")[0].as_py() if batch.num_rows else width
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                names.append(doc_id)
                held.append(ids)
                size += len(ids) // width
                if size >= BLOCK_TOKENS:
                    yield close()
                    size = 0
        if held:
            yield close()

    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = encoded.select("doc_id", "id_bytes", "ids").repartitionByRange(count, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(table.frequencies.tolist(),)], "frequencies array<long>").write.parquet(f"{path}/frequencies")


_BLOCK_SCHEMA = "part int, block int, tokens_before long, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary"
_BLOCK_ARROW = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
                          ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    blocks = spark.read.parquet(f"{path}/blocks")
    # one row for each range partition of the writer
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = totals.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("part_start"))
    frequencies = spark.read.parquet(f"{path}/frequencies").first()[0]
    table = spark.sparkContext.broadcast(Table(np.array(frequencies, np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = RangeCoder(table.value)
        for batch in batches:
            for row in range(batch.num_rows):
                of = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = coder.decode(of["payload"].as_buffer())
                lengths = np.array(of["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                start = of["part_start"].as_py() + of["tokens_before"].as_py()
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of["doc_ids"].as_py(), pa.int64()), pa.array(start + ends - lengths), pa.array(lengths),
                     pa.array([raw[4 * (e - n) : 4 * e] for n, e in zip(lengths.tolist(), ends.tolist(), strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(before), "part").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token store, read it back, and give each document's place, length and CRC-32."""
    folder = fresh_dir(spark, "token-store")
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    encode_words(documents).write.parquet(f"{folder}/encoded")
    write_store(spark.read.parquet(f"{folder}/encoded"), f"{folder}/store")
    return read_store(spark, f"{folder}/store").select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
