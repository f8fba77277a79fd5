"""Byte-level BPE: encode whole texts to token ids and decode them again.

A text is cut by the vocabulary's split pattern, and each piece is merged on its
own: always the adjacent pair of lowest rank, the leftmost of equals. Words and
other short pieces keep the ranks of their pairs in a list, which is searched for
each merge. For longer pieces, a segment tree over the byte positions holds the
rank of the pair that starts at each live position, so finding the next merge is
reading the root and a merge updates three leaves. A piece of n bytes takes
O(n log n) steps, which also bounds the cost of a text that is one very long piece.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.llm.text_arrays import chunks, text_bytes
from reflexa.session import table_path

#: Split pattern of the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Encoded pieces that a task remembers; the memory is emptied when it is full.
REMEMBERED_PIECES = 400_000
#: Bytes of a piece up to which searching a list is faster than keeping a tree.
SHORT_PIECE = 128

_NO_PAIR = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece. Every single byte must have a rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    if n < 2:
        return [ranks[piece]] if n else []
    return _merge_short(piece, ranks) if n <= SHORT_PIECE else _merge_long(piece, ranks)


def _merge_short(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    rank_of = ranks.get
    starts = list(range(len(piece) + 1))  # of the tokens so far, and the end of the piece
    pairs = [rank_of(piece[i : i + 2], _NO_PAIR) for i in starts[:-2]]
    while pairs and (lowest := min(pairs)) != _NO_PAIR:
        i = pairs.index(lowest)
        del starts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank_of(piece[starts[i] : starts[i + 2]], _NO_PAIR)
        if i:
            pairs[i - 1] = rank_of(piece[starts[i - 1] : starts[i + 1]], _NO_PAIR)
    return [ranks[piece[start:end]] for start, end in pairwise(starts)]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    n = len(piece)
    leaves = 1 << (n - 1).bit_length()
    tree = [_NO_PAIR] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank * leaves + i  # the smallest is the leftmost pair of lowest rank
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    following = list(range(1, n + 1))
    preceding = list(range(-1, n))

    def put(position: int, start: int, end: int) -> None:
        rank = ranks.get(piece[start:end]) if end else None
        node = leaves + position
        tree[node] = _NO_PAIR if rank is None else rank * leaves + position
        while node > 1:
            node >>= 1
            left, right = tree[2 * node], tree[2 * node + 1]
            best = left if left < right else right
            if tree[node] == best:
                break
            tree[node] = best

    while tree[1] != _NO_PAIR:
        left = tree[1] % leaves
        merged = following[left]
        after = following[merged]
        following[left] = after
        preceding[after] = left
        put(merged, 0, 0)
        put(left, left, following[after] if after < n else 0)
        if left:
            put(preceding[left], preceding[left], after)
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : following[at]]])
        at = following[at]
    return out


class _PieceIds(dict):
    """Token ids of pieces, packed as 32-bit integers; a missing piece is encoded, and kept if it is short."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        ids = array("i", merge_piece(piece.encode(), self._ranks)).tobytes()
        if len(piece) < 64:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCoder:
    """Encoder and decoder for one vocabulary; made once per task."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._ids_of = _PieceIds(ranks).__getitem__

    def encode_packed(self, text: str | None) -> bytes:
        """Token ids of a whole text like ``encode``, as the bytes of 32-bit integers."""
        return b"".join(map(self._ids_of, self.split(text or "")))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text, without special tokens; null encodes like an empty text."""
        return np.frombuffer(self.encode_packed(text), np.int32).tolist()

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for; an unknown id is an error."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _ranks_of(spark: SparkSession, path: str | None):
    """The vocabulary as a broadcast value; its size is that of the vocabulary file, whatever the corpus."""
    return spark.sparkContext.broadcast(read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def _with_columns(documents: DataFrame, source: str, added: dict[str, tuple[str, pa.DataType]], convert) -> DataFrame:
    """Add the columns ``added`` (name: Spark's and Arrow's type), made of each value of ``source`` by what ``convert`` returns in a task."""
    fields = [f for f in documents.schema if f.name not in added]
    schema = ", ".join([f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in fields] + [f"`{name}` {kind}" for name, (kind, _) in added.items()])
    kept, types = [f.name for f in fields], [kind for _, kind in added.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = convert()
        for batch in chunks(batches, source):
            values = zip(*map(made, batch.column(source).to_pylist()), strict=True) if batch.num_rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *(pa.array(x, t) for x, t in zip(values, types, strict=True))], [*kept, *added])

    return documents.mapInArrow(run, schema)


_IDS = ("array<int>", pa.list_(pa.int32()))


def encode_documents(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``token_ids``, the ids of the whole ``text``; a column of that name is replaced.

    A null or empty text gets an empty array. ``rank_file`` defaults to the
    50,000-token vocabulary in the folder that TOKENIZER_DIR names.
    """
    ranks = _ranks_of(documents.sparkSession, rank_file)

    def convert():
        encode = BytePairCoder(ranks.value).encode
        return lambda text: (encode(text),)

    return _with_columns(documents, "text", {"token_ids": _IDS}, convert)


def decode_documents(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``; null ids decode to no bytes."""
    ranks = _ranks_of(encoded.sparkSession, rank_file)

    def convert():
        decode = BytePairCoder(ranks.value).decode
        return lambda ids: (decode(ids or ()),)

    return _with_columns(encoded, "token_ids", {"decoded": ("binary", pa.binary())}, convert)


def encode_checked(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add ``token_ids`` as ``encode_documents`` does, and ``decoded_sha256``, the SHA-256 of the bytes they decode to."""
    ranks = _ranks_of(documents.sparkSession, rank_file)

    def convert():
        coder = BytePairCoder(ranks.value)

        def both(text: str | None) -> tuple[list[int], str]:
            ids = coder.encode(text)
            return ids, hashlib.sha256(coder.decode(ids)).hexdigest()

        return both

    return _with_columns(documents, "text", {"token_ids": _IDS, "decoded_sha256": ("string", pa.string())}, convert)


def _digests(values: pa.Array, bounds: np.ndarray, left_out: int = 0) -> list[str]:
    """SHA-256 of the values between neighbouring ``bounds``, end to end, without the last ``left_out`` bytes."""
    data, offsets = text_bytes(values)
    return [hashlib.sha256(data[start : max(start, end - left_out)]).hexdigest() for start, end in pairwise(offsets[bounds].tolist())]


def token_digests(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document in one pass and keep digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    one space) and ``decoded_sha256`` (of the decoded bytes), one row per input row.
    """
    ranks = _ranks_of(documents.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(ranks.value)
        all_ids = range(max(coder.tokens) + 1)
        tokens = pa.array([coder.tokens.get(i) for i in all_ids], pa.large_binary())
        names = pa.array([b"%d " % i for i in all_ids], pa.large_binary())
        for batch in chunks(batches):
            packed = [coder.encode_packed(text) for text in batch.column("text").to_pylist()]
            counts = np.array([len(ids) // 4 for ids in packed], np.int64)
            bounds = np.concatenate(([0], np.cumsum(counts)))
            ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
            written, decoded = _digests(names.take(ids), bounds, 1), _digests(tokens.take(ids), bounds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(written, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def corpus_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document of the ``documents`` table."""
    return token_digests(spark.read.parquet(table_path(tables_dir, "documents")))
