"""Exact top-k search by inner product: tiled matrix products of queries and vectors.

Vectors are dealt to shards and queries to blocks, so that one shard and one block,
a tile, fit in a task. A tile is one matrix product, of which each query keeps its
best ``k`` rows. The lists of the shards are then merged ``FAN_IN`` at a time, level
by level, so no task holds more than ``FAN_IN`` lists of a query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reflexa.session import fresh_dir, table_path

#: Components of the vectors that one side of a tile holds, about: 8 MB.
TILE_COMPONENTS = 1 << 20
#: Rows of the score matrix that exist at once.
QUERIES_AT_ONCE = 256
#: Lists of a query that one step of the merge joins.
FAN_IN = 16
#: Longer vectors are multiplied in Python integers: two shorter ones have a product below 2**52.
_LONG = 2.0**26
_LARGEST = 2**63 - 1


def scaled_vectors(table: DataFrame, scale: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """``vec_id``, the columns ``keep`` and ``vector``, which holds ``floor(scale * x)`` of every component x.

    Rows with a null in ``vec_id`` or ``keep``, a null vector, or a null or non-finite
    component take no part. Equal rows count once.
    """
    x = F.col("embedding").cast("array<double>")
    unusable = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (table.dropna(subset=["vec_id", "embedding", *keep]).where(~unusable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), *keep, F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
            .distinct())


def components(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), len(flat) // max(1, len(column)))


def float_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products below 2**53, for which 64-bit floats are exact."""
    return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)


def exact_products(queries: np.ndarray, vectors: np.ndarray, multiply: Callable = float_products) -> np.ndarray:
    """Inner products of integer vectors. Those beyond 64 bits count as the largest or smallest number.

    ``multiply`` gets the vectors whose products stay below 2**52; the few longer ones are multiplied apart.
    """
    def far(rows: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1)) >= _LONG)

    def slowly(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.clip(a.astype(object) @ b.T.astype(object), -_LARGEST, _LARGEST).astype(np.int64)

    long_queries, long_vectors = far(queries), far(vectors)
    if not len(long_queries) and not len(long_vectors):
        return multiply(queries, vectors)
    short, others = queries.copy(), vectors.copy()
    short[long_queries], others[long_vectors] = 0, 0
    out = multiply(short, others)
    out[:, long_vectors] = slowly(queries, vectors[long_vectors])
    out[long_queries] = slowly(queries[long_queries], vectors)
    return out


def largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, largest first; of equal ones the first positions."""
    near = np.arange(len(scores)) if len(scores) <= k else np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return near[np.argsort(-scores[near], kind="stable")[:k]]


def search_tiles(vectors: DataFrame, queries: DataFrame, answer: Callable, schema: str,
                 multiply: Callable = float_products) -> tuple[DataFrame, int]:
    """Let every query meet every vector of its length, and return what ``answer`` finds, and the number of shards.

    ``answer(query, rows, scores)`` gets one query (a dict of its columns), the shard's
    columns but the vectors, as arrays in the order of ``vec_id``, and the query's score for each row. It
    returns columns as in ``schema``, without ``shard``. Both frames should be stored.
    """
    longest = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows = max(1, TILE_COMPONENTS // max(1, longest[1] or 1))
    shards, blocks = (max(1, -(-n // rows)) for n in (longest[0], queries.count()))
    row_hash = F.xxhash64("vec_id", "vector")

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int, prefix: str = "") -> DataFrame:
        return df.select(F.size("vector").alias("length"), F.pmod(row_hash, F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other), *(F.col(c).alias(prefix + c) for c in df.columns))

    fields, asked_columns = [x.split()[0] for x in schema.split(",")], queries.columns
    keys = ["length", "shard", "block"]

    def compare(key: tuple, held: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in fields]
        if held.num_rows and asked.num_rows:
            held = held.sort_by("vec_id")
            asked = asked.drop_columns(keys).rename_columns(asked_columns)
            matrix, query_matrix = components(held["vector"]), components(asked["vector"])
            others = {c: held[c].to_numpy() for c in held.column_names if c not in [*keys, "vector"]}
            about = asked.drop_columns(["vector"]).to_pylist()
            for start in range(0, len(about), QUERIES_AT_ONCE):
                scores = exact_products(query_matrix[start : start + QUERIES_AT_ONCE], matrix, multiply)
                for query, row in zip(about[start : start + QUERIES_AT_ONCE], scores, strict=True):
                    for column, values in zip(out, answer(query, others, row), strict=True):
                        column.append(values)
        found = pa.table({f: np.concatenate(x).astype(np.int64) for f, x in zip(fields, out, strict=True)})
        return found.append_column("shard", pa.array(np.full(found.num_rows, key[1].as_py()), pa.int64()))

    held, asked = dealt(vectors, "shard", shards, "block", blocks), dealt(queries, "block", blocks, "shard", shards, "asked_")
    return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(compare, f"{schema}, shard long"), shards


def merged_lists(found: DataFrame, shards: int, keys: Sequence[str], order: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows of each ``keys`` in the given ``order``, with their ``rank``, from the lists of ``shards`` shards."""
    while True:
        shards = -(-shards // FAN_IN)
        found = found.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys, "shard").orderBy(*order))).where(F.col("rank") <= k)
        if shards == 1:
            return found.drop("shard")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, itself excluded.

    Both frames come from ``scaled_vectors``, should be stored, and have unique ids.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller
    ``vec_id``. Only vectors of the query's length are compared. With fewer than ``k``
    others, all are returned; without any, the query has no row.
    """
    def answer(query: dict, rows: dict[str, np.ndarray], scores: np.ndarray) -> tuple[np.ndarray, ...]:
        others = np.flatnonzero(rows["vec_id"] != query["vec_id"])
        best = others[largest(scores[others], k)]
        return np.full(len(best), query["vec_id"]), rows["vec_id"][best], scores[best]

    found, shards = search_tiles(vectors, queries, answer, "query_id long, vec_id long, score long")
    return merged_lists(found, shards, ["query_id"], [F.desc("score"), "vec_id"], k).select("query_id", "rank", "vec_id", "score")


def embedding_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest inner products, in the whole ``embeddings`` table, of every vector whose id is divisible by 50."""
    stored = fresh_dir(spark, "scaled-vectors")
    scaled_vectors(spark.read.parquet(table_path(tables_dir, "embeddings"))).write.parquet(stored)
    vectors = spark.read.parquet(stored)
    return top_products(vectors, vectors.where("vec_id % 50 = 0"))
