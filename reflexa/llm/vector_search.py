"""Approximate nearest neighbours by multi-probe p-stable hashing.

Each of several tables hashes a unit vector by ``PROJECTIONS`` Gaussian directions:
the slot of a direction is the projection divided by a width, rounded down. A near
neighbour's projections differ from the query's by a normal variable whose spread
is the distance, so the chance that it lies in any bucket is a product of normal
probabilities. The distance is estimated for each query from a sample. A query visits buckets in the order of that chance until the chances
add up to ``success``, in every table, and exact cosines rank what the tables found.

Buckets are read in slices of bounded size, so a vector that occurs very often does
not gather in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reflexa.session import fresh_dir, table_path

TABLES = 2
PROJECTIONS = 3
WIDTH = 0.9
#: Slots of a direction are held between -8 and 7; a unit vector's projections rarely leave that range.
_SLOTS = 16
#: Vectors and queries that meet in one group at most, about.
SLICE_ROWS = 20_000
#: Rows of the bounded sample from which the usual distance of neighbours is estimated.
SAMPLE_ROWS = 4_000

_phi = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))), otypes=[float])


class Hasher:
    """The hash functions of all tables, made from a seed."""

    def __init__(self, dimensions: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(TABLES, dimensions, PROJECTIONS))
        self.shifts = rng.uniform(0, WIDTH, size=(TABLES, PROJECTIONS))

    def positions(self, unit: np.ndarray, table: int) -> np.ndarray:
        return (unit @ self.directions[table] + self.shifts[table]) / WIDTH

    def buckets(self, unit: np.ndarray, table: int) -> np.ndarray:
        slots = np.clip(np.floor(self.positions(unit, table)).astype(np.int64) + _SLOTS // 2, 0, _SLOTS - 1)
        return slots @ (_SLOTS ** np.arange(PROJECTIONS))

    def chances(self, unit: np.ndarray, table: int, buckets: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Per query and bucket, the chance that a neighbour at the query's distance lies in the bucket."""
        position = self.positions(unit, table)
        edges = np.arange(_SLOTS + 1) - _SLOTS // 2
        below = _phi((edges - position[:, :, None]) * WIDTH / np.maximum(distances, 1e-6)[:, None, None])
        below[:, :, 0], below[:, :, -1] = 0, 1
        inside = np.diff(below, axis=2)
        out = np.ones((len(unit), len(buckets)))
        for k in range(PROJECTIONS):
            out *= inside[:, k, buckets // _SLOTS**k % _SLOTS]
        return out


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<f8").reshape(-1, dimensions)


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    vectors = vectors / largest
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (64-bit floats as bytes) of the rows that can be compared.

    Null and zero vectors, and vectors that hold a null or a non-finite component, take no part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = [], []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if vec_id is None or not vector.is_valid or vector.values.null_count or not len(vector.values):
                    continue
                values = vector.values.to_numpy(zero_copy_only=False).astype("<f8")
                if np.isfinite(values).all() and values.any():
                    ids.append(vec_id)
                    out.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.binary())], ["vec_id", "vector"])

    return vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")).mapInArrow(
        run, "vec_id long, vector binary")


def nearest_within(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact ``k`` nearest by cosine of each query among the given vectors, itself excluded; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, units = ids[order], _units(vectors[order])
    found: list[tuple[np.ndarray, ...]] = []
    for query_id, query in zip(query_ids, _units(queries), strict=True):
        rough = units @ query
        rough[ids == query_id] = -np.inf
        floor = np.partition(rough, -k)[-k] if len(rough) > k else -2.0
        near = np.flatnonzero(rough >= max(floor, -2.0) - 1e-9)
        exact = (units[near] * query).sum(axis=1)  # the same rounding wherever a vector stands
        best = np.argsort(-exact, kind="stable")[:k]
        found.append((np.full(len(best), query_id), ids[near[best]], exact[best]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, success: float = 0.85) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine.

    Both frames come from ``usable_vectors``, have unique ids and should be stored, as
    they are read several times. Vectors of another length than most take no part.
    ``success`` is the wanted chance that one table finds a neighbour. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; a query never finds
    itself, and finds every other vector if there are only ``k``.
    """
    spark = vectors.sparkSession
    common = vectors.groupBy(F.length("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], empty)
    size, dimensions, total = common["n"], common["n"] // 8, common["count"]
    vectors, queries = (df.where(F.length("vector") == size) for df in (vectors, queries))
    hasher = Hasher(dimensions)

    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    units = _units(np.frombuffer(b"".join(map(bytes, sample["vector"])), "<f8").reshape(-1, dimensions))
    sample_ids = sample["vec_id"].to_numpy()

    def distances(ids: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """How far each query's ``k``-th neighbour in the sample is, itself excluded."""
        cosines = unit @ units.T
        cosines[ids[:, None] == sample_ids] = -1
        near = np.partition(cosines, -min(k, len(units)), axis=1)[:, -min(k, len(units))]
        return np.sqrt(np.maximum(2 - 2 * near, 1e-4))

    # no query looks less far than three in four of the sample need, isolated ones look further
    usual = float(np.quantile(distances(sample_ids[:200], units[:200]), 0.75))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _units(_matrix(batch.column("vector"), dimensions))
                for table in range(TABLES):
                    buckets = hasher.buckets(unit, table) * TABLES + table
                    yield pa.RecordBatch.from_arrays([pa.array(buckets), *batch.columns], ["bucket", *batch.schema.names])

    members = vectors.select("vec_id", "vector").mapInArrow(hashed, "bucket long, vec_id long, vector binary")
    # at most TABLES * 16**PROJECTIONS rows, whatever the input
    sizes = {r["bucket"]: r["count"] for r in members.groupBy("bucket").count().collect()}
    slices = {b: -(-n // SLICE_ROWS) for b, n in sizes.items()}
    query_slices = max(1, -(-queries.count() // SLICE_ROWS))

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                unit = _units(_matrix(part.column("vector"), dimensions))
                far = np.maximum(distances(part.column("vec_id").to_numpy(), unit), usual)
                for table in range(TABLES):
                    own = np.array(sorted(b for b in sizes if b % TABLES == table))
                    chances = hasher.chances(unit, table, own // TABLES, far)
                    order = np.argsort(-chances, axis=1, kind="stable")
                    rows = np.cumsum(np.array([sizes[b] for b in own.tolist()])[order], axis=1)
                    reached = np.cumsum(np.take_along_axis(chances, order, 1), axis=1)
                    done = (reached >= success * chances.sum(axis=1, keepdims=True)) & (rows > min(total - 1, 20 * k))
                    visited = np.arange(len(own)) <= np.argmax(done, axis=1)[:, None]
                    visited |= ~done.any(axis=1, keepdims=True)
                    row, at = np.nonzero(visited)
                    bucket = own[order[row, at]]
                    copies = np.array([slices[b] for b in bucket.tolist()], np.int64)
                    row, bucket = np.repeat(row, copies), np.repeat(bucket, copies)
                    piece = np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), pa.array(piece), part.column("query_slice").take(pa.array(row)), part.column("vec_id").take(pa.array(row)), part.column("vector").take(pa.array(row))],
                        ["bucket", "slice", "query_slice", "query_id", "query"])

    asked = queries.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(query_slices)).alias("query_slice")).mapInArrow(
        probes, "bucket long, slice long, query_slice long, query_id long, query binary")
    by_bucket = F.create_map(*(F.lit(x) for b, n in slices.items() if n > 1 for x in (b, n))) if any(n > 1 for n in slices.values()) else None
    pieces = F.coalesce(by_bucket[F.col("bucket")], F.lit(1)) if by_bucket is not None else F.lit(1)
    held = members.select("bucket", F.pmod(F.xxhash64("vec_id"), pieces).cast("long").alias("slice"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_slices - 1).cast("long"))).alias("query_slice"), "vec_id", "vector")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        else:
            found = nearest_within(right["query_id"].to_numpy(), _matrix(right["query"], dimensions), left["vec_id"].to_numpy(), _matrix(left["vector"], dimensions), k)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    keys = ["bucket", "slice", "query_slice"]
    found = held.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = found.where(F.col("score").isNotNull()).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest neighbours, in the whole ``embeddings`` table, of every vector whose id is divisible by 50."""
    stored = f"{fresh_dir(spark, 'vectors')}/usable"
    usable_vectors(spark.read.parquet(table_path(tables_dir, "embeddings"))).write.parquet(stored)
    vectors = spark.read.parquet(stored)
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
