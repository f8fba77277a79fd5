"""Shards cut from a Hilbert curve over document metadata.

Each document is a point: its language, its source, its length and its id are
quantised to ``2**BITS`` steps each. Points close on the Hilbert curve are close in
every dimension, so a shard, which is a run of the curve, covers a small box of the
metadata and a reader can skip most shards by their minima and maxima.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reflexa.session import fresh_dir, table_path

SHARDS = 40
BITS = 8
#: A shard is sorted in pieces of about this many bytes of text, each by one task.
PIECE_BYTES = 128 << 20


def hilbert_index(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points``, whose columns are below ``2**bits``.

    Axes are untangled from the highest bit down by exchanges and inversions, then
    Gray decoded; the bits of all axes interleave to the index.
    """
    axes = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for bit in range(bits - 1, 0, -1):
        high, low = 1 << bit, (1 << bit) - 1
        for k, axis in enumerate(axes):
            inverted = (axis & high) > 0
            exchange = np.where(inverted, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(inverted, axes[0] ^ low, axes[0] ^ exchange)
            if k:
                axes[k] = axis ^ exchange
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << bit), (1 << bit) - 1, 0)
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ flip) >> bit & 1)
    return index


def _step(name: str, columns: list[str]) -> Column:
    """One of 2**BITS steps for a name, the same for equal names; a missing column is one name."""
    value = F.coalesce(F.col(name).cast("string"), F.lit("")) if name in columns else F.lit("")
    return F.pmod(F.crc32(value), F.lit(1 << BITS)).cast("int")


def order_on_curve(documents: DataFrame) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text, and 16 more) and ``curve``, the document's Hilbert index.

    Needs ``doc_id`` and ``text``; ``lang`` and ``source`` count where they exist.
    Nulls count as empty. Columns named ``size`` or ``curve`` are replaced.
    """
    top = (1 << BITS) - 1
    low, high = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    span = max(1, (high or 0) - (low or 0))
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    length = F.least(F.floor(F.log2(size.cast("double")) * 8), F.lit(top)).cast("int")
    identity = F.coalesce(F.floor((F.col("doc_id") - F.lit(low or 0)).cast("double") / span * top), F.lit(0)).cast("int")

    @F.pandas_udf("long")
    def curve(a: pd.Series, b: pd.Series, c: pd.Series, d: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack([a, b, c, d])))

    columns = documents.columns
    return documents.withColumns({"size": size, "curve": curve(_step("lang", columns), _step("source", columns), length, identity)})


def _cuts(ordered: DataFrame, scratch: str, shards: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Curve index and id of the first row of every piece but the first, and the pieces of a shard.

    Only keys are sorted here. The sorted keys are stored once, so that their
    numbering stays the same if a task runs again.
    """
    spark = ordered.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ordered.select("curve", F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), "size")
    keys.repartitionByRange(count, "curve", "id").sortWithinPartitions("curve", "id").withColumn("place", F.monotonically_increasing_id()).write.parquet(scratch)
    stored = spark.read.parquet(scratch).withColumns({"part": F.shiftright("place", 33), "place": F.col("place").bitwiseAND((1 << 33) - 1)})
    parts = stored.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).orderBy("part").collect()  # a row for each partition
    total, size = sum(r["n"] for r in parts), sum(r["bytes"] for r in parts)
    pieces = max(1, -(-size // (shards * PIECE_BYTES)))
    starts = [s * total // (shards * pieces) for s in range(1, shards * pieces)]
    wanted, before = [], 0
    for r in parts:
        wanted += [(r["part"], rank - before) for rank in starts if before <= rank < before + r["n"]]
        before += r["n"]
    if not wanted:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), pieces
    asked = spark.createDataFrame([(p, k, n) for n, (p, k) in enumerate(wanted)], "part long, place long, cut int")
    found = stored.join(F.broadcast(asked), ["part", "place"]).select("cut", "curve", "id").toPandas().sort_values("cut")
    return found["curve"].to_numpy(), found["id"].to_numpy(), pieces


_NO_ID = -(1 << 63)


def piece_of(curve: np.ndarray, ids: np.ndarray, cut_curves: np.ndarray, cut_ids: np.ndarray) -> np.ndarray:
    """How many cuts lie at or before each (curve, id)."""
    out = np.searchsorted(cut_curves, curve, side="left")
    for value in np.intersect1d(curve, cut_curves):
        same = curve == value
        first, last = np.searchsorted(cut_curves, [value, value + 1])
        out[same] = first + np.searchsorted(cut_ids[first:last], ids[same], side="right")
    return out


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write whole documents to ``path`` as ``shards`` runs of the curve whose row counts differ by one at most.

    A shard is the folder ``shard=<n>``. Rows keep all columns and get ``size``,
    ``curve``, ``piece`` and ``place`` (the order in a piece); columns of those names
    and of the name ``shard`` are replaced. Equal points are ordered by ``doc_id``, so a source that holds much
    of the corpus spreads over several shards. Rows that share an id stay together.
    The text moves between machines once.
    """
    ordered = order_on_curve(documents.drop("shard", "piece", "place"))
    cut_curves, cut_ids, pieces = _cuts(ordered, f"{path}-keys", shards)

    @F.pandas_udf("int")
    def piece(curve: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series(piece_of(curve.to_numpy(), ids.to_numpy(), cut_curves, cut_ids))

    # a task for each piece, so tasks stay equal however large the corpus is
    placed = ordered.withColumn("piece", piece("curve", F.coalesce("doc_id", F.lit(_NO_ID)))).repartitionById(shards * pieces, F.col("piece"))
    place = F.row_number().over(Window.partitionBy("piece").orderBy("curve", "doc_id")) - 1
    placed.withColumns({"place": place.cast("long"), "shard": F.floor(F.col("piece") / pieces).cast("int")}).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """The written rows with ``shard`` and ``slot``, their gapless position in the shard from 0.

    ``documents`` gives the columns that were written.
    """
    added = {"size": "long", "curve": "long", "piece": "int", "place": "long", "shard": "int"}
    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in documents.schema if f.name not in added]
    stored = spark.read.schema(", ".join(fields + [f"{name} {kind}" for name, kind in added.items()])).parquet(path)
    # one row for each PIECE_BYTES of text, so it may be broadcast and the text stays where it is
    before = F.coalesce(F.sum("count").over(Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stored.groupBy("shard", "piece").count().select("shard", "piece", before.alias("before"))
    return stored.join(F.broadcast(starts), ["shard", "piece"]).withColumn("slot", F.col("before") + F.col("place")).drop("before")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ``documents`` table as 40 shards and list what the shard files hold."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    path = f"{fresh_dir(spark, 'shards')}/documents"
    write_shards(documents, path)
    text_crc32 = F.crc32(F.coalesce("text", F.lit("")))
    return read_shards(spark, path, documents).select(
        "doc_id", "size", text_crc32.alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
