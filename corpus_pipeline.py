"""Prepare a corpus for training: from raw documents to token ids in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
stored before the next stage reads it. All stages but the last return the columns
of ``documents``; ``n_chars`` follows the text where a stage cuts it. Other columns
may have any names and are passed on unchanged, but for ``token_ids`` and
``decoded_sha256``, which the last stage writes. A table without rows gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.llm.byte_pair import encode_checked
from reflexa.llm.decontaminate import cut_spans, find_passages
from reflexa.llm.language_id import fit, identify
from reflexa.llm.near_duplicates import near_duplicates
from reflexa.llm.repeated_passages import find_repeats
from reflexa.session import fresh_dir, table_path


def _set_apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with names for the user's own columns that no stage uses, and the columns as they were."""
    names = [c if c in ("doc_id", "text", "lang") else f"given_{k}" for k, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(name).alias(c) for name, c in zip(names, docs.columns, strict=True)]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no known language."""
    docs, given = _set_apart(docs)
    return identify(docs, fit(docs)).where(~F.col("rejected")).select(given)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    docs, given = _set_apart(docs)
    # an id that stands for several texts stays if one of them does
    dropped = near_duplicates(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(given)


def _cut(found: DataFrame, given: list[Column]) -> DataFrame:
    docs = cut_spans(found).select(given)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages that repeat an earlier part of the corpus."""
    docs, given = _set_apart(docs)
    return _cut(find_repeats(docs).withColumnRenamed("data", "text"), given)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of the ``benchmark`` table."""
    docs, given = _set_apart(docs)
    return _cut(find_passages(docs, spark.read.parquet(table_path(tables_dir, "benchmark"))), given)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of each text, and the SHA-256 of the bytes they decode to."""
    added = ["token_ids", "decoded_sha256"]
    docs, given = _set_apart(docs.drop(*added))
    return encode_checked(docs).select(*given, *added)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table; each result is stored in the shared folder."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
