"""Small helpers for building inputs and comparing results."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from reflexa.schemas import ARCHIVE_SCHEMA, BIN_SCHEMA, CHANGE_SCHEMA, MESSAGE_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``yyyy-MM-dd HH:mm:ss[.fff]``."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def bins(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BIN_SCHEMA)


def tests_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def changes_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def messages_df(spark: SparkSession, values: list[str | None], start: str = "2016-11-03 21:00:00") -> DataFrame:
    base = ts(start)
    rows = [(None, v, "reaction-tests", 0, i, base + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def as_naive_utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


def rows_of(df: DataFrame, cols: list[str] | None = None) -> list[tuple]:
    cols = cols or df.columns
    return sorted((tuple(as_naive_utc(r[c]) for c in cols) for r in df.collect()), key=repr)


def approx(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(approx(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> bool:
    return len(got) == len(want) and all(approx(g, w, rel) for g, w in zip(got, want))
