"""Ingest and export: broker records and histogram lines in, typed rows out.

Parsing is a per-row projection of built-in expressions, so it runs in the
map stage next to the scan and works the same on batch and streaming frames.
Bad input is never dropped silently: every rejected record or pair comes out
of a second frame with its raw text and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reflexa.functions.parsing import (as_only_element, format_utc, is_json_array_text, settle, type_bin_elements, type_test_messages,
                                      utc_date)
from reflexa.operators.quantiles import exact_medians, join_on_keys
from reflexa.schemas import RECORD_KEY, TEST_FIELDS
from reflexa.session import fresh_dir


# A JSON string that starts with a bracket, plain or escaped.
QUOTED_BRACKET = r'"\s*[\[\\]'


class RejectedInput(ValueError):
    """Raised in fail-fast mode when input holds a record that does not parse."""


def distinct_records(messages: DataFrame) -> DataFrame:
    """Broker records once each: a record dumped twice has the same coordinates."""
    return messages.dropDuplicates(RECORD_KEY)


def parse_messages(messages: DataFrame) -> DataFrame:
    """All records with their parsed fields and a ``reason`` (NULL when valid).

    Keeps ``key``, ``value`` and ``timestamp`` for checks that need them. The
    caller decides whether to deduplicate records first.
    """
    return settle(type_test_messages(messages.select(*RECORD_KEY, "key", "value", "timestamp")))


def _flatten_tests(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return parsed.select(*RECORD_KEY, *(extra or []), *[F.col(f"t.{f}").alias(f) for f in TEST_FIELDS])


def parse_tests(messages: DataFrame, dedupe: bool = True) -> tuple[DataFrame, DataFrame]:
    """Type JSON test messages; returns ``(tests, rejects)``.

    ``tests`` has the record coordinates and the seven typed fields;
    ``rejects`` has the coordinates, the raw text and a reason.
    """
    src = distinct_records(messages) if dedupe else messages
    return split_parsed(parse_messages(src))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(tests, rejects)`` of parsed records, as ``parse_tests`` returns them."""
    tests = _flatten_tests(parsed.filter(F.col("reason").isNull()))
    rejects = parsed.filter(F.col("reason").isNotNull()).select(
        *RECORD_KEY, F.col("value").alias("raw"), "reason")
    return tests, rejects


def valid_tests_with(messages: DataFrame, extra: list[str]) -> DataFrame:
    """Valid tests of distinct records, keeping some record columns (key, timestamp)."""
    parsed = parse_messages(distinct_records(messages))
    return _flatten_tests(parsed.filter(F.col("reason").isNull()), extra)


def fail_fast(rejects: DataFrame) -> None:
    """Raise on the first reject; an action, for jobs run in strict mode."""
    first = rejects.select("reason", "raw").limit(1).collect()
    if first:
        raise RejectedInput(f"{first[0]['reason']}: {first[0]['raw']!r}")


def histogram_lines(lines: DataFrame) -> DataFrame:
    """Distinct ``(dataset, line_no, line)`` rows of a table of histogram file lines."""
    return (lines.dropDuplicates(["file_name", "line_no"])
            .select(F.col("file_name").alias("dataset"), "line_no", "line"))


def parse_histogram_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(dataset, line_no, line)`` into bins; returns ``(bins, rejects)``.

    A line must be one JSON array; otherwise it is one reject. Each element
    must be a pair whose first value is a finite number and whose second is a
    whole count of at least 0 (quoted forms allowed, extra elements ignored);
    a failing element is one reject while the other pairs of the line survive.
    ``bins`` has ``dataset, line_no, pos, reactiontime, usercount``; ``rejects``
    has ``dataset, line_no, pos, raw, reason`` (``pos`` NULL for a whole line).
    """
    parsed = parse_histogram_elements(lines)
    bins = parsed.filter(F.col("reason").isNull()).select(
        "dataset", "line_no", "pos", "reactiontime", "usercount")
    rejects = parsed.filter(F.col("reason").isNotNull()).select(
        "dataset", "line_no", "pos", "raw", "reason")
    return bins, rejects


def parse_histogram_elements(lines: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Every line's elements, with typed values or a reason; one row per unreadable line.

    A readable but empty array has no element and no reason; with
    ``keep_empty`` it still gives one row with NULL values, so that its data
    set is seen.
    """
    whole = as_only_element(F.col("line"))
    # A string such as "[7,8]" reads like an array once its quotes are gone; only lines that may hold one are typed.
    kinds = F.when(F.col("line").rlike(QUOTED_BRACKET), F.transform(
        F.get(F.from_json(whole, "array<array<variant>>"), F.lit(0)), F.schema_of_variant))
    staged = lines.select("dataset", "line_no", "line", F.from_json(whole, "array<array<string>>").alias("arr"), kinds.alias("kinds"))

    def element_text(x: Column, i: Column) -> Column:
        quoted = F.get("kinds", i) == "STRING"
        return F.when(quoted, F.concat(F.lit('"'), x, F.lit('"'))).otherwise(F.coalesce(x, F.lit("null")))

    checked = staged.select(
        "dataset", "line_no", "line",
        F.when(is_json_array_text(F.col("line")) & (F.size("arr") == 1), F.transform(F.get("arr", F.lit(0)), element_text)).alias("elements"))
    # Only an unreadable line keeps its text, so element rows do not each carry the whole line.
    exploded = checked.select(
        "dataset", "line_no",
        F.when(F.col("elements").isNull(), F.col("line")).alias("line"),
        F.when(F.col("elements").isNull(), F.lit("line is not one JSON array")).alias("line_reason"),
        F.posexplode_outer("elements").alias("p", "element"))
    typed = type_bin_elements(exploded, "element")
    parsed = typed.select(
        "dataset", "line_no",
        F.when(F.col("p").isNotNull(), (F.col("p") + 1).cast("int")).alias("pos"),
        F.when(F.col("line_reason").isNull(), F.col("reactiontime")).alias("reactiontime"),
        F.when(F.col("line_reason").isNull(), F.col("usercount")).alias("usercount"),
        F.coalesce(F.col("element"), F.col("line")).alias("raw"),
        F.coalesce(F.col("line_reason"), F.col("pair_reason")).alias("reason"),
        (F.col("p").isNull() & F.col("line_reason").isNull()).alias("empty_line"),
    )
    parsed = settle(parsed)
    return (parsed if keep_empty else parsed.filter(~F.col("empty_line"))).drop("empty_line")


def tests_to_documents(tests: DataFrame) -> DataFrame:
    """Tests shaped as archive documents: ``age`` as decimal text, ``datetime`` as UTC text."""
    return tests.select(
        "test_id", "medicalid", "operationissue",
        F.col("age").cast("string").alias("age"), "gender",
        format_utc(F.col("datetime")).alias("datetime"), "type", "times")


def document_json(tests: DataFrame) -> Column:
    """One JSON object per test that the message parser reads back to the same fields."""
    doc = F.struct(
        "medicalid", "operationissue",
        F.col("age").cast("string").alias("age"), "gender",
        format_utc(F.col("datetime")).alias("datetime"), "type", "times")
    return F.to_json(doc, {"ignoreNullFields": "false"})


def documents_to_json(tests: DataFrame) -> DataFrame:
    """``(test_id, json)`` for every test."""
    return tests.select("test_id", document_json(tests).alias("json"))


def reject_summary(messages: DataFrame) -> DataFrame:
    """Per UTC arrival day: distinct records, valid tests, rejects and the reject share."""
    parsed = parse_messages(distinct_records(messages))
    return (parsed.groupBy(utc_date(F.col("timestamp")).alias("arrival_date"))
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(F.col("reason").isNull()).alias("n_valid"),
                 F.count_if(F.col("reason").isNotNull()).alias("n_rejected"))
            .withColumn("reject_share", F.col("n_rejected") / F.col("n_records")))


def key_mismatch(messages: DataFrame) -> DataFrame:
    """Valid records whose non-null key differs from the subject id inside the message."""
    tests = valid_tests_with(messages, ["key"])
    return (tests.filter(F.col("key").isNotNull() & (F.col("key") != F.col("medicalid")))
            .select(*RECORD_KEY, "key", "medicalid"))


def arrival_lag_stats(messages: DataFrame) -> DataFrame:
    """Per UTC test day: how late tests reach the broker, to size watermarks.

    The lag is arrival minus test time in seconds. Nearly every test has a lag
    of its own, so the exact medians come from ``exact_medians``; the lags are
    staged, so the messages are parsed once for both aggregates.
    """
    spark = messages.sparkSession
    lag = (F.unix_micros("timestamp") - F.unix_micros("datetime")) / F.lit(1_000_000.0)
    staged = fresh_dir(spark, "arrival-lags")
    (valid_tests_with(messages, ["timestamp"])
     .select(utc_date(F.col("datetime")).alias("test_date"), lag.alias("lag")).write.parquet(staged))
    lags = spark.read.parquet(staged)
    medians = exact_medians(lags, "lag", ["test_date"]).withColumnRenamed("median", "median_lag_s")
    others = lags.groupBy("test_date").agg(
        F.count(F.lit(1)).alias("n_tests"),
        F.max("lag").alias("max_lag_s"),
        F.count_if(F.col("lag") > 60).alias("n_late_60s"),
        F.count_if(F.col("lag") > 86400).alias("n_late_1d"))
    return (join_on_keys(others, medians, ["test_date"])
            .select("test_date", "n_tests", "median_lag_s", "max_lag_s", "n_late_60s", "n_late_1d"))
