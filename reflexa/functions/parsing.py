"""Expressions and staged projections that validate and type raw JSON text.

Everything here is a built-in Spark expression, evaluated in the JVM inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reflexa.schemas import TEST_FIELDS

# A JSON number, optionally padded with white space (as a quoted number may be).
NUMBER_PATTERN = r"^\s*-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# A decimal integer with an optional sign and no padding.
INTEGER_PATTERN = r"^-?\d+$"
# The only accepted wire format of a test time: 24-hour clock, milliseconds, no zone.
DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

# Every field read as text first, so that quoted numbers are seen and typed by us.
RAW_TEST_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in TEST_FIELDS if f != "times"]
    + [T.StructField("times", T.ArrayType(T.StringType()))]
)


def _json_trimmed(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\r\n"))


def is_json_object_text(text: Column) -> Column:
    """True when the text is one JSON object, white space around it allowed.

    Checked by its first and last characters; ``from_json`` checks the rest.
    """
    t = _json_trimmed(text)
    return t.startswith("{") & t.endswith("}")


def is_json_array_text(text: Column) -> Column:
    """True when the text is one JSON array, white space around it allowed."""
    t = _json_trimmed(text)
    return t.startswith("[") & t.endswith("]")


def as_only_element(text: Column) -> Column:
    """The text as a JSON array around it, which has one element unless more text follows the first value."""
    return F.concat(F.lit("["), text, F.lit("]"))


def number_text(text: Column) -> Column:
    """The number written in ``text`` as a double, or NULL unless it looks like a JSON number.

    The pattern admits no NaN or Infinity spelling; only an overflow such as
    ``1e400`` still yields an infinite value, which ``finite`` removes.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite(d: Column) -> Column:
    """``d`` if it is a finite double, else NULL (NaN fails the comparison)."""
    return F.when(F.abs(d) < F.lit(float("inf")), d)


def finite_number(text: Column) -> Column:
    """The finite number written in ``text``, else NULL."""
    return finite(number_text(text))


def whole_count(d: Column) -> Column:
    """A finite double that is a non-negative whole number, as a bigint, else NULL."""
    return F.when((d >= 0) & (d == F.floor(d)) & (d < F.lit(9.2e18)), d.cast("bigint"))


def strict_int(text: Column) -> Column:
    """An integer written without a fraction, fitting 32 bits, else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss.SSS`` as a UTC instant; NULL for any other form.

    The pattern check rejects ISO ``T``/``Z`` forms and missing milliseconds; the
    parser rejects impossible calendar values such as month 13 or 30 February.
    The explicit ``+00:00`` makes the result independent of the session zone.
    """
    return F.when(
        text.rlike(DATETIME_PATTERN),
        F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(DATETIME_FORMAT + "XXX")),
    )


def format_utc(ts: Column) -> Column:
    """Format an instant as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC (session zone UTC)."""
    return F.date_format(ts, DATETIME_FORMAT)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def settle(df: DataFrame) -> DataFrame:
    """Fix each row's computed columns before a filter reads them.

    Catalyst pushes a filter below the projections it reads from and inlines
    their expressions; a ``reason`` column that refers to a parsed document
    many times would then parse the document once per reference. Passing the
    row through a one-element generator evaluates every column once; a filter
    above it reads them as plain values and cannot be pushed past it.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def type_test_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``t`` (the seven typed fields) and ``reason`` (NULL when valid) to a frame of messages.

    A valid message is one JSON object with all seven fields present and
    non-null; ``age`` an integer or a string of one; ``datetime`` exactly
    ``yyyy-MM-dd HH:mm:ss.SSS``; ``times`` an array of finite numbers or strings
    of them. Extra keys are ignored.

    The work is staged in projections so that each message is parsed once and
    each field typed once: a costly expression referenced more than once is
    never inlined into the next projection.
    """
    keep = [c for c in df.columns]
    listed = df.select(*keep, F.from_json(as_only_element(F.col(value)), T.ArrayType(RAW_TEST_SCHEMA)).alias("_docs"),
                       is_json_object_text(F.col(value)).alias("_obj"))
    staged = listed.select(*keep, F.when(F.size("_docs") == 1, F.get("_docs", F.lit(0))).alias("_raw"), "_obj")
    typed = staged.select(
        *keep, "_raw", "_obj",
        strict_int(F.col("_raw.age")).alias("_age"),
        utc_timestamp(F.col("_raw.datetime")).alias("_dt"),
        F.transform(F.transform(F.col("_raw.times"), number_text), finite).alias("_times"))
    times_ok = F.forall(F.col("_times"), lambda x: x.isNotNull())
    reason = F.when(F.col(value).isNull(), F.lit("null message"))
    reason = reason.when(~F.col("_obj") | F.col("_raw").isNull(), F.lit("not a JSON object"))
    for f in TEST_FIELDS:
        reason = reason.when(F.col(f"_raw.{f}").isNull(), F.lit(f"missing or null field {f}"))
    reason = (reason
              .when(F.col("_age").isNull(), F.lit("age is not an integer"))
              .when(F.col("_dt").isNull(), F.lit("datetime is not yyyy-MM-dd HH:mm:ss.SSS"))
              .when(~times_ok, F.lit("times holds a value that is not a finite number")))
    fields = F.struct(
        F.col("_raw.medicalid").alias("medicalid"),
        F.col("_raw.operationissue").alias("operationissue"),
        F.col("_age").alias("age"),
        F.col("_raw.gender").alias("gender"),
        F.col("_dt").alias("datetime"),
        F.col("_raw.type").alias("type"),
        F.col("_times").alias("times"),
    )
    return typed.select(*keep, fields.alias("t"), reason.alias("reason"))


def type_bin_elements(df: DataFrame, element: str = "element") -> DataFrame:
    """Add ``reactiontime``, ``usercount`` and ``pair_reason`` for one histogram element per row.

    The element must be an array of at least two values; the first a finite
    number, the second a whole count of at least 0 (quoted forms allowed,
    extra values ignored). Staged like ``type_test_messages``: the element is
    parsed once and each value typed once.
    """
    keep = [c for c in df.columns]
    pair = df.select(*keep, F.from_json(F.col(element), "array<string>").alias("_pair"))
    raw = pair.select(*keep, F.col("_pair").isNull().alias("_not_array"), F.size("_pair").alias("_n"),
                      number_text(F.get(F.col("_pair"), 0)).alias("_v0"),
                      number_text(F.get(F.col("_pair"), 1)).alias("_v1"),
                      F.get(F.col("_pair"), 1).try_cast("bigint").alias("_exact"))
    vals = raw.select(*keep, "_not_array", "_n", finite(F.col("_v0")).alias("_rt"),
                      finite(F.col("_v1")).alias("_w"), "_exact")
    # a whole number beyond 2**53 is exact as text only
    count = F.when(F.col("_w") >= 2**53, F.coalesce("_exact", whole_count(F.col("_w")))).otherwise(whole_count(F.col("_w")))
    typed = vals.select(*keep, "_not_array", "_n", "_rt", count.alias("_uc"))
    reason = (F.when(F.col(element).isNull(), F.lit(None).cast("string"))
              .when(F.col("_not_array"), F.lit("element is not an array"))
              .when(F.col("_n") < 2, F.lit("pair has fewer than two elements"))
              .when(F.col("_rt").isNull(), F.lit("reaction time is not a finite number"))
              .when(F.col("_uc").isNull(), F.lit("count is not a whole number of at least 0")))
    return typed.select(*keep, F.col("_rt").alias("reactiontime"), F.col("_uc").alias("usercount"),
                        reason.alias("pair_reason"))
