"""Parsing test messages, and exports that the parser reads back."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from reflexa.operators.ingest import (
    RejectedInput, document_json, fail_fast, key_mismatch, parse_tests, reject_summary, tests_to_documents,
)

from .helpers import messages_df, rows_of, tests_df, ts

BASE = {"medicalid": "s1", "operationissue": "foobar", "age": 54, "gender": "Male",
        "datetime": "2016-11-03 20:59:28.807", "type": "PreOperation", "times": [412, 399, 324]}


def _msg(**change) -> str:
    d = dict(BASE)
    for k, v in change.items():
        if v is _DROP:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


_DROP = object()


def _valid_reject(spark, values):
    tests, rejects = parse_tests(messages_df(spark, values))
    return tests, rejects


def test_demo_message(spark):
    tests, rejects = _valid_reject(spark, [_msg()])
    assert rejects.count() == 0
    r = tests.collect()[0]
    assert (r.medicalid, r.operationissue, r.age, r.gender, r.type, r.times) == (
        "s1", "foobar", 54, "Male", "PreOperation", [412.0, 399.0, 324.0])
    assert r.datetime.replace(tzinfo=None) == ts("2016-11-03 20:59:28.807").replace(tzinfo=None)


def test_accepted_forms(spark):
    values = [_msg(age="54"), _msg(times=["1", 2.5]), _msg(times=[]), _msg(extra="x"),
              _msg(operationissue=""), _msg(medicalid="mrn-1 "), _msg(operationissue="résection du côlon")]
    tests, rejects = _valid_reject(spark, values)
    assert rejects.count() == 0 and tests.count() == len(values)
    got = {r.offset: r for r in tests.collect()}
    assert got[0].age == 54 and got[1].times == [1.0, 2.5] and got[2].times == []
    assert got[5].medicalid == "mrn-1 " and got[6].operationissue == "résection du côlon"


def test_rejected_forms(spark):
    values = [
        "not json", '{"medicalid": "s1"', None, "[1, 2]",
        _msg(age=_DROP), _msg(gender=None), _msg(age=54.5), _msg(age="54.5"), _msg(times=5),
        _msg(times=[1, "x"]), _msg(times=["NaN"]), _msg(times=[1, None]),
        _msg(datetime="2016-59-03 08:59:28.807"), _msg(datetime="2016-11-03T20:59:28.807Z"),
        _msg(datetime="2016-11-03 20:59:28"), _msg(datetime="2016-02-30 10:00:00.000"),
    ]
    tests, rejects = _valid_reject(spark, values)
    assert tests.count() == 0
    assert rejects.count() == len(values)
    assert rejects.filter(F.col("reason").isNull()).count() == 0
    raw = {r.offset: r.raw for r in rejects.collect()}
    assert raw[0] == "not json" and raw[2] is None


def test_repeated_records_are_read_once(spark):
    m = messages_df(spark, [_msg(), _msg(medicalid="s2")])
    tests, _ = parse_tests(m.unionByName(m))
    assert tests.count() == 2


def test_fail_fast(spark):
    _, rejects = _valid_reject(spark, [_msg(), "oops"])
    try:
        fail_fast(rejects)
    except RejectedInput as e:
        assert "oops" in str(e)
    else:
        raise AssertionError("fail-fast did not stop")


def test_round_trip_through_documents(spark):
    rows = [
        (1, "s1", "foobar", 54, "Male", ts("2016-11-03 20:59:28.807"), "PreOperation", [412.0, 399.5, 324.0]),
        (2, "s2", "Kataraktoperation üè", 24, "Female", ts("2016-11-03 12:05:00.000"), "InOperation", []),
        # Odd row: a NULL field exports as JSON null, and such a document is rejected on the way back.
        (3, "s3", None, 33, "Male", ts("2016-11-03 21:00:12.000"), "PreOperation", [141.0]),
    ]
    arch = tests_df(spark, rows)
    docs = tests_to_documents(arch).collect()
    assert {d.datetime for d in docs} >= {"2016-11-03 20:59:28.807", "2016-11-03 12:05:00.000"}
    assert {d.age for d in docs} == {"54", "24", "33"}
    exported = arch.select("test_id", document_json(arch).alias("value"))
    assert json.loads(exported.filter("test_id = 3").collect()[0].value)["operationissue"] is None
    msgs = exported.select(F.lit(None).cast("string").alias("key"), "value", F.lit("t").alias("topic"),
                           F.lit(0).alias("partition"), F.col("test_id").alias("offset"),
                           F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    back, rejects = parse_tests(msgs)
    assert rejects.count() == 1
    got = rows_of(back.select(F.col("offset").alias("test_id"), *arch.columns[1:]))
    want = rows_of(arch.filter("test_id < 3"))
    assert got == want


def test_reject_summary_and_key_mismatch(spark):
    m = messages_df(spark, [_msg(), "bad", _msg(medicalid="s9")])
    m = m.withColumn("key", F.when(F.col("offset") == 2, F.lit("S9")).otherwise(F.lit("s1")))
    s = reject_summary(m.unionByName(m)).collect()[0]
    assert (s.n_records, s.n_valid, s.n_rejected) == (3, 2, 1)
    assert abs(s.reject_share - 1 / 3) < 1e-12
    assert rows_of(key_mismatch(m).select("offset", "key", "medicalid")) == [(2, "S9", "s9")]


def test_text_after_the_first_value_is_rejected(spark):
    from reflexa.operators.ingest import parse_histogram_lines

    lines = [("a", 1, "[[1,2]] [[3,4]]"), ("a", 2, "[null,[250,3]]"), ("a", 3, "[[7,9007199254740993]]"), ("a", 4, " [[5,6]] "), ("a", 5, '["[7,8]",[8,9]]')]
    good, bad = parse_histogram_lines(spark.createDataFrame(lines, "dataset string, line_no int, line string"))
    assert sorted((r.line_no, r.reactiontime, r.usercount) for r in good.collect()) == [(2, 250.0, 3), (3, 7.0, 9007199254740993), (4, 5.0, 6), (5, 8.0, 9)]
    assert sorted((r.line_no, r.reason) for r in bad.collect()) == [(1, "line is not one JSON array"), (2, "element is not an array"),
                                                                 (5, "element is not an array")]
