"""Archive search and maintenance, checked against plain sequential models."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from reflexa.operators import archive as A
from reflexa.schemas import TEST_FIELDS

from .helpers import changes_df, rows_of, tests_df, ts

T0 = ts("2025-02-01 00:00:00.000")


def _test(i, mid, issue, times=(300.0,), typ="PreOperation", gender="Male"):
    return (i, mid, issue, 40, gender, T0 + dt.timedelta(seconds=i), typ, list(times))


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, field string, query_text string, k int, requested_at timestamp")


def test_search_tokens_scores_and_ties(spark):
    arch = tests_df(spark, [
        _test(1, "s1", "foobar"), _test(2, "s2", "no-op"), _test(3, "s3", "Italia"),
        _test(4, "s4", "OP italia!"), _test(5, "s5", None), _test(6, "S1", "op"), _test(7, "s7", "italia  "),
    ])
    req = _requests(spark, [
        (1, "operationissue", "OP italia", None, T0), (2, "medicalid", "S1", None, T0),
        (3, "medicalid", "s1", 1, T0), (4, "operationissue", "!!", 5, T0), (5, "nosuch", "x", 5, T0),
        (6, "operationissue", "italia", 2, T0), (7, "type", "preOPERATION", 3, T0),
    ])
    hits = rows_of(A.match_search(req, arch))
    assert [h for h in hits if h[0] == 1] == [(1, 1, 4, 2), (1, 2, 2, 1), (1, 3, 3, 1), (1, 4, 6, 1), (1, 5, 7, 1)]
    assert [h for h in hits if h[0] == 2] == [(2, 1, 6, 1)]
    assert [h for h in hits if h[0] == 3] == [(3, 1, 1, 1)]
    assert [h for h in hits if h[0] in (4, 5)] == []
    assert [h for h in hits if h[0] == 6] == [(6, 1, 3, 1), (6, 2, 4, 1)]
    assert [h[2] for h in hits if h[0] == 7] == [1, 2, 3]
    counts = {r[0]: r[2] for r in rows_of(A.match_count(req, arch))}
    assert counts == {1: 5, 2: 1, 3: 1, 4: 0, 5: 0, 6: 3, 7: 7}


def _random_case(seed):
    rnd = random.Random(seed)
    archive = [_test(i, f"s{i % 4}", rnd.choice(["a", "b", None]), [float(rnd.randint(100, 500))])
               for i in range(1, 9)]
    changes = []
    for c in range(1, 25):
        action = rnd.choice(["index", "update", "delete"])
        tid = rnd.choice([1, 2, 3, 5, 8, 11, 12, None]) if action == "index" else rnd.choice([1, 2, 3, 5, 8, 11, 12])
        at = T0 + dt.timedelta(minutes=rnd.randint(0, 6))  # few distinct times: ties broken by change id
        if action == "index":
            fields = (f"n{c}", rnd.choice(["x", None]), rnd.choice([30, None]), "Female", at, "InOperation", [float(c)])
        elif action == "update":
            fields = (rnd.choice([f"u{c}", None]), rnd.choice(["y", None]), rnd.choice([50, None]), None, None,
                      rnd.choice(["PostOperation", None]), rnd.choice([[1.0, float(c)], None]))
        else:
            fields = (None,) * 7
        changes.append((100 + c, tid, action, at) + fields)
    rnd.shuffle(changes)
    return archive, changes


def _simulate(archive, changes, only=None):
    state = {r[0]: list(r[1:]) for r in archive}
    ignored = []
    for ch in sorted(changes, key=lambda c: (c[3], c[0])):
        cid, tid, action = ch[0], ch[1], ch[2]
        if only and action not in only:
            continue
        fields = list(ch[4:])
        if tid is None:
            continue
        if action == "index":
            state[tid] = fields
        elif action == "update":
            if tid not in state:
                ignored.append(cid)
                continue
            state[tid] = [n if n is not None else o for n, o in zip(fields, state[tid])]
        else:
            if tid not in state:
                ignored.append(cid)
                continue
            del state[tid]
    return {k: tuple(v) for k, v in state.items()}, ignored


def _as_dict(df):
    out = {}
    for r in df.collect():
        out[r.test_id] = tuple(r[f].replace(tzinfo=None) if f == "datetime" and r[f] else r[f] for f in TEST_FIELDS)
    return out


def _naive(state):
    return {k: tuple(x.replace(tzinfo=None) if isinstance(x, dt.datetime) else x for x in v) for k, v in state.items()}


def test_apply_changes_matches_sequential_model(spark):
    for seed in range(4):
        archive, changes = _random_case(seed)
        out, ignored = A.apply_changes(tests_df(spark, archive), changes_df(spark, changes))
        want, want_ignored = _simulate(archive, changes)
        got = _as_dict(out)
        appended = [c for c in changes if c[2] == "index" and c[1] is None]
        keyed = {k: v for k, v in got.items() if k <= 12}
        assert keyed == _naive(want), seed
        fresh = sorted(k for k in got if k > 12)
        assert len(fresh) == len(appended) and len(set(fresh)) == len(fresh)
        assert sorted(r.change_id for r in ignored.collect()) == sorted(want_ignored), seed


def test_ignored_changes_with_one_hot_id(spark):
    rnd = random.Random(11)
    # Odd rows: id 2 is archived twice, and id 1 receives most of the changes.
    archive = [_test(1, "s1", "a"), _test(2, "s2", "b"), _test(2, "s2", "b"), _test(3, "s3", None)]
    changes = []
    for c in range(300):
        tid = 1 if c % 10 < 7 else rnd.choice([2, 3, 4])
        action = rnd.choice(["update", "update", "delete", "index"])
        at = T0 + dt.timedelta(seconds=rnd.randint(0, 40))
        fields = (f"n{c}", None, None, None, None, None, None) if action != "delete" else (None,) * 7
        changes.append((1000 + c, tid, action, at) + fields)
    ch = changes_df(spark, changes)
    keyed = ch.filter(F.col("test_id").isNotNull())
    slices = A._prior_resets(keyed, slices=8).filter(F.col("test_id") == 1).select("slice").distinct().count()
    assert slices > 1
    _, want_ignored = _simulate([r for i, r in enumerate(archive) if i != 2], changes)
    got = [r.change_id for r in A.ignored_changes(tests_df(spark, archive), keyed, slices=8).collect()]
    assert sorted(got) == sorted(want_ignored)


def test_upsert_patch_delete(spark):
    archive, changes = _random_case(7)
    arch, ch = tests_df(spark, archive), changes_df(spark, changes)
    index_only, _ = _simulate(archive, changes, only={"index"})
    got = _as_dict(A.upsert(arch, ch))
    assert {k: v for k, v in got.items() if k <= 12} == _naive(index_only)
    patched, _ = _simulate(archive, changes, only={"update"})
    out, ignored = A.patch(arch, ch)
    assert _as_dict(out) == _naive(patched)
    present = {r[0] for r in archive}
    assert {r.test_id for r in ignored.collect()} == {c[1] for c in changes if c[2] == "update" and c[1] not in present}
    deletes = {c[1] for c in changes if c[2] == "delete"}
    assert set(_as_dict(A.delete(arch, ch.filter(F.col("action") == "delete")))) == present - deletes
    assert set(_as_dict(A.lookup(arch, ch))) == present & {c[1] for c in changes}


def test_duplicates_and_deduplicate(spark):
    base = [_test(1, "s1", "a"), _test(2, "s2", None)]
    rows = base + [(10,) + base[0][1:], (11,) + base[0][1:], (12,) + base[1][1:],
                   # Odd rows: same content but one sample differs, or sample order differs.
                   (13, "s1", "a", 40, "Male", base[0][5], "PreOperation", [301.0]),
                   (14, "s9", "a", 40, "Male", T0, "PreOperation", [1.0, 2.0]),
                   (15, "s9", "a", 40, "Male", T0, "PreOperation", [2.0, 1.0])]
    arch = tests_df(spark, rows)
    groups = rows_of(A.duplicate_groups(arch).select("keep_test_id", "n_copies"))
    assert groups == [(1, 3), (2, 2)]
    once = A.deduplicate(arch)
    assert sorted(r.test_id for r in once.collect()) == [1, 2, 13, 14, 15]
    assert A.deduplicate(once).count() == once.count()


def test_content_dedup_keeps_first_record(spark):
    rows = [("t", 0, 5, "s1", "a", 40, "Male", T0, "PreOperation", [1.0]),
            ("t", 0, 2, "s1", "a", 40, "Male", T0, "PreOperation", [1.0]),
            ("t", 1, 1, "s1", "a", 40, "Male", T0, "PreOperation", [1.0, 2.0])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, medicalid string, "
                                     "operationissue string, age int, gender string, datetime timestamp, "
                                     "type string, times array<double>")
    got = rows_of(A.content_dedup(df, ["topic", "partition", "offset"]).select("partition", "offset", "n_copies"))
    assert got == [(0, 2, 2), (1, 1, 1)]


def test_subject_export_parses_back_to_the_same_tests(spark, sf001, scratch):
    from reflexa.operators.ingest import parse_tests
    from reflexa.plans import archive_jobs
    from reflexa.plans.common import load

    archived = load(spark, sf001, "reaction_tests")
    subject = archived.groupBy("medicalid").count().orderBy(F.desc("count"), "medicalid").first().medicalid
    docs = archive_jobs.subject_history_export(spark, sf001, subject, out=f"{scratch}/export")
    written = spark.read.text(f"{scratch}/export").withColumnRenamed("value", "json")
    assert rows_of(written) == rows_of(docs.select("json"))
    msgs = written.select(F.lit(None).cast("string").alias("key"), F.col("json").alias("value"),
                          F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"),
                          F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    back, rejects = parse_tests(msgs)
    mine = archived.filter(F.col("medicalid") == subject)
    complete = F.lit(True)
    for f in TEST_FIELDS:
        complete = complete & F.col(f).isNotNull()
    # Rows with a NULL field export that field as JSON null, which the parser rejects.
    assert rejects.count() == mine.filter(~complete).count()
    assert rows_of(back.select(*TEST_FIELDS)) == rows_of(mine.filter(complete).select(*TEST_FIELDS))


def test_results_sink_round_trip(spark, sf001, scratch):
    from reflexa.operators.samples import daily_summary
    from reflexa.plans import message_jobs
    from reflexa.plans.common import load

    out = message_jobs.results_sink(spark, sf001, out=f"{scratch}/results")
    want = daily_summary(load(spark, sf001, "reaction_tests"))
    assert rows_of(out) == rows_of(want.select(*out.columns))


def test_search_of_one_common_value_is_exact(spark):
    ids = spark.range(12_000).select(F.col("id").alias("test_id"))
    arch = ids.select("test_id", *[F.lit(v).alias(c) for c, v in (("medicalid", "m"), ("operationissue", "knee"), ("gender", "f"), ("type", "p"))],
                      F.lit(40).alias("age"), F.current_timestamp().alias("datetime"), F.array(F.lit(1.0)).alias("times"))
    req = spark.createDataFrame([(1, "operationissue", "knee", 5000), (2, "operationissue", "knee", 3)],
                                "request_id long, field string, query_text string, k int")
    hits = A.match_search(req, arch)
    assert sorted(r.test_id for r in hits.filter("request_id = 1").collect()) == list(range(5000))
    assert [(r.rank, r.test_id) for r in hits.filter("request_id = 2").orderBy("rank").collect()] == [(1, 0), (2, 1), (3, 2)]


def test_search_shuffles_long_notes_once(spark):
    # made-up notes that all share their words, as many requests do
    words = [f"w{i}" for i in range(200)]
    arch = tests_df(spark, [_test(i, f"s{i}", f"n{i} " + " ".join(words)) for i in range(300)])
    req = _requests(spark, [(i, "operationissue", f"{words[i % 200]} {words[i % 7]} n{i}", 3, T0) for i in range(250)])
    groups = A._numbered(arch.select(F.lit("operationissue").alias("field"), A._terms(F.lit("operationissue"), F.col("operationissue")).alias("terms"),
                                     F.lit(1).alias("n_tests")), "group")
    asked = A._numbered(A._request_terms(req).select("field", "terms"), "query")
    pairs = A._scored_groups(asked, groups, "n_tests")
    assert pairs.count() == pairs.select("query", "group").distinct().count() == 250 * 300
    assert set(pairs.columns) == {"query", "group", "n_tests", "score"}  # neither the note nor its tokens
    assert {r.n_matches for r in A.match_count(req, arch).collect()} == {300}
    hits = {(r.request_id, r.rank): (r.test_id, r.score) for r in A.match_search(req, arch).collect()}
    assert hits[9, 1] == (9, 3) and hits[9, 2] == (0, 2) and hits[9, 3] == (1, 2) and len(hits) == 750


def test_search_counts_every_word_of_a_long_request(spark):
    words = [f"w{i:02d}" for i in range(20)]
    arch = tests_df(spark, [_test(i, f"s{i}", " ".join(words[:i])) for i in range(1, 21)])
    req = _requests(spark, [(1, "operationissue", " ".join(words), 3, T0), (2, "operationissue", "w00 w19", 2, T0)])
    assert rows_of(A.match_search(req, arch)) == [(1, 1, 20, 20), (1, 2, 19, 19), (1, 3, 18, 18), (2, 1, 20, 2), (2, 2, 1, 1)]
