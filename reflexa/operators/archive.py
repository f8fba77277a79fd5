"""Search and keyed maintenance of the test archive.

The archive is an immutable table of tests keyed by ``test_id``. Changes come
as a change set (a frame of index, update and delete rows) and every
maintenance operator returns the whole archive afterwards, to be written as a
new table version; nothing is changed in place.

Searches run as joins between tokenised requests and a token index of the
archive, never as a loop over requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reflexa.functions.text import tokens
from reflexa.schemas import ARCHIVE_COLUMNS, TEST_FIELDS
from reflexa.session import fresh_dir

DEFAULT_K = 10
TOKEN_FIELDS = ("operationissue", "type", "gender")
EXACT_FIELDS = ("medicalid",)


# ---------------------------------------------------------------- filters and lookups

def subject_tests(archive: DataFrame, subject: str) -> DataFrame:
    """All tests of one subject; the equality is pushed into the Parquet scan."""
    return archive.filter(F.col("medicalid") == subject)


def lookup(archive: DataFrame, ids: DataFrame) -> DataFrame:
    """Tests whose id is in ``ids.test_id``; each test once however often it is listed."""
    keys = ids.select("test_id").filter(F.col("test_id").isNotNull())
    return archive.join(keys, "test_id", "left_semi")


def delete(archive: DataFrame, ids: DataFrame) -> DataFrame:
    """The archive without the tests whose id is in ``ids.test_id``."""
    keys = ids.select("test_id").filter(F.col("test_id").isNotNull())
    return archive.join(keys, "test_id", "left_anti")


def _order() -> Column:
    """Order of changes to one test: by time, then by change id."""
    return F.struct(F.col("changed_at"), F.col("change_id"))


def _fresh_ids(archive: DataFrame, changes: DataFrame, appended: DataFrame) -> DataFrame:
    """Give appended tests ids above every id in the archive and the change set.

    The id is the current maximum plus 1 plus the change id's distance from
    the smallest appended change id. Change ids are unique, so the new ids are
    too, and a rerun on the same input gives the same ids. The offsets are one
    row, joined by broadcast; no rows move to a single task.
    """
    top = (archive.select(F.max("test_id").alias("m"))
           .unionByName(changes.select(F.max("test_id").alias("m")))
           .agg(F.coalesce(F.max("m"), F.lit(0)).alias("top"))
           .withColumn("_k", F.lit(0))
           .join(appended.agg(F.min("change_id").alias("first_change")).withColumn("_k", F.lit(0)), "_k"))
    return (appended.withColumn("_k", F.lit(0)).join(F.broadcast(top), "_k")
            .withColumn("test_id", F.col("top") + 1 + (F.col("change_id") - F.col("first_change")))
            .drop("_k", "top", "first_change"))


def upsert(archive: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert or replace whole tests from ``index`` changes; id-less ones append.

    Of several index changes to one id the last (by time, then change id)
    wins and the test becomes exactly its seven fields, NULLs included.
    """
    idx = changes.filter(F.col("action") == "index")
    keyed = (idx.filter(F.col("test_id").isNotNull())
             .groupBy("test_id")
             .agg(F.max(F.struct(_order().alias("o"), *[F.col(f) for f in TEST_FIELDS])).alias("c"))
             .select("test_id", *[F.col(f"c.{f}").alias(f) for f in TEST_FIELDS]))
    kept = archive.join(keyed.select("test_id"), "test_id", "left_anti")
    appended = _fresh_ids(archive, changes, idx.filter(F.col("test_id").isNull()))
    return (kept.select(*ARCHIVE_COLUMNS)
            .unionByName(keyed.select(*ARCHIVE_COLUMNS))
            .unionByName(appended.select(*ARCHIVE_COLUMNS)))


def _field_patches(updates: DataFrame) -> DataFrame:
    """Per test id, each field's value from its last update that sets it (NULL if none)."""
    return updates.groupBy("test_id").agg(*[
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), _order())).alias(f"new_{f}")
        for f in TEST_FIELDS])


def patch(archive: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``update`` changes field by field; returns ``(archive, ignored)``.

    A NULL field means unchanged; each field takes the value of the last update
    that gives it one. Updates of ids absent from the archive are ignored and
    returned as ``ignored``.
    """
    upd = changes.filter((F.col("action") == "update") & F.col("test_id").isNotNull())
    patches = _field_patches(upd)
    out = archive.join(patches, "test_id", "left").select(
        "test_id", *[F.coalesce(F.col(f"new_{f}"), F.col(f)).alias(f) for f in TEST_FIELDS])
    ignored = upd.join(archive.select("test_id"), "test_id", "left_anti")
    return out, ignored


def apply_changes(archive: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a change set of index, update and delete rows; returns ``(archive, ignored)``.

    Changes to one id apply in order of time, then change id. The last index or
    delete is the state the id starts from (the indexed test, or nothing);
    without one, the archived test. Updates after that point patch the fields
    they set, and are ignored for an absent test. ``ignored`` lists updates and
    deletes that found no test at their turn.
    """
    keyed = changes.filter(F.col("test_id").isNotNull())
    is_reset = F.col("action").isin("index", "delete")
    resets = (keyed.filter(is_reset).groupBy("test_id")
              .agg(F.max(F.struct(_order().alias("o"), F.col("action"), *[F.col(f) for f in TEST_FIELDS])).alias("r")))
    upd = (keyed.filter(F.col("action") == "update")
           .join(resets.select("test_id", F.col("r.o").alias("reset_o")), "test_id", "left")
           .filter(F.col("reset_o").isNull() | (_order() > F.col("reset_o"))))
    patches = _field_patches(upd)

    # without a shuffle, tests that no change names pass by
    touched = keyed.select("test_id").distinct()
    untouched = archive.join(touched, "test_id", "left_anti")
    base_arch = archive.join(touched, "test_id", "left_semi").select("test_id", *[F.col(f).alias(f"a_{f}") for f in TEST_FIELDS], F.lit(True).alias("in_archive"))
    state = (base_arch.join(resets, "test_id", "full_outer").join(patches, "test_id", "left"))
    from_reset = F.col("r").isNotNull()
    present = F.when(from_reset, F.col("r.action") == "index").otherwise(F.coalesce(F.col("in_archive"), F.lit(False)))
    merged = state.filter(present).select(
        "test_id",
        *[F.coalesce(F.col(f"new_{f}"), F.when(from_reset, F.col(f"r.{f}")).otherwise(F.col(f"a_{f}"))).alias(f)
          for f in TEST_FIELDS])

    appended = _fresh_ids(archive, changes, changes.filter((F.col("action") == "index") & F.col("test_id").isNull()))
    result = untouched.select(*ARCHIVE_COLUMNS).unionByName(merged.select(*ARCHIVE_COLUMNS)).unionByName(appended.select(*ARCHIVE_COLUMNS))
    return result, ignored_changes(archive, keyed)


def ignored_changes(archive: DataFrame, keyed: DataFrame, slices: int | None = None) -> DataFrame:
    """Updates and deletes that, in change order, found no test to act on.

    A change finds its test absent when the last index or delete before it
    was a delete, or when there was none and the archive lacks the id.
    ``slices`` fixes the number of ordered slices (see ``_prior_resets``).
    """
    acting = _prior_resets(keyed, slices).filter(F.col("action").isin("update", "delete"))
    after_delete = acting.filter(F.col("prior") == "delete")
    never_there = (acting.filter(F.col("prior").isNull())
                   .join(archive.select("test_id"), "test_id", "left_anti"))
    return after_delete.unionByName(never_there).select("change_id", "test_id", "action", "changed_at")


def _prior_resets(keyed: DataFrame, slices: int | None = None) -> DataFrame:
    """Each change with ``prior``: the action of the last index or delete before it on its id, else NULL.

    A window per id would sort every change of an id in one task, however
    many there are. Instead the changes are range-partitioned on (id, time,
    change id) into slices, pinned in a staged table: the range bounds are
    sampled over the whole order, so an id with many changes spans several
    slices. The last reset is found within each (id, slice), and one summary
    row per (id, slice) carries a slice's last reset into the later slices of
    its id; an id has at most one summary row per slice. By default adaptive
    execution sizes the slices; ``slices`` fixes their number.
    """
    spark = keyed.sparkSession
    staged = fresh_dir(spark, "change-slices")
    (keyed.select("change_id", "test_id", "action", "changed_at")
     .repartitionByRange(*([slices] if slices else []), "test_id", "changed_at", "change_id")
     .withColumn("slice", F.spark_partition_id())
     .write.parquet(staged))
    sliced = spark.read.schema(_SLICE_SCHEMA).parquet(staged)
    reset = F.when(F.col("action").isin("index", "delete"), F.col("action"))
    before = (Window.partitionBy("test_id", "slice").orderBy("changed_at", "change_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    local = sliced.withColumn("local_prior", F.last(reset, ignorenulls=True).over(before))
    summary = sliced.groupBy("test_id", "slice").agg(
        F.max_by(reset, F.when(reset.isNotNull(), _order())).alias("slice_last"))
    earlier = Window.partitionBy("test_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("test_id", "slice", F.last("slice_last", ignorenulls=True).over(earlier).alias("carried"))
    return (local.join(carry, ["test_id", "slice"])
            .withColumn("prior", F.coalesce(F.col("local_prior"), F.col("carried"))))


_SLICE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("test_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("slice", T.IntegerType()),
])


# ---------------------------------------------------------------- duplicates

def _content_hash() -> Column:
    return F.xxhash64(*[F.col(f) for f in TEST_FIELDS])


def duplicate_groups(archive: DataFrame) -> DataFrame:
    """Groups of two or more tests equal in every column but ``test_id``.

    A first pass shuffles only a 64-bit content hash and the id; a second,
    exact grouping runs only over tests whose hash is shared, so hash
    collisions cannot merge different tests.
    """
    candidates = (archive.select(_content_hash().alias("h")).groupBy("h").count()
                  .filter(F.col("count") > 1).select("h"))
    suspects = archive.withColumn("h", _content_hash()).join(candidates, "h", "left_semi")
    return (suspects.groupBy(*TEST_FIELDS)
            .agg(F.min("test_id").alias("keep_test_id"), F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") > 1))


def deduplicate(archive: DataFrame) -> DataFrame:
    """One row per distinct test: of each group of copies the smallest id, unchanged."""
    hashed = archive.withColumn("h", _content_hash())
    shared = hashed.groupBy("h").count().filter(F.col("count") > 1).select("h")
    unique = hashed.join(shared, "h", "left_anti").select(*ARCHIVE_COLUMNS)
    suspects = hashed.join(shared, "h", "left_semi")
    kept = (suspects.groupBy(*TEST_FIELDS).agg(F.min("test_id").alias("test_id"))
            .select(*ARCHIVE_COLUMNS))
    return unique.unionByName(kept)


def content_dedup(tests: DataFrame, order: list[str]) -> DataFrame:
    """One test per distinct content: the member first in ``order``, and the group size."""
    first = F.min(F.struct(*[F.col(c) for c in order])).alias("first")
    return (tests.groupBy(*TEST_FIELDS).agg(first, F.count(F.lit(1)).alias("n_copies"))
            .select(*[F.col(f"first.{c}").alias(c) for c in order], *TEST_FIELDS, "n_copies"))


# ---------------------------------------------------------------- text search

def _terms(field: Column, text: Column) -> Column:
    """What a text is matched by in ``field``: its sorted distinct tokens, or the whole text in an exact field."""
    return F.when(field.isin(*TOKEN_FIELDS), F.array_sort(tokens(text))).when(field.isin(*EXACT_FIELDS), F.array(text))


def _request_terms(requests: DataFrame) -> DataFrame:
    """Every search request with the ``terms`` that it asks for."""
    return requests.withColumn("terms", _terms(F.col("field"), F.col("query_text")))


def _field_values(archive: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """``(test_id, field, value)`` for the given fields of every test that has a value there."""
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    return (archive.select("test_id", stacked.alias("fv")).select("test_id", "fv.field", "fv.value")
            .filter(F.col("value").isNotNull()))


def _searched_values(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """The field values that a request can match; of the exact fields only those that one asks for."""
    asked = requests.select("field", F.col("query_text").alias("value"))
    exact = _field_values(archive, EXACT_FIELDS).join(asked, ["field", "value"], "left_semi")
    return _field_values(archive, TOKEN_FIELDS).unionByName(exact)


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number in column ``name`` for each, pinned in a staged table.

    A field may hold long notes. With numbers, neither a note nor its tokens
    are copied for every token, or for every request that matches it.
    """
    staged = fresh_dir(rows.sparkSession, f"search-{name}")
    rows.withColumn(name, F.monotonically_increasing_id()).write.parquet(staged)
    return rows.sparkSession.read.parquet(staged)


# Terms of a request that are compared one by one; further ones are compared in a loop.
SHORT_REQUEST = 6


def _scored_groups(asked: DataFrame, groups: DataFrame, kept: str) -> DataFrame:
    """``(query, group, score)`` and the column ``kept`` of the group, for every query and group that share a term.

    Of a group's terms only those that some query asks for are compared. Each
    pair is made at the first term that it shares, so pairs need no shuffle.
    """
    wanted = asked.select("field", "query", "terms", F.posexplode("terms").alias("n_earlier", "term"))
    held = (groups.select("field", "group", kept, F.explode("terms").alias("term"))
            .join(wanted.select("field", "term").distinct(), ["field", "term"], "left_semi"))
    # few bytes but many pairs: a fixed number of tasks keeps them from being merged into one
    tasks = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = held.groupBy("field", "group", kept).agg(F.collect_list("term").alias("found")).repartition(tasks, "group")
    # written out for short requests, as a lambda takes several times as long for each pair
    shared = F.size(F.filter(F.slice("terms", SHORT_REQUEST + 1, F.size("terms")), lambda term: F.array_contains("found", term)))
    shared = F.when(F.size("terms") > SHORT_REQUEST, shared).otherwise(0)
    for i in range(SHORT_REQUEST):
        shared = shared + F.when(F.array_contains("found", F.get("terms", F.lit(i))), 1).otherwise(0)
    is_first = (F.col("n_earlier") == 0) | ~F.arrays_overlap("found", F.slice("terms", F.lit(1), F.col("n_earlier")))
    return (found.withColumn("term", F.explode("found")).join(wanted, ["field", "term"]).filter(is_first)
            .select("query", "group", kept, F.when(F.size("terms") == 1, 1).otherwise(shared).alias("score")))


def match_count(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """For every request, how many archived tests match it (no limit on hits).

    Tests with the same terms in a field match the same requests, and requests
    with the same terms match the same tests, so only distinct ones are compared.
    """
    req = _request_terms(requests)
    values = _searched_values(requests, archive).groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    groups = _numbered(values.groupBy("field", _terms(F.col("field"), F.col("value")).alias("terms"))
                       .agg(F.sum("n").alias("n_tests")), "group")
    asked = _numbered(req.select("field", "terms").distinct(), "query")
    counts = (_scored_groups(asked, groups, "n_tests").groupBy("query").agg(F.sum("n_tests").alias("n"))
              .join(asked, "query"))
    return (req.join(counts, ["field", "terms"], "left")
            .select("request_id", "field", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_matches")))


# Parts in which the ids of one field value are ranked before they meet.
VALUE_PARTS = 64


def _first_rows(rows: DataFrame, by: list[str], order: list[Column | str], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, with their ``rank``; the limit applies before rows are shuffled, too."""
    place = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn(rank, place).filter(F.col(rank) <= k)


def match_search(requests: DataFrame, archive: DataFrame, default_k: int = DEFAULT_K) -> DataFrame:
    """Top-k tests per request by score, then test id; ``(request_id, rank, test_id, score)``.

    Tests with the same terms in a field tie on score, so only the ``k``
    smallest ids of such a group can reach a top k, where ``k`` is the largest
    of all requests. They are picked within hashed parts of each value first, so
    a value that half the archive shares is never ranked in one task. Groups are
    put in order by score and smallest id: the group in place ``p`` has a better
    test in each of the ``p - 1`` groups before it, so it can add ``k - p + 1`` tests.
    Scores that enough groups exceed are left out by count, before groups are sorted.
    """
    req = _request_terms(requests.withColumn("k", F.coalesce(F.col("k"), F.lit(default_k))))
    k_max = int(req.agg(F.max("k")).collect()[0][0] or 0)
    part = F.pmod(F.xxhash64("test_id"), F.lit(VALUE_PARTS))
    values = _first_rows(_searched_values(requests, archive).withColumn("part", part), ["field", "value", "part"], ["test_id"], k_max)
    tests = values.select("field", "test_id", _terms(F.col("field"), F.col("value")).alias("terms"))
    groups = _numbered(_first_rows(tests, ["field", "terms"], ["test_id"], k_max).groupBy("field", "terms")
                       .agg(F.array_sort(F.collect_list("test_id")).alias("test_ids")), "group")

    asked = _numbered(req.groupBy("field", "terms").agg(F.max("k").alias("k")), "query")
    scored = _scored_groups(asked, groups.withColumn("first_id", F.col("test_ids")[0]), "first_id")
    better = Window.partitionBy("query").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = (scored.groupBy("query", "score").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("n_better", F.coalesce(F.sum("n").over(better), F.lit(0))).filter(F.col("n_better") < k_max))
    scored = scored.join(F.broadcast(levels.select("query", "score")), ["query", "score"], "left_semi")
    best = _first_rows(scored, ["query"], [F.col("score").desc(), "first_id"], k_max, "place")
    hits = (best.join(asked.select("query", "k"), "query").filter(F.col("place") <= F.col("k"))
            .join(groups.select("group", "test_ids"), "group")
            .select("query", "score", F.explode(F.slice("test_ids", F.lit(1), F.col("k") - F.col("place") + 1)).alias("test_id")))
    ranked = _first_rows(hits, ["query"], [F.col("score").desc(), "test_id"], k_max).join(asked.select("query", "field", "terms"), "query")
    return (req.select("request_id", "field", "terms", "k").join(ranked, ["field", "terms"])
            .filter(F.col("rank") <= F.col("k"))
            .select("request_id", F.col("rank").cast("int").alias("rank"), "test_id", "score"))
