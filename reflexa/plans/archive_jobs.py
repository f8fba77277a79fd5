"""Archive jobs: scans, exports, search and change sets.

Jobs that change the archive write the result as a new table version under
the shared folder and return that version as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reflexa.operators import archive as A
from reflexa.operators.ingest import documents_to_json as _documents_to_json
from reflexa.operators.ingest import tests_to_documents as _tests_to_documents
from reflexa.plans.common import load, path_of
from reflexa.schemas import ARCHIVE_COLUMNS
from reflexa.session import ensure_utc, fresh_dir
from reflexa.sources.readers import archive_scan as _archive_scan
from reflexa.sources.sinks import write_json_lines, write_version

DEFAULT_SUBJECT = "QA-000000"

ARCHIVE_LOOKUP_SQL = """
SELECT * FROM reaction_tests
WHERE test_id IN (SELECT test_id FROM archive_changes WHERE test_id IS NOT NULL)
"""

ARCHIVE_DELETE_SQL = """
SELECT * FROM reaction_tests
WHERE test_id NOT IN (SELECT test_id FROM archive_changes WHERE action = 'delete' AND test_id IS NOT NULL)
"""

ARCHIVE_SUBJECT_FILTER_SQL = "SELECT * FROM reaction_tests WHERE medicalid = 'QA-000000'"

ARCHIVE_SCAN_SQL = "SELECT * FROM reaction_tests"

ARCHIVE_DUPLICATE_TESTS_SQL = """
SELECT MIN(test_id) AS keep_test_id, medicalid, datetime, type, CAST(COUNT(*) AS BIGINT) AS n_copies
FROM reaction_tests GROUP BY medicalid, operationissue, age, gender, datetime, type, times
HAVING COUNT(*) > 1
"""

ARCHIVE_DEDUPLICATE_SQL = """
SELECT MIN(test_id) AS test_id, medicalid, operationissue, age, gender, datetime, type, times
FROM reaction_tests GROUP BY medicalid, operationissue, age, gender, datetime, type, times
"""

ARCHIVE_PATCH_SQL = """
WITH u AS (SELECT * FROM archive_changes WHERE action = 'update' AND test_id IS NOT NULL),
p AS (SELECT test_id,
        arg_max(medicalid, (changed_at, change_id)) FILTER (WHERE medicalid IS NOT NULL) AS medicalid,
        arg_max(operationissue, (changed_at, change_id)) FILTER (WHERE operationissue IS NOT NULL) AS operationissue,
        arg_max(age, (changed_at, change_id)) FILTER (WHERE age IS NOT NULL) AS age,
        arg_max(gender, (changed_at, change_id)) FILTER (WHERE gender IS NOT NULL) AS gender,
        arg_max(datetime, (changed_at, change_id)) FILTER (WHERE datetime IS NOT NULL) AS datetime,
        arg_max(type, (changed_at, change_id)) FILTER (WHERE type IS NOT NULL) AS type,
        arg_max(times, (changed_at, change_id)) FILTER (WHERE times IS NOT NULL) AS times
      FROM u GROUP BY test_id)
SELECT a.test_id, COALESCE(p.medicalid, a.medicalid) AS medicalid,
       COALESCE(p.operationissue, a.operationissue) AS operationissue, COALESCE(p.age, a.age) AS age,
       COALESCE(p.gender, a.gender) AS gender, COALESCE(p.datetime, a.datetime) AS datetime,
       COALESCE(p.type, a.type) AS type, COALESCE(p.times, a.times) AS times
FROM reaction_tests a LEFT JOIN p USING (test_id)
"""

TESTS_TO_DOCUMENTS_SQL = """
SELECT test_id, medicalid, operationissue, CAST(age AS VARCHAR) AS age, gender,
       strftime(datetime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS datetime, type, times
FROM reaction_tests
"""

ARCHIVE_MATCH_COUNT_SQL = r"""
WITH toks AS (
  SELECT test_id, 'operationissue' AS field, list_distinct(regexp_extract_all(lower(operationissue), '[\p{L}\p{N}]+')) AS tk FROM reaction_tests
  UNION ALL SELECT test_id, 'type', list_distinct(regexp_extract_all(lower(type), '[\p{L}\p{N}]+')) FROM reaction_tests
  UNION ALL SELECT test_id, 'gender', list_distinct(regexp_extract_all(lower(gender), '[\p{L}\p{N}]+')) FROM reaction_tests),
q AS (SELECT request_id, field, query_text, list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS qt
      FROM search_requests),
m AS (SELECT q.request_id, COUNT(*) AS n FROM q JOIN toks t ON q.field = t.field
      WHERE len(list_intersect(q.qt, t.tk)) > 0 GROUP BY 1
      UNION ALL
      SELECT q.request_id, COUNT(*) FROM q JOIN reaction_tests r ON q.field = 'medicalid' AND r.medicalid = q.query_text
      GROUP BY 1)
SELECT q.request_id, q.field, CAST(COALESCE(SUM(m.n), 0) AS BIGINT) AS n_matches
FROM q LEFT JOIN m USING (request_id) GROUP BY 1, 2
"""


ARCHIVE_MATCH_SEARCH_SQL = r"""
WITH toks AS (
  SELECT test_id, 'operationissue' AS field, list_distinct(regexp_extract_all(lower(operationissue), '[\p{L}\p{N}]+')) AS tk FROM reaction_tests
  UNION ALL SELECT test_id, 'type', list_distinct(regexp_extract_all(lower(type), '[\p{L}\p{N}]+')) FROM reaction_tests
  UNION ALL SELECT test_id, 'gender', list_distinct(regexp_extract_all(lower(gender), '[\p{L}\p{N}]+')) FROM reaction_tests),
q AS (SELECT request_id, field, query_text, COALESCE(k, 10) AS k,
             list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS qt FROM search_requests),
hits AS (SELECT q.request_id, q.k, t.test_id, CAST(len(list_intersect(q.qt, t.tk)) AS INTEGER) AS score
         FROM q JOIN toks t ON q.field = t.field WHERE len(list_intersect(q.qt, t.tk)) > 0
         UNION ALL
         SELECT q.request_id, q.k, r.test_id, 1 FROM q JOIN reaction_tests r
           ON q.field = 'medicalid' AND r.medicalid = q.query_text),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, test_id) AS INTEGER) AS rank
           FROM hits)
SELECT request_id, rank, test_id, score FROM ranked WHERE rank <= k
"""


def tests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "reaction_tests")


def changes_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "archive_changes")


def _as_new_version(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = write_version(df.select(*ARCHIVE_COLUMNS), fresh_dir(spark, purpose))
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def archive_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole archive, every stored test once."""
    ensure_utc(spark)
    return _archive_scan(spark, path_of(tables_dir, "reaction_tests"))


def archive_subject_filter(spark: SparkSession, tables_dir: str, subject: str = DEFAULT_SUBJECT) -> DataFrame:
    """All archived tests of one subject."""
    return A.subject_tests(tests_table(spark, tables_dir), subject)


def archive_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived tests named by any change of the change set."""
    return A.lookup(tests_table(spark, tables_dir), changes_table(spark, tables_dir))


def archive_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive without the tests named by delete changes, as a new version."""
    changes = changes_table(spark, tables_dir)
    out = A.delete(tests_table(spark, tables_dir), changes.filter(F.col("action") == "delete"))
    return _as_new_version(spark, out, "archive-version")


def archive_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after index changes replaced, inserted and appended tests, as a new version."""
    out = A.upsert(tests_table(spark, tables_dir), changes_table(spark, tables_dir))
    return _as_new_version(spark, out, "archive-version")


def archive_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after field-wise update changes, as a new version; ignored updates reported."""
    out, ignored = A.patch(tests_table(spark, tables_dir), changes_table(spark, tables_dir))
    ignored.write.parquet(fresh_dir(spark, "ignored-updates"))
    return _as_new_version(spark, out, "archive-version")


def archive_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive after a whole change set, applied in order, as a new version."""
    out, ignored = A.apply_changes(tests_table(spark, tables_dir), changes_table(spark, tables_dir))
    ignored.write.parquet(fresh_dir(spark, "ignored-changes"))
    return _as_new_version(spark, out, "archive-version")


def archive_duplicate_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of tests stored more than once under different ids."""
    return A.duplicate_groups(tests_table(spark, tables_dir)).select(
        "keep_test_id", "medicalid", "datetime", "type", "n_copies")


def archive_deduplicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with one row per distinct test, as a new version."""
    return _as_new_version(spark, A.deduplicate(tests_table(spark, tables_dir)), "archive-version")


def archive_match_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-k archived tests for every search request."""
    return A.match_search(load(spark, tables_dir, "search_requests"), tests_table(spark, tables_dir))


def archive_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of archived tests matching every search request."""
    return A.match_count(load(spark, tables_dir, "search_requests"), tests_table(spark, tables_dir))


def tests_to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived tests shaped as export documents (age and datetime as text)."""
    return _tests_to_documents(tests_table(spark, tables_dir))


def documents_to_json(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every archived test as one JSON text, also written as a JSON-lines folder."""
    docs = _documents_to_json(tests_table(spark, tables_dir))
    write_json_lines(docs, "json", out or fresh_dir(spark, "json-export"))
    return docs


def subject_history_export(spark: SparkSession, tables_dir: str, subject: str = DEFAULT_SUBJECT,
                           out: str | None = None) -> DataFrame:
    """One subject's archived tests as JSON documents, also written as a JSON-lines folder."""
    docs = _documents_to_json(A.subject_tests(tests_table(spark, tables_dir), subject))
    write_json_lines(docs, "json", out or fresh_dir(spark, "json-export"))
    return docs
