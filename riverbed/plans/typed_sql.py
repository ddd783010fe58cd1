"""Typing raw lines by a table's columns and running SQL over them: the typed
stream behind caller-supplied SQL, named SQL functions and search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.delimited import fields_from_table_columns, parse_delimited
from riverbed.operators.documents import rows_to_documents
from riverbed.operators.people import parse_profiles
from riverbed.operators.sql import register_suffix_function, sql_over
from riverbed.sources.tables import message_table, once_per_offset

# Column lists of the database tables that type the raw lines (name, SQL type).
PROFILE_TABLE_COLUMNS = [("id", "INTEGER"), ("ts", "DATETIME"), ("name", "VARCHAR"), ("age", "BIGINT"), ("school", "VARCHAR")]
BEHAVIOR_TABLE_COLUMNS = [
    ("seq", "BIGINT"), ("userId", "BIGINT"), ("itemId", "BIGINT"), ("categoryId", "BIGINT"),
    ("behavior", "VARCHAR"), ("ts", "BIGINT"),
]
CATEGORY_COUNT_QUERY = "SELECT categoryId, count(itemId) AS n FROM behavior GROUP BY categoryId"
DEFAULT_BEHAVIOR_QUERY = (
    "SELECT behavior, count(*) AS events, count(DISTINCT userId) AS users, min(ts) AS first_ts, max(ts) AS last_ts "
    "FROM behavior GROUP BY behavior"
)


def catalog_typed_parse(spark: SparkSession, root: str) -> DataFrame:
    """Profile lines typed by the profile table's columns (its first column skipped)."""
    msgs = once_per_offset(message_table(spark, root, "person_msgs", ["log_offset", "topic", "line"]))
    fields = fields_from_table_columns(PROFILE_TABLE_COLUMNS)
    typed = parse_delimited(msgs.where(F.col("topic") == "profiles"), fields)
    return typed.where(F.col("reject").isNull()).drop("reject")


CATALOG_TYPED_PARSE_SQL = """
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, string_split(line, ',') AS p FROM person_msgs
              WHERE topic = 'profiles' AND line IS NOT NULL)
SELECT log_offset, p[1] AS ts, p[2] AS name, TRY_CAST(p[3] AS BIGINT) AS age, p[4] AS school
FROM msgs WHERE len(p) >= 4 AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
"""


def typed_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour lines typed by the behaviour table's columns; rejected lines carry ``reject``."""
    msgs = once_per_offset(message_table(spark, root, "behavior_msgs", ["log_offset", "line"]))
    return parse_delimited(msgs, fields_from_table_columns(BEHAVIOR_TABLE_COLUMNS))


def sql_stream_to_index_job(spark: SparkSession, root: str, query: str = CATEGORY_COUNT_QUERY) -> DataFrame:
    """The documents the index ends with: the caller's SQL over the typed lines, one per result row."""
    typed = typed_behavior(spark, root).where(F.col("reject").isNull()).drop("reject")
    result = sql_over(spark, typed, "behavior", query)
    docs = rows_to_documents(result, result.columns)
    return docs.select(F.col("categoryId").alias("category_id"), "n", "doc_id")


def _fingerprint_sql(cols: list[str]) -> str:
    parts = " || ".join(
        f"CASE WHEN {c} IS NULL THEN '-1:' ELSE length(CAST({c} AS VARCHAR)) || ':' || CAST({c} AS VARCHAR) END" for c in cols
    )
    return f"upper(md5({parts}))"


SQL_STREAM_TO_INDEX_JOB_SQL = f"""
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, string_split(line, ',') AS p FROM behavior_msgs WHERE line IS NOT NULL),
t AS (
  SELECT TRY_CAST(p[2] AS BIGINT) AS itemId, TRY_CAST(p[3] AS BIGINT) AS categoryId FROM msgs
  WHERE len(p) >= 5
    AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
    AND regexp_full_match(p[5], '-?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL
),
r AS (SELECT categoryId, count(itemId) AS n FROM t GROUP BY categoryId)
SELECT categoryId AS category_id, n, {_fingerprint_sql(['categoryId', 'n'])} AS doc_id FROM r
"""


def sql_over_stream(spark: SparkSession, root: str, query: str = DEFAULT_BEHAVIOR_QUERY) -> DataFrame:
    """The typed behaviour lines registered as ``behavior`` and the caller's SQL run over them."""
    typed = typed_behavior(spark, root).where(F.col("reject").isNull()).drop("reject")
    return sql_over(spark, typed, "behavior", query)


def scalar_udf(spark: SparkSession, root: str) -> DataFrame:
    """Field 4 of each line followed by ``udf``, computed by a named SQL function."""
    msgs = once_per_offset(message_table(spark, root, "behavior_msgs", ["log_offset", "line"])).where(F.col("line").isNotNull())
    parts = F.split(F.col("line"), ",", -1)
    text = msgs.select(
        "log_offset", F.size(parts).alias("_n"),
        *[F.get(parts, i).alias(n) for i, n in enumerate(["userId", "itemId", "categoryId", "behavior", "ts"])],
    ).where(F.col("_n") >= 5).drop("_n")
    fn = register_suffix_function(spark, "append_udf", "udf")
    return sql_over(spark, text, "behavior_text", f"SELECT log_offset, userId AS user_id, {fn}(behavior) AS behavior_udf FROM behavior_text")


SCALAR_UDF_SQL = """
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, string_split(line, ',') AS p FROM behavior_msgs WHERE line IS NOT NULL)
SELECT log_offset, p[1] AS user_id, p[4] || 'udf' AS behavior_udf FROM msgs WHERE len(p) >= 5
"""


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Final sum of ages per name over valid profile lines."""
    msgs = once_per_offset(message_table(spark, root, "person_msgs", ["log_offset", "topic", "line"]))
    profiles = parse_profiles(msgs.where(F.col("topic") == "profiles"), age_type="long")
    return profiles.groupBy("name").agg(F.sum(F.col("age").cast("long")).alias("age_sum"))


RUNNING_SUM_SQL = """
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, string_split(line, ',') AS p FROM person_msgs
              WHERE topic = 'profiles' AND line IS NOT NULL),
v AS (
  SELECT p[2] AS name, CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS age FROM msgs
  WHERE len(p) >= 4 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(p[1], '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT name, CAST(sum(age) AS BIGINT) AS age_sum FROM v WHERE age IS NOT NULL GROUP BY name
"""
