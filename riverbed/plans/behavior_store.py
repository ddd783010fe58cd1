"""Behaviour-log jobs that maintain external stores: key-value hashes and sets,
wide-column cells, search documents and message topics. Each query returns the
final content the store holds (or the messages it receives); the streaming
forms in :mod:`riverbed.streaming.jobs` write the same rows incrementally."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import behavior as bh
from riverbed.operators.keyvalue import hash_upsert, set_add
from riverbed.operators.wide_column import rows_to_cells, tag_rows
from riverbed.plans.behavior_sql import VALID_BEHAVIOR_CTE
from riverbed.plans.clickstream import unique_visitors, valid_events
from riverbed.sources.replay import replay_from_timestamp as replay
from riverbed.sources.tables import message_table, once_per_offset, read_table

REPLAY_START = dt.datetime(2026, 3, 5, 0, 0, 0)


def user_last_behavior_kv_job(spark: SparkSession, root: str) -> DataFrame:
    """Per user, item id and behaviour of the valid line with the largest offset (e.g. ``11buy``)."""
    events = valid_events(spark, root, dedup=False)
    upserts = hash_upsert(
        events,
        key=F.lit("user_last_behavior"),
        field=F.col("user_id"),
        value=F.concat(F.col("item_id").cast("string"), F.col("behavior")),
        seq=F.col("log_offset"),
    )
    return upserts.select(F.col("field").alias("user_id"), "value")


USER_LAST_BEHAVIOR_KV_JOB_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}
SELECT user_id, arg_max(CAST(item_id AS VARCHAR) || behavior, log_offset) AS value FROM valid GROUP BY user_id
"""


def kv_set_add(spark: SparkSession, root: str) -> DataFrame:
    """Viewers of each item as set members: ``viewers:<item>`` holds user ids."""
    views = valid_events(spark, root, dedup=False).where(F.col("behavior") == "pv")
    return set_add(
        views,
        key=F.concat(F.lit("viewers:"), F.col("item_id").cast("string")),
        member=F.col("user_id").cast("string"),
    )


KV_SET_ADD_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}
SELECT DISTINCT 'viewers:' || item_id AS set_key, CAST(user_id AS VARCHAR) AS member FROM valid WHERE behavior = 'pv'
"""


def wide_column_tag(spark: SparkSession, root: str) -> DataFrame:
    """One ``tags:buyer = 1`` cell per buying user."""
    buys = valid_events(spark, root, dedup=False).where(F.col("behavior") == "buy")
    return tag_rows(buys, F.col("user_id").cast("string"), "tags", "buyer", "1")


WIDE_COLUMN_TAG_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}
SELECT DISTINCT CAST(user_id AS VARCHAR) AS row_key, 'tags' AS family, 'buyer' AS qualifier, '1' AS value
FROM valid WHERE behavior = 'buy'
"""


def rows_to_documents(spark: SparkSession, root: str) -> DataFrame:
    """The unique-visitor rows as search documents with a content-derived id."""
    from riverbed.operators.documents import rows_to_documents as to_docs

    return to_docs(unique_visitors(spark, root), ["uv", "behavior"]).select("behavior", "uv", "doc_id", "body")


ROWS_TO_DOCUMENTS_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
r AS (SELECT behavior, count(DISTINCT user_id) AS uv FROM valid GROUP BY behavior)
SELECT behavior, uv,
  upper(md5(length(CAST(uv AS VARCHAR)) || ':' || uv
            || CASE WHEN behavior IS NULL THEN '-1:' ELSE length(behavior) || ':' || behavior END)) AS doc_id,
  CAST(json_object('uv', uv, 'behavior', behavior) AS VARCHAR) AS body
FROM r
"""


def replay_from_timestamp(spark: SparkSession, root: str, start: dt.datetime = REPLAY_START) -> DataFrame:
    """The behaviour topic read from the first message at or after ``start`` in each partition."""
    msgs = message_table(spark, root, "behavior_msgs", ["log_offset", "log_partition", "arrival_ts", "line"])
    return once_per_offset(replay(msgs, start).select("log_offset", "log_partition", "line"))


REPLAY_FROM_TIMESTAMP_SQL = """
WITH msgs AS (SELECT DISTINCT ON (log_offset) * FROM behavior_msgs),
starts AS (
  SELECT log_partition, min(log_offset) AS first_offset FROM msgs
  WHERE arrival_ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY log_partition
)
SELECT m.log_offset, m.log_partition, m.line FROM msgs m JOIN starts s USING (log_partition)
WHERE m.log_offset >= s.first_offset
"""


def behavior_wide_column_job(spark: SparkSession, root: str, start: dt.datetime = REPLAY_START) -> DataFrame:
    """Cells ``info:userid`` and ``info:behavior`` in row ``<user>_<ts>`` for each replayed event."""
    msgs = message_table(spark, root, "behavior_msgs", ["log_offset", "log_partition", "arrival_ts", "line"])
    events = bh.parse_behavior_log(replay(msgs, start))
    row_key = F.concat(F.col("user_id").cast("string"), F.lit("_"), F.unix_seconds("ts").cast("string"))
    return rows_to_cells(
        events,
        row_key=row_key,
        family="info",
        qualifiers={"userid": F.col("user_id"), "behavior": F.col("behavior")},
        seq=F.col("log_offset"),
    ).drop("version")


BEHAVIOR_WIDE_COLUMN_JOB_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
starts AS (
  SELECT log_partition, min(log_offset) AS first_offset FROM msgs
  WHERE arrival_ts >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY log_partition
),
replayed AS (SELECT v.* FROM valid v JOIN starts s USING (log_partition) WHERE v.log_offset >= s.first_offset),
cells AS (
  SELECT user_id || '_' || ts_sec AS row_key, 'userid' AS qualifier, CAST(user_id AS VARCHAR) AS value, log_offset FROM replayed
  UNION ALL
  SELECT user_id || '_' || ts_sec, 'behavior', behavior, log_offset FROM replayed
)
SELECT row_key, 'info' AS family, qualifier, arg_max(value, log_offset) AS value FROM cells GROUP BY row_key, qualifier
"""


def latest_cell_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Newest ``info:last_item`` cell of each known user (versioned by event time)."""
    from riverbed.operators.wide_column import lookup_latest_cell

    events = valid_events(spark, root, dedup=False)
    cells = events.select(
        F.col("user_id").cast("string").alias("row_key"),
        F.lit("info").alias("family"),
        F.lit("last_item").alias("qualifier"),
        F.unix_seconds("ts").alias("version"),
        F.col("log_offset").alias("seq"),
        F.col("item_id").cast("string").alias("value"),
    )
    probes = read_table(spark, root, "user_versions", ["user_id"]).distinct()
    return lookup_latest_cell(probes, F.col("user_id").cast("string"), cells, "info", "last_item").select("user_id", "value")


LATEST_CELL_LOOKUP_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
latest AS (
  SELECT user_id, arg_max(CAST(item_id AS VARCHAR), (ts_sec, log_offset)) AS value FROM valid GROUP BY user_id
)
SELECT p.user_id, l.value FROM (SELECT DISTINCT user_id FROM user_versions) p LEFT JOIN latest l USING (user_id)
"""


def log_lines_to_topic_job(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the log file as a message with a fresh random key.

    The stored log stands for a text file: null rows are absent, and a
    repeated row is a repeated line, so there is no dedup.
    """
    lines = message_table(spark, root, "behavior_msgs", ["line"]).where(F.col("line").isNotNull())
    return lines.select(F.expr("uuid()").alias("msg_key"), F.col("line").alias("value"))


def user_profile_index_job(spark: SparkSession, root: str) -> DataFrame:
    """One search document per known user with their latest behaviour.

    A line updates a document only if that existed when the line arrived; it
    never creates one. On a stream, send the behaviour with
    :func:`riverbed.streaming.stores.start_doc_upsert_delete` and ``write="update"``.
    """
    versions = read_table(spark, root, "user_versions", ["user_id", "row_id", "user_name", "city", "utime"])
    users = versions.groupBy("user_id").agg(
        F.min("utime").alias("created"), F.max_by(F.struct("user_name", "city"), F.struct("utime", "row_id")).alias("profile")
    )
    lines = message_table(spark, root, "behavior_msgs", ["log_offset", "arrival_ts", "line"])
    events = bh.parse_behavior_log(lines, keep=("log_offset", "arrival_ts")).select("log_offset", "arrival_ts", "user_id", "item_id", "behavior", "ts")
    accepted = events.join(users.select("user_id", "created"), "user_id").where(F.col("arrival_ts") >= F.col("created"))
    last = accepted.groupBy("user_id").agg(F.max_by(F.struct("item_id", "behavior", "ts"), "log_offset").alias("last"))
    return users.join(last, "user_id", "left").select(
        F.col("user_id").cast("string").alias("doc_id"), "profile.user_name", "profile.city",
        F.col("last.item_id").alias("last_item"), F.col("last.behavior").alias("last_behavior"), F.col("last.ts").alias("last_ts"),
    )


USER_PROFILE_INDEX_JOB_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
u AS (
  SELECT user_id, min(utime) AS created, arg_max({{'n': user_name, 'c': city}}, (utime, row_id)) AS p FROM user_versions GROUP BY user_id
),
b AS (
  SELECT v.user_id, arg_max({{'i': v.item_id, 'b': v.behavior, 't': v.ts_sec}}, v.log_offset) AS r
  FROM valid v JOIN msgs m USING (log_offset) JOIN u ON u.user_id = v.user_id
  WHERE epoch_us(m.arrival_ts) >= epoch_us(u.created) GROUP BY v.user_id
)
SELECT CAST(u.user_id AS VARCHAR) AS doc_id, p.n AS user_name, p.c AS city, r.i AS last_item, r.b AS last_behavior,
       make_timestamp(r.t * 1000000) AS last_ts
FROM u LEFT JOIN b ON u.user_id = b.user_id
"""
