"""Enrichment of the behaviour and person streams from user versions, the item
catalog and the ad table: as-of joins, snapshots, cached and default lookups,
window joins and unbounded stream joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.json import parse_json_object
from riverbed.functions.text import before_first, concat_null_text, plain_long
from riverbed.operators import joins
from riverbed.operators.people import parse_profiles, parse_visits
from riverbed.plans.behavior_sql import VALID_BEHAVIOR_CTE
from riverbed.plans.clickstream import valid_events
from riverbed.sources.tables import message_table, once_per_offset, read_table

SNAPSHOT_INSTANT = dt.datetime(2026, 3, 5, 0, 0, 0)
USER_COLUMNS = ["user_id", "row_id", "user_name", "city", "utime"]


def user_versions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_versions", USER_COLUMNS)


def current_users(spark: SparkSession, root: str) -> DataFrame:
    """The cached user table: the latest version per user (largest utime, then row_id)."""
    return joins.latest_versions(user_versions(spark, root), "user_id", ["utime", "row_id"], USER_COLUMNS)


def raw_lines(spark: SparkSession, root: str, *columns: Column | str) -> DataFrame:
    """``log_offset`` and ``columns`` of the non-null behaviour lines, one row per message."""
    msgs = message_table(spark, root, "behavior_msgs", ["log_offset", "line"]).where(F.col("line").isNotNull())
    return once_per_offset(msgs.select("log_offset", *columns))


# --- as-of joins -------------------------------------------------------------------

def user_intervals(spark: SparkSession, root: str) -> DataFrame:
    return joins.validity_intervals(user_versions(spark, root), "user_id", "utime", "row_id", ["user_id", "row_id", "user_name", "city", "utime"])


def temporal_join(spark: SparkSession, root: str) -> DataFrame:
    """Each valid event with the user's city and name as they stood at the event time."""
    events = valid_events(spark, root, columns=("log_offset", "user_id", "item_id", "behavior", "ts"))
    enriched = joins.as_of_join(events, user_intervals(spark, root).select("user_id", "valid_from", "valid_to", "city", "user_name"), "user_id", "ts")
    return enriched.select("log_offset", "user_id", "item_id", "behavior", "ts", "city", "user_name")


VERSIONS_AT_TIME_CTE = """
vers AS (
  SELECT DISTINCT ON (user_id, utime) user_id, timezone('UTC', utime) AS utime, row_id, user_name, city
  FROM user_versions ORDER BY user_id, utime, row_id DESC
)
"""

TEMPORAL_JOIN_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}, {VERSIONS_AT_TIME_CTE},
ev AS (SELECT log_offset, user_id, item_id, behavior, make_timestamp(ts_sec * 1000000) AS ts FROM valid)
SELECT e.log_offset, e.user_id, e.item_id, e.behavior, e.ts, v.city, v.user_name
FROM ev e ASOF JOIN vers v ON e.user_id = v.user_id AND e.ts >= v.utime
"""


def city_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Page views and distinct viewers per day and the viewer's city at view time."""
    views = valid_events(spark, root, columns=("log_offset", "behavior", "user_id", "ts")).where(F.col("behavior") == "pv")
    dim = user_intervals(spark, root).select("user_id", "valid_from", "valid_to", "city")
    enriched = joins.as_of_join(views, dim, "user_id", "ts")
    return enriched.groupBy(F.to_date("ts").alias("view_date"), "city").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users")
    )


CITY_DAILY_VIEWS_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}, {VERSIONS_AT_TIME_CTE},
ev AS (SELECT log_offset, user_id, make_timestamp(ts_sec * 1000000) AS ts FROM valid WHERE behavior = 'pv'),
j AS (SELECT e.*, v.city FROM ev e ASOF JOIN vers v ON e.user_id = v.user_id AND e.ts >= v.utime)
SELECT CAST(ts AS DATE) AS view_date, city, count(*) AS views, count(DISTINCT user_id) AS users FROM j GROUP BY ALL
"""


def temporal_snapshot(spark: SparkSession, root: str, instant: dt.datetime = SNAPSHOT_INSTANT) -> DataFrame:
    """The version of every user in force at ``instant``."""
    snap = joins.snapshot_at(user_versions(spark, root), "user_id", "utime", "row_id", instant, USER_COLUMNS)
    return snap.select("user_id", "row_id", "user_name", "city", "utime")


TEMPORAL_SNAPSHOT_SQL = """
SELECT DISTINCT ON (user_id) user_id, row_id, user_name, city, utime
FROM user_versions WHERE utime <= TIMESTAMPTZ '2026-03-05 00:00:00+00'
ORDER BY user_id, utime DESC, row_id DESC
"""


# --- sales where buyers last checked in ----------------------------------------------

def check_ins(msgs: DataFrame) -> DataFrame:
    """``log_offset, user_id, city, seen_at`` of the lines that name a user and a city."""
    parts = F.split("line", ",", -1)
    found = msgs.select("log_offset", plain_long(F.get(parts, 0)).alias("user_id"), F.get(parts, 1).alias("city"), F.col("arrival_ts").cast("timestamp").alias("seen_at"))
    return found.where(F.col("user_id").isNotNull() & (F.col("city") != ""))


def sales_by_city(placed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchases and revenue per day and city; an item that is not in the catalog earns nothing."""
    sold = placed.groupBy(F.to_date("ts").alias("sale_date"), "city", "item_id").agg(F.count(F.lit(1)).alias("purchases"))
    prices = catalog.select(F.col("product_id").alias("item_id"), "price_cents")
    revenue = F.col("purchases") * F.coalesce("price_cents", F.lit(0))
    return sold.join(prices, "item_id", "left").groupBy("sale_date", "city").agg(F.sum("purchases").alias("purchases"), F.sum(revenue).alias("revenue_cents"))


def checkin_city_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue per day and city, each purchase placed where its buyer last checked in.

    :func:`riverbed.streaming.temporal.temporal_join_stream` places the purchases when both topics are streams.
    """
    buys = valid_events(spark, root, columns=("log_offset", "user_id", "item_id", "behavior", "ts")).where(F.col("behavior") == "buy")
    seen = check_ins(message_table(spark, root, "user_msgs", ["log_offset", "arrival_ts", "line"]))
    intervals = joins.validity_intervals(seen, "user_id", "seen_at", "log_offset", ["city"])
    return sales_by_city(joins.as_of_join(buys, intervals, "user_id", "ts"), read_table(spark, root, "item_catalog", ["product_id", "price_cents"]))


CHECKIN_CITY_SALES_JOB_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
seen AS (SELECT DISTINCT log_offset, timezone('UTC', arrival_ts) AS t, string_split(line, ',') AS p FROM user_msgs WHERE line IS NOT NULL),
c AS (
  SELECT DISTINCT ON (user_id, t) CAST(p[1] AS BIGINT) AS user_id, p[2] AS city, t FROM seen
  WHERE len(p) >= 2 AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL AND p[2] <> ''
  ORDER BY user_id, t, log_offset DESC
),
b AS (SELECT user_id, item_id, make_timestamp(ts_sec * 1000000) AS ts FROM valid WHERE behavior = 'buy')
SELECT CAST(b.ts AS DATE) AS sale_date, c.city, count(*) AS purchases, CAST(sum(coalesce(i.price_cents, 0)) AS BIGINT) AS revenue_cents
FROM b ASOF JOIN c ON b.user_id = c.user_id AND b.ts >= c.t LEFT JOIN item_catalog i ON i.product_id = b.item_id
GROUP BY ALL
"""


# --- lookups -------------------------------------------------------------------------

def cached_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines with the current city of the user named by their first field (left join)."""
    lines = raw_lines(spark, root, "line").withColumn("user_key", before_first(F.col("line"), ","))
    dim = current_users(spark, root).select(F.col("user_id").cast("string").alias("dim_key"), "city")
    joined = lines.join(dim, F.col("user_key") == F.col("dim_key"), "left")
    return joined.select("log_offset", "line", "user_key", "city")


CURRENT_USERS_CTE = """
cur AS (
  SELECT DISTINCT ON (user_id) CAST(user_id AS VARCHAR) AS k, city FROM user_versions
  ORDER BY user_id, utime DESC, row_id DESC
)
"""

CACHED_LOOKUP_JOIN_SQL = f"""
WITH {CURRENT_USERS_CTE},
msgs AS (SELECT DISTINCT ON (log_offset) log_offset, line FROM behavior_msgs WHERE line IS NOT NULL),
l AS (SELECT log_offset, line, split_part(line, ',', 1) AS user_key FROM msgs)
SELECT l.log_offset, l.line, l.user_key, cur.city FROM l LEFT JOIN cur ON l.user_key = cur.k
"""


def lookup_with_default(spark: SparkSession, root: str) -> DataFrame:
    """Every user row matching a line's first field as ``userId,city,utime``, or ``-``."""
    lines = raw_lines(spark, root, before_first(F.col("line"), ",").alias("user_key"))
    rows = user_versions(spark, root).select(
        F.col("user_id").cast("string").alias("dim_key"),
        concat_null_text(
            F.col("user_id"), F.lit(","), F.col("city"), F.lit(","), F.date_format("utime", "yyyy-MM-dd HH:mm:ss")
        ).alias("payload"),
    )
    joined = lines.join(rows, F.col("user_key") == F.col("dim_key"), "left")
    return joined.select("log_offset", "user_key", F.coalesce("payload", F.lit("-")).alias("payload"))


LOOKUP_WITH_DEFAULT_SQL = """
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, line FROM behavior_msgs WHERE line IS NOT NULL),
l AS (SELECT log_offset, split_part(line, ',', 1) AS user_key FROM msgs),
u AS (
  SELECT CAST(user_id AS VARCHAR) AS k,
         user_id || ',' || coalesce(city, 'null') || ',' || strftime(timezone('UTC', utime), '%Y-%m-%d %H:%M:%S') AS payload
  FROM user_versions
)
SELECT l.log_offset, l.user_key, coalesce(u.payload, '-') AS payload FROM l LEFT JOIN u ON l.user_key = u.k
"""


def sync_kv_lookup(spark: SparkSession, root: str) -> DataFrame:
    """``first==>city`` per line from a hash of current user cities, ``null`` on a miss."""
    lines = raw_lines(spark, root, before_first(F.col("line"), ",").alias("first"))
    hash_rows = current_users(spark, root).select(F.col("user_id").cast("string").alias("field"), F.col("city").alias("value"))
    joined = lines.join(hash_rows, F.col("first") == F.col("field"), "left")
    return joined.select("log_offset", F.concat(F.col("first"), F.lit("==>"), F.coalesce("value", F.lit("null"))).alias("out"))


SYNC_KV_LOOKUP_SQL = f"""
WITH {CURRENT_USERS_CTE},
msgs AS (SELECT DISTINCT ON (log_offset) log_offset, line FROM behavior_msgs WHERE line IS NOT NULL),
l AS (SELECT log_offset, split_part(line, ',', 1) AS first FROM msgs)
SELECT l.log_offset, l.first || '==>' || coalesce(cur.city, 'null') AS out FROM l LEFT JOIN cur ON l.first = cur.k
"""


def item_name_async_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """``first==>name`` per line, the name looked up by the line's second field."""
    parts = F.split(F.col("line"), ",", -1)
    lines = raw_lines(spark, root, F.get(parts, 0).alias("first"), F.get(parts, 1).alias("second"))
    names = read_table(spark, root, "item_catalog", ["product_id", "product_name"]).select(
        F.col("product_id").cast("string").alias("field"), F.col("product_name").alias("value")
    )
    joined = lines.join(names, F.col("second") == F.col("field"), "left")
    return joined.select("log_offset", F.concat(F.col("first"), F.lit("==>"), F.coalesce("value", F.lit("null"))).alias("out"))


ITEM_NAME_ASYNC_LOOKUP_JOB_SQL = """
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, line FROM behavior_msgs WHERE line IS NOT NULL),
l AS (SELECT log_offset, string_split(line, ',') AS p FROM msgs),
names AS (SELECT CAST(product_id AS VARCHAR) AS k, product_name FROM item_catalog)
SELECT l.log_offset, l.p[1] || '==>' || coalesce(names.product_name, 'null') AS out
FROM l LEFT JOIN names ON l.p[2] = names.k
"""


def stream_stream_join(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a valid event and a version row of the same user, regardless of time."""
    events = valid_events(spark, root, columns=("log_offset", "user_id", "behavior"))
    versions = user_versions(spark, root).select("user_id", "row_id", "user_name", "city")
    return events.join(versions, "user_id").select("log_offset", "row_id", "user_id", "behavior", "user_name", "city")


STREAM_STREAM_JOIN_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}
SELECT v.log_offset, u.row_id, v.user_id, v.behavior, u.user_name, u.city
FROM valid v JOIN user_versions u ON v.user_id = u.user_id
"""


def ad_id_translate_job(spark: SparkSession, root: str) -> DataFrame:
    """Each app record replaced by the ad id its ``ad_id`` member maps to (latest ad table row per target)."""
    logs = once_per_offset(message_table(spark, root, "app_logs", ["log_offset", "payload"]))
    obj = parse_json_object(F.col("payload"))
    probes = logs.select("log_offset", F.try_variant_get(obj, "$.ad_id", "string").alias("tid"))
    probes = probes.withColumn("tid", F.when(F.col("tid") != "-", F.col("tid")))
    links = read_table(spark, root, "ad_links", ["aid", "tid", "loaded_at"])
    latest = links.groupBy(F.col("tid").alias("map_tid")).agg(F.max_by("aid", F.struct("loaded_at", "aid")).alias("aid"))
    joined = probes.join(latest, F.col("tid") == F.col("map_tid"), "left")
    return joined.select("log_offset", "aid")


AD_ID_TRANSLATE_JOB_SQL = """
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, payload FROM app_logs),
p AS (
  SELECT log_offset,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.ad_id') = 'VARCHAR'
         THEN json_extract_string(payload, '$.ad_id') END AS tid
  FROM msgs
),
m AS (SELECT tid, arg_max(aid, (loaded_at, aid)) AS aid FROM ad_links GROUP BY tid)
SELECT p.log_offset, m.aid FROM p LEFT JOIN m ON p.tid = m.tid AND p.tid <> '-'
"""


def uncorrelated_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every station record with the catalog's row count and latest update."""
    records = once_per_offset(message_table(spark, root, "station_msgs", ["log_offset"]))
    catalog = read_table(spark, root, "item_catalog", ["product_id", "updated_at"])
    query = catalog.agg(F.count(F.lit(1)).alias("n_products"), F.max("updated_at").alias("latest_update"))
    return joins.attach_scalar_query(records, query, ["n_products", "latest_update"])


UNCORRELATED_LOOKUP_SQL = """
SELECT DISTINCT s.log_offset, q.n_products, q.latest_update
FROM station_msgs s, (SELECT count(*) AS n_products, max(updated_at) AS latest_update FROM item_catalog) q
"""


# --- window join --------------------------------------------------------------------

def person_topics(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    msgs = once_per_offset(message_table(spark, root, "person_msgs", ["log_offset", "topic", "line"]))
    visits = parse_visits(msgs.where(F.col("topic") == "visits"))
    profiles = parse_profiles(msgs.where(F.col("topic") == "profiles"))
    return visits, profiles


def window_join(spark: SparkSession, root: str) -> DataFrame:
    """Visits joined to profiles of the same name in the same 5 s event-time window."""
    visits, profiles = person_topics(spark, root)
    left = visits.select(F.col("event_time").alias("visit_time"), "name")
    right = profiles.select(F.col("event_time").alias("profile_time"), "name", "age")
    pairs = joins.window_join(left, right, "name", "visit_time", "profile_time", "5 seconds")
    return pairs.select("visit_time", "name", "age")


PERSON_TOPICS_CTE = """
msgs AS (SELECT DISTINCT ON (log_offset) log_offset, topic, line, string_split(line, ',') AS p FROM person_msgs WHERE line IS NOT NULL),
v AS (
  SELECT try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS t, p[2] AS name FROM msgs
  WHERE topic = 'visits' AND len(p) >= 3 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
pr AS (
  SELECT try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS t, p[2] AS name,
         CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS age FROM msgs
  WHERE topic = 'profiles' AND len(p) >= 4 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
"""

WINDOW_JOIN_SQL = f"""
WITH {PERSON_TOPICS_CTE}
SELECT v.t AS visit_time, v.name, pr.age
FROM v JOIN pr ON v.name = pr.name AND epoch_ms(v.t) // 5000 = epoch_ms(pr.t) // 5000
WHERE v.t IS NOT NULL AND pr.t IS NOT NULL AND pr.age IS NOT NULL
"""
