"""Clickstream analytics over the raw behaviour log: parsing, sliding view
counts, hot items, exact unique visitors and the key-value views of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators import behavior as bh
from riverbed.operators.ranking import leaderboard_report, top_n
from riverbed.operators.windows import sliding_count_by_panes
from riverbed.plans.behavior_sql import VALID_BEHAVIOR_CTE
from riverbed.sources.tables import message_table, once_per_offset

HOT_ITEMS_WINDOW_S = 3600
HOT_ITEMS_SLIDE_S = 300
HOT_ITEMS_TOP = 3


def behavior_lines(spark: SparkSession, root: str, columns=("log_offset", "line")) -> DataFrame:
    return message_table(spark, root, "behavior_msgs", list(columns))


def valid_events(spark: SparkSession, root: str, dedup: bool = True, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Valid typed behaviour events, one per message when ``dedup``; ``columns`` narrows what that shuffles.

    Queries whose result does not change when a message repeats (distinct
    counts, last-by-offset) pass ``dedup=False`` and skip the shuffle.
    """
    parsed = bh.parse_behavior_log(behavior_lines(spark, root)).select(*columns)
    return once_per_offset(parsed) if dedup else parsed


def page_views(spark: SparkSession, root: str) -> DataFrame:
    """Valid ``pv`` events, one per message, narrowed to what the window counts need."""
    lines = behavior_lines(spark, root)
    parsed = bh.parse_behavior_log(lines).where(F.col("behavior") == "pv")
    return once_per_offset(parsed.select("log_offset", "item_id", "category_id", "ts"))


# --- sliding_view_count -------------------------------------------------------

def sliding_view_count(spark: SparkSession, root: str) -> DataFrame:
    """Page views per item and category in one-hour windows sliding every five minutes."""
    views = page_views(spark, root)
    return sliding_count_by_panes(views, "ts", HOT_ITEMS_WINDOW_S, HOT_ITEMS_SLIDE_S, ["item_id", "category_id"]).select(
        "window_end_ms", "item_id", "category_id", "view_count"
    )


SLIDING_VIEW_COUNT_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}
SELECT ((ts_sec // 300) + i) * 300000 AS window_end_ms, item_id, category_id, count(*) AS view_count
FROM valid, range(1, 13) r(i)
WHERE behavior = 'pv'
GROUP BY ALL
"""


# --- hot_items_topn / hot_items_job ------------------------------------------

def item_view_counts(spark: SparkSession, root: str, top: int | None = None) -> DataFrame:
    """Page views per item and window; with ``top``, at least those of each window's ``top`` most viewed items."""
    views = page_views(spark, root).select("log_offset", "item_id", "ts")
    return sliding_count_by_panes(views, "ts", HOT_ITEMS_WINDOW_S, HOT_ITEMS_SLIDE_S, ["item_id"], top=top)


def hot_items_topn(spark: SparkSession, root: str, n: int = HOT_ITEMS_TOP) -> DataFrame:
    """The ``n`` most viewed items of every one-hour window, every five minutes."""
    ranked = top_n(item_view_counts(spark, root, top=n), "window_end_ms", "view_count", "item_id", n)
    return ranked.select("window_end_ms", "rnk", "item_id", "view_count")


HOT_ITEMS_TOPN_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
counts AS (
  SELECT ((ts_sec // 300) + i) * 300000 AS window_end_ms, item_id, count(*) AS view_count
  FROM valid, range(1, 13) r(i)
  WHERE behavior = 'pv'
  GROUP BY ALL
)
SELECT window_end_ms,
       CAST(row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS BIGINT) AS rnk,
       item_id, view_count
FROM counts
QUALIFY rnk <= 3
"""


def hot_items_job(spark: SparkSession, root: str, n: int = HOT_ITEMS_TOP) -> DataFrame:
    """One text leaderboard per window of the ``n`` most viewed items."""
    return leaderboard_report(hot_items_topn(spark, root, n))


HOT_ITEMS_JOB_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
counts AS (
  SELECT ((ts_sec // 300) + i) * 300000 AS window_end_ms, item_id, count(*) AS view_count
  FROM valid, range(1, 13) r(i)
  WHERE behavior = 'pv'
  GROUP BY ALL
),
ranked AS (
  SELECT window_end_ms, item_id, view_count,
         row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rnk
  FROM counts QUALIFY rnk <= 3
)
SELECT window_end_ms,
  repeat('=', 36) || chr(10) || 'time: '
  || strftime(make_timestamp((window_end_ms - 1) * 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10)
  || string_agg('No' || (rnk - 1) || ': item=' || item_id || ' views=' || view_count || chr(10), '' ORDER BY rnk)
  || repeat('=', 36) || chr(10) AS report
FROM ranked
GROUP BY window_end_ms
"""


# --- unique visitors ----------------------------------------------------------

def unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per behaviour value as written.

    A repeated message cannot change a distinct count, so there is no dedup
    shuffle. Spark plans the exact distinct as a two-level aggregation: first
    on ``(behavior, user_id)`` with a map-side partial step, then on
    ``behavior``, so a hot behaviour or user never lands whole in one task.
    """
    events = valid_events(spark, root, dedup=False)
    return events.groupBy("behavior").agg(F.count_distinct("user_id").alias("uv"))


UNIQUE_VISITORS_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}
SELECT behavior, count(DISTINCT user_id) AS uv FROM valid GROUP BY behavior
"""


def hourly_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct users per behaviour in each event-time hour."""
    events = valid_events(spark, root, dedup=False)
    return events.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "behavior").agg(
        F.count_distinct("user_id").alias("uv")
    )


HOURLY_UNIQUE_VISITORS_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}
SELECT make_timestamp((ts_sec // 3600) * 3600 * 1000000) AS window_start, behavior,
       count(DISTINCT user_id) AS uv
FROM valid GROUP BY ALL
"""


def visitor_count_kv_job(spark: SparkSession, root: str) -> DataFrame:
    """Final content of the visitor-count hash: one field per behaviour."""
    return unique_visitors(spark, root)


VISITOR_COUNT_KV_JOB_SQL = UNIQUE_VISITORS_SQL


# --- parsing --------------------------------------------------------------------

def parse_behavior_log(spark: SparkSession, root: str) -> DataFrame:
    """Valid behaviour lines as typed records, one per message."""
    return valid_events(spark, root)


PARSE_BEHAVIOR_LOG_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}
SELECT log_offset, user_id, item_id, category_id, behavior, make_timestamp(ts_sec * 1000000) AS ts FROM valid
"""


def parse_with_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every message classified ``ok`` or ``rejected`` with the first failing check."""
    return once_per_offset(bh.classify_lines(behavior_lines(spark, root)))


PARSE_WITH_REJECTS_SQL = """
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, line FROM behavior_msgs),
f AS (SELECT log_offset, line, string_split(line, ',') AS p FROM msgs),
t AS (
  SELECT log_offset, line, p,
    CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS ts_sec,
    (regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
     AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
     AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
     AND regexp_full_match(p[5], '-?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL) AS numbers_ok
  FROM f
),
r AS (
  SELECT log_offset,
    CASE WHEN line IS NULL THEN 'null_line'
         WHEN len(p) < 5 THEN 'too_few_fields'
         WHEN NOT numbers_ok THEN 'bad_number'
         WHEN ts_sec < 0 OR ts_sec >= 100000000000 THEN 'time_out_of_range'
    END AS reason
  FROM t
)
SELECT log_offset, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason FROM r
"""


def behavior_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The typed table the ingest job writes, partitioned by ``event_date``."""
    events = valid_events(spark, root)
    return events.select(
        "log_offset",
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        F.col("ts").alias("event_time"),
        F.to_date("ts").alias("event_date"),
    )


BEHAVIOR_INGEST_JOB_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}
SELECT log_offset, user_id, item_id, category_id, behavior,
       make_timestamp(ts_sec * 1000000) AS event_time,
       CAST(make_timestamp(ts_sec * 1000000) AS DATE) AS event_date
FROM valid
"""


def content_id(spark: SparkSession, root: str, salt: str = "354039456123789andriod") -> DataFrame:
    """Upper-case MD5 fingerprint of every non-null raw line plus a fixed suffix."""
    from riverbed.functions.hashing import salted_md5

    lines = behavior_lines(spark, root).where(F.col("line").isNotNull())
    return once_per_offset(lines.select("log_offset", salted_md5(F.col("line"), salt).alias("id")))


CONTENT_ID_SQL = """
SELECT DISTINCT log_offset, upper(md5(line || '354039456123789andriod')) AS id
FROM behavior_msgs WHERE line IS NOT NULL
"""


# --- item funnel -------------------------------------------------------------------

FUNNEL_STEPS = ("pv", "fav", "cart", "buy")


def item_behavior_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per item and UTC day of the event: distinct users who viewed, favourited,
    carted and bought it, and the share of its viewers who also bought it.

    Users are first reduced to one row per ``(day, item, user)``
    (a mergeable aggregation with a map-side step, so a hot item or user is
    combined before the shuffle), then counted per step; repeats of a
    message change nothing, so there is no dedup shuffle.
    """
    events = valid_events(spark, root, dedup=False).where(F.col("behavior").isin(*FUNNEL_STEPS))
    did = [F.max(F.col("behavior") == s).alias(s) for s in FUNNEL_STEPS]
    users = events.groupBy(F.to_date("ts").alias("event_date"), "item_id", "user_id").agg(*did)
    funnel = users.groupBy("event_date", "item_id").agg(*(F.count_if(s).alias(f"{s}_users") for s in FUNNEL_STEPS), F.count_if(F.col("pv") & F.col("buy")).alias("both"))
    rate = F.when(F.col("pv_users") > 0, F.round(F.col("both") / F.col("pv_users"), 6))
    return funnel.withColumn("buy_rate", rate).drop("both")


ITEM_BEHAVIOR_FUNNEL_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
d AS (
  SELECT CAST(make_timestamp(ts_sec * 1000000) AS DATE) AS event_date, item_id, user_id, list(DISTINCT behavior) AS did
  FROM valid WHERE behavior IN ('pv', 'fav', 'cart', 'buy') GROUP BY ALL
),
f AS (
  SELECT event_date, item_id,
    count(*) FILTER (WHERE list_contains(did, 'pv')) AS pv_users, count(*) FILTER (WHERE list_contains(did, 'fav')) AS fav_users,
    count(*) FILTER (WHERE list_contains(did, 'cart')) AS cart_users, count(*) FILTER (WHERE list_contains(did, 'buy')) AS buy_users,
    count(*) FILTER (WHERE list_contains(did, 'pv') AND list_contains(did, 'buy')) AS both_users
  FROM d GROUP BY ALL
)
SELECT * EXCLUDE (both_users), CASE WHEN pv_users > 0 THEN round(both_users / pv_users, 6) END AS buy_rate FROM f
"""


# --- visits and reminders ---------------------------------------------------------------------

def user_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's visits, separated by 30 minutes without activity, with their length, items and purchases."""
    events = valid_events(spark, root, columns=("log_offset", "user_id", "item_id", "behavior", "ts"))
    # Sessions merge when a line falls exactly on the gap's end; times are whole seconds.
    visits = events.groupBy("user_id", F.session_window("ts", "1799 seconds").alias("visit")).agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"), F.size(F.collect_set("item_id")).cast("long").alias("items"),
        F.count_if(F.col("behavior") == "buy").alias("purchases"),
    )
    return visits.select("user_id", F.col("visit.start").alias("session_start"), "session_end", "events", "items", "purchases")


USER_SESSIONS_JOB_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
g AS (SELECT *, coalesce(ts_sec - lag(ts_sec) OVER (PARTITION BY user_id ORDER BY ts_sec) >= 1800, true) AS opens FROM valid),
s AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY user_id ORDER BY ts_sec RANGE UNBOUNDED PRECEDING) AS nth FROM g)
SELECT user_id, make_timestamp(min(ts_sec) * 1000000) AS session_start, make_timestamp(max(ts_sec) * 1000000) AS session_end,
       count(*) AS events, count(DISTINCT item_id) AS items, count_if(behavior = 'buy') AS purchases
FROM s GROUP BY user_id, nth
"""


def cart_reminder_job(spark: SparkSession, root: str) -> DataFrame:
    """One reminder for each cart addition that neither a purchase nor another addition of the item follows within a day."""
    events = valid_events(spark, root, dedup=False, columns=("user_id", "item_id", "behavior", "ts")).where(F.col("behavior").isin("cart", "buy"))
    seconds = events.groupBy("user_id", "item_id", "ts").agg(F.bool_or(F.col("behavior") == "buy").alias("bought"))
    following = F.lead("ts").over(Window.partitionBy("user_id", "item_id").orderBy("ts"))
    day = F.expr("INTERVAL 24 HOURS")
    left = seconds.withColumn("following", following).where(~F.col("bought") & (F.col("following").isNull() | (F.col("following") >= F.col("ts") + day)))
    return left.select("user_id", "item_id", F.col("ts").alias("cart_time"), (F.col("ts") + day).alias("remind_at"))


CART_REMINDER_JOB_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
c AS (SELECT DISTINCT user_id, item_id, ts_sec AS t FROM valid WHERE behavior = 'cart')
SELECT user_id, item_id, make_timestamp(t * 1000000) AS cart_time, make_timestamp((t + 86400) * 1000000) AS remind_at
FROM c WHERE NOT EXISTS (
  FROM valid v WHERE v.user_id = c.user_id AND v.item_id = c.item_id AND v.ts_sec < c.t + 86400
    AND ((v.behavior = 'buy' AND v.ts_sec >= c.t) OR (v.behavior = 'cart' AND v.ts_sec > c.t))
)
"""
