"""Processing-time window joins of user check-ins with the polled user
table, their count trigger, and a caller's function over both person topics
per key and event-time window."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import plain_long
from riverbed.operators.people import parse_profiles, parse_visits
from riverbed.operators.triggers import cogroup_apply as cogroup, count_trigger_pairs
from riverbed.sources.tables import message_table, once_per_offset, read_table

POLL_SECONDS = 5


def check_ins(spark: SparkSession, root: str) -> DataFrame:
    """User check-ins (``userId,city``) with their processing-time window (arrival time, 5 s tumbling)."""
    msgs = once_per_offset(message_table(spark, root, "user_msgs", ["log_offset", "arrival_ts", "line"]))
    parts = F.split("line", ",", -1)
    typed = msgs.where(F.size(parts) >= 2).select("log_offset", "arrival_ts", plain_long(F.get(parts, 0)).alias("user_id"), F.get(parts, 1).alias("city"))
    return typed.where(F.col("user_id").isNotNull()).withColumn("window_start", F.window("arrival_ts", f"{POLL_SECONDS} seconds").start)


def polled_users(spark: SparkSession, root: str, windows: DataFrame) -> DataFrame:
    """The user table as each window's poll (at the window start) sees it: rows with ``utime`` up to then.

    Only the windows in which the user checks in are materialised, so the
    poll stream is bounded by the check-ins.
    """
    users = read_table(spark, root, "user_versions", ["row_id", "user_id", "user_name", "city", "utime"])
    seen = users.join(windows.select("user_id", "window_start").distinct(), "user_id")
    return seen.where(F.col("utime") <= F.col("window_start"))


def count_trigger(spark: SparkSession, root: str, every: int = 5) -> DataFrame:
    """The processing-time join fired on every fifth element of a user's window, both sides counted.

    The poll's rows arrive at the window start, before the window's check-ins.
    """
    seen = check_ins(spark, root)
    left = seen.select("user_id", "window_start", F.col("arrival_ts").alias("at"), "log_offset", "city")
    right = polled_users(spark, root, seen).select(
        "user_id", "window_start", F.col("window_start").alias("at"), "row_id", "user_name", F.col("city").alias("user_city")
    )
    fired = count_trigger_pairs(left, right, ["user_id", "window_start"], "at", "log_offset", "row_id", every)
    return fired.select("window_start", "user_id", "first_firing", "firings", "log_offset", "city", "row_id", "user_name", "user_city")


def proctime_window_join(spark: SparkSession, root: str, every: int = 5) -> DataFrame:
    """Check-ins joined to the polled user table in 5 s arrival-time windows: the pairs that a firing emits."""
    return count_trigger(spark, root, every).drop("first_firing", "firings")


def window_summary(visits: pd.DataFrame, profiles: pd.DataFrame) -> list[tuple]:
    """Default per-window function: visit and profile counts, pair count, age range."""
    key = visits if len(visits) else profiles
    ages = [int(a) for a in profiles["age"].to_numpy() if a == a and a is not None]
    pairs = len(visits) * len(profiles)
    return [(key["name"].iat[0], key["window_start"].iat[0], len(visits), len(profiles), pairs, min(ages, default=None), max(ages, default=None))]


COGROUP_SCHEMA = "name string, window_start timestamp, visits long, profiles long, pairs long, min_age int, max_age int"


def cogroup_apply(spark: SparkSession, root: str, fn=window_summary, schema: str = COGROUP_SCHEMA) -> DataFrame:
    """A caller's function over both topics' rows of each name and 5 s event-time window."""
    msgs = once_per_offset(message_table(spark, root, "person_msgs", ["log_offset", "topic", "line"]))
    visits = parse_visits(msgs.where(F.col("topic") == "visits")).withColumn("window_start", F.window("event_time", "5 seconds").start)
    profiles = parse_profiles(msgs.where(F.col("topic") == "profiles")).withColumn("window_start", F.window("event_time", "5 seconds").start)
    return cogroup(visits, profiles, ["name", "window_start"], fn, schema)


COGROUP_APPLY_SQL = """
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, topic, string_split(line, ',') AS p FROM person_msgs WHERE line IS NOT NULL),
v AS (
  SELECT p[2] AS name, try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS t FROM msgs
  WHERE topic = 'visits' AND len(p) >= 3 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
pr AS (
  SELECT p[2] AS name, try_strptime(p[1], '%Y-%m-%d %H:%M:%S') AS t,
         CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS age FROM msgs
  WHERE topic = 'profiles' AND len(p) >= 4 AND regexp_full_match(p[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
vc AS (SELECT name, make_timestamp(epoch_ms(t) // 5000 * 5000000) AS window_start, count(*) AS visits FROM v WHERE t IS NOT NULL GROUP BY ALL),
pc AS (SELECT name, make_timestamp(epoch_ms(t) // 5000 * 5000000) AS window_start, count(*) AS profiles,
              min(age) AS min_age, max(age) AS max_age FROM pr WHERE t IS NOT NULL AND age IS NOT NULL GROUP BY ALL)
SELECT coalesce(vc.name, pc.name) AS name, coalesce(vc.window_start, pc.window_start) AS window_start,
       coalesce(visits, 0) AS visits, coalesce(profiles, 0) AS profiles, coalesce(visits, 0) * coalesce(profiles, 0) AS pairs,
       min_age, max_age
FROM vc FULL JOIN pc ON vc.name = pc.name AND vc.window_start = pc.window_start
"""
