"""App event log jobs: index routing, field rewrite, record maps, experiment
exposure, per-user documents, and the per-user referrer count with its
retract changelog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.json import json_string, json_text, parse_json_object
from riverbed.functions.plan import with_once
from riverbed.operators.changelog import fold_changelog, retract_changelog as changelog_of
from riverbed.operators.documents import merge_with_deletes, route_index
from riverbed.operators.joins import as_of_join, reload_time
from riverbed.operators.sql import register_experiment_function, sql_over
from riverbed.plans.behavior_sql import VALID_BEHAVIOR_CTE
from riverbed.plans.clickstream import valid_events
from riverbed.plans.enrichment import VERSIONS_AT_TIME_CTE, user_intervals
from riverbed.sources.tables import message_table, once_per_offset

DOC_FIELDS = ["event", "platform", "channel"]


def app_records(spark: SparkSession, root: str, dedup: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """App log records that are one JSON object, as ``log_offset, payload, keep..., _obj``."""
    msgs = message_table(spark, root, "app_logs", ["log_offset", "payload", *keep])
    msgs = once_per_offset(msgs) if dedup else msgs
    return with_once(msgs, _obj=parse_json_object(F.col("payload"))).where(F.col("_obj").isNotNull())


def _dash_null(c):
    return F.when(c != "-", c)


def user_records(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """Records of known users, copies included: ``log_offset, user_id`` (text), ``url`` (null when missing or ``-``), ``_obj``."""
    recs = app_records(spark, root, dedup=False, keep=keep)
    obj = F.col("_obj")
    return recs.select(
        "log_offset",
        _dash_null(json_text(obj, "user_id")).alias("user_id"),
        _dash_null(json_text(obj, "http_referer")).alias("url"),
        *keep,
        "_obj",
    ).where(F.col("user_id").isNotNull())


def referrals(spark: SparkSession, root: str) -> DataFrame:
    """Each known user's record once, with whether it names a referrer: ``log_offset, user_id, referred`` (0 or 1)."""
    users = user_records(spark, root)
    return once_per_offset(users.select("log_offset", "user_id", F.col("url").isNotNull().cast("long").alias("referred")))


APP_CTE = """
msgs AS (SELECT DISTINCT ON (log_offset) log_offset, payload FROM app_logs),
obj AS (
  SELECT log_offset, payload FROM msgs
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
),
usr AS (
  SELECT log_offset, payload, json_extract_string(payload, '$.user_id') AS user_id,
         nullif(json_extract_string(payload, '$.http_referer'), '-') AS url
  FROM obj WHERE json_extract_string(payload, '$.user_id') <> '-'
)
"""


def app_log_route_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Each record as a document for the index named by its ``log_type``."""
    recs = app_records(spark, root)
    return recs.select("log_offset", route_index(F.col("_obj")).alias("index"), F.col("payload").alias("body"))


APP_LOG_ROUTE_INDEX_JOB_SQL = f"""
WITH {APP_CTE}
SELECT log_offset,
  'applog_' || CASE WHEN json_extract_string(payload, '$.log_type') IS NULL OR json_extract_string(payload, '$.log_type') = '-'
                    THEN 'unknown' ELSE lower(trim(json_extract_string(payload, '$.log_type'))) END AS index,
  payload AS body
FROM obj
"""


def json_field_rewrite(spark: SparkSession, root: str, field: str = "time_local", value: str = "ttt") -> DataFrame:
    """Each record with one string member replaced, every other member kept with its value."""
    recs = app_records(spark, root)
    members = F.try_variant_get(F.col("_obj"), "$", "map<string,variant>")
    new_value = F.parse_json(F.lit('"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'))
    rewritten = F.transform_values(members, lambda k, v: F.when(k == field, new_value).otherwise(v))
    return recs.select("log_offset", F.to_json(rewritten).alias("payload"))


def record_as_map(spark: SparkSession, root: str) -> DataFrame:
    """Each record as a map from member name to its value as text."""
    recs = app_records(spark, root)
    return recs.select("log_offset", F.try_variant_get(F.col("_obj"), "$", "map<string,string>").alias("fields"))


RECORD_AS_MAP_SQL = f"""
WITH {APP_CTE}
SELECT log_offset,
  map_from_entries(list_sort(list_transform(json_keys(payload),
    lambda k: struct_pack(key := k, value := json_extract_string(payload, '$."' || k || '"'))))) AS fields
FROM obj
"""


def exposures(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """Users exposed to experiment groups, from the nested ``param`` JSON: ``exp_key, group_id, user_id, keep...``."""
    users = user_records(spark, root, keep)
    param = parse_json_object(json_text(F.col("_obj"), "param"))
    elements = users.select("user_id", *keep, F.explode(F.try_variant_get(param, "$.abTestInfo", "array<variant>")).alias("e"))
    found = elements.select(json_string(F.col("e"), "key").alias("exp_key"), json_string(F.col("e"), "group_id").alias("group_id"), "user_id", *keep)
    return found.where(F.col("exp_key").isNotNull() & F.col("group_id").isNotNull())


def ab_test_group_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users exposed to each experiment group."""
    return exposures(spark, root).groupBy("exp_key", "group_id").agg(F.count_distinct("user_id").alias("visitors"))


AB_TEST_GROUP_VISITORS_SQL = f"""
WITH {APP_CTE},
p AS (
  SELECT user_id, json_extract_string(payload, '$.param') AS param FROM usr
),
e AS (
  SELECT user_id, unnest(json_extract(param, '$.abTestInfo[*]')) AS el FROM p
  WHERE CASE WHEN json_valid(param) THEN json_type(param, '$.abTestInfo') = 'ARRAY' ELSE false END
)
SELECT json_extract_string(el, '$.key') AS exp_key, json_extract_string(el, '$.group_id') AS group_id,
       count(DISTINCT user_id) AS visitors
FROM e WHERE json_extract_string(el, '$.key') IS NOT NULL AND json_extract_string(el, '$.group_id') IS NOT NULL
GROUP BY ALL
"""


def ab_test_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment group, the users exposed to it and how many of them bought at or after their first exposure.

    Whether a user bought after an exposure depends only on their last
    purchase, so both sides shrink to one row per user before they meet.
    """
    started = exposures(spark, root, ["arrival_ts"]).groupBy("exp_key", "group_id", "user_id").agg(F.min("arrival_ts").alias("since"))
    buys = valid_events(spark, root, dedup=False, columns=("user_id", "behavior", "ts")).where(F.col("behavior") == "buy")
    last_buy = buys.groupBy(F.col("user_id").cast("string").alias("user_id")).agg(F.max("ts").alias("bought_at"))
    users = started.join(last_buy, "user_id", "left")
    groups = users.groupBy("exp_key", "group_id").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("bought_at") >= F.col("since").cast("timestamp")).alias("buyers")
    )
    return groups.withColumn("conversion", F.col("buyers") / F.col("visitors"))


AB_TEST_CONVERSION_JOB_SQL = f"""
WITH {VALID_BEHAVIOR_CTE},
app AS (
  SELECT DISTINCT ON (log_offset) arrival_ts, payload FROM app_logs
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
),
p AS (SELECT arrival_ts, json_extract_string(payload, '$.user_id') AS user_id, json_extract_string(payload, '$.param') AS param FROM app),
e AS (
  SELECT arrival_ts, user_id, unnest(json_extract(param, '$.abTestInfo[*]')) AS el FROM p
  WHERE user_id <> '-' AND CASE WHEN json_valid(param) THEN json_type(param, '$.abTestInfo') = 'ARRAY' ELSE false END
),
x AS (
  SELECT json_extract_string(el, '$.key') AS exp_key, json_extract_string(el, '$.group_id') AS group_id, user_id,
         min(epoch_us(arrival_ts)) AS since
  FROM e
  WHERE json_type(el, '$.key') = 'VARCHAR' AND json_type(el, '$.group_id') = 'VARCHAR' GROUP BY ALL
)
SELECT exp_key, group_id, count(*) AS visitors, count_if(bought) AS buyers, count_if(bought) / count(*) AS conversion
FROM (
  SELECT *, EXISTS (FROM valid v WHERE v.behavior = 'buy' AND CAST(v.user_id AS VARCHAR) = x.user_id AND v.ts_sec * 1000000 >= x.since) AS bought
  FROM x
) GROUP BY ALL
"""


def doc_upsert_delete(spark: SparkSession, root: str) -> DataFrame:
    """One document per user from field merges and deletes (``app_error`` records delete)."""
    users = user_records(spark, root)
    obj = F.col("_obj")
    rows = users.select(
        F.col("user_id").alias("doc_id"),
        "log_offset",
        (F.coalesce(json_text(obj, "log_type") == "app_error", F.lit(False))).alias("_del"),
        *[_dash_null(json_text(obj, f)).alias(f) for f in DOC_FIELDS],
    )
    docs = merge_with_deletes(rows, "doc_id", "log_offset", F.col("_del"), DOC_FIELDS)
    return docs.select("doc_id", *DOC_FIELDS)


DOC_UPSERT_DELETE_SQL = f"""
WITH {APP_CTE},
r AS (
  SELECT user_id AS doc_id, log_offset, coalesce(json_extract_string(payload, '$.log_type') = 'app_error', false) AS del,
    {", ".join(f"nullif(json_extract_string(payload, '$.{f}'), '-') AS {f}" for f in DOC_FIELDS)}
  FROM usr
),
last_del AS (SELECT doc_id, max(log_offset) AS d FROM r WHERE del GROUP BY doc_id),
m AS (SELECT r.* FROM r LEFT JOIN last_del USING (doc_id) WHERE NOT r.del AND (last_del.d IS NULL OR r.log_offset > last_del.d))
SELECT doc_id, {", ".join(f"arg_max({f}, log_offset) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in DOC_FIELDS)}
FROM m GROUP BY doc_id
"""


def running_count(spark: SparkSession, root: str) -> DataFrame:
    """Final count of non-missing referrer URLs per user."""
    return referrals(spark, root).groupBy("user_id").agg(F.sum("referred").alias("url_count"))


RUNNING_COUNT_SQL = f"""
WITH {APP_CTE}
SELECT user_id, count(url) AS url_count FROM usr GROUP BY user_id
"""


def url_changelog(spark: SparkSession, root: str) -> DataFrame:
    changes = changelog_of(referrals(spark, root), "user_id", "log_offset", F.col("referred"))
    return changes.select("seq", "is_add", "user_id", F.col("value").alias("url_count"))


def retract_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The retract changelog of the per-user referrer URL count."""
    return url_changelog(spark, root)


RETRACT_CHANGELOG_SQL = f"""
WITH {APP_CTE},
r AS (
  SELECT log_offset, user_id,
    count(url) OVER (PARTITION BY user_id ORDER BY log_offset) AS n,
    row_number() OVER (PARTITION BY user_id ORDER BY log_offset) AS k,
    url IS NOT NULL AS hit
  FROM usr
)
SELECT log_offset AS seq, true AS is_add, user_id, n AS url_count FROM r WHERE k = 1
UNION ALL SELECT log_offset, false, user_id, n - 1 FROM r WHERE k > 1 AND hit
UNION ALL SELECT log_offset, true, user_id, n FROM r WHERE k > 1 AND hit
"""


def changelog_to_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The changelog folded back into the final upserted count per user."""
    folded = fold_changelog(url_changelog(spark, root), "user_id", "seq", "is_add", "url_count")
    return folded.select("user_id", "url_count")


CHANGELOG_TO_UPSERT_SQL = RUNNING_COUNT_SQL


# --- ad impressions ------------------------------------------------------------------

def ad_daily_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Ad impressions per UTC arrival day and target id, with the mapped ad and distinct viewers.

    An impression is a record whose ``log_type``, trimmed and lower-cased, is
    ``ad_show``; each message counts once. The target (``ad_id`` member, null
    when missing or ``-``) is mapped to its ad through the ad table (latest
    load, then largest ad id). The ad table is reduced to one row per target
    before the join, and counting happens before it, so the join sees one
    row per day and target.
    """
    from riverbed.sources.tables import read_table

    msgs = message_table(spark, root, "app_logs", ["log_offset", "arrival_ts", "payload"])
    recs = with_once(msgs, _obj=parse_json_object(F.col("payload"))).where(F.col("_obj").isNotNull())
    obj = F.col("_obj")
    shows = recs.where(F.lower(F.trim(json_text(obj, "log_type"))) == "ad_show").select(
        "log_offset",
        F.to_date("arrival_ts").alias("impression_date"),
        _dash_null(json_text(obj, "ad_id")).alias("ad_id"),
        _dash_null(json_text(obj, "user_id")).alias("user_id"),
    )
    counts = once_per_offset(shows).groupBy("impression_date", "ad_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("user_id").alias("viewers")
    )
    links = read_table(spark, root, "ad_links", ["aid", "tid", "loaded_at"])
    latest = links.groupBy(F.col("tid").alias("_tid")).agg(F.max_by("aid", F.struct("loaded_at", "aid")).alias("aid"))
    joined = counts.join(latest, F.col("ad_id") == F.col("_tid"), "left")
    return joined.select("impression_date", "ad_id", "aid", "impressions", "viewers")


AD_DAILY_IMPRESSIONS_SQL = """
WITH msgs AS (SELECT DISTINCT log_offset, arrival_ts, payload FROM app_logs),
obj AS (
  SELECT arrival_ts,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM msgs
),
s AS (
  SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS impression_date,
         nullif(json_extract_string(p, '$.ad_id'), '-') AS ad_id,
         nullif(json_extract_string(p, '$.user_id'), '-') AS user_id
  FROM obj WHERE p IS NOT NULL AND lower(trim(json_extract_string(p, '$.log_type'))) = 'ad_show'
),
c AS (SELECT impression_date, ad_id, count(*) AS impressions, count(DISTINCT user_id) AS viewers FROM s GROUP BY ALL),
l AS (SELECT tid, arg_max(aid, (loaded_at, aid)) AS aid FROM ad_links GROUP BY tid)
SELECT c.impression_date, c.ad_id, l.aid, c.impressions, c.viewers FROM c LEFT JOIN l ON c.ad_id = l.tid
"""


# --- app errors by city ------------------------------------------------------------------

def app_errors(records: DataFrame) -> DataFrame:
    """``log_offset, arrival_ts, user_id`` of the parsed records (``_obj``) that report an error."""
    obj = F.col("_obj")
    found = records.where(F.lower(F.trim(json_text(obj, "log_type"))) == "app_error")
    return found.select("log_offset", F.col("arrival_ts").cast("timestamp").alias("arrival_ts"), json_text(obj, "user_id").alias("user_id"))


def errors_by_city(errors: DataFrame) -> DataFrame:
    """Errors and the users who met them, per hour of arrival and city; each message counts once."""
    hourly = once_per_offset(errors).groupBy(F.date_trunc("hour", "arrival_ts").alias("hour_start"), "city")
    return hourly.agg(F.count(F.lit(1)).alias("errors"), F.count_distinct(_dash_null(F.col("user_id"))).alias("users"))


def app_error_monitor_job(spark: SparkSession, root: str, reload_s: int = 300) -> DataFrame:
    """App errors per hour and city, the city taken from a user table that is reloaded every five minutes.

    :func:`riverbed.streaming.stores.start_app_error_monitor` is the job on a stream.
    """
    errors = app_errors(app_records(spark, root, dedup=False, keep=["arrival_ts"])).withColumn("_at", reload_time(F.col("arrival_ts"), reload_s))
    cities = user_intervals(spark, root).select(F.col("user_id").cast("string").alias("user_id"), "valid_from", "valid_to", "city")
    return errors_by_city(as_of_join(errors, cities, "user_id", "_at", "left").drop("_at"))


APP_ERROR_MONITOR_JOB_SQL = f"""
WITH {VERSIONS_AT_TIME_CTE},
app AS (
  SELECT DISTINCT ON (log_offset) log_offset, timezone('UTC', arrival_ts) AS t, payload FROM app_logs
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
),
e AS (
  SELECT t, json_extract_string(payload, '$.user_id') AS user_id, time_bucket(INTERVAL 5 MINUTE, t, TIMESTAMP '1970-01-01') AS reloaded
  FROM app WHERE lower(trim(json_extract_string(payload, '$.log_type'))) = 'app_error'
),
v AS (SELECT CAST(user_id AS VARCHAR) AS k, utime, city FROM vers)
SELECT date_trunc('hour', e.t) AS hour_start, v.city, count(*) AS errors, count(DISTINCT nullif(e.user_id, '-')) AS users
FROM e ASOF LEFT JOIN v ON e.user_id = v.k AND e.reloaded >= v.utime
GROUP BY ALL
"""


# --- app events by hour, platform and event -----------------------------------------------

def app_event_outcomes(msgs: DataFrame) -> DataFrame:
    """Whether each record can be delivered, with what the event cube needs of it.

    ``failed`` is a payload that is not one JSON object, ``dropped`` one whose
    ``device_time`` is not in epoch milliseconds; all others are ``sent``.
    """
    read = with_once(msgs, _obj=parse_json_object(F.col("payload")))
    obj, device_time = F.col("_obj"), json_text(F.col("_obj"), "device_time")
    ms = F.when(device_time.rlike(r"^[0-9]+\z"), device_time.try_cast("bigint"))
    timed = read.select(
        "log_offset", obj.isNull().alias("_failed"), F.when(ms < 10**14, ms).alias("_ms"),
        *[_dash_null(json_text(obj, name)).alias(name) for name in ("platform", "event", "user_id")],
    )
    outcome = F.when(F.col("_failed"), "failed").when(F.col("_ms").isNull(), "dropped").otherwise("sent")
    return timed.select("log_offset", outcome.alias("outcome"), F.date_trunc("hour", F.timestamp_millis("_ms")).alias("hour_start"), "platform", "event", "user_id")


def app_event_cube(sent: DataFrame) -> DataFrame:
    """Events and distinct users per hour of device time, platform and event; each message counts once."""
    events = once_per_offset(sent.select("log_offset", "hour_start", "platform", "event", "user_id"))
    return events.groupBy("hour_start", "platform", "event").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))


def app_event_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """App events rolled up by hour, platform and event for product dashboards.

    :func:`riverbed.streaming.stores.start_app_event_delivery` delivers them continuously.
    """
    return app_event_cube(app_event_outcomes(message_table(spark, root, "app_logs", ["log_offset", "payload"])).where("outcome = 'sent'"))


APP_EVENT_CUBE_JOB_SQL = f"""
WITH {APP_CTE},
e AS (
  SELECT TRY_CAST(json_extract_string(payload, '$.device_time') AS BIGINT) AS ms,
    {", ".join(f"nullif(json_extract_string(payload, '$.{c}'), '-') AS {c}" for c in ("platform", "event", "user_id"))}
  FROM obj WHERE regexp_full_match(json_extract_string(payload, '$.device_time'), '[0-9]+')
)
SELECT date_trunc('hour', make_timestamp(ms * 1000)) AS hour_start, platform, event, count(*) AS events, count(DISTINCT user_id) AS users
FROM e WHERE ms < 100000000000000 GROUP BY ALL
"""


# --- experiments listed in each record ------------------------------------------------------

EXPERIMENT_QUERY = """
SELECT a.log_offset, e.pos, e.exp_key, e.group_id
FROM (SELECT log_offset, json_experiments(abtest_id) AS found FROM app_records) a LATERAL VIEW inline(a.found) e
"""


def table_function(spark: SparkSession, root: str, query: str = EXPERIMENT_QUERY) -> DataFrame:
    """The caller's SQL over the app log records, with the one-to-many function ``json_experiments`` at hand.

    By default it lists the experiments that each record's ``abtest_id`` holds as JSON text.
    """
    register_experiment_function(spark)
    records = app_records(spark, root, dedup=False).select("log_offset", json_text(F.col("_obj"), "abtest_id").alias("abtest_id"))
    return sql_over(spark, once_per_offset(records), "app_records", query)


TABLE_FUNCTION_SQL = f"""
WITH {APP_CTE},
a AS (SELECT log_offset, json_extract_string(payload, '$.abtest_id') AS t FROM obj),
e AS (
  SELECT log_offset, unnest(json_extract(t, '$[*]')) AS el, generate_subscripts(json_extract(t, '$[*]'), 1) AS pos FROM a
  WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'ARRAY' ELSE false END
)
SELECT log_offset, pos, CASE WHEN json_type(el, '$.key') = 'VARCHAR' THEN json_extract_string(el, '$.key') END AS exp_key,
       CASE WHEN json_type(el, '$.group_id') = 'VARCHAR' THEN json_extract_string(el, '$.group_id') END AS group_id
FROM e WHERE json_type(el) = 'OBJECT'
"""
