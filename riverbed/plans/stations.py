"""Charging-station jobs: typed Parquet ingest, final order state, hourly
energy, key-value status, document replacement and analytical-store delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.json import json_integer, json_number, json_string, json_text
from riverbed.operators import station
from riverbed.operators.aggregates import MergeableAggregate, RatioOfSums, aggregate_by
from riverbed.operators.documents import replace_documents
from riverbed.operators.keyvalue import string_set
from riverbed.sources.tables import message_table, once_per_offset


def station_records(spark: SparkSession, root: str, dedup: bool = True) -> DataFrame:
    msgs = message_table(spark, root, "station_msgs", ["log_offset", "arrival_ts", "payload"])
    return station.with_payload(once_per_offset(msgs) if dedup else msgs)


STATION_CTE = """
msgs AS (SELECT DISTINCT ON (log_offset) log_offset, arrival_ts, payload FROM station_msgs),
obj AS (
  SELECT log_offset, arrival_ts, payload FROM msgs
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
)
"""


def _num_sql(member: str, type_name: str) -> str:
    return (
        f"CASE WHEN json_type(payload, '$.{member}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') "
        f"AND regexp_full_match(trim(json_extract_string(payload, '$.{member}')), "
        f"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim(json_extract_string(payload, '$.{member}')) AS {type_name}) END"
    )


def _time_sql(member: str = "csEventTime") -> str:
    return (
        f"CASE WHEN json_type(payload, '$.{member}') = 'VARCHAR' AND regexp_full_match(json_extract_string(payload, '$.{member}'), "
        f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime(json_extract_string(payload, '$.{member}'), '%Y-%m-%d %H:%M:%S') END"
    )


def station_to_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    """Station records typed into 13 fields, with the arrival hour naming the output folder."""
    recs = station_records(spark, root).where(F.col("_obj").isNotNull())
    return recs.select(
        "log_offset",
        *station.typed_record(F.col("_obj")),
        F.date_format("arrival_ts", "yyyy-MM-dd--HH").alias("hour"),
    )


STATION_TO_PARQUET_JOB_SQL = f"""
WITH {STATION_CTE}
SELECT log_offset,
  json_extract_string(payload, '$.evcsId') AS evcsId,
  json_extract_string(payload, '$.chargeHeaderId') AS chargeHeaderId,
  {_num_sql('chargeHeaderStatus', 'INTEGER')} AS chargeHeaderStatus,
  json_extract_string(payload, '$.orderId') AS orderId,
  {", ".join(f"{_num_sql(f, 'DOUBLE')} AS {f}" for f in station.DOUBLE_FIELDS)},
  {", ".join(f"regexp_replace(regexp_replace(CAST({_num_sql(f, 'DECIMAL(38,10)')} AS VARCHAR), '0+$', ''), '[.]$', '') AS {f}" for f in station.FEE_FIELDS)},
  {_time_sql()} AS csEventTime,
  strftime(timezone('UTC', arrival_ts), '%Y-%m-%d--%H') AS hour
FROM obj
"""


def station_order_final(spark: SparkSession, root: str) -> DataFrame:
    """The final state of each charging order from its latest record."""
    return station.order_final(station_records(spark, root, dedup=False).where(F.col("_obj").isNotNull()))


STATION_ORDER_FINAL_SQL = f"""
WITH {STATION_CTE},
r AS (
  SELECT json_extract_string(payload, '$.orderId') AS order_id, log_offset, {_time_sql()} AS t,
    CASE WHEN json_type(payload, '$.evcsId') = 'VARCHAR' THEN json_extract_string(payload, '$.evcsId') END AS evcs_id,
    CASE WHEN json_type(payload, '$.chargeHeaderStatus') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(payload, '$.chargeHeaderStatus') AS INTEGER) END AS status,
    {_num_sql('totalCharged', 'DOUBLE')} AS total_charged,
    {_num_sql('totalChargeFee', 'DECIMAL(20,4)')} AS fee
  FROM obj WHERE json_type(payload, '$.orderId') = 'VARCHAR'
)
SELECT order_id, arg_max(evcs_id, (t IS NOT NULL, t, log_offset)) AS evcs_id,
  arg_max(status, (t IS NOT NULL, t, log_offset)) AS status,
  arg_max(total_charged, (t IS NOT NULL, t, log_offset)) AS total_charged,
  arg_max(fee, (t IS NOT NULL, t, log_offset)) AS fee,
  arg_max(t, (t IS NOT NULL, t, log_offset)) AS cs_event_time
FROM r GROUP BY order_id
"""


def station_hourly_energy(spark: SparkSession, root: str) -> DataFrame:
    """Finished charging orders and energy delivered per station and hour."""
    return station.hourly_energy(station_records(spark, root, dedup=False).where(F.col("_obj").isNotNull()))


STATION_HOURLY_ENERGY_SQL = f"""
WITH {STATION_CTE},
r AS (
  SELECT json_extract_string(payload, '$.orderId') AS order_id, log_offset,
    json_extract_string(payload, '$.evcsId') AS evcs_id,
    date_trunc('hour', {_time_sql()}) AS hour_start,
    {_num_sql('totalCharged', 'DOUBLE')} AS energy
  FROM obj
  WHERE json_type(payload, '$.orderId') = 'VARCHAR' AND json_type(payload, '$.evcsId') = 'VARCHAR'
    AND {_num_sql('chargeHeaderStatus', 'INTEGER')} = 3 AND {_time_sql()} IS NOT NULL
),
o AS (SELECT DISTINCT ON (order_id) * FROM r ORDER BY order_id, log_offset DESC)
SELECT evcs_id, hour_start, count(*) AS finished_orders, sum(energy) AS energy FROM o GROUP BY ALL
"""


def kv_string_set(spark: SparkSession, root: str) -> DataFrame:
    """``station:<id>`` set to the charging status of the station's latest record."""
    recs = station_records(spark, root, dedup=False)
    obj = F.col("_obj")
    usable = recs.select("log_offset", json_text(obj, "evcsId").alias("evcs"), json_integer(obj, "chargeHeaderStatus").alias("status"))
    usable = usable.where(F.col("evcs").isNotNull() & F.col("status").isNotNull())
    sets = string_set(usable, F.concat(F.lit("station:"), F.col("evcs")), F.col("status").cast("string"), F.col("log_offset"))
    return sets.select("set_key", "value")


KV_STRING_SET_SQL = f"""
WITH {STATION_CTE}
SELECT 'station:' || json_extract_string(payload, '$.evcsId') AS set_key,
       arg_max(json_extract_string(payload, '$.chargeHeaderStatus'), log_offset) AS value
FROM obj
WHERE json_extract_string(payload, '$.evcsId') IS NOT NULL AND json_type(payload, '$.chargeHeaderStatus') IN ('UBIGINT', 'BIGINT')
GROUP BY 1
"""


def doc_replace(spark: SparkSession, root: str) -> DataFrame:
    """One document per charging order: the latest payload and how many records wrote it."""
    recs = station_records(spark, root).where(json_string(F.col("_obj"), "orderId").isNotNull())
    return replace_documents(recs, json_string(F.col("_obj"), "orderId"), F.col("payload"), F.col("log_offset"))


DOC_REPLACE_SQL = f"""
WITH {STATION_CTE}
SELECT json_extract_string(payload, '$.orderId') AS doc_id, arg_max(payload, log_offset) AS body, count(*) AS version
FROM obj WHERE json_type(payload, '$.orderId') = 'VARCHAR' GROUP BY 1
"""


def olap_event_sink(spark: SparkSession, root: str) -> DataFrame:
    """Each station event's delivery outcome (sent, dropped, failed) with its hourly bucket."""
    recs = station_records(spark, root)
    obj = F.col("_obj")
    out = station.outcome(obj)
    t = F.when(out == "sent", station.event_time(obj))
    return recs.select("log_offset", out.alias("outcome"), t.alias("event_time"), F.date_format(t, "yyyy-MM-dd HH").alias("time_bucket"))


OLAP_EVENT_SINK_SQL = f"""
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, payload FROM station_msgs),
o AS (
  SELECT log_offset, payload,
    coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END, false) AS is_obj FROM msgs
),
t AS (SELECT log_offset, is_obj, CASE WHEN is_obj THEN {_time_sql()} END AS ts FROM o)
SELECT log_offset,
  CASE WHEN NOT is_obj THEN 'failed' WHEN ts IS NULL THEN 'dropped' ELSE 'sent' END AS outcome,
  ts AS event_time, strftime(ts, '%Y-%m-%d %H') AS time_bucket
FROM t
"""


def station_peak_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The largest number of orders charging at once per station and day, for capacity planning."""
    return station.peak_load(station_records(spark, root, dedup=False))


STATION_PEAK_LOAD_JOB_SQL = f"""
WITH {STATION_CTE},
e AS (
  SELECT json_extract_string(payload, '$.evcsId') AS evcs_id, json_extract_string(payload, '$.orderId') AS order_id,
         try_strptime(json_extract_string(payload, '$.csEventTime'), '%Y-%m-%d %H:%M:%S') AS t
  FROM obj
  WHERE json_type(payload, '$.evcsId') = 'VARCHAR' AND json_type(payload, '$.orderId') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(payload, '$.csEventTime'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
),
c AS (SELECT evcs_id, order_id, min(t) AS a, max(t) AS b FROM e WHERE t IS NOT NULL GROUP BY ALL HAVING min(t) < max(t)),
instants AS (
  SELECT evcs_id, a AS t FROM c
  UNION SELECT evcs_id, unnest(generate_series(date_trunc('day', a) + INTERVAL 1 DAY, b - INTERVAL 1 SECOND, INTERVAL 1 DAY)) FROM c
),
n AS (
  SELECT i.evcs_id, i.t, count(*) AS orders FROM instants i JOIN c ON c.evcs_id = i.evcs_id AND c.a <= i.t AND i.t < c.b GROUP BY ALL
)
SELECT evcs_id, CAST(t AS DATE) AS load_date, max(orders) AS peak_orders, arg_max(t, (orders, -epoch(t))) AS peak_start
FROM n GROUP BY ALL
"""


def finished_charges(records: DataFrame) -> DataFrame:
    """``evcs_id, window_start`` (the UTC day)``, fee, energy`` of each finished record that has them all."""
    obj = F.col("_obj")
    found = records.where(json_number(obj, "chargeHeaderStatus", "int") == station.FINISHED).select(
        "log_offset", json_string(obj, "evcsId").alias("evcs_id"), F.date_trunc("day", station.event_time(obj)).alias("window_start"),
        json_number(obj, "totalChargeFee", "decimal(38,10)").alias("fee"), json_number(obj, "totalCharged", "decimal(38,10)").alias("energy"),
    )
    return found.dropna()


def custom_aggregate(spark: SparkSession, root: str, aggregate: MergeableAggregate | None = None) -> DataFrame:
    """A caller's aggregate per station and day; by default the average price per unit of energy.

    :func:`riverbed.operators.aggregates.aggregate_stream` takes the same definition on a stream.
    """
    charges = once_per_offset(finished_charges(station_records(spark, root, dedup=False))).drop("log_offset")
    return aggregate_by(charges, ["evcs_id", "window_start"], aggregate or RatioOfSums("fee", "energy"), "avg_price")


CUSTOM_AGGREGATE_SQL = f"""
WITH {STATION_CTE},
r AS (
  SELECT json_extract_string(payload, '$.evcsId') AS evcs_id, date_trunc('day', {_time_sql()}) AS window_start,
    {_num_sql('totalChargeFee', 'DECIMAL(38,10)')} AS fee, {_num_sql('totalCharged', 'DECIMAL(38,10)')} AS energy
  FROM obj WHERE json_type(payload, '$.evcsId') = 'VARCHAR' AND {_num_sql('chargeHeaderStatus', 'INTEGER')} = 3
)
SELECT evcs_id, CAST(window_start AS TIMESTAMP) AS window_start, CAST(sum(fee) AS DOUBLE) / nullif(CAST(sum(energy) AS DOUBLE), 0) AS avg_price
FROM r WHERE window_start IS NOT NULL AND fee IS NOT NULL AND energy IS NOT NULL GROUP BY ALL
"""
