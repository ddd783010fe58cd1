"""Order change-data-capture ETL: unwrap, filter on ``order_status``, flatten
to NUL-delimited lines, load by position, and merge into the current table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.text import plain_long
from riverbed.operators import cdc
from riverbed.sources.tables import message_table, once_per_offset, read_table

LATEST_FIELDS = ["order_status", "pay_price", "total_price", "user_id", "modify_time", "create_time"]
BOARD_FIELDS = ["store_code", "order_status", "pay_price"]


def change_records(spark: SparkSession, root: str, dedup: bool = True) -> DataFrame:
    msgs = message_table(spark, root, "order_cdc_msgs", ["log_offset", "envelope"])
    return cdc.unwrap(once_per_offset(msgs) if dedup else msgs)


def good_records(spark: SparkSession, root: str, dedup: bool = True) -> DataFrame:
    return change_records(spark, root, dedup).where(F.col("malformed").isNull())


def cdc_unwrap(spark: SparkSession, root: str) -> DataFrame:
    """Database, table, change type, key and column count of each well-formed envelope."""
    return good_records(spark, root).select(
        "log_offset", "db_name", "table_name", "change_type",
        cdc.key_value().alias("key_value"), F.size("columns").alias("n_columns"),
    )


CDC_CTE = """
msgs AS (SELECT DISTINCT ON (log_offset) log_offset, envelope FROM order_cdc_msgs),
s AS (
  SELECT log_offset, envelope, strpos(envelope, '#@#') AS a,
         substr(envelope, strpos(envelope, '#@#') + 3) AS rest,
         substr(envelope, strpos(envelope, '#%&') + 3) AS body
  FROM msgs WHERE envelope IS NOT NULL
),
wf AS (
  SELECT log_offset, split_part(envelope, '#@#', 1) AS db_name, split_part(rest, '#%&', 1) AS table_name, body
  FROM s
  WHERE a > 0 AND strpos(rest, '#%&') > 0 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.columns') = 'ARRAY' AND json_type(body, '$.keys') = 'ARRAY'
    AND json_array_length(body, '$.keys') > 0
),
rec AS (
  SELECT log_offset, db_name, table_name, json_extract_string(body, '$.type') AS change_type,
         json_extract_string(body, '$.keys[0].value') AS key_value,
         list_transform(json_extract(body, '$.columns[*]'), lambda c: json_extract_string(c, '$.value')) AS vals,
         list_transform(json_extract(body, '$.columns[*]'), lambda c: json_extract_string(c, '$.name')) AS names
  FROM wf
)
"""

CDC_UNWRAP_SQL = f"""
WITH {CDC_CTE}
SELECT log_offset, db_name, table_name, change_type, key_value, CAST(len(vals) AS INTEGER) AS n_columns FROM rec
"""


def cdc_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether each well-formed record passes the ``order_status = 1`` filter."""
    return good_records(spark, root).select("log_offset", cdc.status_passes().alias("passes"))


CDC_FILTER_SQL = f"""
WITH {CDC_CTE}
SELECT log_offset,
  coalesce(list_bool_and(list_transform(list_filter(list_zip(names, vals), lambda p: p[1] = 'order_status'),
                                        lambda p: coalesce(p[2] = '1', false))), true) AS passes
FROM rec
"""


def cdc_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every well-formed record as one NUL-delimited line: key, then all column values."""
    return good_records(spark, root).select("log_offset", cdc.flatten().alias("value"))


FLAT_EXPR = "array_to_string(list_transform(list_prepend(key_value, vals), lambda x: coalesce(x, 'null')), chr(0))"

CDC_FLATTEN_SQL = f"""
WITH {CDC_CTE}
SELECT log_offset, {FLAT_EXPR} AS value FROM rec
"""


def cdc_order_etl_job(spark: SparkSession, root: str) -> DataFrame:
    """The lines the ETL publishes: records passing the status filter, flattened."""
    kept = good_records(spark, root).where(cdc.status_passes())
    return kept.select("log_offset", cdc.flatten().alias("value"))


CDC_ORDER_ETL_JOB_SQL = f"""
WITH {CDC_CTE},
f AS (
  SELECT *, coalesce(list_bool_and(list_transform(list_filter(list_zip(names, vals), lambda p: p[1] = 'order_status'),
                                                  lambda p: coalesce(p[2] = '1', false))), true) AS passes
  FROM rec
)
SELECT log_offset, {FLAT_EXPR} AS value FROM f WHERE passes
"""


def load_rows(lines: DataFrame, value: str = "value") -> DataFrame:
    """Bind flattened lines with exactly 20 fields to the order table's columns by position.

    Adds ``n_fields``; lines with another count belong in quarantine.
    """
    n, fields = cdc.split_positional(F.col(value), cdc.ORDER_COLUMNS)
    return lines.select("log_offset", n.alias("n_fields"), *fields)


def cdc_order_load_job(spark: SparkSession, root: str) -> DataFrame:
    """The rows appended to the 20-column order table."""
    rows = load_rows(cdc_order_etl_job(spark, root))
    return rows.where(F.col("n_fields") == len(cdc.ORDER_COLUMNS)).drop("n_fields")


CDC_ORDER_LOAD_JOB_SQL = f"""
WITH {CDC_CTE},
f AS (
  SELECT *, coalesce(list_bool_and(list_transform(list_filter(list_zip(names, vals), lambda p: p[1] = 'order_status'),
                                                  lambda p: coalesce(p[2] = '1', false))), true) AS passes
  FROM rec
),
v AS (SELECT log_offset, string_split({FLAT_EXPR}, chr(0)) AS p FROM f WHERE passes)
SELECT log_offset, {", ".join(f"p[{i + 1}] AS {c}" for i, c in enumerate(cdc.ORDER_COLUMNS))}
FROM v WHERE len(p) = 20
"""


def cdc_order_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of the order table after merging every change in offset order."""
    orders = good_records(spark, root, dedup=False).where(F.col("table_name") == "orders")
    return cdc.latest_state(orders, "log_offset", LATEST_FIELDS)


CDC_ORDER_LATEST_STATE_SQL = f"""
WITH {CDC_CTE},
o AS (SELECT * FROM rec WHERE table_name = 'orders'),
last AS (SELECT key_value AS id, arg_max(o, log_offset) AS r, max(log_offset) AS last_offset FROM o GROUP BY key_value)
SELECT id,
  {", ".join(f"r.vals[list_position(r.names, '{f}')] AS {f}" for f in LATEST_FIELDS)},
  last_offset
FROM last WHERE r.change_type IS DISTINCT FROM 'DELETE'
"""


def order_board(orders: DataFrame) -> DataFrame:
    """Number and value of orders per store and status, from the current order table.

    A price that is not a plain decimal integer adds nothing to the value.
    """
    return orders.groupBy("store_code", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(plain_long(F.col("pay_price"))).alias("pay_total")
    )


def store_order_board_job(spark: SparkSession, root: str) -> DataFrame:
    """The order board after every change: each remaining order counts under its current store and status.

    :func:`riverbed.streaming.order_board.start_order_board` keeps it current on a stream.
    """
    orders = good_records(spark, root, dedup=False).where((F.col("table_name") == "orders") & cdc.key_value().isNotNull())
    return order_board(cdc.latest_state(orders, "log_offset", BOARD_FIELDS))


STORE_ORDER_BOARD_JOB_SQL = f"""
WITH {CDC_CTE},
o AS (SELECT * FROM rec WHERE table_name = 'orders' AND key_value IS NOT NULL),
last AS (SELECT arg_max(o, log_offset) AS r FROM o GROUP BY key_value),
cur AS (
  SELECT {", ".join(f"r.vals[list_position(r.names, '{f}')] AS {f}" for f in BOARD_FIELDS)}
  FROM last WHERE r.change_type IS DISTINCT FROM 'DELETE'
)
SELECT store_code, order_status, count(*) AS orders,
       CAST(sum(CASE WHEN regexp_full_match(pay_price, '-?[0-9]+') THEN TRY_CAST(pay_price AS BIGINT) END) AS BIGINT) AS pay_total
FROM cur GROUP BY ALL
"""


def order_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the warehouse against those of the change stream, by order number.

    Finds orders that are missing on either side, or deleted upstream while
    the warehouse still has their lines. Both sides are one row per order
    before they are joined; a missing order number belongs to no order.
    """
    changes = good_records(spark, root, dedup=False).where(F.col("table_name") == "orders").select(
        cdc.column_value("order_id").alias("order_no"), "log_offset", F.coalesce(F.col("change_type") == "DELETE", F.lit(False)).alias("gone")
    )
    upstream = changes.where(F.col("order_no").isNotNull()).groupBy("order_no").agg(F.max_by("gone", "log_offset").alias("gone"))
    lines = read_table(spark, root, "order_lines", ["order_no"]).where(F.col("order_no").isNotNull())
    both = upstream.join(lines.groupBy("order_no").agg(F.count(F.lit(1)).alias("line_count")), "order_no", "full")
    status = (
        F.when(F.col("gone").isNull(), "missing_upstream")
        .when(F.col("line_count").isNull(), "missing_in_warehouse")
        .when(F.col("gone"), "deleted_upstream")
        .otherwise("matched")
    )
    kept = both.where(F.col("line_count").isNotNull() | ~F.col("gone"))
    return kept.select("order_no", status.alias("status"), F.coalesce("line_count", F.lit(0)).alias("line_count"))


ORDER_RECONCILE_JOB_SQL = f"""
WITH {CDC_CTE},
o AS (
  SELECT vals[list_position(names, 'order_id')] AS order_no, log_offset, coalesce(change_type = 'DELETE', false) AS gone
  FROM rec WHERE table_name = 'orders'
),
u AS (SELECT order_no, arg_max(gone, log_offset) AS gone FROM o WHERE order_no IS NOT NULL GROUP BY order_no),
l AS (SELECT order_no, count(*) AS n FROM order_lines WHERE order_no IS NOT NULL GROUP BY order_no)
SELECT order_no, CASE WHEN gone THEN 'deleted_upstream' ELSE 'matched' END AS status, n AS line_count FROM u JOIN l USING (order_no)
UNION ALL SELECT order_no, 'missing_upstream', n FROM l ANTI JOIN u USING (order_no)
UNION ALL SELECT order_no, 'missing_in_warehouse', 0 FROM u ANTI JOIN l USING (order_no) WHERE NOT gone
"""


def status_periods(records: DataFrame) -> DataFrame:
    """How long each order stayed in each status, from its well-formed changes in offset order; an open period has no end."""
    state = F.struct((~F.coalesce(F.col("change_type") == "DELETE", F.lit(False))).alias("present"), cdc.column_value("order_status").alias("order_status"))
    changes = records.where((F.col("table_name") == "orders") & cdc.key_value().isNotNull()).select(
        cdc.key_value().alias("id"), "log_offset", F.col("arrival_ts").cast("timestamp").alias("arrival_ts"), state.alias("state")
    )
    per_order = Window.partitionBy("id").orderBy("log_offset")
    before = F.lag("state").over(per_order)
    goes_on = before.isNotNull() & before["present"] & F.col("state.present") & before["order_status"].eqNullSafe(F.col("state.order_status"))
    turns = changes.distinct().withColumn("goes_on", goes_on).where(~F.col("goes_on"))
    ended = turns.withColumns({"to_offset": F.lead("log_offset").over(per_order), "valid_to": F.lead("arrival_ts").over(per_order)})
    return ended.where("state.present").select("id", "state.order_status", F.col("log_offset").alias("from_offset"), "to_offset", F.col("arrival_ts").alias("valid_from"), "valid_to")


def order_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The periods that each order spent in each status."""
    msgs = message_table(spark, root, "order_cdc_msgs", ["log_offset", "arrival_ts", "envelope"])
    return status_periods(cdc.unwrap(msgs).where(F.col("malformed").isNull()))


ORDER_STATUS_HISTORY_JOB_SQL = f"""
WITH {CDC_CTE},
t AS (SELECT DISTINCT log_offset, timezone('UTC', arrival_ts) AS came FROM order_cdc_msgs),
o AS (
  SELECT key_value AS id, log_offset, came, CASE WHEN change_type = 'DELETE' THEN 'gone' ELSE coalesce('is ' || vals[list_position(names, 'order_status')], 'null') END AS state,
         vals[list_position(names, 'order_status')] AS order_status
  FROM rec JOIN t USING (log_offset) WHERE table_name = 'orders' AND key_value IS NOT NULL
),
c AS (
  SELECT * FROM o WINDOW w AS (PARTITION BY id ORDER BY log_offset) QUALIFY coalesce(lag(state) OVER w <> state, true)
)
SELECT id, order_status, log_offset AS from_offset, to_offset, came AS valid_from, valid_to FROM (
  SELECT *, lead(log_offset) OVER w AS to_offset, lead(came) OVER w AS valid_to FROM c WINDOW w AS (PARTITION BY id ORDER BY log_offset)
) WHERE state <> 'gone'
"""
