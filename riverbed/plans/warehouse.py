"""Warehouse order lines: subsidy sums from discount records and enrichment of
order lines with products and the attributes of their JSON message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.json import json_number, json_text, parse_json_object
from riverbed.functions.time import load_time_stamp
from riverbed.sources.tables import read_table

SUBSIDY_CUTOFF = "2026-03-07 00:00:00"
SUBSIDY_TYPE = "10"

# Attributes read from the order line's JSON message: output name -> member.
TEXT_ATTRIBUTES = {
    "product_code": "product_sku", "supplier": "supplier", "presale_type": "presale_type",
    "can_use_voucher": "can_use_voucher", "free_shipping": "free_shipping", "special_quantity": "special_quantity",
    "city_id": "city_id", "day_limit": "day_limit", "amount_limit": "amount_limit", "promotion_id": "promotion_id",
    "limit_value": "limit", "amount_limit_cache_key": "amount_limit_cache_key", "present_type": "present_type",
    "gift_sku": "gift_sku", "sign_doc": "sign_doc", "tomorrow_send": "tomorrow_send", "is_send": "is_send",
}
# The eight attributes given in cents.
CENT_ATTRIBUTES = [
    "price", "vip_price", "payment_price", "second_discount_amount_total", "special_price",
    "total_pay_price", "vip_price_save_amount", "p_voucher_save_price",
]
PRICE_COLUMNS = ["p_price", "p_vip_price", "p_dis_price", "p_dis_vip_price"]

ENRICHED_COLUMNS = [
    "order_id", "order_no", "trade_no", "pay_time", "pay_date_id_10", "product_id", "product_code", "product_name",
    "quantity", "supplier", "presale_type", "can_use_voucher", "free_shipping", "price", "vip_price", "payment_price",
    "second_discount_amount_total", "special_price", "special_quantity", "city_id", "day_limit", "amount_limit",
    "promotion_id", "limit_value", "amount_limit_cache_key", "vip_exclusive", "p_type", "p_price", "p_vip_price",
    "p_dis_price", "p_dis_vip_price", "total_pay_price", "vip_price_save_amount", "p_voucher_save_price",
    "present_type", "gift_sku", "sign_doc", "tomorrow_send", "vip_flag", "is_send", "dt_etl_created",
]


def subsidies(discounts: DataFrame, cutoff: str = SUBSIDY_CUTOFF, discount_type: str = SUBSIDY_TYPE) -> DataFrame:
    """Amount in cents per ``(trace_no, sku)`` since ``cutoff`` (text order) for one type, deletes excluded.

    Repeated rows count each time. The sum has a map-side partial step.
    """
    kept = discounts.where(
        (F.col("create_time") >= F.lit(cutoff))
        & (F.col("discount_type") == F.lit(discount_type))
        & (F.col("event_class") != F.lit("DELETE"))
    )
    return kept.groupBy("trace_no", "sku").agg(F.sum("amount").alias("vip_subsidy_fee"))


def filtered_group_sum(spark: SparkSession, root: str) -> DataFrame:
    """Subsidy amount per trace number and SKU since the cutoff, for discount type 10."""
    discounts = read_table(spark, root, "discount_records", ["trace_no", "sku", "amount", "create_time", "discount_type", "event_class"])
    return subsidies(discounts).select("trace_no", F.col("sku").alias("product_code"), "vip_subsidy_fee")


SUBSIDY_CTE = """
sub AS (
  SELECT trace_no, sku, CAST(sum(amount) AS BIGINT) AS vip_subsidy_fee FROM discount_records
  WHERE create_time >= '2026-03-07 00:00:00' AND discount_type = '10' AND event_class <> 'DELETE'
  GROUP BY trace_no, sku
)
"""

FILTERED_GROUP_SUM_SQL = f"""
WITH {SUBSIDY_CTE}
SELECT trace_no, sku AS product_code, vip_subsidy_fee FROM sub
"""


def order_subsidy_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with its VIP subsidy (null when there is none)."""
    lines = read_table(spark, root, "order_lines", ["id", "trade_no", "sku_code"])
    discounts = read_table(spark, root, "discount_records", ["trace_no", "sku", "amount", "create_time", "discount_type", "event_class"])
    subs = subsidies(discounts)
    joined = lines.join(subs, (F.col("trade_no") == F.col("trace_no")) & (F.col("sku_code") == F.col("sku")), "left")
    return joined.select("id", "trade_no", "sku_code", "vip_subsidy_fee")


ORDER_SUBSIDY_TOTALS_SQL = f"""
WITH {SUBSIDY_CTE}
SELECT o.id, o.trade_no, o.sku_code, s.vip_subsidy_fee
FROM order_lines o LEFT JOIN sub s ON o.trade_no = s.trace_no AND o.sku_code = s.sku
"""


def cents_to_units(cents, scale: int) -> F.Column:
    """Cents to units as an exact decimal with ``scale`` digits."""
    return (cents.cast("decimal(38,10)") / F.lit(100)).cast(f"decimal(24,{scale})")


def order_line_enrich(spark: SparkSession, root: str, clock=None) -> DataFrame:
    """Order lines with product ids and names, 25 message attributes, and prices in units."""
    lines = read_table(spark, root, "order_lines")
    products = read_table(spark, root, "item_catalog", ["product_id", "product_code", "product_name"]).select(
        "product_id", F.col("product_code").alias("_catalog_code"), "product_name"
    )
    msg = parse_json_object(F.col("new_receiver_message"))
    attrs = {name: json_text(msg, member) for name, member in TEXT_ATTRIBUTES.items()}
    attrs.update({name: cents_to_units(json_number(msg, name, "decimal(38,10)"), 4) for name in CENT_ATTRIBUTES})
    attrs.update({name: cents_to_units(F.col(name), 2) for name in PRICE_COLUMNS})
    shaped = lines.withColumns(
        {
            "order_id": F.col("id"),
            "pay_date_id_10": F.substring("pay_time", 1, 10),
            **attrs,
            "dt_etl_created": load_time_stamp(clock),
        }
    )
    joined = shaped.join(products, F.col("sku_code") == F.col("_catalog_code"), "left")
    return joined.select(*ENRICHED_COLUMNS)


def _cents_sql(member: str, scale: int) -> str:
    return (
        f"CAST(CASE WHEN json_type(m, '$.{member}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') "
        f"AND regexp_full_match(trim(json_extract_string(m, '$.{member}')), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST(trim(json_extract_string(m, '$.{member}')) AS DECIMAL(38,10)) / 100 END AS DECIMAL(24,{scale}))"
    )


# DuckDB SQL without the load stamp, which is the run's clock and not fixed.
ORDER_LINE_ENRICH_STABLE_SQL = f"""
WITH o AS (
  SELECT *, CASE WHEN json_valid(new_receiver_message) AND json_type(new_receiver_message) = 'OBJECT'
                 THEN new_receiver_message END AS m
  FROM order_lines
)
SELECT o.id AS order_id, order_no, trade_no, pay_time, substr(pay_time, 1, 10) AS pay_date_id_10,
  c.product_id, {", ".join(f"json_extract_string(m, '$.{member}') AS {name}" for name, member in TEXT_ATTRIBUTES.items())},
  c.product_name, quantity, vip_exclusive, p_type, vip_flag,
  {", ".join(f"{_cents_sql(n, 4)} AS {n}" for n in CENT_ATTRIBUTES)},
  {", ".join(f"CAST(CAST({n} AS DECIMAL(38,10)) / 100 AS DECIMAL(24,2)) AS {n}" for n in PRICE_COLUMNS)}
FROM o LEFT JOIN item_catalog c ON o.sku_code = c.product_code
"""


def sku_net_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Units, gross sales, subsidies and net sales per SKU and pay date, each subsidy deducted once.

    A subsidy belongs to the first line of its trade and SKU. It is added as a
    row of its own, so the order lines themselves are never joined and a trade
    with many lines multiplies nothing.
    """
    lines = read_table(spark, root, "order_lines", ["id", "trade_no", "sku_code", "pay_time", "quantity", "p_price"]).withColumn(
        "pay_date", F.substring("pay_time", 1, 10)
    )
    discounts = read_table(spark, root, "discount_records", ["trace_no", "sku", "amount", "discount_type", "event_class"])
    kept = discounts.where((F.col("discount_type") == SUBSIDY_TYPE) & ~F.col("event_class").eqNullSafe("DELETE"))
    amounts = kept.groupBy(F.col("trace_no").alias("trade_no"), F.col("sku").alias("sku_code")).agg(F.sum("amount").alias("subsidy_cents"))
    first_lines = lines.groupBy("trade_no", "sku_code").agg(F.min_by("pay_date", "id").alias("pay_date"))
    deducted = first_lines.join(amounts, ["trade_no", "sku_code"]).select("pay_date", "sku_code", "subsidy_cents")
    sold = lines.select("pay_date", "sku_code", F.col("quantity").cast("long").alias("units"), (F.col("quantity") * F.col("p_price")).alias("gross_cents"))
    totals = sold.unionByName(deducted, allowMissingColumns=True).groupBy("pay_date", "sku_code").agg(
        F.sum("units").alias("units"), F.sum("gross_cents").alias("gross_cents"), F.coalesce(F.sum("subsidy_cents"), F.lit(0)).alias("subsidy_cents")
    )
    return totals.withColumn("net_cents", F.col("gross_cents") - F.col("subsidy_cents"))


SKU_NET_SALES_JOB_SQL = """
WITH s AS (
  SELECT trace_no, sku, sum(amount) AS amount FROM discount_records
  WHERE discount_type = '10' AND event_class IS DISTINCT FROM 'DELETE' GROUP BY ALL
),
l AS (SELECT *, row_number() OVER (PARTITION BY trade_no, sku_code ORDER BY id) AS k FROM order_lines),
j AS (SELECT l.*, s.amount FROM l LEFT JOIN s ON l.trade_no = s.trace_no AND l.sku_code = s.sku AND l.k = 1)
SELECT pay_time[:10] AS pay_date, sku_code, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * p_price) AS BIGINT) AS gross_cents,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS subsidy_cents, CAST(sum(quantity * p_price) - coalesce(sum(amount), 0) AS BIGINT) AS net_cents
FROM j GROUP BY ALL
"""
