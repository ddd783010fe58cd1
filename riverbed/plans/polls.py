"""Polled sources: the user table and the item-name hash re-read on every poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import concat_null_text
from riverbed.sources.polling import poll_each
from riverbed.sources.tables import read_table

POLLS = (0, 1, 2)


def user_table_line(df: DataFrame) -> DataFrame:
    """A user row as ``userId,city,utime`` (``null`` for a missing city)."""
    return df.select(
        "row_id",
        concat_null_text(F.col("user_id"), F.lit(","), F.col("city"), F.lit(","), F.date_format("utime", "yyyy-MM-dd HH:mm:ss")).alias("line"),
    )


def jdbc_poll_source(spark: SparkSession, root: str, polls=POLLS) -> DataFrame:
    """Every user row re-emitted on each poll."""
    load = lambda: user_table_line(read_table(spark, root, "user_versions", ["row_id", "user_id", "city", "utime"]))
    return poll_each(load, polls).select("poll", "row_id", "line")


JDBC_POLL_SOURCE_SQL = """
SELECT CAST(p AS INTEGER) AS poll, row_id,
       user_id || ',' || coalesce(city, 'null') || ',' || strftime(timezone('UTC', utime), '%Y-%m-%d %H:%M:%S') AS line
FROM user_versions, range(3) r(p)
"""


def item_name_hash(spark: SparkSession, root: str) -> DataFrame:
    """The item-name hash: field = product id, value = name; products without a name have no entry."""
    catalog = read_table(spark, root, "item_catalog", ["product_id", "product_name"])
    return catalog.where(F.col("product_name").isNotNull()).select(
        F.col("product_id").cast("string").alias("field"), F.col("product_name").alias("value")
    )


def kv_poll_source(spark: SparkSession, root: str, polls=POLLS) -> DataFrame:
    """Every hash entry re-emitted on each poll as ``field,value``."""
    load = lambda: item_name_hash(spark, root).select("field", F.concat("field", F.lit(","), "value").alias("line"))
    return poll_each(load, polls).select("poll", "field", "line")


KV_POLL_SOURCE_SQL = """
SELECT CAST(p AS INTEGER) AS poll, CAST(product_id AS VARCHAR) AS field, product_id || ',' || product_name AS line
FROM item_catalog, range(3) r(p) WHERE product_name IS NOT NULL
"""
