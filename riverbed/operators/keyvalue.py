"""Mutations for a key-value store (hashes, strings, sets), computed as DataFrames.

"Last write wins" always needs an explicit, unique order column (``seq``), so
the final value does not depend on task scheduling. Each transform is an
aggregation with a map-side partial step; the writer in
:mod:`riverbed.sinks.keyvalue` then sends one command per result row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_upsert(df: DataFrame, key: Column, field: Column, value: Column, seq: Column) -> DataFrame:
    """``HSET key field value`` per row; the row with the largest ``seq`` wins per field."""
    rows = df.select(key.alias("hash_key"), field.alias("field"), value.alias("value"), seq.alias("seq"))
    return rows.groupBy("hash_key", "field").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")
    )


def string_set(df: DataFrame, key: Column, value: Column, seq: Column) -> DataFrame:
    """``SET key value`` per row; the row with the largest ``seq`` wins per key."""
    rows = df.select(key.alias("set_key"), value.alias("value"), seq.alias("seq"))
    return rows.groupBy("set_key").agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"))


def set_add(df: DataFrame, key: Column, member: Column) -> DataFrame:
    """``SADD key member``: distinct members per key, so adding twice changes nothing."""
    return df.select(key.alias("set_key"), member.alias("member")).distinct()
