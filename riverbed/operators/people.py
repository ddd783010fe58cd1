"""The two person topics: ``visits`` (``time,name,city``) and ``profiles``
(``time,name,age,school``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import plain_long
from riverbed.functions.time import parse_datetime


def parse_visits(msgs: DataFrame, line: str = "line", keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """Visits with a real event time and at least three fields: ``keep..., event_time, name, city``."""
    parts = F.split(F.col(line), ",", -1)
    typed = msgs.select(
        *keep,
        F.size(parts).alias("_n"),
        parse_datetime(F.get(parts, 0)).alias("event_time"),
        F.get(parts, 1).alias("name"),
        F.get(parts, 2).alias("city"),
    )
    return typed.where((F.col("_n") >= 3) & F.col("event_time").isNotNull()).drop("_n")


def parse_profiles(msgs: DataFrame, line: str = "line", keep: tuple[str, ...] = ("log_offset",), age_type: str = "int") -> DataFrame:
    """Profiles with a real event time, at least four fields and an integer age:
    ``keep..., event_time, name, age, school``."""
    parts = F.split(F.col(line), ",", -1)
    typed = msgs.select(
        *keep,
        F.size(parts).alias("_n"),
        parse_datetime(F.get(parts, 0)).alias("event_time"),
        F.get(parts, 1).alias("name"),
        plain_long(F.get(parts, 2)).try_cast(age_type).alias("age"),
        F.get(parts, 3).alias("school"),
    )
    return typed.where((F.col("_n") >= 4) & F.col("event_time").isNotNull() & F.col("age").isNotNull()).drop("_n")
