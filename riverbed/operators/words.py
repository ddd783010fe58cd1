"""Tokens and words from text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.functions.text import java_split


def tokenize(df: DataFrame, line: str = "line", sep_regex: str = ",", keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """One row per token: ``keep..., pos`` (1-based), ``token``.

    Inner empty tokens are kept and trailing ones dropped; null lines give nothing.
    """
    tokens = df.where(F.col(line).isNotNull()).select(*keep, F.posexplode(java_split(F.col(line), sep_regex)).alias("pos", "token"))
    return tokens.withColumn("pos", (F.col("pos") + 1).cast("int"))


def route_long_words(tokens: DataFrame, max_len: int = 5, token: str = "token") -> DataFrame:
    """Tag each token ``rejected`` when longer than ``max_len`` code points, else ``main``."""
    return tokens.withColumn("route", F.when(F.length(token) > max_len, F.lit("rejected")).otherwise(F.lit("main")))


def split_side_output(df: DataFrame, line: str = "line", max_len: int = 5, keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """Lower-case, split on ',' and route long words to the side output."""
    lowered = df.withColumn(line, F.lower(F.col(line)))
    return route_long_words(tokenize(lowered, line, ",", keep), max_len)
