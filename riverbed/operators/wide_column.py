"""Cells of a wide-column table: ``(row_key, family, qualifier, version, value)``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_to_cells(
    df: DataFrame,
    row_key: Column,
    family: str,
    qualifiers: Mapping[str, Column],
    seq: Column,
) -> DataFrame:
    """One cell per row and qualifier; when rows write the same cell, the largest ``seq`` wins and is its ``version``.

    Writing the winners again leaves the table unchanged, so a replay is harmless.
    """
    cells = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.cast("string").alias("value")) for q, v in qualifiers.items()])
    exploded = df.select(row_key.alias("row_key"), seq.alias("seq"), F.explode(cells).alias("c"))
    flat = exploded.select("row_key", F.lit(family).alias("family"), "c.qualifier", "c.value", "seq")
    return flat.groupBy("row_key", "family", "qualifier").agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("version"))


def tag_rows(keys: DataFrame, row_key: Column, family: str, qualifier: str, value: str) -> DataFrame:
    """The same constant cell for every distinct row key."""
    distinct_keys = keys.select(row_key.alias("row_key")).distinct()
    return distinct_keys.select("row_key", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), F.lit(value).alias("value"))


def latest_cell(cells: DataFrame, version: str = "version", tie: str = "seq") -> DataFrame:
    """The newest value per ``(row_key, family, qualifier)``: largest version, then largest tie."""
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max_by("value", F.struct(F.col(version), F.col(tie))).alias("value")
    )


def lookup_latest_cell(probes: DataFrame, probe_key: Column, cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Left join each probe to the newest value of one cell, null when absent."""
    chosen = latest_cell(cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)))
    keyed = probes.withColumn("_row_key", probe_key)
    return keyed.join(chosen.select(F.col("row_key").alias("_row_key"), "value"), "_row_key", "left").drop("_row_key")
