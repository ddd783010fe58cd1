"""Plain sources: text files, in-memory collections, integer sequences."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One record per line of the text files at ``path`` (local, HDFS or object store): ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def collection_source(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    """A small in-memory list as a DataFrame (for fixed inputs such as rates in a demo)."""
    return spark.createDataFrame(list(rows), schema)


def sequence_source(spark: SparkSession, first: int, last: int) -> DataFrame:
    """Integers from ``first`` to ``last``, both included, as ``value``."""
    return spark.range(first, last + 1).select(F.col("id").alias("value"))
