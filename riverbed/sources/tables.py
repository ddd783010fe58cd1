"""Stored tables and topic dumps.

A topic dump is a table of messages with a ``log_offset`` column: its position
in the topic. A message delivered twice appears twice with the same offset and
identical content, so counting "each message once" means keeping one row per
offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riverbed.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table from ``root``; selecting columns here lets the scan prune."""
    use_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def message_table(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """A topic dump. Duplicates are kept; see :func:`once_per_offset`."""
    return read_table(spark, root, name, columns)


def once_per_offset(df: DataFrame, offset: str = "log_offset") -> DataFrame:
    """Keep one row per message offset.

    Copies of a message are identical rows (and so are columns derived from
    them), so distinct rows are exactly one row per offset. A plain
    ``distinct`` stays a hash aggregation whatever the column types, where
    keeping the first row per offset would fall back to sorting for string
    columns. The shuffle hashes the whole row, offset included, so it spreads
    evenly however skewed the business keys are. Call it after filters and
    projections so the shuffled rows are narrow.
    """
    if offset not in df.columns:
        raise ValueError(f"{offset} is not a column")
    return df.distinct()
