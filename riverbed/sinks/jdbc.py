"""Database sink: append rows to a table through Spark's JDBC writer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def append_rows(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    column_types: str | None = None,
    batch_size: int = 1000,
) -> None:
    """Append ``df`` to ``table``; each partition writes over its own connection in batches.

    ``column_types`` (``"name VARCHAR(64), ..."``) sets the types used when
    the table is created, since the default text type of some databases
    cannot be compared in a filter.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.mode("append").save()


def read_table_columns(spark, url: str, table: str, properties: Mapping[str, str] | None = None):
    """The schema of a database table, read without fetching rows."""
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT * FROM {table} WHERE 1 = 0")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().schema
