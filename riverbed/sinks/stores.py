"""Mutation shapes for each store, ready for :func:`riverbed.sinks.writer.write_partitions`.

Key-value: ``{"op": "hset"|"set"|"sadd", "key", "field"?, "value"|"member", "seq"?}``.
Search: ``{"op": "index"|"upsert"|"update"|"delete", "index", "id", "seq"?, "body"?}``.
Wide column: ``{"op": "put", "table", "row_key", "family", "qualifier", "version", "value"}``.
Analytical store: ``{"op": "event", "datasource", "time_bucket", "body"}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hset_mutations(upserts: DataFrame) -> DataFrame:
    """From :func:`riverbed.operators.keyvalue.hash_upsert` output."""
    return upserts.select(
        F.lit("hset").alias("op"), F.col("hash_key").alias("key"), F.col("field").cast("string").alias("field"),
        F.col("value").cast("string").alias("value"), F.col("seq"),
    )


def set_mutations(sets: DataFrame) -> DataFrame:
    return sets.select(F.lit("set").alias("op"), F.col("set_key").alias("key"), F.col("value").cast("string").alias("value"), F.col("seq"))


def sadd_mutations(members: DataFrame) -> DataFrame:
    return members.select(F.lit("sadd").alias("op"), F.col("set_key").alias("key"), F.col("member").cast("string").alias("member"))


def put_mutations(cells: DataFrame, table: str) -> DataFrame:
    """Cells with their ``version``: a store keeps the value of the largest one."""
    return cells.select(
        F.lit("put").alias("op"), F.lit(table).alias("table"), "row_key", "family", "qualifier", "version", F.col("value").cast("string").alias("value")
    )


def index_mutations(docs: DataFrame, index_col: str | None = None, index: str | None = None, op: str = "index") -> DataFrame:
    """Documents with ``doc_id`` and ``body``; the index from a column or a constant."""
    idx = F.col(index_col) if index_col else F.lit(index)
    doc_id = F.col("doc_id") if "doc_id" in docs.columns else F.lit(None).cast("string")
    return docs.select(F.lit(op).alias("op"), idx.alias("index"), doc_id.alias("id"), F.col("body"))


def upsert_delete_mutations(actions: DataFrame, index: str) -> DataFrame:
    """From :func:`riverbed.operators.documents.upsert_delete_actions`; deletes sort before upserts per id."""
    ordered = actions.repartition("doc_id").sortWithinPartitions("doc_id", "step")
    return ordered.select("op", F.lit(index).alias("index"), F.col("doc_id").alias("id"), "seq", "body")


def ensure_table(admin, table: str, families: list[str]) -> None:
    """Create a wide-column table with its column families when it is absent.

    A one-off metadata call made on the driver before any cells are written;
    ``admin`` offers ``table_exists(name)`` and ``create_table(name, families)``.
    """
    if not admin.table_exists(table):
        admin.create_table(table, families)
