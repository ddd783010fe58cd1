"""Search-document mutations computed as DataFrames: bulk appends, routed
indexes, upserts with deletes, whole-document replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.hashing import row_fingerprint


def rows_to_documents(df: DataFrame, columns: Sequence[str], id_salt: str = "", id_columns: Sequence[str] | None = None) -> DataFrame:
    """Each row as a JSON document named by its columns, with a content-derived ``doc_id``.

    The id hashes a null-safe, delimited encoding of the values in order, so
    equal rows share an id and different rows do not collide. With
    ``id_columns``, only those make the id.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in columns]))
    return df.withColumns({"doc_id": row_fingerprint([F.col(c) for c in id_columns or columns], id_salt), "body": body})


def route_index(payload_variant: Column, member: str = "log_type", prefix: str = "applog_", default: str = "unknown") -> Column:
    """Index name from a record member: trimmed and lower-cased after ``prefix``;
    ``default`` when the member is missing, null or ``-``."""
    raw = F.try_variant_get(payload_variant, f"$['{member}']", "string")
    cleaned = F.lower(F.trim(raw))
    return F.concat(F.lit(prefix), F.when(raw.isNull() | (raw == "-"), F.lit(default)).otherwise(cleaned))


def replace_documents(df: DataFrame, doc_id: Column, body: Column, seq: Column) -> DataFrame:
    """Whole-document replacement: the body with the largest ``seq`` and the write count as ``version``."""
    rows = df.select(doc_id.alias("doc_id"), body.alias("body"), seq.alias("seq"))
    return rows.groupBy("doc_id").agg(F.max_by("body", "seq").alias("body"), F.count(F.lit(1)).alias("version"))


def fold_documents(df: DataFrame, doc_id: str, seq: str, is_delete: Column, fields: Sequence[str]) -> DataFrame:
    """Fold merges and deletes into one row per id, in one aggregation.

    A delete clears the document; a merge sets the fields it carries
    (non-null values). Each field holds the latest value set after the last
    delete. ``deleted_before`` is the last delete's ``seq`` and ``merged_at``
    that of the last merge after it; either is null when there was none.
    """
    rows = df.withColumn("_delete", is_delete)
    merge = ~F.col("_delete")
    latest = [
        F.max_by(F.struct(F.col(seq).alias("at"), F.col(f).alias("value")), F.when(merge & F.col(f).isNotNull(), F.col(seq))).alias(f)
        for f in fields
    ]
    folded = rows.groupBy(doc_id).agg(
        *latest, F.max(F.when(F.col("_delete"), F.col(seq))).alias("deleted_before"), F.max(F.when(merge, F.col(seq))).alias("_merged")
    )

    def after_delete(at: Column) -> Column:
        return F.col("deleted_before").isNull() | (at > F.col("deleted_before"))

    kept = [F.when(after_delete(F.col(f"{f}.at")), F.col(f"{f}.value")).alias(f) for f in fields]
    return folded.select(doc_id, *kept, "deleted_before", F.when(after_delete(F.col("_merged")), F.col("_merged")).alias("merged_at"))


def merge_with_deletes(df: DataFrame, doc_id: str, seq: str, is_delete: Column, fields: Sequence[str]) -> DataFrame:
    """The documents that exist after all merges and deletes; see :func:`fold_documents`."""
    return fold_documents(df, doc_id, seq, is_delete, fields).where(F.col("merged_at").isNotNull())


def upsert_delete_actions(folded: DataFrame, doc_id: str, fields: Sequence[str], write: str = "upsert") -> DataFrame:
    """Bulk actions for one batch: a ``delete`` (when the id had one) ordered before its write.

    ``write="update"`` changes documents that exist and creates none. ``seq``
    is the order of the record behind an action; a store applies an action
    only when it is newer than what the document holds.
    """
    delete = F.struct(F.lit("delete").alias("op"), F.lit(0).alias("step"), F.col("deleted_before").alias("seq"), F.lit(None).cast("string").alias("body"))
    change = F.struct(
        F.lit(write).alias("op"), F.lit(1).alias("step"), F.col("merged_at").alias("seq"), F.to_json(F.struct(*fields)).alias("body")
    )
    actions = folded.select(F.col(doc_id).alias("doc_id"), F.inline(F.array(delete, change)))
    return actions.where(F.col("seq").isNotNull())
