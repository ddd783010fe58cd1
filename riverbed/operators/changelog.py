"""Changelogs of keyed aggregates: running totals, retract changelogs and the
fold of a changelog back into upserts.

A running total per key in arrival order is computed without putting a whole
key in one task: rows are cut into buckets of consecutive positions, each
``(key, bucket)`` computes its own running sum, and a small table of
per-``(key, bucket)`` sums gives each bucket the total of its key's earlier
buckets (itself computed in two levels, so a key with millions of buckets
never sorts them in one task). A key holding a third of all rows is thereby spread over many
buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.prefix import exclusive_prefix


def running_totals(
    df: DataFrame,
    key: str,
    order: str,
    values: Sequence[str],
    bucket_size: int = 1 << 16,
) -> DataFrame:
    """Add ``run_<v>``: the sum of ``v`` over the key's rows with ``order`` up to and including this row."""
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_size)))
    per_bucket = bucketed.groupBy(key, "_bucket").agg(*[F.sum(v).alias(f"_b_{v}") for v in values])
    before = exclusive_prefix(per_bucket, [key], "_bucket", [f"_b_{v}" for v in values], "sum", [f"_before_{v}" for v in values])
    before = before.select(key, "_bucket", *[f"_before_{v}" for v in values])
    upto = Window.partitionBy(key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select("*", *[F.sum(v).over(upto).alias(f"_local_{v}") for v in values])
    joined = local.join(before, [key, "_bucket"])
    totals = {f"run_{v}": F.col(f"_before_{v}") + F.col(f"_local_{v}") for v in values}
    drop = ["_bucket", *[f"_before_{v}" for v in values], *[f"_local_{v}" for v in values]]
    return joined.withColumns(totals).drop(*drop)


def retract_changelog(df: DataFrame, key: str, seq: str, counts: Column, bucket_size: int = 1 << 16) -> DataFrame:
    """The retract changelog of a per-key running count.

    ``counts`` is 1 for a row that increments the count and 0 otherwise. A
    key's first row emits ``(seq, true, key, count)``; a later row that
    changes the count emits ``(seq, false, key, old)`` then
    ``(seq, true, key, new)``; a row that changes nothing emits nothing.
    """
    flagged = df.select(F.col(key), F.col(seq), F.lit(1).alias("_rows"), counts.alias("_hits"))
    run = running_totals(flagged, key, seq, ["_rows", "_hits"], bucket_size)
    first = F.col("run__rows") == 1
    now = F.col("run__hits")
    change = (
        F.when(first, F.array(F.struct(F.lit(True).alias("is_add"), now.alias("value"))))
        .when(F.col("_hits") > 0, F.array(
            F.struct(F.lit(False).alias("is_add"), (now - F.col("_hits")).alias("value")),
            F.struct(F.lit(True).alias("is_add"), now.alias("value")),
        ))
        .otherwise(F.array().cast("array<struct<is_add: boolean, value: bigint>>"))
    )
    out = run.select(F.col(seq).alias("seq"), F.col(key), F.explode(change).alias("_c"))
    return out.select("seq", F.col("_c.is_add").alias("is_add"), key, F.col("_c.value").alias("value"))


def fold_changelog(changes: DataFrame, key: str, seq: str = "seq", is_add: str = "is_add", value: str = "value") -> DataFrame:
    """Fold a changelog into final upserts: per key the last change (largest seq, add after
    retraction) is kept when it is an add. A retracted value is never returned."""
    last = changes.groupBy(key).agg(
        F.max_by(F.struct(F.col(is_add).alias("_add"), F.col(value).alias("_value")), F.struct(F.col(seq), F.col(is_add))).alias("_last")
    )
    return last.where(F.col("_last._add")).select(key, F.col("_last._value").alias(value))
