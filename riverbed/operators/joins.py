"""Enrichment joins: as-of (temporal) joins, snapshots, cached and default
lookups, window joins and uncorrelated lookups.

No join here hints a broadcast of a side whose size grows with the data.
Catalyst broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks it at run time);
otherwise it shuffles both sides and AQE splits a skewed key's partition
(``spark.sql.adaptive.skewJoin``). Dimensions are reduced to one row per key,
or to validity intervals, before they meet the facts, so no join multiplies
facts by history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(versions: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the version with the largest ``order`` tuple.

    A ``max_by`` aggregation with a map-side partial step, so a key with many
    versions is reduced before the shuffle.
    """
    packed = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    latest = versions.groupBy(key).agg(F.max_by(packed, rank).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in columns if c != key])


def snapshot_at(versions: DataFrame, key: str, time: str, tie: str, instant, columns: Sequence[str]) -> DataFrame:
    """The version of every key in force at ``instant``: largest ``time <= instant``, then largest ``tie``."""
    known = versions.where(F.col(time) <= F.lit(instant).cast("timestamp"))
    return latest_versions(known, key, [time, tie], columns)


def validity_intervals(versions: DataFrame, key: str, time: str, tie: str, columns: Sequence[str]) -> DataFrame:
    """Turn a version history into ``[valid_from, valid_to)`` intervals per key.

    Versions sharing a time collapse to the one with the largest ``tie`` (the
    others are never in force). ``valid_to`` is the next version's time, null
    for the current one. The window runs over the dimension only, never over
    fact rows.
    """
    per_time = versions.groupBy(key, time).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(tie)).alias("_v"))
    flat = per_time.select(key, F.col(time).alias("valid_from"), *[F.col(f"_v.{c}").alias(c) for c in columns if c not in (key, time)])
    nxt = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return flat.withColumn("valid_to", nxt)


def reload_time(time: Column, every_s: int) -> Column:
    """The last multiple of ``every_s`` seconds since the epoch at or before ``time``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time.cast("timestamp")) / every_s) * every_s)


def as_of_join(facts: DataFrame, intervals: DataFrame, key: str, ts: str, how: str = "inner") -> DataFrame:
    """Join each fact to the version in force at its time ``ts``.

    Facts before a key's first version, or without a version, are left out, or
    kept with nulls if ``how`` is ``left``.
    Each fact meets at most one interval, so the output never exceeds the
    facts.
    """
    dim = intervals.withColumnRenamed(key, "_dim_key")
    cond = (
        (F.col(key) == F.col("_dim_key"))
        & (F.col(ts) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(ts) < F.col("valid_to")))
    )
    return facts.join(dim, cond, how).drop("_dim_key", "valid_from", "valid_to")


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts: str,
    right_ts: str,
    size: str,
) -> DataFrame:
    """Inner join rows with equal ``key`` whose times fall in the same tumbling window.

    Every pair is emitted. Joining on ``(key, window)`` keeps a frequent key
    spread over its windows.
    """
    lw = left.withColumn("_w", F.window(left_ts, size).start)
    rw = right.withColumnRenamed(key, "_rkey").withColumn("_rw", F.window(right_ts, size).start)
    cond = (F.col(key) == F.col("_rkey")) & (F.col("_w") == F.col("_rw"))
    return lw.join(rw, cond, "inner").drop("_rkey", "_w", "_rw")


def attach_scalar_query(facts: DataFrame, query: DataFrame, names: Sequence[str]) -> DataFrame:
    """Attach the single row of an aggregate ``query`` to every fact.

    The query runs once as a scalar subquery and its values are inlined as
    constants, so nothing is joined or shuffled.
    """
    packed = query.select(F.struct(*[F.col(n) for n in names]).alias("_q")).scalar()
    with_q = facts.withColumn("_q", packed)
    return with_q.select(*facts.columns, *[F.col(f"_q.{n}").alias(n) for n in names])
