"""Exclusive prefix aggregates over ordered buckets, computed in two levels.

Given one row per ``(group..., bucket)`` with a partial aggregate, each row
gets the aggregate of all earlier buckets of its group. Buckets are gathered
into super-buckets of ``fanout`` buckets: a window inside each super-bucket
gives the prefix within it, and a window over the (few) super-buckets gives
the prefix before it. No window ever sorts more than ``fanout`` rows per
super-bucket or one row per super-bucket, whatever the number of buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {"max": F.max, "sum": F.sum}


def _merge(how: str, a: Column, b: Column) -> Column:
    """Combine the prefix inside the super-bucket with the prefix before it."""
    if how == "max":
        return F.greatest(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def exclusive_prefix(
    per_bucket: DataFrame,
    groups: Sequence[str],
    bucket: str,
    value: str | Sequence[str],
    how: str = "max",
    out: str | Sequence[str] = "before",
    fanout: int = 1 << 12,
) -> DataFrame:
    """Add ``out``: ``how`` (max or sum) of ``value`` over the group's buckets before this one.

    ``value`` and ``out`` may be lists to compute several prefixes in one
    pass. Null when there is no earlier bucket (for sums, 0).
    """
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    agg = _COMBINE[how]
    with_super = per_bucket.withColumn("_super", F.floor(F.col(bucket) / F.lit(fanout)))
    inner = Window.partitionBy(*groups, "_super").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    local = with_super.select("*", *[agg(v).over(inner).alias(f"_in_{i}") for i, v in enumerate(values)])
    supers = with_super.groupBy(*groups, "_super").agg(*[agg(v).alias(f"_tot_{i}") for i, v in enumerate(values)])
    outer = Window.partitionBy(*groups).orderBy("_super").rowsBetween(Window.unboundedPreceding, -1)
    before_super = supers.select(*groups, "_super", *[agg(f"_tot_{i}").over(outer).alias(f"_bs_{i}") for i in range(len(values))])
    joined = local.join(before_super, [*groups, "_super"])
    result = joined.withColumns({o: _merge(how, F.col(f"_in_{i}"), F.col(f"_bs_{i}")) for i, o in enumerate(outs)})
    return result.drop("_super", *[f"_in_{i}" for i in range(len(values))], *[f"_bs_{i}" for i in range(len(values))])
