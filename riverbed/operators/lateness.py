"""Event-time lateness: the bounded-disorder watermark and allowed lateness.

A record's watermark is the largest event time of all *earlier* records (in
arrival order) minus the allowed disorder. Against a tumbling window
``[start, end)`` a record is on time while ``wm < end - 1``, late while
``wm < end - 1 + lateness``, and dropped after that.

The running maximum is computed without one global window: records are cut
into buckets of consecutive arrival positions, each bucket computes its own
running maximum in parallel, and a small table of per-bucket maxima gives the
maximum of everything before the bucket. Buckets are ranges of positions, not
business keys, so they stay even whatever the skew of the data; the prefix
over buckets is itself computed in two levels (see
:mod:`riverbed.operators.prefix`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.prefix import exclusive_prefix
from riverbed.operators.windows import tumbling_window_start_ms

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def prior_max(df: DataFrame, order: str, value: str, bucket_size: int = 1 << 15, out: str = "prior_max") -> DataFrame:
    """Add the maximum of ``value`` over all rows with a smaller ``order`` (null for the first)."""
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_size)))
    in_bucket = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local_max", F.max(value).over(in_bucket))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value).alias("_bucket_max"))
    before = exclusive_prefix(per_bucket, [], "_bucket", "_bucket_max", "max", "_before_max").select("_bucket", "_before_max")
    joined = local.join(before, "_bucket", "left")
    return joined.withColumn(out, F.greatest("_local_max", "_before_max")).drop("_bucket", "_local_max", "_before_max")


def label_lateness(
    records: DataFrame,
    order: str = "log_offset",
    ts_ms: str = "ts_ms",
    window_ms: int = 5000,
    disorder_ms: int = 3000,
    lateness_ms: int = 2000,
    bucket_size: int = 1 << 15,
) -> DataFrame:
    """Add ``window_start_ms``, ``wm`` and ``status`` (on_time, late, dropped) to each record."""
    with_prior = prior_max(records, order, ts_ms, bucket_size, "_prior")
    start = tumbling_window_start_ms(F.col(ts_ms), window_ms)
    wm = F.col("_prior") - F.lit(disorder_ms)
    end = F.col("window_start_ms") + F.lit(window_ms)
    status = (
        F.when(F.col("wm").isNull() | (F.col("wm") < end - 1), F.lit(ON_TIME))
        .when(F.col("wm") < end - 1 + F.lit(lateness_ms), F.lit(LATE))
        .otherwise(F.lit(DROPPED))
    )
    return with_prior.withColumn("window_start_ms", start).withColumn("wm", wm).withColumn("status", status).drop("_prior")


def sum_with_lateness(labelled: DataFrame, key: str, value: str) -> DataFrame:
    """Per key and window, the sum over records that were not dropped."""
    kept = labelled.where(F.col("status") != DROPPED)
    return kept.groupBy(key, "window_start_ms").agg(F.sum(value).alias("total"))
