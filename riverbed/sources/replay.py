"""Replay a stored topic from a point in time, as a consumer seeking by timestamp would."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replay_from_timestamp(
    msgs: DataFrame,
    start,
    partition: str = "log_partition",
    offset: str = "log_offset",
    time: str = "arrival_ts",
) -> DataFrame:
    """Per partition, the first message at or after ``start`` and every later one.

    Later messages are kept whatever their time; partitions with no message
    at or after ``start`` give nothing. The seek table has one row per topic
    partition, so it is bounded by the partition count, not by the data, and
    is broadcast.
    """
    seeks = msgs.where(F.col(time) >= F.lit(start).cast("timestamp")).groupBy(partition).agg(F.min(offset).alias("_start"))
    joined = msgs.join(F.broadcast(seeks), partition)
    return joined.where(F.col(offset) >= F.col("_start")).drop("_start")


def kafka_starting_timestamp_options(start_ms: int) -> dict[str, str]:
    """Options for Spark's Kafka source that seek every partition to ``start_ms``."""
    return {"startingTimestamp": str(start_ms), "startingOffsetsByTimestampStrategy": "latest"}
