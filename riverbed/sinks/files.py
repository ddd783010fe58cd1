"""Console, text and message-queue sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def text_sink(df: DataFrame, path: str, column: str = "value", mode: str = "append") -> None:
    """Write one text line per row (the ``column`` values) under ``path``."""
    df.select(F.col(column).cast("string").alias("value")).write.mode(mode).text(path)


def text_stream(df: DataFrame, path: str, checkpoint: str, column: str = "value", trigger: dict | None = None) -> StreamingQuery:
    """Stream rows as text lines; the file sink commits files with its checkpoint."""
    out = df.select(F.col(column).cast("string").alias("value"))
    return out.writeStream.format("text").option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start(path)


def console_stream(df: DataFrame, mode: str = "append", rows: int = 2**31 - 2, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch whole unless ``rows`` is given (for inspection; no checkpoint)."""
    writer = df.writeStream.format("console").outputMode(mode).option("numRows", rows).option("truncate", "false")
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def kafka_sink_options(servers: str, topic: str, compression: str = "lz4") -> dict[str, str]:
    """Options of Spark's Kafka sink."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.compression.type": compression}


def as_messages(df: DataFrame, keyed: bool = True) -> DataFrame:
    """``value`` as text, with a fresh UUID ``key`` when ``keyed``."""
    value = F.col("value").cast("string").alias("value")
    return df.select(F.expr("uuid()").alias("key"), value) if keyed else df.select(value)


def kafka_stream(df: DataFrame, servers: str, topic: str, checkpoint: str, keyed: bool = True, compression: str = "lz4",
                 trigger: dict | None = None) -> StreamingQuery:
    """Publish ``value`` (and a fresh UUID ``key`` when ``keyed``) to a Kafka topic, at least once."""
    writer = as_messages(df, keyed).writeStream.format("kafka").options(**kafka_sink_options(servers, topic, compression))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def publish_to_topic(servers: str, topic: str, keyed: bool = False) -> Callable[[DataFrame, int], None]:
    """Sends each micro-batch's ``value`` column to a Kafka topic, at least once."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        as_messages(batch, keyed).write.format("kafka").options(**kafka_sink_options(servers, topic)).save()

    return publish


def publish_to_files(path: str) -> Callable[[DataFrame, int], None]:
    """Writes each micro-batch to a Parquet folder named by its id, so a replayed one replaces its own output."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return publish
