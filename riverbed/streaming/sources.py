"""Streaming sources: message queues, sockets, and stored topic dumps replayed as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.session import use_utc

BEHAVIOR_MSGS_SCHEMA = "log_offset BIGINT, log_partition INT, arrival_ts TIMESTAMP, line STRING"
PERSON_MSGS_SCHEMA = "log_offset BIGINT, topic STRING, arrival_ts TIMESTAMP, line STRING"
PAYLOAD_MSGS_SCHEMA = "log_offset BIGINT, arrival_ts TIMESTAMP, payload STRING"
CDC_MSGS_SCHEMA = "log_offset BIGINT, arrival_ts TIMESTAMP, envelope STRING"


def topic_files(spark: SparkSession, path: str, schema: str | T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic (a folder of Parquet files with the message columns) read as a stream.

    New files dropped into the folder are picked up by later triggers; the
    checkpoint remembers which files were read.
    """
    use_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    value_name: str = "line",
    **options: str,
) -> DataFrame:
    """A Kafka topic as ``log_offset, log_partition, arrival_ts, <value_name>``.

    Spark resumes from its checkpoint, not from consumer-group offsets;
    ``starting_offsets`` applies to the first run only. Pass
    ``startingTimestamp`` to seek each partition by time.
    """
    use_utc(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").alias("log_partition"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias(value_name),
    )


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a socket, with the arrival time as processing time."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.current_timestamp().alias("arrival_ts"), F.col("value").alias("line"))


def text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files in a folder, as a stream (one record per line)."""
    return spark.readStream.text(path).withColumnRenamed("value", "line")
