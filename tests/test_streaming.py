"""Streaming forms give the batch results, and resume from their checkpoints."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from riverbed.plans import clickstream
from riverbed.sources.tables import table_path
from riverbed.streaming import jobs
from riverbed.streaming.sources import BEHAVIOR_MSGS_SCHEMA, topic_files

FAR_FUTURE_LINE = "1,1,1,pv,4102444800"  # made up: a 2100-01-01 view that moves the watermark past every real window


def _stage_topic(spark, root, folder, split_at=None):
    """Copy the stored behaviour topic into ``folder`` as stream input files."""
    msgs = spark.read.parquet(table_path(root, "behavior_msgs")).select(
        "log_offset", "log_partition", F.col("arrival_ts").cast("timestamp").alias("arrival_ts"), "line"
    )
    if split_at is None:
        msgs.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "part1"))
        return None
    first = msgs.where(F.col("arrival_ts") < F.lit(split_at))
    rest = msgs.where(F.col("arrival_ts") >= F.lit(split_at))
    return first, rest


def _sentinel(spark, folder):
    row = [(10**12, 0, dt.datetime(2100, 1, 1), FAR_FUTURE_LINE)]
    spark.createDataFrame(row, BEHAVIOR_MSGS_SCHEMA).write.mode("overwrite").parquet(os.path.join(folder, "part2"))


def test_hot_items_stream_equals_batch(spark, small_root):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    src = os.path.join(work, "src")
    _stage_topic(spark, small_root, src)
    _sentinel(spark, src)
    stream = topic_files(spark, os.path.join(src, "*"), BEHAVIOR_MSGS_SCHEMA, max_files_per_trigger=1)
    q = jobs.start_hot_items(stream, os.path.join(work, "ckpt"), os.path.join(work, "out"))
    q.awaitTermination(600)
    got = spark.read.json(os.path.join(work, "out")).where(F.col("window_end_ms") < 4102444800000)
    want = clickstream.hot_items_job(spark, small_root)
    got_rows = sorted((r.window_end_ms, r.report) for r in got.collect())
    want_rows = sorted((r.window_end_ms, r.report) for r in want.collect())
    assert len(got_rows) == len(want_rows) > 0
    assert got_rows == want_rows
    # Each window is emitted once: re-running from the checkpoint adds nothing.
    before = got.count()
    q2 = jobs.start_hot_items(topic_files(spark, os.path.join(src, "*"), BEHAVIOR_MSGS_SCHEMA), os.path.join(work, "ckpt"), os.path.join(work, "out"))
    q2.awaitTermination(600)
    assert spark.read.json(os.path.join(work, "out")).where(F.col("window_end_ms") < 4102444800000).count() == before


def test_visitor_counts_resume_from_checkpoint(spark, small_root):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    src = os.path.join(work, "src")
    first, rest = _stage_topic(spark, small_root, src, split_at=dt.datetime(2026, 3, 5))
    first.write.parquet(os.path.join(src, "part1"))
    ckpt, table = os.path.join(work, "ckpt"), os.path.join(work, "table")
    q = jobs.start_visitor_table(topic_files(spark, os.path.join(src, "*"), BEHAVIOR_MSGS_SCHEMA), ckpt, table)
    q.awaitTermination(600)
    rest.write.parquet(os.path.join(src, "part2"))
    q = jobs.start_visitor_table(topic_files(spark, os.path.join(src, "*"), BEHAVIOR_MSGS_SCHEMA), ckpt, table)
    q.awaitTermination(600)
    got = {r.behavior: r.uv for r in jobs.visitor_table(spark, table).read().collect()}
    want = {r.behavior: r.uv for r in clickstream.unique_visitors(spark, small_root).collect()}
    assert got == want


def _memory_run(query_df, name, work, mode="append"):
    q = query_df.writeStream.format("memory").queryName(name).outputMode(mode).option(
        "checkpointLocation", os.path.join(work, f"ck-{name}")
    ).trigger(availableNow=True).start()
    q.awaitTermination(600)


def test_hot_item_rows_and_hourly_visitors_streams(spark, small_root):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    src = os.path.join(work, "src")
    _stage_topic(spark, small_root, src)
    _sentinel(spark, src)
    stream = topic_files(spark, os.path.join(src, "*"), BEHAVIOR_MSGS_SCHEMA, max_files_per_trigger=1)
    _memory_run(jobs.hot_items_rows(stream), "hot_rows", work)
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM hot_rows WHERE window_end_ms < 4102444800000").collect())
    assert got == sorted(tuple(r) for r in clickstream.hot_items_topn(spark, small_root).collect())
    stream = topic_files(spark, os.path.join(src, "*"), BEHAVIOR_MSGS_SCHEMA, max_files_per_trigger=1)
    _memory_run(jobs.hourly_visitors_stream(stream, lateness="7 days"), "hourly_uv", work)
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM hourly_uv WHERE year(window_start) < 2100").collect())
    assert got == sorted(tuple(r) for r in clickstream.hourly_unique_visitors(spark, small_root).collect())


def test_visitor_counts_into_a_hash(spark, small_root):
    import glob
    import json

    from riverbed.sinks.writer import JsonLinesClient, write_partitions

    work = tempfile.mkdtemp(prefix="riverbed-test-")
    src = os.path.join(work, "src")
    _stage_topic(spark, small_root, src)
    out = os.path.join(work, "hash")

    def write(batch):
        muts = batch.select(F.lit("hset").alias("op"), F.lit("uv").alias("key"), F.col("behavior").alias("field"), F.col("uv").cast("string").alias("value"))
        write_partitions(muts, lambda: JsonLinesClient(out))

    q = jobs.start_visitor_counts(topic_files(spark, os.path.join(src, "*"), BEHAVIOR_MSGS_SCHEMA, max_files_per_trigger=1), os.path.join(work, "ck"), write)
    q.awaitTermination(600)
    final = {}
    for path in sorted(glob.glob(os.path.join(out, "*.jsonl"))):
        for line in open(path, encoding="utf-8"):
            m = json.loads(line)
            final[m["field"]] = max(final.get(m["field"], 0), int(m["value"]))  # counts only grow; no retracted value is sent
    assert final == {r.behavior: r.uv for r in clickstream.unique_visitors(spark, small_root).collect()}
