"""Streaming forms that keep stores and tables current end with the batch results."""

import datetime as dt
import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from riverbed.functions.json import json_text
from riverbed.operators.people import parse_profiles, parse_visits
from riverbed.plans import app_logs, enrichment, orders_cdc, stations
from riverbed.sinks.writer import JsonLinesClient
from riverbed.sources.tables import table_path
from riverbed.streaming import jobs, stateful, stores
from riverbed.streaming.sources import CDC_MSGS_SCHEMA, PAYLOAD_MSGS_SCHEMA, PERSON_MSGS_SCHEMA, topic_files


def _stage(spark, root, name, folder, extra=None, schema=None):
    df = spark.read.parquet(table_path(root, name))
    df = df.withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp"))
    df.write.parquet(os.path.join(folder, "part1"))
    if extra is not None:
        spark.createDataFrame(extra, schema).write.parquet(os.path.join(folder, "part2"))
    return os.path.join(folder, "*")


def test_retract_changelog_stream_equals_batch(spark, small_root):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    src = _stage(spark, small_root, "app_logs", os.path.join(work, "src"))
    stream = topic_files(spark, src, PAYLOAD_MSGS_SCHEMA)
    recs = jobs.once_per_offset_stream(stream)
    from riverbed.functions.json import parse_json_object

    obj = parse_json_object(F.col("payload"))
    users = recs.select(
        "log_offset",
        F.when(json_text(obj, "user_id") != "-", json_text(obj, "user_id")).alias("user_id"),
        F.when(json_text(obj, "http_referer") != "-", json_text(obj, "http_referer")).alias("url"),
    ).where(F.col("user_id").isNotNull())
    changes = stateful.retract_changelog_stream(users, "user_id", "log_offset", "CAST(url IS NOT NULL AS LONG)")
    q = changes.writeStream.format("memory").queryName("changes_out").option("checkpointLocation", os.path.join(work, "ck")).trigger(availableNow=True).start()
    q.awaitTermination(600)
    got = sorted(tuple(r) for r in spark.sql("SELECT seq, is_add, key, value FROM changes_out").collect())
    want = sorted(tuple(r) for r in app_logs.retract_changelog(spark, small_root).collect())
    assert got == want and len(got) > 0


def test_window_join_stream_equals_batch(spark, small_root):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    # made up: far-future visit and profile lines that move both watermarks past every real window
    closing = [(10**9, "visits", dt.datetime(2100, 1, 1), "2100-01-01 00:00:00,zz_close,x"),
               (10**9 + 1, "profiles", dt.datetime(2100, 1, 1), "2100-01-01 00:00:00,zz_close,1,x")]
    src = _stage(spark, small_root, "person_msgs", os.path.join(work, "src"), closing, PERSON_MSGS_SCHEMA)
    msgs = topic_files(spark, src, PERSON_MSGS_SCHEMA, max_files_per_trigger=1)
    visits = parse_visits(msgs.where(F.col("topic") == "visits")).select("log_offset", F.col("event_time").alias("visit_time"), "name")
    profiles = parse_profiles(msgs.where(F.col("topic") == "profiles")).select(
        "log_offset", F.col("event_time").alias("profile_time"), "name", "age"
    )
    pairs = jobs.window_join_stream(visits, profiles)
    q = pairs.writeStream.format("memory").queryName("pairs_out").option("checkpointLocation", os.path.join(work, "ck")).trigger(availableNow=True).start()
    q.awaitTermination(600)
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM pairs_out WHERE name <> 'zz_close'").collect())
    want = sorted(tuple(r) for r in enrichment.window_join(spark, small_root).collect())
    assert got == want and len(got) > 0


def test_cdc_latest_state_stream_equals_batch(spark, small_root):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    src = _stage(spark, small_root, "order_cdc_msgs", os.path.join(work, "src"))
    stream = topic_files(spark, src, CDC_MSGS_SCHEMA)
    table = os.path.join(work, "table")
    q = stores.start_cdc_latest_state(stream, os.path.join(work, "ck"), table, os.path.join(work, "bad"), orders_cdc.LATEST_FIELDS)
    q.awaitTermination(600)
    got = sorted(tuple(r) for r in stores.order_table(spark, table).read().select("id", *orders_cdc.LATEST_FIELDS, "last_offset").collect())
    want = sorted(tuple(r) for r in orders_cdc.cdc_order_latest_state(spark, small_root).collect())
    assert got == want


def test_doc_upsert_delete_stream_final_documents(spark, small_root):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    src = _stage(spark, small_root, "app_logs", os.path.join(work, "src"))
    recs = topic_files(spark, src, PAYLOAD_MSGS_SCHEMA)
    from riverbed.functions.json import parse_json_object

    obj = parse_json_object(F.col("payload"))
    rows = recs.select(
        F.when(json_text(obj, "user_id") != "-", json_text(obj, "user_id")).alias("doc_id"),
        F.col("log_offset").alias("seq"),
        F.coalesce(json_text(obj, "log_type") == "app_error", F.lit(False)).alias("is_delete"),
        *[F.when(json_text(obj, f) != "-", json_text(obj, f)).alias(f) for f in app_logs.DOC_FIELDS],
    ).where(F.col("doc_id").isNotNull())
    out = os.path.join(work, "docs")
    q = stores.start_doc_upsert_delete(rows, os.path.join(work, "ck"), "users", lambda: JsonLinesClient(out), app_logs.DOC_FIELDS)
    q.awaitTermination(600)
    state = {}
    for path in glob.glob(os.path.join(out, "*.jsonl")):
        for line in open(path, encoding="utf-8"):
            m = json.loads(line)
            if m["op"] == "delete":
                state.pop(m["id"], None)
            else:
                doc = state.setdefault(m["id"], {})
                doc.update({k: v for k, v in json.loads(m["body"]).items() if v is not None})
    want = {r.doc_id: {f: r[f] for f in app_logs.DOC_FIELDS if r[f] is not None} for r in app_logs.doc_upsert_delete(spark, small_root).collect()}
    assert state == want


def test_delivery_counts_match_outcomes(spark, small_root):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    outcomes = stations.olap_event_sink(spark, small_root)
    payloads = spark.read.parquet(table_path(small_root, "station_msgs")).select("log_offset", "payload").distinct()
    counts = stores.deliver_events(outcomes.join(payloads, "log_offset"), os.path.join(work, "druid"), 0)
    want = {r.outcome: r["count"] for r in outcomes.groupBy("outcome").count().collect()}
    assert counts == {k: want.get(k, 0) for k in ("sent", "dropped", "failed")}
    assert spark.read.text(os.path.join(work, "druid")).count() == want["sent"]


class MadeUpAdmin:
    """A made-up wide-column admin that records the tables it creates."""

    def __init__(self):
        self.tables = {}

    def table_exists(self, name):
        return name in self.tables

    def create_table(self, name, families):
        self.tables[name] = list(families)


def test_wide_column_puts_replay_to_batch_cells(spark, small_root):
    from riverbed.operators import behavior as bh
    from riverbed.plans import behavior_store
    from riverbed.streaming.sources import BEHAVIOR_MSGS_SCHEMA

    from riverbed.sinks import stores as sink_stores

    admin = MadeUpAdmin()
    sink_stores.ensure_table(admin, "behavior", ["info"])
    sink_stores.ensure_table(admin, "behavior", ["info"])
    assert admin.tables == {"behavior": ["info"]}
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    src = _stage(spark, small_root, "behavior_msgs", os.path.join(work, "src"))
    events = bh.parse_behavior_log(topic_files(spark, src, BEHAVIOR_MSGS_SCHEMA).select("log_offset", "line"))
    out = os.path.join(work, "cells")
    q = stores.start_wide_column_puts(events, os.path.join(work, "ck"), "behavior", lambda: JsonLinesClient(out))
    q.awaitTermination(600)
    cells = {}
    for path in glob.glob(os.path.join(out, "*.jsonl")):
        for line in open(path, encoding="utf-8"):
            m = json.loads(line)
            cells[(m["row_key"], m["family"], m["qualifier"])] = m["value"]
    # Without a replay start time, the batch job over the whole topic gives the same cells.
    from riverbed.operators.wide_column import rows_to_cells

    batch = bh.parse_behavior_log(spark.read.parquet(table_path(small_root, "behavior_msgs")).select("log_offset", "line"))
    row_key = F.concat(F.col("user_id").cast("string"), F.lit("_"), F.unix_seconds("ts").cast("string"))
    want = rows_to_cells(batch, row_key, "info", {"userid": F.col("user_id"), "behavior": F.col("behavior")}, F.col("log_offset"))
    assert cells == {(r.row_key, r.family, r.qualifier): r.value for r in want.collect()}


def test_count_trigger_stream_matches_batch_first_firings(spark):
    import random

    import pandas as pd

    from riverbed.operators.triggers import count_trigger_pairs

    rnd = random.Random(3)
    # made-up elements of two sides in 5 s windows
    rows = []
    for i in range(80):
        rows.append({"key": rnd.choice("ab"), "t": rnd.randint(0, 14), "side": 1 if i % 3 else 0, "id": f"e{i:03d}"})
    pdf = pd.DataFrame(rows)
    base = 1772409600  # 2026-03-02: event times at the epoch itself would equal the initial watermark
    pdf["at"] = pd.to_datetime(base + pdf["t"], unit="s")
    pdf["window_start"] = pd.to_datetime(base + (pdf["t"] // 5) * 5, unit="s")
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    spark.createDataFrame(pdf[["key", "window_start", "at", "side", "id"]]).write.parquet(os.path.join(work, "src", "p1"))
    schema = "key string, window_start timestamp, at timestamp, side long, id string"
    stream = spark.readStream.schema(schema).parquet(os.path.join(work, "src", "*")).withWatermark("at", "0 seconds")
    fired = stateful.count_trigger_stream(stream)
    q = fired.writeStream.format("memory").queryName("fired_out").outputMode("append").option(
        "checkpointLocation", os.path.join(work, "ck")
    ).trigger(availableNow=True).start()
    q.awaitTermination(600)
    got = sorted((r.key, r.left_id, r.right_id, r.first_firing) for r in spark.sql("SELECT * FROM fired_out").collect())
    batch = spark.createDataFrame(pdf[["key", "window_start", "at", "side", "id"]])
    left = batch.where("side = 1").withColumnRenamed("id", "lid").drop("side")
    right = batch.where("side = 0").withColumnRenamed("id", "rid").drop("side")
    want = sorted((r.key, r.lid, r.rid, r.first_firing) for r in count_trigger_pairs(left, right, ["key", "window_start"], "at", "lid", "rid").collect())
    assert got == want and len(want) > 0
