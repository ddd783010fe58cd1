"""Each streaming job, run over the stored topics replayed as files, lands the batch result.

Rows are the given tables; the only invented rows are noted where they are built.
"""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from riverbed.plans import app_logs, behavior_store, clickstream, orders_cdc, stations, text_jobs, typed_sql
from riverbed.sinks.files import publish_to_files
from riverbed.sinks.writer import JsonLinesClient
from riverbed.sources.tables import table_path
from riverbed.streaming import jobs, stores
from riverbed.streaming.sources import BEHAVIOR_MSGS_SCHEMA, CDC_MSGS_SCHEMA, PAYLOAD_MSGS_SCHEMA, PERSON_MSGS_SCHEMA, topic_files

DERBY = "jdbc:derby:memory:riverbed_stream_tests;create=true"
DERBY_PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _stage(spark, root, name):
    folder = tempfile.mkdtemp(prefix="riverbed-test-")
    df = spark.read.parquet(table_path(root, name)).withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp"))
    df.write.parquet(os.path.join(folder, "src", "part1"))
    return folder, os.path.join(folder, "src", "*")


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _mutations(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh]
    return out


def test_cdc_etl_stream(spark, small_root):
    work, src = _stage(spark, small_root, "order_cdc_msgs")
    q = jobs.start_cdc_etl(topic_files(spark, src, CDC_MSGS_SCHEMA), f"{work}/ck1", publish_to_files(f"{work}/out"), f"{work}/bad")
    q.awaitTermination(600)
    assert _rows(spark.read.parquet(f"{work}/out").select("log_offset", "value")) == _rows(orders_cdc.cdc_order_etl_job(spark, small_root))
    assert spark.read.parquet(f"{work}/bad").count() > 0


def test_cdc_load_stream(spark, small_root):
    work, src = _stage(spark, small_root, "order_cdc_msgs")
    q = stores.start_cdc_load(topic_files(spark, src, CDC_MSGS_SCHEMA), f"{work}/ck2", DERBY, "ORDERS_LOADED", f"{work}/bad2", DERBY_PROPS)
    q.awaitTermination(600)
    loaded = spark.read.format("jdbc").option("url", DERBY).option("dbtable", "ORDERS_LOADED").options(**DERBY_PROPS).load()
    want = orders_cdc.cdc_order_load_job(spark, small_root).drop("log_offset")
    assert _rows(loaded) == _rows(want)


def test_parquet_ingest_streams(spark, small_root):
    work, src = _stage(spark, small_root, "station_msgs")
    for q in jobs.start_station_parquet(topic_files(spark, src, PAYLOAD_MSGS_SCHEMA), f"{work}/ck", f"{work}/out", f"{work}/bad"):
        q.awaitTermination(600)
    got = spark.read.parquet(f"{work}/out")
    want = stations.station_to_parquet_job(spark, small_root)
    assert _rows(got, want.columns) == _rows(want)
    work, src = _stage(spark, small_root, "behavior_msgs")
    for q in jobs.start_behavior_ingest(topic_files(spark, src, BEHAVIOR_MSGS_SCHEMA), f"{work}/ck", f"{work}/out", f"{work}/bad"):
        q.awaitTermination(600)
    got = spark.read.parquet(f"{work}/out")
    want = clickstream.behavior_ingest_job(spark, small_root)
    assert _rows(got, want.columns) == _rows(want)
    reasons = {r.reason for r in spark.read.parquet(f"{work}/bad").select("reason").distinct().collect()}
    assert reasons <= {"null_line", "too_few_fields", "bad_number", "time_out_of_range"} and reasons


def test_side_output_stream(spark, small_root):
    work, src = _stage(spark, small_root, "person_msgs")
    stream = jobs.once_per_offset_stream(topic_files(spark, src, PERSON_MSGS_SCHEMA))
    q = stores.start_side_output_words(stream, f"{work}/ck", f"{work}/main", f"{work}/side")
    q.awaitTermination(600)
    batch = text_jobs.side_output_words_job(spark, small_root)
    assert _rows(spark.read.parquet(f"{work}/main"), ["log_offset", "pos", "token"]) == _rows(batch.where("route = 'main'").select("log_offset", "pos", "token"))
    side = sorted(r.value for r in spark.read.text(f"{work}/side").collect())
    assert side == sorted("rejected: " + r.token for r in batch.where("route = 'rejected'").collect())


def test_routed_index_and_document_upserts(spark, small_root):
    work, src = _stage(spark, small_root, "app_logs")
    from riverbed.operators.station import with_payload

    recs = with_payload(jobs.once_per_offset_stream(topic_files(spark, src, PAYLOAD_MSGS_SCHEMA)))
    q = stores.start_routed_index(recs, f"{work}/ck", lambda: JsonLinesClient(f"{work}/idx"), f"{work}/unrouted")
    q.awaitTermination(600)
    got = sorted((m["index"], m["body"]) for m in _mutations(f"{work}/idx"))
    want = sorted((r["index"], r["body"]) for r in app_logs.app_log_route_index_job(spark, small_root).collect())
    assert got == want
    unrouted = spark.read.parquet(f"{work}/unrouted").count()
    assert unrouted > 0 and unrouted + len(got) == spark.read.parquet(table_path(small_root, "app_logs")).select("log_offset").distinct().count()
    work, src = _stage(spark, small_root, "behavior_msgs")
    lines = jobs.once_per_offset_stream(topic_files(spark, src, BEHAVIOR_MSGS_SCHEMA))
    from riverbed.operators.delimited import fields_from_table_columns, parse_delimited

    typed = parse_delimited(lines, fields_from_table_columns(typed_sql.BEHAVIOR_TABLE_COLUMNS)).where("reject IS NULL")
    counts = typed.groupBy("categoryId").agg(F.count("itemId").alias("n"))
    q = stores.start_document_upserts(counts, f"{work}/ck2", "categories", ["categoryId"], lambda: JsonLinesClient(f"{work}/docs"))
    q.awaitTermination(600)
    docs = {}
    for m in _mutations(f"{work}/docs"):
        docs[json.loads(m["body"])["categoryId"]] = json.loads(m["body"])["n"]
    assert docs == {r.category_id: r.n for r in typed_sql.sql_stream_to_index_job(spark, small_root).collect()}


def test_user_last_behavior_stream(spark, small_root):
    work, src = _stage(spark, small_root, "behavior_msgs")
    out = f"{work}/kv"

    def write(upserts):
        from riverbed.sinks import stores as sink_stores
        from riverbed.sinks.writer import write_partitions

        write_partitions(sink_stores.hset_mutations(upserts), lambda: JsonLinesClient(out))

    q = jobs.start_user_last_behavior(topic_files(spark, src, BEHAVIOR_MSGS_SCHEMA, max_files_per_trigger=1), f"{work}/ck", write)
    q.awaitTermination(600)
    state = {}
    for m in _mutations(out):
        if m["field"] not in state or state[m["field"]][0] < m["seq"]:
            state[m["field"]] = (m["seq"], m["value"])
    got = {int(k): v for k, (_, v) in state.items()}
    assert got == {r.user_id: r.value for r in behavior_store.user_last_behavior_kv_job(spark, small_root).collect()}


def test_processing_time_word_counts_stream(spark, small_root):
    work, src = _stage(spark, small_root, "behavior_msgs")
    import datetime as dt

    # made up: one far-future line that moves the arrival watermark past every real window
    spark.createDataFrame([(10**12, 0, dt.datetime(2100, 1, 1), "zz")], BEHAVIOR_MSGS_SCHEMA).write.parquet(f"{work}/src/part2")
    counts = jobs.word_counts_stream(topic_files(spark, src, BEHAVIOR_MSGS_SCHEMA, max_files_per_trigger=1))
    q = counts.writeStream.format("memory").queryName("word_counts_out").option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start()
    q.awaitTermination(600)
    got = _rows(spark.sql("SELECT * FROM word_counts_out WHERE word <> 'zz'"))
    assert got == _rows(text_jobs.tumbling_word_count(spark, small_root))


def test_polling_stream_reemits_the_table_and_survives_failed_polls(spark, small_root):
    import time

    work = tempfile.mkdtemp(prefix="riverbed-test-")
    from riverbed.plans.polls import user_table_line

    calls = {"n": 0}

    def load():
        calls["n"] += 1
        if calls["n"] == 2:
            raise ConnectionError("made-up failed poll")
        return user_table_line(spark.read.parquet(table_path(small_root, "user_versions")))

    def body(snapshot, poll):
        snapshot.withColumn("poll", F.lit(poll)).write.mode("overwrite").parquet(f"{work}/polls/poll={poll}")

    q = jobs.start_polling(spark, load, body, f"{work}/ck", every="1 second")
    deadline = time.time() + 120
    while time.time() < deadline and len(glob.glob(f"{work}/polls/poll=*/_SUCCESS")) < 3:
        time.sleep(1)
    q.stop()
    polls = spark.read.parquet(f"{work}/polls")
    n_rows = spark.read.parquet(table_path(small_root, "user_versions")).count()
    per_poll = {r.poll: r["count"] for r in polls.groupBy("poll").count().collect()}
    assert len(per_poll) >= 3 and set(per_poll.values()) == {n_rows}


def test_running_counts_stream_update_mode(spark, small_root):
    work, src = _stage(spark, small_root, "person_msgs")
    from riverbed.operators.people import parse_profiles

    msgs = jobs.once_per_offset_stream(topic_files(spark, src, PERSON_MSGS_SCHEMA))
    sums = jobs.running_aggregate(parse_profiles(msgs.where("topic = 'profiles'")), "name", "age", "sum")
    q = sums.writeStream.outputMode("update").format("memory").queryName("age_sums").option("checkpointLocation", f"{work}/ck").trigger(
        availableNow=True
    ).start()
    q.awaitTermination(600)
    got = {r.name: r.age_sum for r in spark.sql("SELECT name, last(age_sum) AS age_sum FROM age_sums GROUP BY name").collect()}
    assert got == {r.name: r.age_sum for r in typed_sql.running_sum(spark, small_root).collect()}


def test_sql_over_a_typed_stream_into_documents(spark, small_root):
    from riverbed.operators.delimited import fields_from_table_columns

    work, src = _stage(spark, small_root, "behavior_msgs")
    stream = jobs.once_per_offset_stream(topic_files(spark, src, BEHAVIOR_MSGS_SCHEMA)).select("log_offset", "line")
    fields = fields_from_table_columns(typed_sql.BEHAVIOR_TABLE_COLUMNS)
    for q in stores.start_sql_to_index(stream, fields, "behavior_stream", typed_sql.CATEGORY_COUNT_QUERY.replace("FROM behavior", "FROM behavior_stream"),
                                       f"{work}/ck", f"{work}/bad", "categories", ["categoryId"], lambda: JsonLinesClient(f"{work}/docs")):
        q.awaitTermination(600)
    final = {}
    for m in _mutations(f"{work}/docs"):
        body = json.loads(m["body"])
        final[body["categoryId"]] = max(final.get(body["categoryId"], 0), body["n"])
    assert final == {r.category_id: r.n for r in typed_sql.sql_stream_to_index_job(spark, small_root).collect()}
    assert spark.read.parquet(f"{work}/bad").count() > 0
