"""Streams that meet changing tables: reloads, version histories, moving totals and deliveries.

Every row built here (users, cities, orders) is made up for the tests.
"""

import datetime as dt
import json
import random
import tempfile

from pyspark.sql import functions as F

from riverbed.operators import joins
from riverbed.plans import app_logs, orders_cdc
from riverbed.sinks.writer import JsonLinesClient
from riverbed.sources.tables import read_table
from riverbed.streaming import order_board, stores
from riverbed.streaming.reloading import ReloadedTable
from riverbed.streaming.sources import CDC_MSGS_SCHEMA, PAYLOAD_MSGS_SCHEMA, topic_files
from riverbed.streaming.temporal import temporal_join_stream

DAY = 86400


def _at(second):
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=second)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _add_files(spark, root, name, folder, parts, part):
    """One part of a stored topic, plus some messages of the part before, delivered again."""
    msgs = spark.read.parquet(f"{root}/{name}.parquet").withColumn("arrival_ts", F.col("arrival_ts").cast("timestamp"))
    again = (F.pmod("log_offset", F.lit(parts)) == part - 1) & (F.pmod("log_offset", F.lit(7)) == 0)
    msgs.where((F.pmod("log_offset", F.lit(parts)) == part) | again).coalesce(1).write.mode("append").parquet(folder)


def test_a_reload_replaces_the_table_whole_and_a_replay_sees_the_old_one(spark):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    source = {"rows": [("1", "Rome"), ("2", None)]}

    def table():
        return ReloadedTable(spark, work, lambda at: spark.createDataFrame(source["rows"], "user_id string, city string"), every_s=300)

    first = spark.createDataFrame([(0, _at(10), "1"), (1, _at(299), "2"), (2, _at(20), "9"), (3, None, "1"), (4, _at(30), None)], "log_offset long, t timestamp, user_id string")
    second = spark.createDataFrame([(5, _at(299), "1"), (6, _at(300), "1"), (7, _at(301), "3")], first.schema)
    users = table()
    before = _rows(users.enrich(first, "t", "user_id", ["city"]).select("log_offset", "city"))
    assert before == sorted([(0, "Rome"), (1, None), (2, None), (3, None), (4, None)], key=repr)
    source["rows"] = [("3", "Oslo")]
    assert _rows(users.enrich(second, "t", "user_id", ["city"]).select("log_offset", "city")) == sorted([(5, "Rome"), (6, None), (7, "Oslo")], key=repr)
    # The same batch again, after a restart and with other rows in the source.
    assert _rows(table().enrich(first, "t", "user_id", ["city"]).select("log_offset", "city")) == before


def test_error_monitor_stream_equals_batch(spark, odd_root):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    versions = read_table(spark, odd_root, "user_versions", ["user_id", "row_id", "city", "utime"])

    def load(at):
        users = joins.snapshot_at(versions, "user_id", "utime", "row_id", at, ["user_id", "city"])
        return users.withColumn("user_id", F.col("user_id").cast("string"))

    for part in range(2):  # stopped after the first part
        _add_files(spark, odd_root, "app_logs", f"{work}/src", 2, part)
        users = ReloadedTable(spark, f"{work}/users", load, every_s=DAY)
        stores.start_app_error_monitor(topic_files(spark, f"{work}/src", PAYLOAD_MSGS_SCHEMA), users, f"{work}/ck", f"{work}/errors").awaitTermination(600)
    got = app_logs.errors_by_city(spark.read.parquet(f"{work}/errors").drop("batch"))
    want = _rows(app_logs.app_error_monitor_job(spark, odd_root, reload_s=DAY))
    assert _rows(got.select("hour_start", "city", "errors", "users")) == want and want


def test_temporal_join_of_two_streams_equals_batch(spark):
    work, rng = tempfile.mkdtemp(prefix="riverbed-test-"), random.Random(1)
    # "hot" has most events; versions often share a time
    events = [(i, rng.choice(["hot", "hot", "a", "b", "nobody", None]), _at(rng.randrange(3600))) for i in range(300)]
    versions = [(i, rng.choice(["hot", "a", "b"]), rng.choice(["x", "y", None]), _at(60 * rng.randrange(60))) for i in range(60)]
    event_schema, version_schema = "event_id long, user string, t timestamp", "version_id long, user string, city string, since timestamp"

    def run():
        stream = temporal_join_stream(
            topic_files(spark, f"{work}/events", event_schema, 1), topic_files(spark, f"{work}/versions", version_schema, 1), "user", "t", "since", "version_id", "2 hours", shards=3
        )
        stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start(f"{work}/out").awaitTermination(600)

    def add(part):
        spark.createDataFrame(events[part::3], event_schema).coalesce(1).write.mode("append").parquet(f"{work}/events")
        spark.createDataFrame(versions[2 - part :: 3], version_schema).coalesce(1).write.mode("append").parquet(f"{work}/versions")

    add(0), add(1)
    run()
    assert spark.read.schema("event_id long").parquet(f"{work}/out").count() == 0  # earlier versions can still come
    add(2)
    for name, row, schema in (("events", (999, "closing", _at(10 * DAY)), event_schema), ("versions", (999, "closing", "z", _at(10 * DAY)), version_schema)):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{work}/{name}")
    run()
    intervals = joins.validity_intervals(spark.createDataFrame(versions, version_schema), "user", "since", "version_id", ["version_id", "city"])
    want = joins.as_of_join(spark.createDataFrame(events, event_schema), intervals, "user", "t").select("event_id", "version_id", "city")
    assert _rows(spark.read.parquet(f"{work}/out").select("event_id", "version_id", "city")) == _rows(want)


def test_order_board_stream_equals_batch_after_restart_and_redelivery(spark, odd_root):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    for part in range(3):
        _add_files(spark, odd_root, "order_cdc_msgs", f"{work}/src", 3, part)
        for query in order_board.start_order_board(topic_files(spark, f"{work}/src", CDC_MSGS_SCHEMA), f"{work}/ck", f"{work}/board", f"{work}/bad"):
            query.awaitTermination(600)
    want = _rows(orders_cdc.store_order_board_job(spark, odd_root))
    assert _rows(order_board.read_order_board(spark, f"{work}/board")) == want and want
    malformed = orders_cdc.change_records(spark, odd_root).where("malformed IS NOT NULL")
    assert _rows(spark.read.parquet(f"{work}/bad").select("log_offset").distinct()) == _rows(malformed.select("log_offset"))


def _change(kind, status, pay="10"):
    columns = [{"name": "store_code", "value": "s"}, {"name": "order_status", "value": status}, {"name": "pay_price", "value": pay}]
    return "db#@#orders#%&" + json.dumps({"columns": columns, "keys": [{"name": "id", "value": "1"}], "type": kind})


def test_order_board_moves_an_order_and_removes_empty_groups(spark):
    work, boards = tempfile.mkdtemp(prefix="riverbed-test-"), []
    batches = [[(1, _change("INSERT", "0"))], [(3, _change("UPDATE", None, "x")), (2, _change("UPDATE", "1"))], [(2, _change("UPDATE", "1"))], [(4, _change("DELETE", None))]]
    for batch in batches:
        spark.createDataFrame([(o, _at(o), e) for o, e in batch], CDC_MSGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/src")
        for query in order_board.start_order_board(topic_files(spark, f"{work}/src", CDC_MSGS_SCHEMA), f"{work}/ck", f"{work}/board", f"{work}/bad"):
            query.awaitTermination(600)
        boards.append(_rows(order_board.read_order_board(spark, f"{work}/board")))
    assert boards == [[("s", "0", 1, 10)], [("s", None, 1, None)], [("s", None, 1, None)], []]


def test_event_delivery_keeps_earlier_deliveries_and_counts_each_message_once(spark, odd_root):
    work, reports = tempfile.mkdtemp(prefix="riverbed-test-"), {}
    for part in range(2):
        _add_files(spark, odd_root, "app_logs", f"{work}/src", 2, part)
        stream = topic_files(spark, f"{work}/src", PAYLOAD_MSGS_SCHEMA)
        stores.start_app_event_delivery(stream, f"{work}/ck", f"{work}/store", reports.__setitem__).awaitTermination(600)
    stored = spark.read.parquet(f"{work}/store")
    want = _rows(app_logs.app_event_cube_job(spark, odd_root))
    assert _rows(app_logs.app_event_cube(stored)) == want and want
    assert len(reports) == 2 and sum(r["sent"] for r in reports.values()) == stored.count()


def test_two_deliveries_of_station_events_keep_both(spark):
    out = tempfile.mkdtemp(prefix="riverbed-test-")
    schema = "outcome string, time_bucket string, payload string"
    for batch_id, payload in ((0, "a"), (1, "b"), (1, "b")):  # the second one is replayed
        counts = stores.deliver_events(spark.createDataFrame([("sent", "2026-03-02 00", payload), ("failed", None, "?")], schema), out, batch_id)
        assert counts == {"sent": 1, "dropped": 0, "failed": 1}
    assert _rows(spark.read.text(out).select("value")) == [("a",), ("b",)]


def test_equal_offsets_of_two_partitions_are_two_documents(spark):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    schema = "log_partition int, log_offset long, payload string"
    spark.createDataFrame([(0, 5, '{"log_type": "a"}'), (1, 5, '{"log_type": "a"}')], schema).write.parquet(f"{work}/src")
    from riverbed.functions.json import parse_json_object

    records = topic_files(spark, f"{work}/src", schema).withColumn("_obj", parse_json_object(F.col("payload")))
    stores.start_routed_index(records, f"{work}/ck", lambda: JsonLinesClient(f"{work}/index"), f"{work}/bad").awaitTermination(600)
    assert sorted(r.id for r in spark.read.json(f"{work}/index").collect()) == ["0-5", "1-5"]
