"""Old messages that arrive again, and replayed micro-batches, change nothing (invented messages)."""

import glob
import json

from pyspark.sql import functions as F

from riverbed.operators.documents import fold_documents, upsert_delete_actions
from riverbed.sinks.files import as_messages, kafka_sink_options
from riverbed.sinks.writer import JsonLinesClient
from riverbed.streaming import stores
from riverbed.streaming.keyed_table import KeyedTable

CHANGE = "id string, v string, at long, _deleted boolean"


def _stream(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    return spark.readStream.schema(schema).parquet(f"{folder}/in")


def _sent(folder):
    return [json.loads(line) for path in glob.glob(f"{folder}/*.jsonl") for line in open(path, encoding="utf-8")]


def test_the_newest_change_of_a_key_decides(spark, tmp_path):
    def table():
        return KeyedTable(spark, str(tmp_path / "t"), "id", "at", fold_every=3)

    def rows():
        return sorted(tuple(r) for r in table().read().collect())

    inserts = spark.createDataFrame([("1", "a", 1, False), ("2", "b", 2, False), ("3", "c", 3, False)], CHANGE)
    later = spark.createDataFrame([("2", "B", 4, False), ("3", None, 5, True)], CHANGE)
    first = table()
    first.add(inserts)
    first.add(later)
    want = [("1", "a", 1), ("2", "B", 4)]
    assert rows() == want
    first.add(inserts)  # every insert again: neither the update nor the removal is undone; this folds the log
    assert first.generation == 1 and rows() == want
    restarted = table()
    restarted.add(later)
    restarted.add(inserts)
    assert restarted.generation == 1 and rows() == want


def test_a_fold_that_broke_off_is_repeated(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", "at")
    table.add(spark.createDataFrame([("1", "a", 1, False)], CHANGE))
    table._newest_changes().write.parquet(f"{table.path}/changes-000001")  # rows written, number not recorded
    again = KeyedTable(spark, table.path, "id", "at")
    again.add(spark.createDataFrame([("1", "b", 2, False)], CHANGE))
    again.fold()
    assert [tuple(r) for r in KeyedTable(spark, table.path, "id", "at").read().collect()] == [("1", "b", 2)]


def test_a_changed_result_replaces_its_document(spark, tmp_path):
    for rows in ([(7,), (8,)], [(7,)]):
        counts = _stream(spark, tmp_path, rows, "category long").groupBy("category").count()
        stores.start_document_upserts(counts, str(tmp_path / "ck"), "c", ["category"], lambda: JsonLinesClient(str(tmp_path / "docs"))).awaitTermination()
    sent = _sent(tmp_path / "docs")
    bodies = [json.loads(m["body"]) for m in sent]
    assert sorted((b["category"], b["count"]) for b in bodies) == [(7, 1), (7, 2), (8, 1)]
    assert len({m["id"] for m in sent}) == 2


def test_document_actions_and_cells_carry_their_order(spark, tmp_path):
    schema = "doc_id string, seq long, is_delete boolean, a string"
    rows = spark.createDataFrame([("d", 1, False, "x"), ("d", 4, True, None), ("e", 2, False, "y"), ("f", 5, True, None), ("f", 6, False, None)], schema)
    actions = upsert_delete_actions(fold_documents(rows, "doc_id", "seq", F.col("is_delete"), ["a"]), "doc_id", ["a"], write="update")
    assert sorted((r.doc_id, r.op, r.seq) for r in actions.collect()) == [("d", "delete", 4), ("e", "update", 2), ("f", "delete", 5), ("f", "update", 6)]
    events = "log_offset long, user_id long, behavior string, ts timestamp"
    at = spark.sql("SELECT timestamp_seconds(1772452800)").first()[0]
    for batch in ([(9, 1, "buy", at)], [(3, 1, "pv", at)]):
        stores.start_wide_column_puts(_stream(spark, tmp_path, batch, events), str(tmp_path / "ck"), "t", lambda: JsonLinesClient(str(tmp_path / "cells"))).awaitTermination()
    cells = [(m["version"], m["value"]) for m in _sent(tmp_path / "cells") if m["qualifier"] == "behavior"]
    assert max(cells) == (9, "buy") and len(cells) == 2


def test_topic_messages(spark):
    assert kafka_sink_options("host:9092", "orders") == {"kafka.bootstrap.servers": "host:9092", "topic": "orders", "kafka.compression.type": "lz4"}
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "log_offset long, value string")
    assert as_messages(rows, keyed=False).columns == ["value"]
    assert len({r.key for r in as_messages(rows).collect()}) == 2
