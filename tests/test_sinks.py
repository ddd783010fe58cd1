"""Store writers against a file-backed client and an in-memory Derby database.

Every row built here (names, lines, envelopes, documents) is made up for the tests.
"""

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from riverbed.operators import cdc
from riverbed.operators.delimited import fields_from_spark_schema, parse_delimited
from riverbed.operators.keyvalue import hash_upsert
from riverbed.plans import orders_cdc
from riverbed.sinks import jdbc, stores
from riverbed.sinks.writer import JsonLinesClient, write_partitions

DERBY = "jdbc:derby:memory:riverbed_tests;create=true"
DERBY_PROPS = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def _read_mutations(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(path, encoding="utf-8") as fh:
            out += [json.loads(line) for line in fh]
    return out


class FlakyClient(JsonLinesClient):
    """Fails the first request, to exercise retries."""

    def __init__(self, folder):
        super().__init__(folder)
        self.calls = 0

    def send(self, mutations):
        self.calls += 1
        if self.calls == 1:
            raise ConnectionError("made-up transient failure")
        super().send(mutations)


def test_hash_upserts_replay_to_last_value(spark):
    folder = tempfile.mkdtemp(prefix="riverbed-kv-")
    rows = [(0, 1, "10pv"), (1, 1, "11buy"), (2, 2, "10pv"), (3, 1, "12fav")]
    df = spark.createDataFrame(rows, "seq long, user long, value string").repartition(3)
    muts = stores.hset_mutations(hash_upsert(df, F.lit("h"), F.col("user"), F.col("value"), F.col("seq")))
    write_partitions(muts, lambda: FlakyClient(folder), max_actions=1, backoff_s=0.0)
    write_partitions(muts, lambda: JsonLinesClient(folder))  # a replay
    state = {}
    for m in sorted(_read_mutations(folder), key=lambda m: m["seq"]):
        state[m["field"]] = m["value"]
    assert state == {"1": "12fav", "2": "10pv"}


def test_jdbc_load_by_position(spark):
    envelopes = [
        "db#@#orders#%&" + json.dumps({"columns": [{"name": c, "value": "1" if c == "order_status" else f"{c}-1"} for c in cdc.ORDER_COLUMNS[1:]],
                                       "keys": [{"name": "id", "value": "1"}], "type": "INSERT"}),
        "db#@#order_goods#%&" + json.dumps({"columns": [{"name": "sku", "value": "x"}], "keys": [{"name": "id", "value": "2"}]}),
    ]
    msgs = spark.createDataFrame(list(enumerate(envelopes)), "log_offset long, envelope string")
    good = cdc.well_formed(msgs).where(cdc.status_passes())
    rows = orders_cdc.load_rows(good.select("log_offset", cdc.flatten().alias("value")))
    loadable = rows.where(F.col("n_fields") == 20).drop("n_fields", "log_offset")
    types = ", ".join(f"{c} VARCHAR(256)" for c in cdc.ORDER_COLUMNS)
    jdbc.append_rows(loadable, DERBY, "ORDER_TABLE", DERBY_PROPS, types)
    back = spark.read.format("jdbc").option("url", DERBY).option("dbtable", "ORDER_TABLE").options(**DERBY_PROPS).load()
    got = back.collect()
    assert len(got) == 1 and got[0]["id"] == "1" and got[0]["order_source"] == "order_source-1"
    assert rows.where(F.col("n_fields") != 20).count() == 1
    # The table's own column list types raw lines, skipping its first column.
    schema = jdbc.read_table_columns(spark, DERBY, "ORDER_TABLE", DERBY_PROPS)
    fields = fields_from_spark_schema(schema)
    assert [f for f, _ in fields][:2] == ["store_code", "order_id"] and all(t == "string" for _, t in fields)
    lines = spark.createDataFrame([(0, ",".join(["s"] * 19)), (1, "short")], "log_offset long, line string")
    typed = parse_delimited(lines, fields)
    assert [r.reject for r in typed.orderBy("log_offset").collect()] == [None, "too_few_fields"]


class SlowDict:
    """A made-up store: keys starting with 'slow' take longer than the time limit."""

    def __init__(self, data):
        self.data = data

    def mget(self, keys):
        import time

        if any(k.startswith("slow") for k in keys):
            time.sleep(0.5)
        return [self.data.get(k) for k in keys]

    def close(self):
        pass


def test_lookup_by_client_one_row_per_input_and_timeouts_miss(spark):
    from riverbed.operators.remote_lookup import lookup_by_client

    data = {"a": "1", "b": "2", "slow1": "9"}
    rows = [("a",), ("b",), ("a",), ("c",), (None,), ("slow1",)]
    df = spark.createDataFrame(rows, "k string").repartition(2)
    got = lookup_by_client(df, "k", "v", lambda: SlowDict(data), chunk=1, concurrency=2, timeout_s=0.2).collect()
    assert sorted((r.k or "", r.v or "") for r in got) == sorted([("a", "1"), ("b", "2"), ("a", "1"), ("c", ""), ("", ""), ("slow1", "")])
