"""Plain sources and the polled key-value hash.

Every row built here (names, lines, envelopes, documents) is made up for the tests.
"""

import json
import os
import tempfile

from riverbed.sources import files, kv_poll


def test_plain_sources(spark):
    folder = tempfile.mkdtemp(prefix="riverbed-src-")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("1,2\n\nx\n")
    assert [r.line for r in files.text_scan(spark, folder).collect()] == ["1,2", "", "x"]
    assert [r.value for r in files.sequence_source(spark, 1, 20).collect()] == list(range(1, 21))
    rates = files.collection_source(spark, [("Euro", 114)], "currency string, rate long")
    assert rates.first().rate == 114


def test_kv_poll_source_batch_and_stream(spark):
    folder = tempfile.mkdtemp(prefix="riverbed-kv-")
    path = os.path.join(folder, "hash.json")
    entries = {str(i): f"name,{i} é" for i in range(50)}  # made-up item names with commas and Unicode
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(entries, fh)
    kv_poll.register(spark)
    batch = spark.read.format("kv_poll").option("path", path).load()
    assert {r.field: r.value for r in batch.collect()} == entries
    stream = spark.readStream.format("kv_poll").option("path", path).option("shards", "3").load()
    q = stream.writeStream.format("memory").queryName("kv_polls").option("checkpointLocation", os.path.join(folder, "ck")).start()
    import time

    deadline = time.time() + 120
    while time.time() < deadline and spark.sql("SELECT count(DISTINCT poll) FROM kv_polls").first()[0] < 3:
        time.sleep(1)
    q.stop()
    rows = spark.sql("SELECT poll, field, value FROM kv_polls").collect()
    polls = {}
    for r in rows:
        polls.setdefault(r.poll, {})[r.field] = r.value
    assert len(polls) >= 3
    assert all(p == entries for p in polls.values())
    assert len(rows) == 50 * len(polls)
