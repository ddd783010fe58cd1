"""A caller's aggregate and timer function on tables and streams. All rows are made up for the tests."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pandas as pd
import pytest

from riverbed.operators import aggregates
from riverbed.operators.aggregates import RatioOfSums, aggregate_by, aggregate_stream
from riverbed.operators.triggers import cogroup_apply
from riverbed.streaming.timers import at_window_end

SCHEMA = "k string, fee decimal(38,10), energy decimal(38,10)"


class Longest:
    """Another mergeable aggregate: how many rows a group has, and its longest key text."""

    state, result = "rows long, longest string", "string"

    def add(self, rows):
        return len(rows), max(rows["k"].fillna(""), key=len)

    def merge(self, a, b):
        return a[0] + b[0], max(a[1], b[1], key=len)

    def finish(self, state):
        return f"{state[0]} {state[1]}"


def _charges():
    rng = random.Random(2)
    rows = [(rng.choice(["hot", "hot", "b", None]), Decimal(rng.randrange(10**9)) / 10**4, Decimal(rng.randrange(10**6)) / 10**3) for _ in range(400)]
    return rows + [("zero", Decimal(1), Decimal(0))]


def _plain(rows):
    groups = {}
    for k, fee, energy in rows:
        a, b, n = groups.get(k, (0, 0, 0))
        groups[k] = a + fee, b + energy, n + 1
    return {k: (float(a) / float(b) if b else None, f"{n} {k or ''}") for k, (a, b, n) in groups.items()}


@pytest.mark.parametrize("parts,tasks", [(64, 7), (1, 1)])
def test_the_result_does_not_depend_on_how_rows_are_split(spark, monkeypatch, parts, tasks):
    monkeypatch.setattr(aggregates, "PARTS", parts)
    rows = _charges()
    df = spark.createDataFrame(rows, SCHEMA).repartition(tasks)
    for i, aggregate in enumerate((RatioOfSums("fee", "energy"), Longest())):
        assert dict(map(tuple, aggregate_by(df, ["k"], aggregate, "v").collect())) == {k: v[i] for k, v in _plain(rows).items()}
    assert aggregate_by(df.where("false"), ["k"], Longest(), "v").count() == 0


def test_one_definition_serves_streams_after_a_restart(spark):
    work, latest, rows = tempfile.mkdtemp(prefix="riverbed-test-"), {}, _charges()
    for part in (rows[:150], rows[150:]):
        spark.createDataFrame(part, SCHEMA).coalesce(2).write.mode("append").parquet(f"{work}/src")
        stream = aggregate_stream(spark.readStream.schema(SCHEMA).parquet(f"{work}/src"), ["k"], RatioOfSums("fee", "energy"), "v")
        writer = stream.writeStream.outputMode("update").option("checkpointLocation", f"{work}/ck").trigger(availableNow=True)
        writer.foreachBatch(lambda batch, _: latest.update(map(tuple, batch.collect()))).start().awaitTermination(300)
    assert latest == {k: v[0] for k, v in _plain(rows).items()}


def test_a_timer_hands_each_window_over_once(spark):
    work = tempfile.mkdtemp(prefix="riverbed-test-")
    start, schema = dt.datetime(2026, 3, 2), "k string, n long, t timestamp"
    first = [("a", 1, 5), ("a", 2, 59), ("a", 3, 60), (None, 4, 1), ("b", None, 30)]
    later = [("a", 5, 10), ("b", 6, 70), ("close", 7, 4000)]
    last = [("a", 8, 11), ("close", 9, 9000)]  # the first of them comes after its window is over

    def listed(key, rows):
        return pd.DataFrame({"k": [key[0]], "since": [key[1]], "found": [",".join(sorted(str(n) for n in rows["n"].astype("Int64")))]})

    for part in (first, later, last):
        spark.createDataFrame([(k, n, start + dt.timedelta(seconds=s)) for k, n, s in part], schema).coalesce(1).write.mode("append").parquet(f"{work}/src")
        stream = at_window_end(spark.readStream.schema(schema).parquet(f"{work}/src"), ["k"], "t", "1 minute", listed, "k string, since timestamp, found string", "10 minutes")
        stream.writeStream.format("parquet").option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start(f"{work}/out").awaitTermination(300)
    got = {(r.k, (r.since - start).seconds): r.found for r in spark.read.parquet(f"{work}/out").collect()}
    assert spark.read.parquet(f"{work}/out").count() == len(got)
    assert got == {("a", 0): "1,2,5", ("a", 60): "3", (None, 0): "4", ("b", 0): "<NA>", ("b", 60): "6", ("close", 3960): "7"}


def _calls(df):
    """The plan's lines that call a pandas function for each group, with what they group by."""
    plan = df._jdf.queryExecution().analyzed().toString()
    return [line for line in plan.splitlines() if "FlatMap" in line]


def test_small_groups_of_both_sides_share_a_call(spark):
    left = [(k, i) for i, k in enumerate([None, "a", "a", "b"] + [f"k{n}" for n in range(300)])]
    right = [(k, i) for i, k in enumerate([None, None, "a", "c"] + [f"k{n}" for n in range(100, 400)])]

    def rows(a, b):
        return [((a if len(a) else b)["k"].iat[0], sorted(a["n"].tolist()), sorted(b["n"].tolist()))]

    def frame(a, b):
        return pd.DataFrame(rows(a, b), columns=["k", "a", "b"])

    want = {}
    for side, part in enumerate((left, right)):
        for k, n in part:
            want.setdefault(k, ([], []))[side].append(n)
    for function in (rows, frame):
        found = cogroup_apply(spark.createDataFrame(left, "k string, n long"), spark.createDataFrame(right, "k string, n long"), ["k"], function, "k string, a array<long>, b array<long>")
        assert all("_bucket" in line for line in _calls(found)) and _calls(found)
        assert {r.k: (r.a, r.b) for r in found.collect()} == want


def test_small_groups_merge_in_one_call(spark):
    found = aggregate_by(spark.createDataFrame(_charges(), SCHEMA), ["k"], Longest(), "v")
    assert len(_calls(found)) == 2 and all("_bucket" in line for line in _calls(found))
