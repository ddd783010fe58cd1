"""Queries whose result has no DuckDB SQL, checked by brute force or round trips."""

import datetime as dt
import json
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from riverbed.operators.triggers import count_trigger_pairs
from riverbed.plans import app_logs, behavior_store, triggers, typed_sql
from riverbed.sources.tables import table_path
from tests.compare import duck_connection


def test_json_field_rewrite_changes_only_time_local(spark, odd_root):
    got = {r.log_offset: r.payload for r in app_logs.json_field_rewrite(spark, odd_root).collect()}
    src = spark.read.parquet(table_path(odd_root, "app_logs")).select("log_offset", "payload").distinct().collect()
    expected = {}
    for r in src:
        try:
            obj = json.loads(r.payload, parse_float=lambda s: float(s)) if r.payload is not None else None
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        if "time_local" in obj:
            obj["time_local"] = "ttt"
        expected[r.log_offset] = obj
    assert set(got) == set(expected)
    for k, obj in expected.items():
        assert json.loads(got[k]) == obj


def test_log_lines_to_topic_keeps_every_line_with_fresh_keys(spark, odd_root):
    rows = behavior_store.log_lines_to_topic_job(spark, odd_root).collect()
    lines = [r.line for r in spark.read.parquet(table_path(odd_root, "behavior_msgs")).select("line").collect() if r.line is not None]
    assert Counter(r.value for r in rows) == Counter(lines)
    keys = [r.msg_key for r in rows]
    assert len(set(keys)) == len(keys)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", k) for k in keys)


def _simulate_count_trigger(elements, every):
    """Brute force: per key, walk elements in order and emit all pairs at each firing."""
    out = Counter()
    first = {}
    by_key = {}
    for e in elements:
        by_key.setdefault(e["key"], []).append(e)
    for key, elems in by_key.items():
        elems.sort(key=lambda e: (e["at"], e["side"], e["id"]))
        for n in range(every, len(elems) + 1, every):
            seen = elems[:n]
            firing = n // every
            for l in (e for e in seen if e["side"] == 1):
                for r in (e for e in seen if e["side"] == 0):
                    out[(key, l["id"], r["id"])] += 1
                    first.setdefault((key, l["id"], r["id"]), firing)
    return {k: (first[k], v) for k, v in out.items()}


def test_count_trigger_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    left, right = [], []
    for i in range(60):
        left.append({"key": rnd.choice("abc"), "at": rnd.randint(0, 20), "side": 1, "id": f"l{i:03d}"})
    for i in range(25):
        right.append({"key": rnd.choice("abcd"), "at": rnd.randint(0, 20), "side": 0, "id": f"r{i:03d}"})
    want = _simulate_count_trigger(left + right, 5)
    ldf = spark.createDataFrame(pd.DataFrame(left)).drop("side")
    rdf = spark.createDataFrame(pd.DataFrame(right)).drop("side")
    got = count_trigger_pairs(ldf.withColumnRenamed("id", "lid"), rdf.withColumnRenamed("id", "rid"), ["key"], "at", "lid", "rid", 5)
    got = {(r.key, r.lid, r.rid): (r.first_firing, r.firings) for r in got.collect()}
    assert got == want and len(want) > 0


def test_cogroup_default_function_matches_sql(spark, small_root):
    from tests.compare import assert_same

    assert_same(triggers.cogroup_apply(spark, small_root), duck_connection(small_root), triggers.COGROUP_APPLY_SQL)


def test_count_trigger_on_made_up_tables(spark, tmp_path):
    base = dt.datetime(2026, 3, 2, 10, 0, 0)
    # made up: check-ins of three users, one message delivered twice, and lines that are no check-in
    lines = [(0, 1, "11,oslo"), (1, 2, "12,rome"), (2, 3, "11,oslo"), (3, 7, "11,bergen"), (3, 7, "11,bergen"), (4, 8, "x11,oslo"), (5, 8, "11"), (6, 9, None),
             (7, 9, "11,"), (8, 9, "11,oslo,more"), (9, 9, "99,oslo")]
    msgs = [(off, base + dt.timedelta(seconds=s), line) for off, s, line in lines]
    spark.createDataFrame(msgs, "log_offset long, arrival_ts timestamp, line string").write.parquet(str(tmp_path / "user_msgs.parquet"))
    users = [(1, 11, "ann", "Oslo", base - dt.timedelta(days=1)), (2, 11, "ann", "Bergen", base + dt.timedelta(seconds=4)),
             (3, 12, "bo", None, base - dt.timedelta(days=2)), (4, 13, "cy", "Rome", base - dt.timedelta(days=2))]
    schema = "row_id long, user_id long, user_name string, city string, utime timestamp"
    spark.createDataFrame(users, schema).write.parquet(str(tmp_path / "user_versions.parquet"))
    elements = []
    for off, at, line in {m[0]: m for m in msgs}.values():
        parts = (line or "").split(",")
        if len(parts) >= 2 and parts[0].isdigit():
            elements.append({"key": (at - dt.timedelta(seconds=at.second % 5), int(parts[0])), "at": at, "side": 1, "id": str(off)})
    for start, user in {e["key"] for e in elements}:
        elements += [{"key": (start, user), "at": start, "side": 0, "id": str(u[0])} for u in users if u[1] == user and u[4] <= start]
    want = {(k[0], k[1], int(l), int(r)): v for (k, l, r), v in _simulate_count_trigger(elements, 2).items()}
    fired = triggers.count_trigger(spark, str(tmp_path), every=2).collect()
    assert {(r.window_start, r.user_id, r.log_offset, r.row_id): (r.first_firing, r.firings) for r in fired} == want and len(want) > 3
    joined = triggers.proctime_window_join(spark, str(tmp_path), every=2).collect()
    assert {(r.window_start, r.user_id, r.log_offset, r.row_id) for r in joined} == set(want)


def test_bursts_of_check_ins_fire(spark, small_root):
    assert triggers.proctime_window_join(spark, small_root).count() > 0


def test_sql_over_stream_runs_callers_sql(spark, small_root):
    query = "SELECT behavior, count(*) AS events FROM behavior GROUP BY behavior"
    got = {r.behavior: r.events for r in typed_sql.sql_over_stream(spark, small_root, query).collect()}
    con = duck_connection(small_root)
    want = dict(con.sql("""
        WITH msgs AS (SELECT DISTINCT ON (log_offset) string_split(line, ',') AS p FROM behavior_msgs WHERE line IS NOT NULL)
        SELECT p[4], count(*) FROM msgs WHERE len(p) >= 5
          AND regexp_full_match(p[1], '-?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
          AND regexp_full_match(p[2], '-?[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
          AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
          AND regexp_full_match(p[5], '-?[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL
        GROUP BY 1""").fetchall())
    assert got == want
