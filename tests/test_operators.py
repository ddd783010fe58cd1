"""Small, hand-built cases for the operators, including odd rows.

Every row built here (names, lines, envelopes, documents) is made up for the tests.
"""

import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from riverbed.functions.hashing import row_fingerprint, salted_md5
from riverbed.functions.text import WHITESPACE, java_split
from riverbed.operators import behavior as bh
from riverbed.operators import cdc, joins
from riverbed.operators.changelog import fold_changelog, retract_changelog
from riverbed.operators.documents import merge_with_deletes, upsert_delete_actions
from riverbed.operators.keyvalue import hash_upsert
from riverbed.operators.lateness import label_lateness, sum_with_lateness
from riverbed.operators.people import parse_profiles, parse_visits
from riverbed.operators.ranking import leaderboard_report, top_n
from riverbed.operators.windows import sliding_count, sliding_count_by_panes
from riverbed.operators.words import split_side_output, tokenize

# Made-up behaviour lines: user, item, category, behaviour, epoch seconds.
BEHAVIOR = ["1,10,7,pv,3600", "2,10,7,pv,3660", "1,11,7,pv,3720", "1,11,7,buy,3780", "3,12,8,pv,3900"]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "log_offset long, line string")


def test_unique_visitors_and_last_behaviour(spark):
    events = bh.parse_behavior_log(lines_df(spark, BEHAVIOR))
    uv = {r.behavior: r.uv for r in events.groupBy("behavior").agg(F.count_distinct("user_id").alias("uv")).collect()}
    assert uv == {"pv": 3, "buy": 1}
    last = hash_upsert(events, F.lit("h"), F.col("user_id"), F.concat(F.col("item_id").cast("string"), "behavior"), F.col("log_offset"))
    assert {r.field: r.value for r in last.collect()} == {1: "11buy", 2: "10pv", 3: "12pv"}


def test_hot_items_ranks_and_ties(spark):
    views = bh.parse_behavior_log(lines_df(spark, BEHAVIOR)).where("behavior = 'pv'")
    ranked = top_n(sliding_count(views, "ts", "60 minutes", "5 minutes", ["item_id"]), "window_end_ms", "view_count", "item_id", 3)
    by_end = {}
    for r in ranked.collect():
        by_end.setdefault(r.window_end_ms, []).append((r.rnk, r.item_id, r.view_count))
    assert sorted(by_end[3900 * 1000]) == [(1, 10, 2), (2, 11, 1)]
    assert sorted(by_end[4200 * 1000]) == [(1, 10, 2), (2, 11, 1), (3, 12, 1)]
    report = {r.window_end_ms: r.report for r in leaderboard_report(ranked).collect()}[3900 * 1000]
    assert report == (
        "=" * 36 + "\ntime: 1970-01-01 01:04:59.999\nNo0: item=10 views=2\nNo1: item=11 views=1\n" + "=" * 36 + "\n"
    )


def test_counting_by_panes_equals_counting_by_windows(spark):
    # Times on both sides of pane and window borders, before 1970, repeated, far apart and missing; items missing too.
    times = [0, 0, 299, 300, 3599, 3600, 3900, 7199, 7200, 90000, -1, -301, None]
    rows = [(item, item and item % 2, t) for item in (1, 2, None) for t in times[item or 0:]] + [(1, 1, 600)] * 50
    views = spark.createDataFrame(rows, "item long, category long, s long").withColumn("ts", F.timestamp_seconds("s"))
    for keys in (["item"], ["item", "category"], []):
        got = sliding_count_by_panes(views, "ts", 3600, 300, keys)
        want = sliding_count(views, "ts", "3600 seconds", "300 seconds", keys)
        assert got.columns == want.columns and got.dtypes == want.dtypes
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_counts_limited_to_the_best_give_the_same_ranking(spark):
    # Items share panes, counts and stretches of windows, so that ties decide; one item is missing.
    rows = [(item or None, 300 * (pane * (item % 4 + 1) % 31) + item) for item in range(12) for pane in range(9)]
    views = spark.createDataFrame(rows, "item long, s long").withColumn("ts", F.timestamp_seconds("s"))
    for n in (0, 1, 3):
        want = top_n(sliding_count(views, "ts", "3600 seconds", "300 seconds", ["item"]), "window_end_ms", "view_count", "item", n)
        counts = sliding_count_by_panes(views, "ts", 3600, 300, ["item"], top=n)
        got = top_n(counts, "window_end_ms", "view_count", "item", n)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert counts.count() < sliding_count_by_panes(views, "ts", 3600, 300, ["item"]).count()


def test_rejection_reasons_in_order(spark):
    # Made-up broken lines of every kind.
    lines = [None, "1,2,3", "u1,2,3,pv,5", "1,2,3,pv,1.77e9", "1,2,3,pv,NaN", "1,2,3,pv,", "1,2,3,pv,100000000000",
             "1,2,3, pv,5", "1,2,3,PV,5,extra", "99999999999999999999,2,3,pv,5", "-1,2,3,pv,0", "1,2,3,pv,5\n", ""]
    got = [(r.status, r.reason) for r in bh.classify_lines(lines_df(spark, lines)).orderBy("log_offset").collect()]
    assert got == [
        ("rejected", "null_line"), ("rejected", "too_few_fields"), ("rejected", "bad_number"), ("rejected", "bad_number"),
        ("rejected", "bad_number"), ("rejected", "bad_number"), ("rejected", "time_out_of_range"),
        ("ok", None), ("ok", None), ("rejected", "bad_number"), ("ok", None), ("rejected", "bad_number"),
        ("rejected", "too_few_fields"),
    ]
    kept = bh.parse_with_rejects(lines_df(spark, lines), mode="drop")
    assert sorted(r.behavior for r in kept.collect()) == [" pv", "PV", "pv"]


def test_lateness_labels_and_sums(spark):
    rows = [(0, 1000, "a", 1), (1, 8000, "a", 1), (2, 2000, "a", 10), (3, 2500, "a", 100), (4, 10000, "a", 1),
            (5, 3000, "a", 1000), (6, 3500, "a", 10000)]
    df = spark.createDataFrame(rows, "log_offset long, ts_ms long, item string, count long")
    for bucket in (2, 1 << 20):  # small buckets exercise the prefix across buckets
        labelled = label_lateness(df, bucket_size=bucket)
        status = [r.status for r in labelled.orderBy("log_offset").collect()]
        assert status == ["on_time", "on_time", "late", "late", "on_time", "dropped", "dropped"]
        sums = {(r.item, r.window_start_ms): r.total for r in sum_with_lateness(labelled, "item", "count").collect()}
        assert sums[("a", 0)] == 111


def test_window_join_same_window_only(spark):
    visits = spark.createDataFrame([(0, "2024-01-01 00:00:01,ann,oslo"), (1, "2024-01-01 00:00:04,bo,rome")], "log_offset long, line string")
    profiles = spark.createDataFrame([(2, "2024-01-01 00:00:04,ann,20,north"), (3, "2024-01-01 00:00:05,bo,21,south"),
                                      (4, "2024-02-30 00:00:05,bo,21,south"), (5, "2024-01-01 00:00:05,bo,x,south")],
                                     "log_offset long, line string")
    left = parse_visits(visits).select(F.col("event_time").alias("vt"), "name")
    right = parse_profiles(profiles).select(F.col("event_time").alias("pt"), "name", "age")
    assert parse_profiles(profiles).count() == 2
    pairs = joins.window_join(left, right, "name", "vt", "pt", "5 seconds").collect()
    assert [(r.vt, r.name, r.age) for r in pairs] == [(dt.datetime(2024, 1, 1, 0, 0, 1), "ann", 20)]


def _rates(spark):
    rows = [(1, "US Dollar", 102, 1), (2, "Euro", 114, 2), (3, "Yen", 1, 3), (4, "Euro", 116, 4), (5, "Euro", 119, 5)]
    df = spark.createDataFrame(rows, "row_id long, currency string, rate long, t long")
    return df.withColumn("ts", F.timestamp_seconds("t"))


def test_temporal_snapshot_and_as_of_join(spark):
    rates = _rates(spark)
    snap = joins.snapshot_at(rates, "currency", "ts", "row_id", dt.datetime(1970, 1, 1, 0, 0, 4), ["currency", "rate", "ts", "row_id"])
    assert {r.currency: r.rate for r in snap.collect()} == {"US Dollar": 102, "Euro": 116, "Yen": 1}
    intervals = joins.validity_intervals(rates, "currency", "ts", "row_id", ["currency", "rate", "ts", "row_id"])
    events = spark.createDataFrame([(1, "Euro", 1), (2, "Euro", 2), (3, "Euro", 6), (4, "Pound", 9)], "id long, currency string, t long")
    events = events.withColumn("ets", F.timestamp_seconds("t"))
    got = {r.id: r.rate for r in joins.as_of_join(events, intervals.select("currency", "valid_from", "valid_to", "rate"), "currency", "ets").collect()}
    assert got == {2: 114, 3: 119}


def test_as_of_join_ties_on_time_take_largest_tie_breaker(spark):
    versions = spark.createDataFrame([(1, "u", "old", 10), (2, "u", "new", 10), (3, "u", "later", 20)], "row_id long, k string, city string, t long")
    versions = versions.withColumn("ts", F.timestamp_seconds("t"))
    intervals = joins.validity_intervals(versions, "k", "ts", "row_id", ["k", "city", "ts", "row_id"])
    facts = spark.createDataFrame([("u", 10), ("u", 15), ("u", 25), ("u", 5)], "k string, t long").withColumn("fts", F.timestamp_seconds("t"))
    got = sorted((r.t, r.city) for r in joins.as_of_join(facts, intervals.select("k", "valid_from", "valid_to", "city"), "k", "fts").collect())
    assert got == [(10, "new"), (15, "new"), (25, "later")]


def test_java_style_split(spark):
    df = spark.createDataFrame([("a,,b,,",), (",,,",), ("",), (None,), (",a",)], "line string")
    got = [r.p for r in df.select(java_split(F.col("line"), ",").alias("p")).collect()]
    assert got == [["a", "", "b"], [], [""], None, ["", "a"]]
    ws = spark.createDataFrame([("a b\ta\x0b \n",)], "line string").select(java_split(F.col("line"), WHITESPACE).alias("p"))
    assert ws.first().p == ["a", "b", "a"]


def test_tokens_and_side_output(spark):
    df = lines_df(spark, ["Apple,Banana", "a,,b,,", ",,,", "", None, "ÄPFEL,Ünterführung"])
    toks = {(r.log_offset, r.pos): r.token for r in tokenize(df).collect()}
    assert toks == {(0, 1): "Apple", (0, 2): "Banana", (1, 1): "a", (1, 2): "", (1, 3): "b", (3, 1): "",
                    (5, 1): "ÄPFEL", (5, 2): "Ünterführung"}
    routed = {(r.log_offset, r.pos): (r.route, r.token) for r in split_side_output(df).collect()}
    assert routed[(0, 1)] == ("main", "apple") and routed[(0, 2)] == ("rejected", "banana")
    assert routed[(5, 1)] == ("main", "äpfel") and routed[(5, 2)] == ("rejected", "ünterführung")


def _envelope(key, columns, typ="INSERT", db="shop_db_00", table="orders", sep=True):
    body = {"columns": [{"name": n, "update": False, "value": v, "key": False} for n, v in columns],
            "keys": [{"name": "id", "update": False, "value": key, "key": True}] if key is not None else [], "type": typ}
    return f"{db}#@#{table}#%&{json.dumps(body)}" if sep else f"{db}{table}{json.dumps(body)}"


def test_cdc_cases(spark):
    # Made-up change records covering each filter and flatten case.
    env = [
        _envelope("1", [("store_code", "S1"), ("order_status", "1")]),
        _envelope("2", [("store_code", "S2"), ("order_status", "2")]),
        _envelope("3", [("store_code", "S3")]),
        _envelope("4", [("store_code", None), ("order_status", "1")]),
        _envelope("5", [("order_status", "1")], typ="DELETE"),
        _envelope("6", [("order_status", "1")], sep=False),
        _envelope("7", [("order_status", None)]),
        _envelope("8", []),
        "shop_db_00#@#orders#%&{\"columns\":[{\"name\":\"a\"",
        None,
        _envelope(None, [("order_status", "1")]),
        'shop_db_00#@#orders#%&{"columns":[5,{"name":"order_status","value":"1"}],"keys":["x"],"type":"INSERT"}',
    ]
    df = spark.createDataFrame(list(enumerate(env)), "log_offset long, envelope string")
    un = cdc.unwrap(df)
    reasons = {r.log_offset: r.malformed for r in un.collect()}
    assert reasons[5] == "no_separators" and reasons[8] == "bad_json" and reasons[9] == "null_envelope" and reasons[10] == "no_keys"
    good = un.where("malformed IS NULL")
    passed = {r.log_offset: r.v for r in good.where(cdc.status_passes()).select("log_offset", cdc.flatten().alias("v")).collect()}
    assert passed == {0: "1\x00S1\x001", 2: "3\x00S3", 3: "4\x00null\x001", 4: "5\x001", 7: "8", 11: "null\x00null\x001"}


def test_cdc_latest_state_delete_and_replay(spark):
    env = [
        _envelope("1", [("order_status", "0"), ("pay_price", "10")]),
        _envelope("1", [("order_status", "2"), ("pay_price", "12")], typ="UPDATE"),
        _envelope("2", [("order_status", "0")]),
        _envelope("2", [("order_status", "0")], typ="DELETE"),
        _envelope("1", [("order_status", "2"), ("pay_price", "12")], typ="UPDATE"),
    ]
    df = spark.createDataFrame(list(enumerate(env)), "log_offset long, envelope string")
    state = cdc.latest_state(cdc.well_formed(df), "log_offset", ["order_status", "pay_price", "user_id"])
    rows = [(r.id, r.order_status, r.pay_price, r.user_id, r.last_offset) for r in state.collect()]
    assert rows == [("1", "2", "12", None, 4)]
    replayed = cdc.latest_state(cdc.well_formed(df.unionByName(df)), "log_offset", ["order_status", "pay_price", "user_id"])
    assert sorted(replayed.collect()) == sorted(state.collect())


def test_retract_changelog_and_fold(spark):
    rows = [(0, "u", "x"), (1, "u", "y"), (2, "v", None), (3, "u", None), (4, "v", "z")]
    df = spark.createDataFrame(rows, "log_offset long, user string, url string")
    for bucket in (1, 1 << 16):
        ch = retract_changelog(df, "user", "log_offset", F.col("url").isNotNull().cast("long"), bucket_size=bucket)
        got = sorted((r.seq, r.is_add, r.user, r.value) for r in ch.collect())
        assert got == [(0, True, "u", 1), (1, False, "u", 1), (1, True, "u", 2), (2, True, "v", 0), (4, False, "v", 0), (4, True, "v", 1)]
        assert {r.user: r.value for r in fold_changelog(ch, "user").collect()} == {"u": 2, "v": 1}


def test_document_merges_and_deletes(spark):
    rows = [("d", 1, False, "1", None), ("d", 2, False, None, "2"), ("e", 1, False, "1", None), ("e", 2, True, None, None),
            ("e", 3, False, None, "2"), ("f", 1, False, "1", None), ("f", 2, True, None, None)]
    df = spark.createDataFrame(rows, "doc_id string, seq long, del boolean, a string, b string")
    docs = merge_with_deletes(df, "doc_id", "seq", F.col("del"), ["a", "b"])
    assert {r.doc_id: (r.a, r.b) for r in docs.collect()} == {"d": ("1", "2"), "e": (None, "2")}
    actions = sorted((r.doc_id, r.step, r.op) for r in upsert_delete_actions(docs, "doc_id", ["a", "b"]).collect())
    assert actions == [("d", 1, "upsert"), ("e", 0, "delete"), ("e", 1, "upsert")]


def test_fingerprints(spark):
    salt = "354039456123789andriod"
    df = spark.createDataFrame([("ddddd",)], "s string")
    got = df.select(salted_md5(F.col("s"), salt).alias("id")).first().id
    assert got == hashlib.md5(("ddddd" + salt).encode()).hexdigest().upper() == "5CAF4F3C1BE64A6F2A9D269DB16A8425"
    pairs = spark.createDataFrame([("a,b", "c"), ("a", "b,c"), (None, "x"), ("null", "x")], "p string, q string")
    ids = [r.id for r in pairs.select(row_fingerprint([F.col("p"), F.col("q")]).alias("id")).collect()]
    assert len(set(ids)) == 4


def test_exclusive_prefix_in_two_levels_matches_brute_force(spark):
    import random

    from riverbed.operators.prefix import exclusive_prefix

    rnd = random.Random(11)
    rows = [(g, b, rnd.randint(-50, 50)) for g in ("x", "y") for b in range(37) if rnd.random() < 0.8]
    df = spark.createDataFrame(rows, "g string, b long, v long")
    for how in ("max", "sum"):
        got = {(r.g, r.b): r.before for r in exclusive_prefix(df, ["g"], "b", "v", how, "before", fanout=4).collect()}
        for g, b, _ in rows:
            earlier = [v for gg, bb, v in rows if gg == g and bb < b]
            want = (max(earlier) if earlier else None) if how == "max" else sum(earlier)
            assert got[(g, b)] == want, (how, g, b)
