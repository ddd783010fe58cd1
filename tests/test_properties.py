"""Property tests: generated inputs are checked in one Spark job per example set.

Every row built here (names, lines, envelopes, documents) is made up for the tests.
"""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbed.functions.text import java_split
from riverbed.operators import cdc
from riverbed.operators.changelog import fold_changelog, retract_changelog
from riverbed.plans.orders_cdc import load_rows

# Made-up column values: any text without NUL (the field separator), or null.
values = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_characters="\x00", blacklist_categories=("Cs",)), max_size=12))


def java_split_model(s, sep):
    """String.split semantics: trailing empty fields removed; an empty input gives one empty field."""
    if s == "":
        return [""]
    parts = re.split(sep, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(values, min_size=19, max_size=19), min_size=1, max_size=8), st.lists(values, min_size=8, max_size=8))
def test_flatten_then_split_round_trips(spark, rows, keys):
    envs = []
    for i, cols in enumerate(rows):
        body = {"columns": [{"name": n, "value": v} for n, v in zip(cdc.ORDER_COLUMNS[1:], cols)],
                "keys": [{"name": "id", "value": keys[i]}], "type": "INSERT"}
        envs.append((i, "db#@#orders#%&" + json.dumps(body, ensure_ascii=False)))
    df = spark.createDataFrame(envs, "log_offset long, envelope string")
    flat = cdc.well_formed(df).select("log_offset", cdc.flatten().alias("value"))
    loaded = {r.log_offset: r for r in load_rows(flat).collect()}
    assert len(loaded) == len(rows)
    for i, cols in enumerate(rows):
        r = loaded[i]
        assert r.n_fields == 20
        want = ["null" if v is None else v for v in [keys[i], *cols]]
        assert [r[c] for c in cdc.ORDER_COLUMNS] == want


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u", "v", "w"]), st.booleans()), min_size=1, max_size=40))
def test_folding_the_changelog_gives_the_final_count(spark, events):
    rows = [(i, u, hit) for i, (u, hit) in enumerate(events)]
    df = spark.createDataFrame(rows, "log_offset long, user string, hit boolean")
    changes = retract_changelog(df, "user", "log_offset", F.col("hit").cast("long"), bucket_size=4)
    folded = {r.user: r.value for r in fold_changelog(changes, "user").collect()}
    final = {}
    for u, hit in events:
        final[u] = final.get(u, 0) + int(hit)
    assert folded == final


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=",a b\t", max_size=8), min_size=1, max_size=10))
def test_split_matches_java_semantics(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    got = {r.i: (r.c, r.w) for r in df.select("i", java_split(F.col("line"), ",").alias("c"),
                                              java_split(F.col("line"), "[ \\t\\n\\r\\f\\x0B]").alias("w")).collect()}
    for i, l in enumerate(lines):
        assert got[i] == (java_split_model(l, ","), java_split_model(l, "[ \t\n\r\f\x0b]"))


def behavior_model(line):
    """Plain-Python statement of the behaviour-line rules: the first failing check, or the typed fields."""
    if line is None:
        return ("null_line", None)
    parts = line.split(",")
    if len(parts) < 5:
        return ("too_few_fields", None)
    nums = []
    for f in (parts[0], parts[1], parts[2], parts[4]):
        if not re.fullmatch(r"-?[0-9]+", f, flags=re.ASCII) or not (-(2**63) <= int(f) < 2**63):
            return ("bad_number", None)
        nums.append(int(f))
    if not 0 <= nums[3] < 10**11:
        return ("time_out_of_range", None)
    return (None, (nums[0], nums[1], nums[2], parts[3], nums[3]))


# Made-up field text: digits, signs, spaces, letters, a non-ASCII digit and huge numbers.
field = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.text(alphabet="0123456789-+ .eaPV٣", max_size=6),
    st.sampled_from(["pv", " pv", "PV", "buy", "", "9223372036854775807", "9223372036854775808", "-9223372036854775808"]),
)
lines_st = st.one_of(st.none(), st.lists(field, min_size=0, max_size=7).map(",".join))


@settings(max_examples=10, deadline=None)
@given(st.lists(lines_st, min_size=1, max_size=30))
def test_behavior_rules_match_a_plain_model(spark, lines):
    from riverbed.operators import behavior as bh

    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "log_offset long, line string")
    typed = bh.with_behavior_fields(df).collect()
    for r in sorted(typed, key=lambda r: r.log_offset):
        reason, fields = behavior_model(lines[r.log_offset])
        assert r.reject == reason, (lines[r.log_offset], r.reject, reason)
        if fields is not None:
            assert (r.user_id, r.item_id, r.category_id, r.behavior, r.ts_sec) == fields
