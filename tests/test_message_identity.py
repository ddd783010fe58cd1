"""Which messages a stream keeps, and what counts as one JSON object (invented messages)."""

import datetime as dt

from pyspark.sql import functions as F

from riverbed.functions.json import json_number, json_text, parse_json_object
from riverbed.plans.clickstream import item_behavior_funnel
from riverbed.session import use_utc
from riverbed.streaming import jobs

MESSAGES = "log_offset long, log_partition int, arrival_ts timestamp, line string"


def test_late_first_deliveries_stay_and_copies_go(spark, tmp_path):
    day = dt.datetime(2026, 3, 2, 12)
    batches = [[(10, 0, day, "a")], [(5, 0, day - dt.timedelta(hours=9), "late"), (10, 1, day, "other partition")], [(10, 0, day, "a"), (11, 0, day, "b")]]
    for rows in batches:
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = jobs.once_per_offset_stream(spark.readStream.schema(MESSAGES).parquet(str(tmp_path / "in")))
        query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start(str(tmp_path / "out"))
        query.awaitTermination()
    kept = spark.read.parquet(str(tmp_path / "out")).select("line").collect()
    assert sorted(r["line"] for r in kept) == ["a", "b", "late", "other partition"]


def test_one_json_object(spark):
    use_utc(spark)
    texts = {'{"a":1}': "1", ' {"a":"x"} ': "x", '{"a":1,"a":2}': "2", '{"a":1}{"b":2}': None, '{"a":1},{"b":2}': None, '{"a":1} junk }': None, '{"a":1}] }': None, "[1]": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_text(parse_json_object(F.col("t")), "a").alias("a")).collect()
    assert {r["t"]: r["a"] for r in rows} == texts


def test_json_numbers(spark):
    use_utc(spark)
    # member as written: (as double, as int, as double without texts)
    members = {"3": (3.0, 3, 3.0), "3.7": (3.7, None, 3.7), '"12.5"': (12.5, None, None), '"4"': (4.0, 4, None), "1e3": (1000.0, None, 1000.0), "true": (None,) * 3,
               '"12.5d"': (None,) * 3, '"0x1p3"': (None,) * 3, '"NaN"': (None,) * 3, "null": (None,) * 3, "{}": (None,) * 3, '""': (None,) * 3}
    obj = parse_json_object(F.concat(F.lit('{"a":'), F.col("t"), F.lit("}")))
    values = [json_number(obj, "a", "double"), json_number(obj, "a", "int"), json_number(obj, "a", "double", strings=False)]
    rows = spark.createDataFrame([(t,) for t in members], "t string").select("t", *[v.alias(f"v{i}") for i, v in enumerate(values)]).collect()
    got = {r["t"]: (r["v0"], r["v1"], r["v2"]) for r in rows}
    assert got == members


def test_buyers_who_never_viewed_do_not_raise_the_share(spark, tmp_path):
    at = 1772452800
    lines = [f"1,7,3,pv,{at}", f"1,7,3,buy,{at}", f"2,7,3,pv,{at}", f"3,7,3,buy,{at}", f"4,7,3,buy,{at}"]
    rows = [(i, 0, dt.datetime(2026, 3, 2, 12), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, MESSAGES).write.parquet(str(tmp_path / "behavior_msgs.parquet"))
    row = item_behavior_funnel(spark, str(tmp_path)).first()
    assert (row["pv_users"], row["buy_users"], row["buy_rate"]) == (2, 3, 0.5)
