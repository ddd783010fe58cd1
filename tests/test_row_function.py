"""Strict JSON objects, and a one-to-many function called by name from SQL."""

import tempfile

from pyspark.sql import functions as F

from riverbed.functions.json import parse_json_object
from riverbed.operators.sql import register_experiment_function, sql_over
from riverbed.session import use_utc

# Made-up texts; the third column is what the function gives for the second.
TEXTS = [
    (1, '[{"key": "a", "group_id": "b"}, 3, {"key": 5}, {"key": "a", "group_id": "b"}]', [(1, "a", "b"), (3, None, None), (4, "a", "b")]),
    (2, '[{"key": "a"}] x', []), (3, '[{"key": "a"}],"end",[]', []), (4, "-", []), (5, None, []), (6, '{"key": "a"}', []), (7, "[]", []), (8, "", []),
]
CALL = "SELECT id, r.* FROM (SELECT id, json_experiments(body) AS found FROM texts) LATERAL VIEW inline(found) r"


def test_the_function_serves_tables_and_streams(spark):
    use_utc(spark)
    register_experiment_function(spark)
    folder = tempfile.mkdtemp(prefix="riverbed-test-")
    table = spark.createDataFrame([t[:2] for t in TEXTS], "id int, body string")
    want = sorted((i, *row) for i, _, rows in TEXTS for row in rows)
    assert sorted(map(tuple, sql_over(spark, table, "texts", CALL).collect())) == want
    table.write.parquet(f"{folder}/src")
    stream = sql_over(spark, spark.readStream.schema(table.schema).parquet(f"{folder}/src"), "texts", CALL)
    stream.writeStream.format("parquet").option("checkpointLocation", f"{folder}/ck").trigger(availableNow=True).start(f"{folder}/out").awaitTermination(120)
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/out").collect())) == want


def test_only_one_whole_object_counts(spark):
    texts = {'{"a": 1}': True, ' {"a": null} ': True, '{"a":1},"end",{}': False, '{"a":1},"end",null,{}': False, '{"a":1} {}': False, "[1]": False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_json_object(F.col("t")).isNotNull()).collect()
    assert {t: found for t, found in rows} == texts
