"""SQL over typed streams and named SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` (batch or streaming) under ``name`` and run the caller's SQL over it.

    On a stream, Spark's own checks apply: exact distinct counts and ranking
    functions are rejected there; use the dedicated operators instead.
    """
    df.createOrReplaceTempView(name)
    return spark.sql(query)


def register_suffix_function(spark: SparkSession, name: str = "append_udf", suffix: str = "udf") -> str:
    """Register a SQL function ``name(s)`` returning ``s`` followed by ``suffix``.

    It is a SQL-bodied function, so it is inlined into the plan and runs in
    the JVM like any built-in expression.
    """
    literal = suffix.replace("'", "''")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING RETURN concat(s, '{literal}')")
    return name


def register_row_function(spark: SparkSession, name: str, rows: str, returns: str) -> str:
    """Register ``name(x)``, which turns one text into any number of rows.

    ``rows`` is a SQL expression over ``x`` that gives an array of structs with the
    fields ``returns``. SQL selects it and opens the array behind it, on tables and on streams:
    ``SELECT r.* FROM (SELECT name(column) AS found FROM t) LATERAL VIEW inline(found) r``.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x STRING) RETURNS ARRAY<STRUCT<{returns}>> RETURN {rows}")
    return name


def _string_member(name: str) -> str:
    return f"CASE WHEN schema_of_variant(try_variant_get(e, '$.{name}', 'variant')) = 'STRING' THEN try_variant_get(e, '$.{name}', 'string') END"


# The parser stops after the first value, so the text is parsed as the first of exactly two elements.
EXPERIMENT_ROWS = f"""
flatten(transform(array(try_parse_json(concat('[', x, ',"end"]'))), m ->
  CASE WHEN try_variant_get(m, '$[1]', 'string') = 'end' AND try_variant_get(m, '$[2]', 'variant') IS NULL THEN
    filter(transform(try_variant_get(m, '$[0]', 'array<variant>'), (e, i) ->
      CASE WHEN schema_of_variant(e) LIKE 'OBJECT%' THEN
        struct(i + 1L AS pos, {_string_member("key")} AS exp_key, {_string_member("group_id")} AS group_id) END), r -> r IS NOT NULL) END))
"""


def register_experiment_function(spark: SparkSession, name: str = "json_experiments") -> str:
    """Register ``name(x)``: position, key and group of each object in a JSON array; other texts give no rows."""
    return register_row_function(spark, name, EXPERIMENT_ROWS, "pos: BIGINT, exp_key: STRING, group_id: STRING")
