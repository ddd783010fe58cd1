"""Delimited lines typed by a runtime schema, such as a database table's column list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.functions.text import plain_long

INTEGER_TYPES = {"INTEGER", "TINYINT", "BIGINT"}
FLOAT_TYPES = {"DOUBLE": "double", "FLOAT": "float"}


def fields_from_table_columns(columns: Sequence[tuple[str, str]], skip_first: bool = True) -> list[tuple[str, str]]:
    """Map a table's ``(name, SQL type)`` list to field types for typing lines.

    The first column (a surrogate id) is skipped. ``INTEGER``, ``TINYINT`` and ``BIGINT``
    become ``long``, ``DOUBLE`` and ``FLOAT`` are kept, anything else is ``string``.
    """
    out = []
    for name, sql_type in list(columns)[1 if skip_first else 0 :]:
        base = sql_type.upper().split("(")[0].strip()
        out.append((name, "long" if base in INTEGER_TYPES else FLOAT_TYPES.get(base, "string")))
    return out


def fields_from_spark_schema(schema: T.StructType, skip_first: bool = True) -> list[tuple[str, str]]:
    """The same mapping for a schema read from a JDBC table (``spark.read.jdbc(...).schema``)."""
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    out = []
    for f in list(schema.fields)[1 if skip_first else 0 :]:
        if isinstance(f.dataType, integral):
            out.append((f.name, "long"))
        elif isinstance(f.dataType, T.DoubleType):
            out.append((f.name, "double"))
        elif isinstance(f.dataType, T.FloatType):
            out.append((f.name, "float"))
        else:
            out.append((f.name, "string"))
    return out


def parse_delimited(df: DataFrame, fields: Sequence[tuple[str, str]], line: str = "line", sep: str = ",", keep: Sequence[str] = ("log_offset",)) -> DataFrame:
    """Type each line: field ``i`` fills column ``i``; extra fields are ignored.

    Adds ``reject``: ``null_line``, ``too_few_fields`` or ``bad_number`` (a
    ``long`` field that is not a plain decimal integer, or a float field that
    is not a number); null for a good line.
    """
    parts = F.split(F.col(line), sep, -1)
    typed = []
    checks = []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(parts, i)
        if kind == "long":
            value = plain_long(raw)
            checks.append(value.isNull())
        elif kind in ("double", "float"):
            value = raw.try_cast(kind)
            checks.append(value.isNull())
        else:
            value = raw
        typed.append(value.alias(name))
    bad_number = F.lit(False)
    for c in checks:
        bad_number = bad_number | c
    reason = (
        F.when(F.col(line).isNull(), F.lit("null_line"))
        .when(F.size(parts) < len(fields), F.lit("too_few_fields"))
        .when(bad_number, F.lit("bad_number"))
    )
    return df.select(*keep, *typed, reason.alias("reject"))
