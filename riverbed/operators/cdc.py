"""Change records wrapped as ``<database>#@#<table>#%&<json>``.

The JSON carries ``columns`` and ``keys`` (arrays of ``{name, update, value,
key}``) and the change ``type``. An envelope is well-formed when it has
``#@#`` followed later by ``#%&``, and the text after the first ``#%&`` is a
JSON object whose ``columns`` and ``keys`` are arrays, ``keys`` non-empty.
Malformed envelopes are quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.json import parse_json_object
from riverbed.functions.plan import with_once

DB_SEP = "#@#"
TABLE_SEP = "#%&"
FIELD_SEP = "\u0000"
CELLS = "array<variant>"

ORDER_COLUMNS = [
    "id", "store_code", "order_id", "pay_price", "total_price", "discount_price", "pay_type", "order_status",
    "user_id", "timeout", "user_coupon_id", "goods_coupon_id", "status", "modify_time", "create_time",
    "order_type", "wx_activity_id", "enterprise_price", "ext_info", "order_source",
]


def unwrap(df: DataFrame, envelope: str = "envelope") -> DataFrame:
    """Add ``db_name, table_name, change_type, keys, columns`` and ``malformed`` (a reason or null)."""
    env = F.col(envelope)
    db_at = F.instr(env, DB_SEP)
    rest = F.substring(env, db_at + len(DB_SEP), 1 << 30)
    table_at = F.instr(rest, TABLE_SEP)
    body = F.substring(env, F.instr(env, TABLE_SEP) + len(TABLE_SEP), 1 << 30)
    parsed = with_once(
        df,
        db_name=F.when(db_at > 0, F.substring_index(env, DB_SEP, 1)),
        table_name=F.when(table_at > 0, F.substring_index(rest, TABLE_SEP, 1)),
        _json=F.when((db_at > 0) & (table_at > 0), parse_json_object(body)),
    )
    # Elements are read as variants so that any array counts; an element that
    # is not an object simply has a null name and value.
    keys = F.try_variant_get("_json", "$.keys", CELLS)
    cols = F.try_variant_get("_json", "$.columns", CELLS)
    reason = (
        F.when(env.isNull(), F.lit("null_envelope"))
        .when((db_at == 0) | (table_at == 0), F.lit("no_separators"))
        .when(F.col("_json").isNull(), F.lit("bad_json"))
        .when(cols.isNull() | keys.isNull(), F.lit("no_arrays"))
        .when(F.size(keys) < 1, F.lit("no_keys"))
    )
    return with_once(
        parsed,
        malformed=reason,
        change_type=F.try_variant_get("_json", "$.type", "string"),
        keys=F.transform(keys, _cell),
        columns=F.transform(cols, _cell),
    ).drop("_json")


def _cell(v: Column) -> Column:
    return F.struct(
        F.try_variant_get(v, "$.name", "string").alias("name"),
        F.try_variant_get(v, "$.value", "string").alias("value"),
    )


def well_formed(df: DataFrame, envelope: str = "envelope") -> DataFrame:
    return unwrap(df, envelope).where(F.col("malformed").isNull()).drop("malformed")


def quarantined(df: DataFrame, envelope: str = "envelope") -> DataFrame:
    return unwrap(df, envelope).where(F.col("malformed").isNotNull()).select(*df.columns, F.col("malformed").alias("reason"))


def key_value(keys: str = "keys") -> Column:
    return F.get(F.col(keys), 0)["value"]


def status_passes(columns: str = "columns", name: str = "order_status", wanted: str = "1") -> Column:
    """True when every column named ``name`` holds exactly ``wanted`` (or there is none); a null fails."""
    named = F.filter(F.col(columns), lambda c: c["name"] == name)
    return F.forall(named, lambda c: F.coalesce(c["value"] == wanted, F.lit(False)))


def flatten(keys: str = "keys", columns: str = "columns", sep: str = FIELD_SEP) -> Column:
    """The key then every column value in order, joined by ``sep``; null becomes the text ``null``."""
    values = F.concat(F.array(key_value(keys)), F.transform(F.col(columns), lambda c: c["value"]))
    return F.array_join(values, sep, "null")


def column_value(name: str, columns: str = "columns") -> Column:
    """Value of the first column named ``name``, null when absent."""
    return F.get(F.filter(F.col(columns), lambda c: c["name"] == name), 0)["value"]


def split_positional(value: Column, names: Sequence[str], sep: str = FIELD_SEP) -> tuple[Column, list[Column]]:
    """Split a flattened value into fields; returns the field count and one column per name."""
    parts = F.split(value, sep, -1)
    return F.size(parts), [F.get(parts, i).alias(n) for i, n in enumerate(names)]


def latest_state(records: DataFrame, seq: str, fields: Sequence[str], delete_type: str = "DELETE") -> DataFrame:
    """Merge change records into the current table: the last record per id decides.

    A delete removes the row; otherwise the row holds that record's values,
    absent columns being null. ``max_by`` is a mergeable aggregation, so a hot
    id is combined map-side, and replaying a record changes nothing.
    """
    keyed = records.select(
        key_value().alias("id"),
        F.col(seq).alias("_seq"),
        F.struct(F.col("change_type"), *[column_value(f).alias(f) for f in fields]).alias("_rec"),
    )
    last = keyed.groupBy("id").agg(F.max_by("_rec", "_seq").alias("_rec"), F.max("_seq").alias("last_offset"))
    kept = last.where(F.coalesce(F.col("_rec.change_type") != delete_type, F.lit(True)))
    return kept.select("id", *[F.col(f"_rec.{f}").alias(f) for f in fields], "last_offset")
