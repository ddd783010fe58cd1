"""The user behaviour log: ``userId,itemId,categoryId,behavior,timestamp`` lines.

A line is valid when it is not null, has at least five comma-separated fields,
fields 1, 2, 3 and 5 are plain decimal integers fitting 64 bits, and the time
(epoch seconds) lies in ``[0, 10^11)``. Extra fields are ignored and the
behaviour text is kept exactly as written (``' pv'`` and ``'PV'`` are not
``'pv'``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.functions.plan import with_once
from riverbed.functions.text import plain_long

MAX_EPOCH_SECONDS = 10**11

REJECT_NULL = "null_line"
REJECT_SHORT = "too_few_fields"
REJECT_NUMBER = "bad_number"
REJECT_TIME = "time_out_of_range"


def with_behavior_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add typed ``user_id, item_id, category_id, behavior, ts_sec`` and a ``reject`` reason.

    Checks run in order and the first failure names the reason: null line,
    fewer than five fields, a bad number in fields 1, 2, 3 or 5, a time out of
    range. ``reject`` is null for a valid line.
    """
    raw = F.col(line)
    df = with_once(df, _parts=F.split(raw, ",", -1))
    parts = F.col("_parts")
    f1, f2, f3, f4, f5 = [F.get(parts, i) for i in range(5)]
    out = df.withColumns(
        {
            "user_id": plain_long(f1),
            "item_id": plain_long(f2),
            "category_id": plain_long(f3),
            "behavior": f4,
            "ts_sec": plain_long(f5),
        }
    )
    numbers_ok = (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & F.col("category_id").isNotNull()
        & F.col("ts_sec").isNotNull()
    )
    reason = (
        F.when(raw.isNull(), F.lit(REJECT_NULL))
        .when(F.size(parts) < 5, F.lit(REJECT_SHORT))
        .when(~numbers_ok, F.lit(REJECT_NUMBER))
        .when((F.col("ts_sec") < 0) | (F.col("ts_sec") >= MAX_EPOCH_SECONDS), F.lit(REJECT_TIME))
    )
    return out.withColumn("reject", reason).drop("_parts")


def parse_behavior_log(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """Valid lines only, typed: ``keep..., user_id, item_id, category_id, behavior, ts``.

    ``ts`` is the event time as a timestamp. Invalid lines are left out.
    """
    typed = with_behavior_fields(df, line).where(F.col("reject").isNull())
    return typed.select(
        *keep,
        "user_id",
        "item_id",
        "category_id",
        "behavior",
        F.timestamp_seconds("ts_sec").alias("ts"),
    )


def classify_lines(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("log_offset",)) -> DataFrame:
    """Every message with ``status`` ``ok`` or ``rejected`` and the rejection ``reason``."""
    typed = with_behavior_fields(df, line)
    return typed.select(
        *keep,
        F.when(F.col("reject").isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.col("reject").alias("reason"),
    )


def parse_with_rejects(df: DataFrame, mode: str = "quarantine", line: str = "line") -> DataFrame:
    """Parse with a policy for bad lines.

    ``fail``        raise on the first rejected line (checked lazily per row)
    ``drop``        leave rejected lines out
    ``quarantine``  keep every line, with ``status`` and ``reason`` columns
    """
    typed = with_behavior_fields(df, line)
    if mode == "drop":
        return typed.where(F.col("reject").isNull()).drop("reject")
    if mode == "fail":
        checked = F.when(
            F.col("reject").isNotNull(),
            F.raise_error(F.concat(F.lit("rejected behaviour line: "), F.col("reject"))),
        )
        return typed.withColumn("_check", checked).where(F.col("_check").isNull()).drop("_check", "reject")
    if mode == "quarantine":
        return typed.withColumns(
            {
                "status": F.when(F.col("reject").isNull(), F.lit("ok")).otherwise(F.lit("rejected")),
                "reason": F.col("reject"),
            }
        ).drop("reject")
    raise ValueError(f"unknown mode {mode!r}; use fail, drop or quarantine")
