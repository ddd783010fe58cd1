"""Charging-station records: one JSON object per message with 13 known members."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.json import json_integer, json_number, json_string, json_text, parse_json_object
from riverbed.functions.plan import with_once
from riverbed.functions.time import parse_datetime

DOUBLE_FIELDS = [
    "startElectricity", "endElectricity", "totalCharged",
    "batteryChargeVoltage", "batteryChargeCurrent", "outPutPower",
]
FEE_FIELDS = ["totalChargeFee", "totalServiceFee"]
FINISHED = 3


def with_payload(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_obj``: the payload as a variant when it is one JSON object, else null."""
    return with_once(df, _obj=parse_json_object(F.col(payload)))


def fee_text(obj: Column, member: str) -> Column:
    """A fee (JSON number or numeric string) as canonical decimal text: exact value,
    no trailing zeros, so ``9.1000`` and ``"9.1"`` both read ``9.1``."""
    text = json_number(obj, member, "decimal(38,10)").cast("string")
    return F.regexp_replace(F.regexp_replace(text, "0+\\z", ""), "\\.\\z", "")


def typed_record(obj: Column) -> list[Column]:
    """The 13 typed fields of a record, as columns named like the members."""
    cols = [json_text(obj, f).alias(f) for f in ("evcsId", "chargeHeaderId")]
    cols.append(json_number(obj, "chargeHeaderStatus", "int").alias("chargeHeaderStatus"))
    cols.append(json_text(obj, "orderId").alias("orderId"))
    cols += [json_number(obj, f, "double").alias(f) for f in DOUBLE_FIELDS]
    cols += [fee_text(obj, f).alias(f) for f in FEE_FIELDS]
    cols.append(parse_datetime(json_string(obj, "csEventTime")).alias("csEventTime"))
    return cols


def event_time(obj: Column, member: str = "csEventTime") -> Column:
    return parse_datetime(json_string(obj, member))


def outcome(obj: Column, time_member: str = "csEventTime") -> Column:
    """``failed`` for a payload that is not one JSON object, ``dropped`` without a usable time, else ``sent``."""
    return F.when(obj.isNull(), F.lit("failed")).when(event_time(obj, time_member).isNull(), F.lit("dropped")).otherwise(F.lit("sent"))


def order_final(records: DataFrame, seq: str = "log_offset") -> DataFrame:
    """The latest record per charging order: largest event time (unparseable counts as earliest), then ``seq``."""
    obj = F.col("_obj")
    cs = event_time(obj)
    rec = records.select(
        json_string(obj, "orderId").alias("order_id"),
        F.struct(cs.isNotNull().alias("_has"), cs.alias("_t"), F.col(seq).alias("_s")).alias("_rank"),
        F.struct(
            json_string(obj, "evcsId").alias("evcs_id"),
            json_integer(obj, "chargeHeaderStatus").cast("int").alias("status"),
            json_number(obj, "totalCharged", "double", strings=False).alias("total_charged"),
            json_number(obj, "totalChargeFee", "decimal(20,4)").alias("fee"),
            cs.alias("cs_event_time"),
        ).alias("_v"),
    ).where(F.col("order_id").isNotNull())
    last = rec.groupBy("order_id").agg(F.max_by("_v", "_rank").alias("_v"))
    return last.select("order_id", "_v.*")


def hourly_energy(records: DataFrame, seq: str = "log_offset") -> DataFrame:
    """Finished orders and energy per station and hour, one record per order (its largest ``seq``)."""
    obj = F.col("_obj")
    status = json_number(obj, "chargeHeaderStatus", "int")
    finished = records.select(
        json_string(obj, "orderId").alias("order_id"),
        F.col(seq).alias("_s"),
        F.struct(
            json_string(obj, "evcsId").alias("evcs_id"),
            F.date_trunc("hour", event_time(obj)).alias("hour_start"),
            json_number(obj, "totalCharged", "double").alias("energy"),
        ).alias("_v"),
    ).where(
        (status == FINISHED)
        & F.col("order_id").isNotNull()
        & F.col("_v.evcs_id").isNotNull()
        & F.col("_v.hour_start").isNotNull()
    )
    per_order = finished.groupBy("order_id").agg(F.max_by("_v", "_s").alias("_v"))
    return per_order.groupBy("_v.evcs_id", "_v.hour_start").agg(
        F.count(F.lit(1)).alias("finished_orders"), F.sum("_v.energy").alias("energy")
    )


def peak_load(records: DataFrame) -> DataFrame:
    """Per station and UTC date, the most orders charging at one instant and when that was first reached.

    An order charges from its first to before its last event. Charging times
    are cut at midnight, and starts and ends are summed per second, so a group
    holds one day's seconds at most, however busy the station is.
    """
    obj = F.col("_obj")
    events = records.select(json_string(obj, "evcsId").alias("evcs_id"), json_string(obj, "orderId").alias("order_id"), event_time(obj).alias("at")).dropna()
    charging = events.groupBy("evcs_id", "order_id").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last")
    days = F.sequence(F.to_date("first"), F.to_date(F.col("last") - F.expr("INTERVAL 1 SECOND")))
    daily = charging.select("evcs_id", "first", "last", F.explode(days).alias("load_date")).select(
        "evcs_id", "load_date", F.greatest("first", F.col("load_date").cast("timestamp")).alias("start"),
        F.least("last", F.date_add("load_date", 1).cast("timestamp")).alias("end"),
    )
    moves = daily.select("evcs_id", "load_date", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    )))
    seconds = moves.groupBy("evcs_id", "load_date", "at").agg(F.sum("change").alias("change"))
    running = seconds.withColumn("orders", F.sum("change").over(Window.partitionBy("evcs_id", "load_date").orderBy("at")))
    peak = running.groupBy("evcs_id", "load_date").agg(F.max(F.struct("orders", (-F.unix_seconds("at")).alias("earlier"))).alias("peak"))
    return peak.select("evcs_id", "load_date", F.col("peak.orders").alias("peak_orders"), F.timestamp_seconds(-F.col("peak.earlier")).alias("peak_start"))
