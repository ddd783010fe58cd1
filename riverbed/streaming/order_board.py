"""The number and value of orders per store and status, kept by signed changes.

Each change of an order takes the order out of the group that it was in and puts it
into its new one. The state holds an order's last group, so a change that is
delivered again, or late, moves nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbed.functions.text import plain_long
from riverbed.operators import cdc
from riverbed.session import ship_package

MOVES = "store_code string, order_status string, orders int, pay decimal(38,0), priced int"
LAST_GROUP = "log_offset long, present boolean, store_code string, order_status string, pay long"


def _move(_id: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    old = tuple(state.get) if state.exists else (-1, False, None, None, None)
    new = old
    for rows in batches:
        for row in rows[["log_offset", "present", "store_code", "order_status", "pay"]].astype(object).itertuples(index=False, name=None):
            if row[0] > new[0]:
                new = row
    moves = []
    if new[0] > old[0]:
        pay = None if new[4] is None or pd.isna(new[4]) else int(new[4])
        new = (int(new[0]), bool(new[1]), new[2], new[3], pay)
        state.update(new)
        if new[1:] != old[1:]:
            moves = [(g[2], g[3], sign, sign * (g[4] or 0), sign * (g[4] is not None)) for g, sign in ((old, -1), (new, 1)) if g[1]]
    out = pd.DataFrame(moves, columns=["store_code", "order_status", "orders", "pay", "priced"])
    yield out.assign(pay=[_decimal(p) for p in out["pay"]])


def _decimal(number: int):
    from decimal import Decimal

    return Decimal(number)


def order_moves(unwrapped: DataFrame) -> DataFrame:
    """Orders entering (1) and leaving (-1) the groups of store and status, from unwrapped changes in any order.

    Output mode: append.
    """
    ship_package(unwrapped.sparkSession)
    orders = unwrapped.where(F.col("malformed").isNull() & (F.col("table_name") == "orders") & cdc.key_value().isNotNull()).select(
        cdc.key_value().alias("id"), "log_offset", F.coalesce(F.col("change_type") != "DELETE", F.lit(True)).alias("present"),
        *[cdc.column_value(c).alias(c) for c in ("store_code", "order_status")], plain_long(cdc.column_value("pay_price")).cast("decimal(20,0)").alias("pay"),
    )
    return orders.groupBy("id").applyInPandasWithState(_move, MOVES, LAST_GROUP, "append", GroupStateTimeout.NoTimeout)


def start_order_board(msgs: DataFrame, checkpoint: str, board_path: str, quarantine_path: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the board under ``board_path`` current; malformed envelopes go to the quarantine.

    A micro-batch adds one row per group that it changes, in a folder named by
    its id, so a replay writes the same folder again.
    """
    unwrapped = cdc.unwrap(msgs.select("log_offset", "envelope"))

    def add(batch: DataFrame, batch_id: int) -> None:
        groups = batch.groupBy("store_code", "order_status").agg(*[F.sum(c).alias(c) for c in ("orders", "pay", "priced")])
        groups.where("orders != 0 OR pay != 0 OR priced != 0").write.mode("overwrite").parquet(f"{board_path}/batch={batch_id}")

    trig = trigger or {"availableNow": True}
    board = order_moves(unwrapped).writeStream.option("checkpointLocation", f"{checkpoint}/board").trigger(**trig).foreachBatch(add).start()
    bad = unwrapped.where(F.col("malformed").isNotNull()).select("log_offset", "envelope", F.col("malformed").alias("reason"))
    return [board, bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/bad").trigger(**trig).start(quarantine_path)]


def read_order_board(spark: SparkSession, board_path: str) -> DataFrame:
    """``store_code, order_status, orders, pay_total`` of all groups that still have an order."""
    groups = spark.read.parquet(board_path).groupBy("store_code", "order_status").agg(
        F.sum("orders").alias("orders"), F.when(F.sum("priced") > 0, F.sum("pay")).cast("long").alias("pay_total")
    )
    return groups.where("orders > 0")
