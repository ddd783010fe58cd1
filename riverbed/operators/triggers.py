"""Window triggers and per-window functions over two inputs.

* A count trigger fires a key's window on every N-th element, counting both
  sides, and re-emits every pair kept so far. Rather than repeating each pair
  once per firing, a pair is emitted once with the firing at which it first
  appears and the number of firings that carry it.
* A cogroup applies a caller's pandas function to both sides' rows of one key
  and window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbed.operators.buckets import group_numbers, in_buckets
from riverbed.session import ship_package


def count_trigger_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: str,
    left_id: str,
    right_id: str,
    every: int = 5,
) -> DataFrame:
    """Pairs of each key's window with their firings under a count trigger.

    ``left`` and ``right`` carry the key columns (the window among them), an
    ``order`` column giving each element's arrival within the window, and a
    unique id each. Elements are numbered per key and window (ties put right
    elements first); firing ``k`` happens after element ``k * every`` and
    emits every pair whose two elements have arrived. A pair is returned once
    with ``first_firing`` and ``firings`` (how many firings carry it); pairs
    completed after the last full group never fire. Numbering runs per key
    and window, which bounds each group by the window's length.
    """
    left_row = F.struct(*[c for c in left.columns if c not in keys]).alias("_left")
    right_row = F.struct(*[c for c in right.columns if c not in (*keys, order)]).alias("_right")
    elems = left.select(*keys, F.col(order).alias("_at"), F.lit(1).alias("_side"), F.col(left_id).cast("string").alias("_eid"), left_row).unionByName(
        right.select(*keys, F.col(order).alias("_at"), F.lit(0).alias("_side"), F.col(right_id).cast("string").alias("_eid"), right_row),
        allowMissingColumns=True,
    )
    group = Window.partitionBy(*keys)
    numbered = elems.withColumn("_i", F.row_number().over(group.orderBy("_at", "_side", "_eid"))).withColumn("_n", F.count(F.lit(1)).over(group))
    lefts = numbered.where("_side = 1").select(*keys, "_left", F.col("_i").alias("_li"), "_n")
    rights = numbered.where("_side = 0").select(*keys, "_right", F.col("_i").alias("_ri"))
    first = F.ceil(F.greatest("_li", "_ri") / F.lit(every)).cast("int")
    last = F.floor(F.col("_n") / F.lit(every)).cast("int")
    pairs = lefts.join(rights, list(keys)).select(*keys, first.alias("first_firing"), (last - first + 1).alias("firings"), "_left.*", "_right.*")
    return pairs.where(F.col("firings") >= 1)


def cogroup_apply(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame | list[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``fn(left_rows, right_rows)`` to each key's groups of both sides (pandas, Arrow batches).

    ``fn`` returns a DataFrame or a list of rows, which costs far less where
    groups are small. Keys reach the workers in buckets, so a group costs no
    transfer of its own.
    """
    ship_package(left.sparkSession)
    names = T._parse_datatype_string(schema).fieldNames()

    def apply(left_rows: pd.DataFrame, right_rows: pd.DataFrame) -> pd.DataFrame:
        left_rows, right_rows = left_rows.drop(columns="_bucket"), right_rows.drop(columns="_bucket")
        numbers = group_numbers(pd.concat([left_rows[list(keys)], right_rows[list(keys)]]), keys)
        groups = range(numbers.max() + 1)
        sides = zip(_slices(left_rows, numbers[: len(left_rows)], groups), _slices(right_rows, numbers[len(left_rows) :], groups), strict=True)
        frames, rows = [], []
        for both in sides:
            found = fn(*both)
            (frames if isinstance(found, pd.DataFrame) else rows).append(found)
        if rows:
            frames.append(pd.DataFrame(list(chain.from_iterable(rows)), columns=names, dtype=object))
        return pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]

    return in_buckets(left, *keys).cogroup(in_buckets(right, *keys)).applyInPandas(apply, schema)


def _slices(rows: pd.DataFrame, numbers: np.ndarray, groups: range) -> Iterator[pd.DataFrame]:
    """The rows of each group, in their order; none for a group that this side lacks."""
    order = np.argsort(numbers, kind="stable")
    rows, bounds = rows.iloc[order].reset_index(drop=True), np.searchsorted(numbers[order], np.arange(len(groups) + 1)).tolist()
    return (rows.iloc[bounds[g] : bounds[g + 1]] for g in groups)
