"""A caller's own aggregate: partials before the shuffle, merged after it, on tables and streams alike."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from decimal import Context, Decimal
from functools import reduce
from typing import Any, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbed.operators.buckets import group_numbers, in_buckets
from riverbed.session import ship_package

#: Partials of one key are first merged in this many parts, so that a busy key does not meet in one task at once.
PARTS = 64


class MergeableAggregate(Protocol):
    """``state`` and ``result`` are SQL types: ``"a long, b decimal(38,10)"`` and ``"double"``.

    The order in which partials are merged is open, so ``merge`` must not depend on it.
    """

    state: str
    result: str

    def add(self, rows: pd.DataFrame) -> tuple:
        """The partial of some rows of one group."""

    def merge(self, a: tuple, b: tuple) -> tuple:
        """The partial of both partials' rows."""

    def finish(self, state: tuple) -> Any:
        """The result of a group's whole partial."""


class RatioOfSums:
    """The sum of one decimal column divided by that of another; null if the latter is 0."""

    state, result = "above decimal(38,10), below decimal(38,10)", "double"
    exact = Context(prec=60)

    def __init__(self, above: str, below: str) -> None:
        self.above, self.below = above, below

    def add(self, rows: pd.DataFrame) -> tuple:
        return tuple(reduce(self.exact.add, rows[c], Decimal(0)) for c in (self.above, self.below))

    def merge(self, a: tuple, b: tuple) -> tuple:
        return self.exact.add(a[0], b[0]), self.exact.add(a[1], b[1])

    def finish(self, state: tuple) -> float | None:
        return float(state[0]) / float(state[1]) if state[1] else None


def _fields(ddl: str) -> list[str]:
    return T._parse_datatype_string(ddl).fieldNames()


def _types(df: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)


def partials(df: DataFrame, keys: Sequence[str], aggregate: MergeableAggregate) -> DataFrame:
    """One row per key and batch of rows: the keys and the aggregate's partial."""
    ship_package(df.sparkSession)
    names = [*keys, *_fields(aggregate.state)]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            groups = rows.groupby(list(keys), dropna=False, sort=False)
            yield pd.DataFrame([(*key, *aggregate.add(group)) for key, group in groups], columns=names, dtype=object)

    return df.mapInPandas(add, f"{_types(df, keys)}, {aggregate.state}")


def _merging(aggregate: MergeableAggregate) -> Callable[[pd.DataFrame], tuple]:
    """Merges rows that hold partials of one group."""
    fields = _fields(aggregate.state)
    return lambda rows: reduce(aggregate.merge, rows[fields].itertuples(index=False, name=None))


def _per_key(keys: Sequence[str], aggregate: MergeableAggregate, value: Callable[[tuple], tuple], names: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Merges the partials of each key in a bucket of many keys."""
    fields = _fields(aggregate.state)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged: dict[int, tuple] = {}
        owners: dict[int, tuple] = {}
        both = zip(group_numbers(rows, keys).tolist(), rows[list(keys)].itertuples(index=False, name=None), rows[fields].itertuples(index=False, name=None), strict=True)
        for group, key, partial in both:
            if group in merged:
                merged[group] = aggregate.merge(merged[group], partial)
            else:
                merged[group], owners[group] = partial, key
        return pd.DataFrame([(*owners[g], *value(state)) for g, state in merged.items()], columns=names, dtype=object)

    return merge


def aggregate_by(df: DataFrame, keys: Sequence[str], aggregate: MergeableAggregate, name: str) -> DataFrame:
    """``keys`` and the aggregate's result over each group of ``df`` as column ``name``.

    Keys are merged in buckets, so that many small groups do not each cost a call.
    """
    types = _types(df, keys)
    parts = in_buckets(partials(df, keys, aggregate), *keys, F.pmod(F.spark_partition_id(), F.lit(PARTS)))
    merged = parts.applyInPandas(_per_key(keys, aggregate, lambda state: state, [*keys, *_fields(aggregate.state)]), f"{types}, {aggregate.state}")
    finish = _per_key(keys, aggregate, lambda state: (aggregate.finish(state),), [*keys, name])
    return in_buckets(merged, *keys).applyInPandas(finish, f"{types}, `{name}` {aggregate.result}")


def aggregate_stream(df: DataFrame, keys: Sequence[str], aggregate: MergeableAggregate, name: str) -> DataFrame:
    """The same on a stream: each micro-batch gives the groups it changed with their new results.

    A group's merged partial stays in the state, so late rows count too. Output mode: update.
    """
    merged = _merging(aggregate)

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total = tuple(state.get) if state.exists else None
        for rows in batches:
            new = merged(rows)
            total = aggregate.merge(total, new) if total else new
        state.update(total)
        yield pd.DataFrame([(*key, aggregate.finish(total))], columns=[*keys, name], dtype=object)

    schema = f"{_types(df, keys)}, `{name}` {aggregate.result}"
    return partials(df, keys, aggregate).groupBy(*keys).applyInPandasWithState(update, schema, aggregate.state, "update", GroupStateTimeout.NoTimeout)
