"""Custom stateful streaming operators (``applyInPandasWithState``).

Spark's own aggregations emit no retractions, so the retract changelog of a
running count is kept with explicit per-key state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbed.session import ship_package

CHANGELOG_SCHEMA = "seq long, is_add boolean, key string, value long"
COUNT_STATE_SCHEMA = "count long"


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches)).sort_values("seq")
    seen = state.exists
    count = int(state.get[0]) if seen else 0
    out_seq, out_add, out_value = [], [], []
    for seq, hit in zip(rows["seq"].tolist(), rows["hit"].tolist()):
        if not seen:
            count += int(hit)
            out_seq.append(seq), out_add.append(True), out_value.append(count)
            seen = True
        elif hit:
            out_seq += [seq, seq]
            out_add += [False, True]
            out_value += [count, count + int(hit)]
            count += int(hit)
    state.update((count,))
    yield pd.DataFrame({"seq": out_seq, "is_add": out_add, "key": [key[0]] * len(out_seq), "value": out_value})


def retract_changelog_stream(records: DataFrame, key: str, seq: str, hit: str) -> DataFrame:
    """Streaming retract changelog of a per-key running count.

    ``hit`` is 1 when a record increments the count. Per key, records are
    taken in ``seq`` order within each micro-batch and the count carries over
    in state, so the changes equal the batch changelog when micro-batches
    arrive in ``seq`` order. Output mode: append.
    """
    ship_package(records.sparkSession)
    shaped = records.selectExpr(f"CAST({key} AS STRING) AS key", f"{seq} AS seq", f"CAST({hit} AS LONG) AS hit")
    return shaped.groupBy("key").applyInPandasWithState(
        _changes, CHANGELOG_SCHEMA, COUNT_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


TRIGGER_SCHEMA = "key string, window_start timestamp, left_id string, right_id string, first_firing int"
TRIGGER_STATE_SCHEMA = "n long, lefts array<struct<id: string, i: long>>, rights array<struct<id: string, i: long>>"


def _fire_every(every: int, window_ms: int):
    def fire(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        key, window_start = group
        if state.hasTimedOut:
            state.remove()
            return
        n, lefts, rights = state.get if state.exists else (0, [], [])
        lefts = [(e[0], e[1]) for e in (lefts or [])]
        rights = [(e[0], e[1]) for e in (rights or [])]
        rows = pd.concat(list(batches)).sort_values(["at", "side", "id"])
        out = []
        for side, eid in zip(rows["side"].tolist(), rows["id"].tolist()):
            n += 1
            (lefts if side == 1 else rights).append((eid, n))
            if n % every == 0:
                lo = n - every
                out += [(key, window_start, lid, rid, n // every) for lid, li in lefts for rid, ri in rights if lo < max(li, ri) <= n]
        state.update((n, lefts, rights))
        end_ms = int(pd.Timestamp(window_start).timestamp() * 1000) + window_ms
        state.setTimeoutTimestamp(max(end_ms, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(out, columns=["key", "window_start", "left_id", "right_id", "first_firing"])

    return fire


def count_trigger_stream(elements: DataFrame, every: int = 5, window_ms: int = 5000) -> DataFrame:
    """Streaming count trigger: ``elements`` carry ``key, window_start, at`` (event time with a
    watermark), ``side`` (1 left, 0 right) and ``id``.

    Per key and window, elements are numbered in arrival order (ties put
    right elements first); at every ``every``-th element the pairs completed
    since the previous firing are emitted with that firing number, so each
    pair appears once, at its first firing. The state of a window holds its
    element ids and is dropped when the watermark passes the window's end.
    Output mode: append.
    """
    ship_package(elements.sparkSession)
    shaped = elements.selectExpr("CAST(key AS STRING) AS key", "window_start", "at", "CAST(side AS INT) AS side", "CAST(id AS STRING) AS id")
    return shaped.groupBy("key", "window_start").applyInPandasWithState(
        _fire_every(every, window_ms), TRIGGER_SCHEMA, TRIGGER_STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )
