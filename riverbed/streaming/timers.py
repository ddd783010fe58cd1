"""Rows kept per key until a timer hands them to a caller's function."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbed.session import ship_package


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def at_window_end(
    records: DataFrame, keys: Sequence[str], time: str, size: str, function: Callable[[tuple, pd.DataFrame], pd.DataFrame], schema: str, disorder: str = "1 hour"
) -> DataFrame:
    """Call ``function(key, rows)`` once for each key and tumbling window of ``size``, when no more rows can come.

    ``key`` holds the values of ``keys`` and the window's start; ``rows`` has all
    columns of ``records``, in no fixed order. A window is over once the newest ``time`` is
    ``disorder`` past its end; its rows are then cleared, and those that come
    later are dropped. All rows of a window meet in one call, so choose keys and
    sizes that bound them. Output mode: append.
    """
    ship_package(records.sparkSession)
    window = F.window("_at", size)
    timed = records.where(F.col(time).isNotNull()).withColumn("_at", F.col(time)).withWatermark("_at", disorder)
    placed = timed.withColumns({"_start": window.start, "_end_ms": F.unix_millis(window.end)})
    columns = records.columns

    def keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            kept = pd.concat([pa.ipc.open_stream(part).read_pandas() for part in state.get[0]], ignore_index=True)
            state.remove()
            yield function(key, kept)
            return
        parts, end = list(state.get[0]) if state.exists else [], 0
        for rows in batches:
            parts.append(_packed(rows[columns]))
            end = int(rows["_end_ms"].iloc[0])
        state.update((parts,))
        state.setTimeoutTimestamp(max(end, state.getCurrentWatermarkMs() + 1))

    return placed.groupBy(*keys, "_start").applyInPandasWithState(keep, schema, "parts array<binary>", "append", GroupStateTimeout.EventTimeTimeout)
