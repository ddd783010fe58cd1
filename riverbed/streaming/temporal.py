"""A temporal join of two streams: each event with the version in force at its time."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbed.session import ship_package

JOINED = "event string, version string"
STATE = "versions array<struct<at: long, seq: long, body: string>>, events array<struct<at: long, body: string>>"


def _place(_key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    versions, events = ([tuple(x) for x in kept or []] for kept in (state.get if state.exists else ([], [])))
    for rows in batches:
        for is_event, at, seq, body in zip(rows["is_event"], rows["at_us"].tolist(), rows["seq"].tolist(), rows["body"], strict=True):
            if is_event:
                events.append((at, body))
            else:
                versions.append((at, seq, body))
    passed = state.getCurrentWatermarkMs() * 1000
    versions.sort(key=lambda v: v[:2])
    # Nothing older than the watermark can still arrive, so events before it have seen all their versions.
    ready, waiting = [e for e in events if e[0] < passed], [e for e in events if e[0] >= passed]
    out, i = [], 0
    for at, body in sorted(ready, key=lambda e: e[0]):
        while i < len(versions) and versions[i][0] <= at:
            i += 1
        if i:
            out.append((body, versions[i - 1][2]))
    settled = sum(v[0] < passed for v in versions)
    state.update((versions[max(0, settled - 1) :], waiting))
    if waiting:
        state.setTimeoutTimestamp(max(min(waiting)[0] // 1000, state.getCurrentWatermarkMs()) + 1)
    yield pd.DataFrame(out, columns=["event", "version"])


def temporal_join_stream(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str, tie: str, disorder: str = "3 hours", shards: int = 8
) -> DataFrame:
    """Events with the columns of the latest version of their ``key`` at or before their time; others are left out.

    Equal version times go to the larger ``tie``. An event waits in the key's
    state until the watermark, ``disorder`` behind the slower stream, has passed
    it; rows that come later than that are dropped. Old versions leave the state
    once a newer one is behind the watermark. The events of a key are spread over
    ``shards`` states, each with the key's versions. Column names must not
    clash, except for ``key``. Output mode: append.
    """
    ship_package(events.sparkSession)
    version_columns = [c for c in versions.columns if c != key]

    def side(df: DataFrame, time: str, columns: list[str], is_event: bool, seq, shard) -> DataFrame:
        timed = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("_at", F.col(time)).withWatermark("_at", disorder)
        body = F.to_json(F.struct(*columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
        return timed.select(
            F.col(key).cast("string").alias("key"), shard.alias("shard"), "_at", F.unix_micros("_at").alias("at_us"),
            F.lit(is_event).alias("is_event"), seq.cast("long").alias("seq"), body.alias("body"),
        )

    spread = F.pmod(F.xxhash64(*events.columns), F.lit(shards)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    both = side(events, event_time, events.columns, True, F.lit(0), spread).unionByName(side(versions, version_time, version_columns, False, F.col(tie), copies))
    placed = both.groupBy("key", "shard").applyInPandasWithState(_place, JOINED, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    read = placed.select(F.from_json("event", events.schema).alias("e"), F.from_json("version", versions.select(*version_columns).schema).alias("v"))
    return read.select("e.*", "v.*")
