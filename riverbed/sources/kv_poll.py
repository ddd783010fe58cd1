"""A key-value hash polled as a stream: every trigger re-reads every entry.

Registered as the Python data source ``kv_poll``. Each micro-batch is one
poll, which emits every ``(field, value)`` of the hash once, with no change
detection. A poll is numbered by its time in epoch milliseconds, so numbers go
on growing after a restart. Entries are read in ``shards``
partitions on executors, each taking the fields whose CRC32 falls in its
shard, so no entry passes through the driver.

Options:
  ``client``  ``module:function`` returning a client with ``entries()``
              (an iterable of ``(field, value)``); called on executors
  ``path``    instead of ``client``: a JSON object file standing for the hash
  ``shards``  number of partitions per poll (default 4)
"""

from __future__ import annotations

import importlib
import json
import time
import zlib
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "poll LONG, field STRING, value STRING"


class JsonFileHash:
    """A hash stored as one JSON object file."""

    def __init__(self, path: str) -> None:
        self.path = path

    def entries(self) -> Iterator[tuple[str, str]]:
        with open(self.path, encoding="utf-8") as fh:
            yield from json.load(fh).items()


def _client(options: dict):
    if "client" in options:
        module, func = options["client"].split(":")
        return getattr(importlib.import_module(module), func)()
    return JsonFileHash(options["path"])


class _PollShard(InputPartition):
    def __init__(self, poll: int, shard: int, shards: int) -> None:
        super().__init__((poll, shard))
        self.poll, self.shard, self.shards = poll, shard, shards


def _read_shard(options: dict, part: _PollShard) -> Iterator[tuple]:
    for field, value in _client(options).entries():
        if zlib.crc32(str(field).encode("utf-8")) % part.shards == part.shard:
            yield (part.poll, str(field), None if value is None else str(value))


class _BatchReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.options = options
        self.shards = int(options.get("shards", 4))

    def partitions(self):
        return [_PollShard(0, s, self.shards) for s in range(self.shards)]

    def read(self, partition):
        return _read_shard(self.options, partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options: dict) -> None:
        self.options = options
        self.shards = int(options.get("shards", 4))
        self.last = 0

    def initialOffset(self) -> dict:
        return {"poll": 0}

    def latestOffset(self) -> dict:
        self.last = max(self.last + 1, time.time_ns() // 1_000_000)
        return {"poll": self.last}

    def partitions(self, start: dict, end: dict):
        return [_PollShard(end["poll"], s, self.shards) for s in range(self.shards)]

    def read(self, partition):
        return _read_shard(self.options, partition)

    def commit(self, end: dict) -> None:
        pass


class KeyValuePollSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "kv_poll"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return _BatchReader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)


def register(spark) -> None:
    """Register the ``kv_poll`` source with the session (and ship the package to executors)."""
    from riverbed.session import ship_package

    ship_package(spark)
    spark.dataSource.register(KeyValuePollSource)
