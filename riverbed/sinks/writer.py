"""A batching, retrying per-partition writer shared by the store sinks."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Sequence
from typing import Any, Protocol

from pyspark.sql import DataFrame

from riverbed.session import ship_package


class BatchClient(Protocol):
    """What a store client offers the writer: send a list of mutations, close."""

    def send(self, mutations: Sequence[dict[str, Any]]) -> None: ...

    def close(self) -> None: ...


def send_with_retry(client: BatchClient, batch: list[dict], retries: int, backoff_s: float, exponential: bool) -> None:
    attempt = 0
    while True:
        try:
            client.send(batch)
            return
        except Exception:
            if attempt >= retries:
                raise
            delay = backoff_s * (2**attempt if exponential else 1)
            time.sleep(delay)
            attempt += 1


def write_partitions(
    df: DataFrame,
    client_factory: Callable[[], BatchClient],
    max_actions: int = 10_000,
    max_bytes: int = 64 << 20,
    retries: int = 3,
    backoff_s: float = 0.1,
    exponential: bool = True,
) -> None:
    """Send every row of ``df`` as a mutation dict, in bulk requests per partition.

    A request is flushed at ``max_actions`` mutations or ``max_bytes`` of
    JSON, and retried ``retries`` times with (exponential) backoff. Rows are
    sent in the partition's order, so a transform that orders a delete
    before its upsert within a partition keeps that order.
    """
    def run(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: list[dict] = []
            size = 0
            for row in rows:
                m = row.asDict(recursive=True)
                batch.append(m)
                size += len(json.dumps(m, default=str))
                if len(batch) >= max_actions or size >= max_bytes:
                    send_with_retry(client, batch, retries, backoff_s, exponential)
                    batch, size = [], 0
            if batch:
                send_with_retry(client, batch, retries, backoff_s, exponential)
        finally:
            client.close()

    ship_package(df.sparkSession)
    df.foreachPartition(run)


class JsonLinesClient:
    """A file-backed client: appends each request as JSON lines to one file per writer.

    Useful to land mutations for another system to ingest, and to test the
    writers without a live store.
    """

    def __init__(self, folder: str, prefix: str = "part") -> None:
        import os
        import uuid

        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"{prefix}-{uuid.uuid4().hex}.jsonl")
        self._fh = open(self.path, "a", encoding="utf-8")

    def send(self, mutations: Sequence[dict[str, Any]]) -> None:
        for m in mutations:
            self._fh.write(json.dumps(m, default=str, ensure_ascii=False) + "\n")
        self._fh.flush()

    def close(self) -> None:
        self._fh.close()
