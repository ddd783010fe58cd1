"""Lookups against a store that cannot be scanned into a DataFrame.

When a hash can be read whole, a left join to its snapshot is the better
plan. Otherwise each Arrow batch of rows asks the store for its distinct
keys in bulk (``mget``), with up to ``concurrency`` requests in flight and a
time limit per request; a request that times out or fails counts as a miss
for its keys. Every input row gives exactly one output row.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from concurrent.futures import TimeoutError as FutureTimeout
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riverbed.session import ship_package


class MultiGetClient(Protocol):
    def mget(self, keys: Sequence[str]) -> Sequence[str | None]: ...

    def close(self) -> None: ...


def _lookup_batches(
    batches: Iterator[pd.DataFrame],
    key: str,
    out: str,
    client_factory: Callable[[], MultiGetClient],
    chunk: int,
    concurrency: int,
    timeout_s: float,
) -> Iterator[pd.DataFrame]:
    own, opened = threading.local(), []

    def fetch(keys: Sequence[str]) -> Sequence[str | None]:
        if not hasattr(own, "client"):
            own.client = client_factory()
            opened.append(own.client)
        return own.client.mget(keys)

    pool = ThreadPoolExecutor(max_workers=concurrency)
    try:
        for pdf in batches:
            keys = [k for k in pd.unique(pdf[key].dropna())]
            found: dict[str, str | None] = {}
            chunks = [keys[i : i + chunk] for i in range(0, len(keys), chunk)]
            futures = [(c, pool.submit(fetch, c)) for c in chunks]
            for c, fut in futures:
                try:
                    values = fut.result(timeout=timeout_s)
                    found.update(zip(c, values))
                except FutureTimeout:
                    found.update((k, None) for k in c)
            pdf[out] = pdf[key].map(lambda k: found.get(k) if k is not None else None)
            yield pdf
    finally:
        pool.shutdown(wait=False, cancel_futures=True)
        for client in opened:
            client.close()


def lookup_by_client(
    df: DataFrame,
    key: str,
    out: str,
    client_factory: Callable[[], MultiGetClient],
    chunk: int = 500,
    concurrency: int = 4,
    timeout_s: float = 1.0,
) -> DataFrame:
    """Add ``out``: the store's value for ``key`` (string), null on a miss or a timeout.

    Any other failure of the store fails the task, so an outage is never taken
    for missing keys. Each thread has a client of its own.

    ``concurrency=1`` gives the blocking, one-request-at-a-time form.
    """
    ship_package(df.sparkSession)
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.StringType())])

    def run(batches):
        return _lookup_batches(batches, key, out, client_factory, chunk, concurrency, timeout_s)

    return df.mapInPandas(run, schema)
