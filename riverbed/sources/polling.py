"""Sources that re-read a whole table or key-value hash on every poll.

There is no change detection: each poll emits every row once. A poll is a
call of a loader function, so a database table or a store snapshot is
re-read each time; a failed poll is logged and the next one still runs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def poll_each(load: Callable[[], DataFrame], polls: Iterable[int], poll_col: str = "poll") -> DataFrame:
    """Union of one fresh load per poll, tagged with the poll number.

    A poll whose load raises is logged and skipped. The union is lazy: each
    branch re-reads its source when the result runs.
    """
    frames = []
    for p in polls:
        try:
            frames.append(load().withColumn(poll_col, F.lit(p).cast("int")))
        except Exception:
            log.exception("poll %s failed; polling continues", p)
    if not frames:
        raise RuntimeError("every poll failed")
    return reduce(DataFrame.unionByName, frames)


def jdbc_loader(spark, url: str, table: str, properties: dict[str, str] | None = None, partition: dict | None = None) -> Callable[[], DataFrame]:
    """A loader reading a database table through Spark's JDBC source.

    ``partition`` may give ``column, lowerBound, upperBound, numPartitions``
    so the read runs in parallel instead of in one task.
    """
    def load() -> DataFrame:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        for k, v in (partition or {}).items():
            reader = reader.option("partitionColumn" if k == "column" else k, str(v))
        return reader.load()

    return load
