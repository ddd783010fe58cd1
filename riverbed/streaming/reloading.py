"""A dimension table that is reloaded on a schedule while a stream runs."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.joins import reload_time

LOADS = "reloaded_at long, folder string"


class ReloadedTable:
    """Snapshots of a changing table, one for each reload time, kept under ``path``.

    ``load(at)`` reads the whole table; a database gives its present rows, a
    versioned table those in force at ``at``. Reload times are whole multiples of
    ``every_s`` seconds. A snapshot is recorded once it is complete and never
    changes, so a replayed micro-batch finds the table that it saw before. A
    stream that catches up after a stop reloads once for each time it missed.
    One stream uses one instance.
    """

    def __init__(self, spark: SparkSession, path: str, load: Callable[[dt.datetime], DataFrame], every_s: int = 300) -> None:
        self.spark, self.path, self.load, self.every_s = spark, path.rstrip("/"), load, every_s
        self.folders = self._recorded()

    def _recorded(self) -> dict[int, str]:
        try:
            loads = self.spark.read.schema(LOADS).parquet(f"{self.path}/loads").groupBy("reloaded_at").agg(F.min("folder")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {at: folder for at, folder in loads}

    def snapshot(self, at: int) -> DataFrame:
        """The table as reloaded at ``at`` (epoch seconds); it is loaded if it was not before."""
        if at not in self.folders:
            folder = f"{self.path}/snapshot-{at}-{uuid.uuid4().hex}"
            self.load(dt.datetime.fromtimestamp(at, dt.timezone.utc)).write.parquet(folder)
            self.spark.createDataFrame([(at, folder)], LOADS).write.mode("append").parquet(f"{self.path}/loads")
            self.folders[at] = folder
        return self.spark.read.parquet(self.folders[at])

    def enrich(self, batch: DataFrame, time: str, key: str, columns: Sequence[str]) -> DataFrame:
        """Adds ``columns`` of the row with the same ``key`` from the last reload at or before each row's ``time``.

        Rows without a match stay, with nulls. The table has one row per key.
        """
        stamped = batch.withColumn("_at", F.unix_seconds(reload_time(F.col(time), self.every_s)))
        # One row per reload that the batch spans.
        needed = sorted(r[0] for r in stamped.where("_at IS NOT NULL").select("_at").distinct().collect())
        if not needed:
            return stamped.select(*batch.columns, *[F.lit(None).cast("string").alias(c) for c in columns])
        tables = [self.snapshot(at).select(F.lit(at).alias("_at"), F.col(key).alias("_key"), *columns) for at in needed]
        table = reduce(DataFrame.unionByName, tables)
        matches = (stamped["_at"] == table["_at"]) & (stamped[key] == table["_key"])
        return stamped.join(table, matches, "left").select(*[stamped[c] for c in batch.columns], *[table[c] for c in columns])
