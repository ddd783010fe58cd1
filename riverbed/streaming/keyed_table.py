"""A keyed table kept as an append-only log of changes in Parquet.

Every change carries its order, and a removal is a change like any other, so
the newest change of a key decides however often, or however late, an old one
arrives again. A micro-batch only adds its own changes. Now and then the log is
folded into a new generation that holds one change per key; older generations
stay until the table's owner expires them. All reads and writes go through
Spark, so a table may live on any filesystem that Spark can write.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks the removal of a key.
DELETED = "_deleted"


class KeyedTable:
    """The table under ``path`` with one row per ``key``, decided by the largest ``order``.

    A table has one writer, which makes its own instance when it starts.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: str, fold_every: int = 100) -> None:
        self.spark, self.path, self.key, self.order = spark, path.rstrip("/"), key, order
        self.fold_every = fold_every
        self.generation = self._newest_generation()
        self.added = 0

    def _newest_generation(self) -> int:
        try:
            return self.spark.read.schema("generation int").parquet(f"{self.path}/generations").agg(F.max("generation")).first()[0] or 0
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0

    def _changes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/changes-{self.generation:06d}")

    def _newest_changes(self) -> DataFrame:
        changes = self._changes()
        rest = [c for c in changes.columns if c != self.key]
        newest = changes.groupBy(self.key).agg(F.max_by(F.struct(*rest), self.order).alias("_newest"))
        return newest.select(self.key, *[F.col(f"_newest.{c}").alias(c) for c in rest])

    def add(self, changes: DataFrame) -> None:
        """Add changed rows; those whose ``_deleted`` is true remove their key."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        changes.write.mode("append").parquet(f"{self.path}/changes-{self.generation:06d}")
        self.added += 1
        if self.added % self.fold_every == 0:
            self.fold()

    def fold(self) -> None:
        """Start a generation with only the newest change of each key, removals included.

        The generation counts once its number is recorded, after its rows are
        complete; a fold that broke off before that is repeated harmlessly.
        """
        following = self.generation + 1
        self._newest_changes().write.mode("append").parquet(f"{self.path}/changes-{following:06d}")
        self.spark.range(1).select(F.lit(following).alias("generation")).write.mode("append").parquet(f"{self.path}/generations")
        self.generation = following

    def read(self) -> DataFrame:
        """The current rows."""
        return self._newest_changes().where(~F.col(DELETED)).drop(DELETED)
