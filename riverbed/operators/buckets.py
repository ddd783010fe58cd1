"""Buckets of keys, so that one pandas call serves many small groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

#: Spark calls a pandas function once for each bucket; the fixed cost of a call is thus paid so many times at most.
BUCKETS = 512


def in_buckets(df: DataFrame, *keys: str | Column) -> GroupedData:
    """``df`` grouped by the bucket of its rows' keys, column ``_bucket``: equal keys share one, nulls too.

    Small rows can mean long work for a caller's function, so the tasks are as
    many as the session's shuffle partitions and not joined by size.
    """
    tasks = min(BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.withColumn("_bucket", F.pmod(F.hash(*keys), F.lit(BUCKETS))).repartition(tasks, "_bucket").groupBy("_bucket")


def group_numbers(rows: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    """The number of each row's group, from 0 in order of appearance; null keys are equal."""
    return rows.groupby(list(keys), dropna=False, sort=False).ngroup().to_numpy()
