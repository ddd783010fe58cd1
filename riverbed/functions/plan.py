"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often later filters use them.

    Catalyst pushes filters below projections by substituting the projected
    expressions, so a costly expression (a split, a JSON parse) used by
    several predicates would run once per use. Producing the columns from a
    one-row ``inline`` keeps them as real attributes: filters stop above the
    generator and read the computed values.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))
    return df.select("*", F.inline(packed))
