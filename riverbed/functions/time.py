"""Time expressions: strict parsing, epoch conversions, load stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_datetime(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A real date-time written exactly as ``yyyy-MM-dd HH:mm:ss``, else null.

    The shape check rejects padded or partial text; the strict parser rejects
    impossible dates such as February 30th.
    """
    shaped = text.rlike(DATETIME_SHAPE) if fmt == "yyyy-MM-dd HH:mm:ss" else F.lit(True)
    return F.when(shaped, F.try_to_timestamp(text, F.lit(fmt)))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def load_time_stamp(clock: Column | None = None, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """The load time as text; ``clock`` defaults to the query's current time."""
    return F.date_format(clock if clock is not None else F.current_timestamp(), fmt)
