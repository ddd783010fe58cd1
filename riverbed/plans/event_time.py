"""Event-time windows over the behaviour log: tumbling sums and allowed lateness.

Each valid line becomes a timed record ``(ts_ms = ts * 1000, item_id, count 1)``
taken in arrival (``log_offset``) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators.lateness import label_lateness, sum_with_lateness
from riverbed.operators.windows import tumbling_sum_first
from riverbed.plans.behavior_sql import VALID_BEHAVIOR_CTE
from riverbed.plans.clickstream import valid_events

WINDOW_MS = 5000
DISORDER_MS = 3000
LATENESS_MS = 2000


def timed_records(spark: SparkSession, root: str) -> DataFrame:
    events = valid_events(spark, root, columns=("log_offset", "item_id", "ts"))
    return events.select("log_offset", (F.unix_seconds("ts") * 1000).alias("ts_ms"), "item_id", F.lit(1).alias("count"))


def tumbling_event_sum(spark: SparkSession, root: str) -> DataFrame:
    """Counts per item and 5 s window, with the time of the window's first record."""
    agg = tumbling_sum_first(timed_records(spark, root), "item_id", "ts_ms", "count", "log_offset", WINDOW_MS)
    return agg.select("item_id", "window_start_ms", "total", "first_ts_ms")


TUMBLING_EVENT_SUM_SQL = f"""
WITH {VALID_BEHAVIOR_CTE}
SELECT item_id, (ts_sec * 1000) - ((ts_sec * 1000) % 5000) AS window_start_ms, count(*) AS total,
       arg_min(ts_sec * 1000, log_offset) AS first_ts_ms
FROM valid GROUP BY ALL
"""


def allowed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Each record labelled on time, late or dropped (3 s disorder, 2 s lateness)."""
    labelled = label_lateness(timed_records(spark, root), "log_offset", "ts_ms", WINDOW_MS, DISORDER_MS, LATENESS_MS)
    return labelled.select("log_offset", "status")


LATENESS_CTE = f"""
{VALID_BEHAVIOR_CTE},
rec AS (
  SELECT log_offset, item_id, ts_sec * 1000 AS ts_ms, (ts_sec * 1000) - ((ts_sec * 1000) % 5000) AS window_start_ms,
         max(ts_sec * 1000) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM valid
),
labelled AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < window_start_ms + 5000 - 1 THEN 'on_time'
                 WHEN wm < window_start_ms + 5000 - 1 + 2000 THEN 'late'
                 ELSE 'dropped' END AS status
  FROM rec
)
"""

ALLOWED_LATENESS_SQL = f"""
WITH {LATENESS_CTE}
SELECT log_offset, status FROM labelled
"""


def item_sum_lateness_job(spark: SparkSession, root: str) -> DataFrame:
    """Per item and 5 s window, the sum over records not dropped for lateness."""
    labelled = label_lateness(timed_records(spark, root), "log_offset", "ts_ms", WINDOW_MS, DISORDER_MS, LATENESS_MS)
    return sum_with_lateness(labelled, "item_id", "count").select("item_id", "window_start_ms", "total")


ITEM_SUM_LATENESS_JOB_SQL = f"""
WITH {LATENESS_CTE}
SELECT item_id, window_start_ms, count(*) AS total FROM labelled WHERE status <> 'dropped' GROUP BY ALL
"""
