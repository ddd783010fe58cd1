"""DuckDB SQL fragments shared by the DuckDB SQL of the behaviour-log queries."""

# Common table expressions: one row per message (``msgs``), the split fields
# (``fields``) and the valid, typed lines (``valid``).
VALID_BEHAVIOR_CTE = """
msgs AS (SELECT DISTINCT ON (log_offset) * FROM behavior_msgs),
fields AS (
  SELECT log_offset, log_partition, arrival_ts, line, string_split(line, ',') AS p FROM msgs
),
typed AS (
  SELECT log_offset, log_partition, line,
    CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(p[2], '-?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS category_id,
    p[4] AS behavior,
    CASE WHEN regexp_full_match(p[5], '-?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS ts_sec
  FROM fields
  WHERE line IS NOT NULL AND len(p) >= 5
),
valid AS (
  SELECT * FROM typed
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts_sec IS NOT NULL
    AND ts_sec >= 0 AND ts_sec < 100000000000
)
"""
