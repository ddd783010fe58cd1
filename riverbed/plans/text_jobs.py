"""Text-line jobs: tokens, side outputs, word counts in processing-time
windows, a SQL function over the typed stream, and typing by a table's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import WHITESPACE, java_split
from riverbed.operators.words import split_side_output, tokenize as tokenize_lines
from riverbed.operators.windows import word_counts_per_window
from riverbed.sources.tables import message_table, once_per_offset

#: Lines whose words one task counts; more lines take more tasks, not more memory.
LINES_PER_TASK = 250_000

# DuckDB form of the line split: inner empty fields kept, trailing ones dropped.
SPLIT_COMMA_EXPR = """CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"""


def person_lines(spark: SparkSession, root: str) -> DataFrame:
    msgs = message_table(spark, root, "person_msgs", ["log_offset", "topic", "arrival_ts", "line"])
    return once_per_offset(msgs)


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """One row per comma-separated token of each line, with its 1-based position."""
    return tokenize_lines(person_lines(spark, root).select("log_offset", "line"))


TOKENIZE_SQL = f"""
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, line FROM person_msgs WHERE line IS NOT NULL),
t AS (SELECT log_offset, {SPLIT_COMMA_EXPR} AS toks FROM msgs)
SELECT log_offset, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t
"""


def side_output_words_job(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case words, routed ``rejected`` when longer than five characters, else ``main``."""
    routed = split_side_output(person_lines(spark, root).select("log_offset", "line"))
    return routed.select("log_offset", "pos", "route", "token")


SIDE_OUTPUT_WORDS_JOB_SQL = f"""
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, lower(line) AS line FROM person_msgs WHERE line IS NOT NULL),
t AS (SELECT log_offset, {SPLIT_COMMA_EXPR} AS toks FROM msgs),
u AS (SELECT log_offset, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token FROM t)
SELECT log_offset, pos, CASE WHEN length(token) > 5 THEN 'rejected' ELSE 'main' END AS route, token FROM u
"""


def tumbling_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words of comma-separated behaviour lines per 10 s arrival-time window."""
    stored = message_table(spark, root, "behavior_msgs", ["log_offset", "arrival_ts", "line"])
    tasks = 1 + stored.count() // LINES_PER_TASK
    msgs = once_per_offset(stored.repartition(tasks, "log_offset"))
    words = msgs.where(F.col("line").isNotNull()).select("arrival_ts", F.explode(java_split(F.col("line"), ",")).alias("word"))
    counts = word_counts_per_window(words, "arrival_ts", "10 seconds", tasks=tasks)
    return counts.select(F.col("w.start").alias("window_start"), "word", "count")


TUMBLING_WORD_COUNT_SQL = f"""
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, arrival_ts, line FROM behavior_msgs WHERE line IS NOT NULL),
t AS (SELECT arrival_ts, unnest({SPLIT_COMMA_EXPR}) AS word FROM msgs)
SELECT make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS window_start, word, count(*) AS count
FROM t GROUP BY ALL
"""


def sliding_word_count(spark: SparkSession, root: str) -> DataFrame:
    """White-space separated words over 5 s arrival-time windows sliding every second."""
    lines = person_lines(spark, root).where(F.col("line").isNotNull())
    words = lines.select("arrival_ts", F.explode(java_split(F.col("line"), WHITESPACE)).alias("word"))
    counts = word_counts_per_window(words, "arrival_ts", "5 seconds", "1 second")
    return counts.select(F.col("w.end").alias("window_end"), "word", "count")


SLIDING_WORD_COUNT_SQL = """
WITH msgs AS (SELECT DISTINCT ON (log_offset) log_offset, arrival_ts, line FROM person_msgs WHERE line IS NOT NULL),
s AS (SELECT arrival_ts, regexp_replace(line, '[ \\t\\n\\r\\f\\v]+$', '') AS stripped, line FROM msgs),
t AS (
  SELECT arrival_ts, unnest(CASE WHEN line = '' THEN [''] WHEN stripped = '' THEN []::VARCHAR[]
                                 ELSE string_split_regex(stripped, '[ \\t\\n\\r\\f\\v]') END) AS word
  FROM s
)
SELECT make_timestamp(((epoch_us(arrival_ts) // 1000000) + i) * 1000000) AS window_end, word, count(*) AS count
FROM t, range(1, 6) r(i) GROUP BY ALL
"""
