"""Time windows: sliding and tumbling counts and sums, on event or processing time.

Windows are epoch-aligned ``[start, end)``. They are built with Spark's
``window`` function so the same expression plans in batch and in streaming.
Counting is a hash aggregation with a map-side partial step, so a hot key
(one item with a third of all rows) is reduced to one row per task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.ranking import top_n


def sliding_count(
    df: DataFrame,
    ts: str,
    size: str,
    slide: str,
    keys: Sequence[str],
    count_name: str = "view_count",
) -> DataFrame:
    """Rows per window and key: ``window_end_ms, *keys, count_name``.

    A row counts in every window that holds its time.
    """
    counted = df.groupBy(F.window(ts, size, slide).alias("w"), *keys).agg(F.count(F.lit(1)).alias(count_name))
    return counted.select(F.unix_millis(F.col("w.end")).alias("window_end_ms"), *keys, count_name)


def sliding_count_by_panes(
    df: DataFrame,
    ts: str,
    size_s: int,
    slide_s: int,
    keys: Sequence[str],
    count_name: str = "view_count",
    top: int | None = None,
) -> DataFrame:
    """Batch form of :func:`sliding_count` for a window size that is a multiple of the slide.

    Rows are first counted per key and slide-sized pane (a mergeable count
    with a map-side partial step, so a hot key collapses to one row per pane
    per task). A pane adds its count to a key's windows from the first that
    holds it and takes it away after the last, so the running sum of these
    changes is the key's count until the next change. Only results are copied
    into windows: a task sorts two changes per pane, however many windows
    overlap.

    ``top`` is for callers that rank each window by count, ties by ``keys``
    ascending, and keep so many. Counts that hold for the same windows meet in
    all of them, so only the ``top`` best of these are copied.
    """
    if size_s % slide_s:
        return sliding_count(df, ts, f"{size_s} seconds", f"{slide_s} seconds", keys, count_name)
    per_window = size_s // slide_s
    pane = F.floor(F.unix_seconds(ts) / F.lit(slide_s))
    panes = df.groupBy(*keys, pane.alias("_pane")).agg(F.count(F.lit(1)).alias("_n"))
    first, after = F.col("_pane") + 1, F.col("_pane") + per_window + 1
    # Panes are dealt by key before each becomes two changes, which halves what is shuffled.
    dealt = panes.repartition(*keys) if keys else panes
    changes = dealt.select(*keys, F.stack(F.lit(2), first, F.col("_n"), after, -F.col("_n")).alias("_end", "_change"))
    in_order = Window.partitionBy(*keys).orderBy("_end")
    runs = changes.select(*keys, "_end", F.lead("_end").over(in_order).alias("_next"), F.sum("_change").over(in_order).alias(count_name))
    runs = runs.where((F.col("_next") > F.col("_end")) & (F.col(count_name) > 0))
    if top is not None:
        runs = top_n(runs, ["_end", "_next"], count_name, keys, top)
    spread = runs.select(F.explode(F.sequence("_end", F.col("_next") - 1)).alias("_end"), *keys, count_name)
    return spread.select((F.col("_end") * F.lit(slide_s * 1000)).alias("window_end_ms"), *keys, count_name)


def tumbling_window_start_ms(ts_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def tumbling_sum_first(
    df: DataFrame,
    key: str,
    ts_ms: str,
    value: str,
    order: str,
    size_ms: int,
) -> DataFrame:
    """Sum ``value`` per key and tumbling window, carrying the time of the first record.

    ``first_ts_ms`` is the ``ts_ms`` of the record with the smallest ``order``;
    ``min_by`` keeps that choice deterministic and mergeable.
    """
    start = tumbling_window_start_ms(F.col(ts_ms), size_ms)
    return df.groupBy(key, start.alias("window_start_ms")).agg(
        F.sum(value).alias("total"),
        F.min_by(ts_ms, order).alias("first_ts_ms"),
    )


def word_counts_per_window(
    words: DataFrame,
    ts: str,
    size: str,
    slide: str | None = None,
    word: str = "word",
    tasks: int | None = None,
) -> DataFrame:
    """Occurrences per word and processing- or event-time window.

    Most words are new to their window, so counting before the shuffle saves
    little and holds nearly every word of a task. With ``tasks`` words are dealt
    to so many tasks first, which bounds what each one holds.
    """
    window = F.window(ts, size, slide) if slide else F.window(ts, size)
    if tasks:
        return words.select(window.alias("w"), word).repartition(tasks, "w", word).groupBy("w", word).agg(F.count(F.lit(1)).alias("count"))
    return words.groupBy(window.alias("w"), word).agg(F.count(F.lit(1)).alias("count"))
