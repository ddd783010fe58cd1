"""Top-N per window and the text leaderboard built from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, group: str | Sequence[str], score: str, tie: str | Sequence[str], n: int, rank_name: str = "rnk"
) -> DataFrame:
    """Keep the ``n`` best rows per ``group``: ``score`` descending, then ``tie`` ascending.

    Ranks start at 1; a group with fewer rows keeps them all. Spark plans the
    filter on ``row_number`` as a group limit that also runs before the
    shuffle, so each task forwards at most ``n`` rows per group.
    """
    ties = [tie] if isinstance(tie, str) else tie
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), *ties)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(rank_name) <= n)


def ranked_array(rows, score: str, tie: str, n: int):
    """Sort an array of structs by ``score`` descending, then ``tie`` ascending, and keep ``n``."""
    ordered = F.array_sort(
        rows,
        lambda a, b: F.when(a[score] > b[score], -1)
        .when(a[score] < b[score], 1)
        .when(a[tie] < b[tie], -1)
        .when(a[tie] > b[tie], 1)
        .otherwise(0),
    )
    return F.slice(ordered, 1, n)


def top_n_per_window_stream(
    counts: DataFrame, window: str, slide: str, score: str, tie: str, n: int, shards: int = 64
) -> DataFrame:
    """Streaming top-N per window for append mode: ``window_end_ms, top`` (array, best first).

    Ranking functions are not allowed on streams, so chained aggregations
    regroup the windowed counts through the window's event time (sharing the
    watermark) and each window is emitted once, when the watermark has passed
    it. The first level keeps the top ``n`` per window and shard of items
    (``hash(tie) % shards``), the second the top ``n`` of those per window,
    so no state row ever holds more than a shard's items, and the final one
    at most ``shards * n``.
    """
    shard = F.pmod(F.hash(F.col(tie)), F.lit(shards))
    first = counts.groupBy(F.window(F.window_time(window), slide).alias("_slot"), shard.alias("_shard")).agg(
        ranked_array(F.collect_list(F.struct(F.col(score), F.col(tie))), score, tie, n).alias("_top")
    )
    second = first.groupBy(F.window(F.window_time("_slot"), slide).alias("_win")).agg(
        ranked_array(F.flatten(F.collect_list("_top")), score, tie, n).alias("top")
    )
    return second.select(F.unix_millis(F.col("_win.end")).alias("window_end_ms"), "top")


def report_text(window_end_ms, rows, item: str = "item_id", count: str = "view_count"):
    """The leaderboard text of one window from its ranked rows (best first).

    A rule of 36 '=', the line ``time: `` with the window end minus 1 ms as
    ``yyyy-MM-dd HH:mm:ss.SSS`` (UTC), one line ``No<i>: item=<id> views=<n>``
    per rank numbered from 0, and a closing rule; every line ends with a
    newline.
    """
    rule = "=" * 36
    lines = F.transform(rows, lambda r, i: F.format_string("No%d: item=%d views=%d\n", i, r[item], r[count]))
    stamp = F.date_format(F.timestamp_millis(window_end_ms - 1), "yyyy-MM-dd HH:mm:ss.SSS")
    return F.concat(F.lit(rule + "\n"), F.lit("time: "), stamp, F.lit("\n"), F.array_join(lines, ""), F.lit(rule + "\n"))


def leaderboard_report(
    ranked: DataFrame,
    window_end_ms: str = "window_end_ms",
    rank: str = "rnk",
    item: str = "item_id",
    count: str = "view_count",
) -> DataFrame:
    """One text report per window from its ranked rows (at most N per window, so gathering is bounded)."""
    gathered = ranked.groupBy(window_end_ms).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank), F.col(item), F.col(count)))).alias("_rows")
    )
    return gathered.select(window_end_ms, report_text(F.col(window_end_ms), F.col("_rows"), item, count).alias("report"))
