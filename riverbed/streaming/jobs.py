"""Streaming jobs. Each builds a streaming DataFrame from the same operators as
the batch queries and starts it with a checkpoint, so a stopped job resumes
where it left off.

A message is known by its topic partition and offset. Ingest streams remember
every message they have seen, so a late first delivery is never taken for a
copy; use the RocksDB state store for long-running ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.operators import behavior as bh
from riverbed.operators import cdc
from riverbed.operators.keyvalue import hash_upsert
from riverbed.operators.ranking import report_text, top_n_per_window_stream
from riverbed.operators.station import typed_record, with_payload
from riverbed.streaming.keyed_table import KeyedTable


def message_key(msgs: DataFrame) -> list[str]:
    """The columns that name a message: offsets repeat across the partitions of a topic."""
    return [c for c in ("log_partition", "log_offset") if c in msgs.columns]


def once_per_offset_stream(msgs: DataFrame) -> DataFrame:
    """Each message once, however late it or a copy of it arrives."""
    return msgs.dropDuplicates(message_key(msgs))


# --- hot items ---------------------------------------------------------------------

def hot_items_top(msgs: DataFrame, n: int = 3, lateness: str = "3 hours") -> DataFrame:
    """Per complete window, its ``n`` most viewed items as an array (best first): ``window_end_ms, top``."""
    key = message_key(msgs)
    parsed = bh.parse_behavior_log(msgs.select(*key, "line"), keep=tuple(key)).where(F.col("behavior") == "pv")
    # One watermark per chain of stateful operators: copies of a message are
    # identical, so they share the event time and dedup under the ts watermark.
    views = parsed.withWatermark("ts", lateness).dropDuplicates([*key, "ts"])
    # Count each view once, in its five-minute pane; only the counts are copied into the twelve windows.
    panes = views.groupBy(F.window("ts", "5 minutes").alias("pane"), "item_id").agg(F.count(F.lit(1)).alias("views"))
    counts = panes.groupBy(F.window(F.window_time("pane"), "60 minutes", "5 minutes").alias("w"), "item_id").agg(
        F.sum("views").alias("view_count")
    )
    return top_n_per_window_stream(counts, "w", "5 minutes", "view_count", "item_id", n)


def hot_items_rows(msgs: DataFrame, n: int = 3, lateness: str = "3 hours") -> DataFrame:
    """Streaming form of the ranked rows: ``window_end_ms, rnk, item_id, view_count``, once per window."""
    top = hot_items_top(msgs, n, lateness)
    ranked = top.select("window_end_ms", F.posexplode("top").alias("_pos", "_r"))
    return ranked.select(
        "window_end_ms", (F.col("_pos") + 1).cast("long").alias("rnk"), F.col("_r.item_id").alias("item_id"), F.col("_r.view_count").alias("view_count")
    )


def hourly_visitors_stream(msgs: DataFrame, lateness: str = "3 hours") -> DataFrame:
    """Exact distinct users per behaviour and event-time hour, each hour emitted once its watermark passes.

    Deduplicating on ``(hour, behavior, user)`` keeps the hour's window as an
    event-time key, so both the dedup state and the count state are dropped
    once the watermark passes the hour (append mode).
    """
    events = bh.parse_behavior_log(msgs.select("log_offset", "line")).withWatermark("ts", lateness)
    hourly = events.select(F.window("ts", "1 hour").alias("h"), "behavior", "user_id").dropDuplicates(["h", "behavior", "user_id"])
    counts = hourly.groupBy("h", "behavior").agg(F.count(F.lit(1)).alias("uv"))
    return counts.select(F.col("h.start").alias("window_start"), "behavior", "uv")


def hot_items_reports(msgs: DataFrame, n: int = 3, lateness: str = "3 hours") -> DataFrame:
    """Leaderboard reports that are emitted once per window, when the window is complete.

    ``lateness`` is the event-time watermark delay: lines later than that
    after the newest event are past the point where their windows were
    reported. It must exceed the largest lateness in the data for the stream
    to count every line, as the batch query does.
    """
    top = hot_items_top(msgs, n, lateness)
    return top.select("window_end_ms", report_text(F.col("window_end_ms"), F.col("top")).alias("report"))


def start_hot_items(msgs: DataFrame, checkpoint: str, out_path: str, n: int = 3, lateness: str = "3 hours",
                    trigger: dict | None = None, fmt: str = "json") -> StreamingQuery:
    """Write each complete window's report once, append mode: as JSON rows
    (``window_end_ms, report``) or, with ``fmt="text"``, as the report text alone."""
    reports = hot_items_reports(msgs, n, lateness)
    if fmt == "text":
        reports = reports.select(F.col("report").alias("value"))
    writer = reports.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.format(fmt).start(out_path)


# --- visitor counts into a key-value hash -------------------------------------------

def visitor_counts(msgs: DataFrame) -> DataFrame:
    """Exact distinct users per behaviour as an update-mode stream.

    Streams cannot run an exact distinct count, so the stream keeps each
    ``(behavior, user)`` pair once and counts pairs; a repeated or retried
    message adds nothing. The state holds every pair (use the RocksDB state
    store at scale).
    """
    events = bh.parse_behavior_log(msgs.select("log_offset", "line"))
    pairs = events.select("behavior", "user_id").dropDuplicates(["behavior", "user_id"])
    return pairs.groupBy("behavior").agg(F.count(F.lit(1)).alias("uv"))


def upsert_batch(write: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """foreachBatch body for update mode: each changed row is an upsert, never a retraction."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write(batch)

    return run


def start_visitor_counts(msgs: DataFrame, checkpoint: str, write: Callable[[DataFrame], None], trigger: dict | None = None) -> StreamingQuery:
    """Keep ``field = behavior, value = uv`` current in a hash through ``write``.

    Replaying a micro-batch after a failure writes the same values again,
    so the hash ends the same.
    """
    counts = visitor_counts(msgs)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(upsert_batch(write)).start()


def visitor_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """Visitor counts by behaviour; a count never falls, so the largest is the newest."""
    return KeyedTable(spark, table_path, key="behavior", order="uv")


def start_visitor_table(msgs: DataFrame, checkpoint: str, table_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the visitor counts current in a keyed Parquet table."""
    return start_visitor_counts(msgs, checkpoint, visitor_table(msgs.sparkSession, table_path).add, trigger)


# --- CDC ETL ----------------------------------------------------------------------------

def start_cdc_etl(msgs: DataFrame, checkpoint: str, publish: Callable[[DataFrame, int], None], quarantine_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish flattened order changes that pass the status filter; quarantine malformed envelopes.

    ``publish`` takes each micro-batch (``log_offset, value``) and its id:
    :func:`riverbed.sinks.files.publish_to_topic` sends the values to a topic,
    at least once; :func:`riverbed.sinks.files.publish_to_files` lands them
    exactly once.
    """
    unwrapped = cdc.unwrap(once_per_offset_stream(msgs.select(*message_key(msgs), "envelope")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("malformed").isNull() & cdc.status_passes())
        publish(good.select("log_offset", cdc.flatten().alias("value")), batch_id)
        bad = batch.where(F.col("malformed").isNotNull()).select("log_offset", "envelope", F.col("malformed").alias("reason"))
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        batch.unpersist()

    writer = unwrapped.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(write).start()


# --- Parquet ingest ------------------------------------------------------------------------

def start_station_parquet(msgs: DataFrame, checkpoint: str, out_path: str, quarantine_path: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Typed station records as Parquet in one folder per arrival hour, plus a quarantine.

    The file sink commits files only with its checkpoint, so a restart
    neither loses nor duplicates rows.
    """
    recs = with_payload(once_per_offset_stream(msgs.select(*message_key(msgs), "arrival_ts", "payload")))
    good = recs.where(F.col("_obj").isNotNull()).select(
        "log_offset", *typed_record(F.col("_obj")), F.date_format("arrival_ts", "yyyy-MM-dd--HH").alias("hour")
    )
    bad = recs.where(F.col("_obj").isNull()).select("log_offset", "payload", F.lit("not_one_json_object").alias("reason"))
    trig = trigger or {"availableNow": True}
    q1 = good.writeStream.format("parquet").partitionBy("hour").option("checkpointLocation", f"{checkpoint}/good").trigger(**trig).start(out_path)
    q2 = bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/bad").trigger(**trig).start(quarantine_path)
    return [q1, q2]


def start_behavior_ingest(msgs: DataFrame, checkpoint: str, out_path: str, quarantine_path: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Valid behaviour lines as a typed table partitioned by ``event_date``; bad lines quarantined with a reason."""
    lines = once_per_offset_stream(msgs.select(*message_key(msgs), "line"))
    typed = bh.with_behavior_fields(lines)
    good = typed.where(F.col("reject").isNull()).select(
        "log_offset", "user_id", "item_id", "category_id", "behavior",
        F.timestamp_seconds("ts_sec").alias("event_time"), F.to_date(F.timestamp_seconds("ts_sec")).alias("event_date"),
    )
    bad = typed.where(F.col("reject").isNotNull()).select("log_offset", "line", F.col("reject").alias("reason"))
    trig = trigger or {"availableNow": True}
    q1 = good.writeStream.format("parquet").partitionBy("event_date").option("checkpointLocation", f"{checkpoint}/good").trigger(**trig).start(out_path)
    q2 = bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/bad").trigger(**trig).start(quarantine_path)
    return [q1, q2]


# --- last behaviour per user ------------------------------------------------------------------

def start_user_last_behavior(msgs: DataFrame, checkpoint: str, write: Callable[[DataFrame], None], trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, the last valid line per user as an ``HSET`` carrying its offset.

    The store applies a write only when its offset is newer than the one it
    holds, so replays and reordering leave the last write by offset.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        events = bh.parse_behavior_log(batch)
        write(hash_upsert(events, F.lit("user_last_behavior"), F.col("user_id"), F.concat(F.col("item_id").cast("string"), F.col("behavior")), F.col("log_offset")))

    writer = msgs.select("log_offset", "line").writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(run).start()


# --- event-time joins and windows ----------------------------------------------------------

def window_join_stream(visits: DataFrame, profiles: DataFrame, size: str = "5 seconds", disorder: str = "10 seconds") -> DataFrame:
    """Visits joined to profiles of the same name in the same event-time window, append mode.

    ``visits`` carries ``log_offset, visit_time, name``; ``profiles`` carries
    ``log_offset, profile_time, name, age``.

    Both sides carry a watermark of ``disorder``; a window's join state is
    dropped once both watermarks have passed it, and each pair is emitted
    once.
    """
    # One event-time column per side: the window carries the watermark, and
    # the visit time rides along as a plain value.
    # Re-delivered copies share offset and event time, so they are dropped
    # under the same watermark.
    lw = visits.withWatermark("visit_time", disorder).dropDuplicates([*message_key(visits), "visit_time"]).select(
        F.window("visit_time", size).alias("_w"), "name", F.timestamp_micros(F.unix_micros("visit_time")).alias("_vt")
    )
    rw = profiles.withWatermark("profile_time", disorder).dropDuplicates([*message_key(profiles), "profile_time"]).select(
        F.window("profile_time", size).alias("_rw"), F.col("name").alias("_rname"), "age"
    )
    joined = lw.join(rw, (F.col("name") == F.col("_rname")) & (F.col("_w") == F.col("_rw")), "inner")
    return joined.select(F.col("_vt").alias("visit_time"), "name", "age")


def lateness_sums_stream(records: DataFrame, window_ms: int = 5000, disorder: str = "3 seconds", lateness: str = "2 seconds") -> DataFrame:
    """Item sums per event-time window in update mode, tolerating disorder plus lateness.

    Spark has one threshold where the exact batch form has two: the
    watermark delay is disorder plus lateness, so a window updates for late
    records until then and later ones are dropped. Spark drops by the
    previous micro-batch's watermark, so the boundary is approximate.
    """
    delay = f"{_seconds(disorder) + _seconds(lateness)} seconds"
    timed = records.withColumn("_ts", F.timestamp_millis("ts_ms")).withWatermark("_ts", delay)
    sums = timed.groupBy(F.window("_ts", f"{window_ms // 1000} seconds").alias("w"), "item_id").agg(F.sum("count").alias("total"))
    return sums.select("item_id", F.unix_millis(F.col("w.start")).alias("window_start_ms"), "total")


def _seconds(duration: str) -> int:
    n, unit = duration.split()
    return int(n) * {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]


def word_counts_stream(msgs: DataFrame, size: str = "10 seconds", sep_regex: str = ",", disorder: str = "1 minute") -> DataFrame:
    """Words per processing-time (arrival) window, emitted once when the window closes (append mode).

    ``msgs`` carries ``log_offset, arrival_ts, line``; re-delivered copies are
    dropped under the same arrival-time watermark that closes the windows.
    ``disorder`` is how far a partition may lag behind the newest arrival.
    """
    from riverbed.functions.text import java_split

    once = msgs.withWatermark("arrival_ts", disorder).dropDuplicates([*message_key(msgs), "arrival_ts"])
    words = once.where(F.col("line").isNotNull()).select(
        "arrival_ts", F.explode(java_split(F.col("line"), sep_regex)).alias("word")
    )
    counts = words.groupBy(F.window("arrival_ts", size).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), "word", "count")


# --- polled tables, unbounded joins and running aggregates --------------------------------

def start_polling(spark, load: Callable[[], DataFrame], body: Callable[[DataFrame, int], None], checkpoint: str,
                  every: str = "5 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Re-read a table on every trigger and hand the snapshot to ``body(snapshot, poll)``.

    A rate source paces the triggers; each micro-batch calls ``load`` anew
    (a JDBC read re-queries the database). A failed poll is logged and the
    next trigger polls again.
    """
    import logging

    log = logging.getLogger(__name__)

    def run(_ticks: DataFrame, poll: int) -> None:
        try:
            body(load(), poll)
        except Exception:
            log.exception("poll %s failed; polling continues", poll)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    writer = ticks.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": every}))
    return writer.foreachBatch(run).start()


def stream_stream_join(events: DataFrame, versions: DataFrame, key: str = "user_id") -> DataFrame:
    """Inner join of two streams on ``key`` with no time bound (append mode).

    Both sides' rows stay in state without expiry, so state grows with the
    inputs; use the RocksDB state store for large inputs.
    """
    return events.join(versions, key, "inner")


def running_aggregate(records: DataFrame, key: str, value: str, how: str = "count") -> DataFrame:
    """A per-key running count of non-null ``value`` (or sum of it), for update mode."""
    agg = F.count(value) if how == "count" else F.sum(value)
    return records.groupBy(key).agg(agg.alias(f"{value}_{how}"))
