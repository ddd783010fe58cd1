"""Streaming jobs that keep external stores and tables current through ``foreachBatch``.

A micro-batch may be replayed after a failure, so every body here is
idempotent: keyed writes carry their order, and other results land in folders
named by the batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.json import parse_json_object
from riverbed.functions.plan import with_once
from riverbed.operators import cdc
from riverbed.operators.documents import fold_documents, route_index, rows_to_documents, upsert_delete_actions
from riverbed.operators.wide_column import rows_to_cells
from riverbed.operators.words import split_side_output
from riverbed.plans.app_logs import app_errors, app_event_outcomes
from riverbed.sinks import jdbc, stores
from riverbed.sinks.writer import BatchClient, write_partitions
from riverbed.streaming.jobs import message_key
from riverbed.streaming.keyed_table import KeyedTable
from riverbed.streaming.reloading import ReloadedTable


def _start(df: DataFrame, body: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(body).start()


# --- keyed Parquet tables -------------------------------------------------------------

def order_table(spark: SparkSession, table_path: str) -> KeyedTable:
    """The current order table: one row per order id, decided by the change with the largest offset."""
    return KeyedTable(spark, table_path, key="id", order="last_offset")


def start_cdc_latest_state(msgs: DataFrame, checkpoint: str, table_path: str, quarantine_path: str, fields: Sequence[str], trigger: dict | None = None) -> StreamingQuery:
    """Keep the current order table: insert, update and delete by id, in offset order.

    An old change that is delivered again never overrides a newer one.
    """
    table = order_table(msgs.sparkSession, table_path)

    def body(batch: DataFrame, batch_id: int) -> None:
        un = cdc.unwrap(batch).persist()
        un.where(F.col("malformed").isNotNull()).select("log_offset", "envelope", F.col("malformed").alias("reason")).write.mode(
            "overwrite"
        ).parquet(f"{quarantine_path}/batch={batch_id}")
        orders = un.where(F.col("malformed").isNull() & (F.col("table_name") == "orders"))
        keyed = orders.select(
            cdc.key_value().alias("id"), F.col("log_offset").alias("_seq"),
            F.struct(F.col("change_type"), *[cdc.column_value(f).alias(f) for f in fields]).alias("_rec"),
        )
        last = keyed.groupBy("id").agg(F.max_by("_rec", "_seq").alias("_rec"), F.max("_seq").alias("last_offset"))
        changes = last.select(
            "id", *[F.col(f"_rec.{f}").alias(f) for f in fields], "last_offset",
            F.coalesce(F.col("_rec.change_type") == "DELETE", F.lit(False)).alias("_deleted"),
        )
        table.add(changes)
        un.unpersist()

    return _start(msgs.select("log_offset", "envelope"), body, checkpoint, trigger)


# --- database loads ---------------------------------------------------------------------

def start_cdc_load(msgs: DataFrame, checkpoint: str, url: str, table: str, quarantine_path: str,
                   properties: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append flattened order changes with exactly 20 fields to a database table by position;
    quarantine malformed envelopes and other field counts."""
    names = cdc.ORDER_COLUMNS

    def body(batch: DataFrame, batch_id: int) -> None:
        un = cdc.unwrap(batch).persist()
        kept = un.where(F.col("malformed").isNull() & cdc.status_passes())
        n, fields = cdc.split_positional(cdc.flatten(), names)
        rows = kept.select("log_offset", n.alias("n_fields"), *fields).persist()
        jdbc.append_rows(rows.where(F.col("n_fields") == len(names)).drop("n_fields", "log_offset"), url, table, properties)
        bad_env = un.where(F.col("malformed").isNotNull()).select("log_offset", F.col("malformed").alias("reason"))
        bad_count = rows.where(F.col("n_fields") != len(names)).select("log_offset", F.lit("field_count").alias("reason"))
        bad_env.unionByName(bad_count).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        rows.unpersist()
        un.unpersist()

    return _start(msgs.select("log_offset", "envelope"), body, checkpoint, trigger)


# --- search documents ----------------------------------------------------------------------

def start_doc_upsert_delete(records: DataFrame, checkpoint: str, index: str, client_factory: Callable[[], BatchClient],
                            fields: Sequence[str], trigger: dict | None = None, write: str = "upsert") -> StreamingQuery:
    """Per micro-batch, fold merges and deletes per document and send each delete before its write.

    ``records`` carries ``doc_id``, ``seq``, ``is_delete`` and the fields.
    Actions carry their order, so a store can refuse old records that are
    delivered again. ``write="update"`` never creates a document.
    """
    def body(batch: DataFrame, batch_id: int) -> None:
        folded = fold_documents(batch, "doc_id", "seq", F.col("is_delete"), fields)
        actions = stores.upsert_delete_mutations(upsert_delete_actions(folded, "doc_id", fields, write), index)
        write_partitions(actions, client_factory, max_actions=100_000, retries=3, backoff_s=1.0, exponential=False)

    return _start(records, body, checkpoint, trigger)


def start_routed_index(records: DataFrame, checkpoint: str, client_factory: Callable[[], BatchClient], quarantine_path: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Bulk-append each JSON record to the index named by its ``log_type``; retry failed bulk requests.

    The message's partition and offset are the document id, so a replayed
    micro-batch overwrites its own documents instead of adding copies. Records
    that are not one JSON object go to the quarantine.
    """
    def body(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(F.col("_obj").isNull()).select("log_offset", "payload", F.lit("not_one_json_object").alias("reason"))
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        docs = batch.where(F.col("_obj").isNotNull()).select(
            route_index(F.col("_obj")).alias("index"), F.concat_ws("-", *message_key(batch)).alias("doc_id"), F.col("payload").alias("body")
        )
        write_partitions(stores.index_mutations(docs, index_col="index"), client_factory, max_actions=10_000, max_bytes=1 << 30)

    return _start(records, body, checkpoint, trigger)


def start_document_upserts(rows: DataFrame, checkpoint: str, index: str, key: Sequence[str], client_factory: Callable[[], BatchClient],
                           trigger: dict | None = None) -> StreamingQuery:
    """Update-mode results upserted as one document per ``key``.

    The id comes from the key columns alone, so a changed result replaces the
    document of the earlier one.
    """
    def body(batch: DataFrame, batch_id: int) -> None:
        docs = rows_to_documents(batch, batch.columns, id_columns=key)
        write_partitions(stores.index_mutations(docs, index=index, op="upsert"), client_factory)

    return _start(rows, body, checkpoint, trigger, mode="update")


# --- enriched app errors ---------------------------------------------------------------

def start_app_error_monitor(msgs: DataFrame, users: ReloadedTable, checkpoint: str, out_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each app error with its user's city (``log_offset, arrival_ts, user_id, city``) as it arrives.

    ``users`` has one row per ``user_id`` (text). Re-delivered messages are
    written again; :func:`riverbed.plans.app_logs.errors_by_city` counts each once.
    """
    def body(batch: DataFrame, batch_id: int) -> None:
        records = with_once(batch, _obj=parse_json_object(F.col("payload"))).where(F.col("_obj").isNotNull())
        enriched = users.enrich(app_errors(records), "arrival_ts", "user_id", ["city"])
        enriched.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return _start(msgs.select("log_offset", "arrival_ts", "payload"), body, checkpoint, trigger)


# --- wide-column cells, side outputs, analytical store ----------------------------------

def start_wide_column_puts(events: DataFrame, checkpoint: str, table: str, client_factory: Callable[[], BatchClient], trigger: dict | None = None) -> StreamingQuery:
    """Put ``info:userid`` and ``info:behavior`` cells in row ``<user>_<ts>`` for each event.

    The largest offset wins per cell, also across batches: it is the cell's
    version, so an old line that is delivered again changes nothing. The client creates the table with its
    family when it is absent.
    """
    def body(batch: DataFrame, batch_id: int) -> None:
        row_key = F.concat(F.col("user_id").cast("string"), F.lit("_"), F.unix_seconds("ts").cast("string"))
        cells = rows_to_cells(batch, row_key, "info", {"userid": F.col("user_id"), "behavior": F.col("behavior")}, F.col("log_offset"))
        write_partitions(stores.put_mutations(cells, table), client_factory)

    return _start(events, body, checkpoint, trigger)


def start_side_output_words(lines: DataFrame, checkpoint: str, main_path: str, side_path: str, label: str = "rejected: ",
                            trigger: dict | None = None) -> StreamingQuery:
    """Main tokens to one output; long tokens, each after ``label``, to a side output."""
    def body(batch: DataFrame, batch_id: int) -> None:
        routed = split_side_output(batch.where(F.col("line").isNotNull())).persist()
        routed.where("route = 'main'").select("log_offset", "pos", "token").write.mode("overwrite").parquet(f"{main_path}/batch={batch_id}")
        side = routed.where("route = 'rejected'").select(F.concat(F.lit(label), "token").alias("value"))
        side.write.mode("overwrite").text(f"{side_path}/batch={batch_id}")
        routed.unpersist()

    return _start(lines.select("log_offset", "line"), body, checkpoint, trigger)


def _with_outcome_counts(outcomes: DataFrame) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """``outcomes`` and a function that gives its outcome counts once it was written; the rows are read once."""
    seen = Observation("delivery")
    counts = [F.count(F.when(F.col("outcome") == name, 1)).alias(name) for name in ("sent", "dropped", "failed")]
    return outcomes.observe(seen, *counts), lambda: {k: int(v) for k, v in seen.get.items()}


def deliver_events(outcomes: DataFrame, out_path: str, batch_id: int, payload: str = "payload") -> dict[str, int]:
    """Add sent events as JSON lines partitioned by ``time_bucket`` and return outcome counts.

    Each delivery has its own folder, so it keeps what others stored; the same
    ``batch_id`` again replaces only its own lines.
    """
    observed, counts = _with_outcome_counts(outcomes)
    observed.where("outcome = 'sent'").select("time_bucket", F.col(payload).alias("value")).write.mode("overwrite").partitionBy(
        "time_bucket"
    ).text(f"{out_path}/batch={batch_id}")
    return counts()


def start_app_event_delivery(msgs: DataFrame, checkpoint: str, out_path: str, report: Callable[[int, dict[str, int]], None],
                             trigger: dict | None = None) -> StreamingQuery:
    """Deliver app events by hour as they arrive; ``report`` gets each micro-batch's outcome counts.

    :func:`riverbed.plans.app_logs.app_event_cube` rolls the delivered events up,
    each message once however often it was delivered.
    """
    def body(batch: DataFrame, batch_id: int) -> None:
        observed, counts = _with_outcome_counts(app_event_outcomes(batch))
        sent = observed.where("outcome = 'sent'").drop("outcome")
        sent.withColumn("hour", F.date_format("hour_start", "yyyy-MM-dd-HH")).write.mode("overwrite").partitionBy("hour").parquet(f"{out_path}/batch={batch_id}")
        report(batch_id, counts())

    return _start(msgs.select("log_offset", "payload"), body, checkpoint, trigger)


def start_sql_to_index(
    msgs: DataFrame,
    fields: Sequence[tuple[str, str]],
    view: str,
    query: str,
    checkpoint: str,
    quarantine_path: str,
    index: str,
    key: Sequence[str],
    client_factory: Callable[[], BatchClient],
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Type raw lines by a table's fields, run the caller's SQL over them, keep the result as documents.

    Lines that do not fit the fields go to a quarantine folder with a reason.
    The typed stream is registered as ``view``; the SQL result runs in update
    mode and each changed row is upserted under an id made of its ``key``
    columns, so no retracted value stays in the index. To take the fields from
    a database table, pass
    ``fields_from_spark_schema(jdbc.read_table_columns(spark, url, table))``.
    """
    from riverbed.operators.delimited import parse_delimited
    from riverbed.operators.sql import sql_over

    typed = parse_delimited(msgs, fields)
    good = typed.where(F.col("reject").isNull()).drop("reject")
    bad = typed.where(F.col("reject").isNotNull()).select("log_offset", F.col("reject").alias("reason"))
    result = sql_over(msgs.sparkSession, good, view, query)
    q1 = start_document_upserts(result, f"{checkpoint}/docs", index, key, client_factory, trigger)
    q2 = bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint}/bad").trigger(
        **(trigger or {"availableNow": True})
    ).start(quarantine_path)
    return [q1, q2]
