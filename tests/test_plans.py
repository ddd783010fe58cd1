"""Plan checks: built-in queries run in the JVM, read only the columns they need,
and never run a window without a partition key over fact rows."""

import contextlib
import io
import re

import pytest

from riverbed.plans import (
    app_logs,
    behavior_store,
    clickstream,
    enrichment,
    event_time,
    orders_cdc,
    polls,
    stations,
    text_jobs,
    typed_sql,
    warehouse,
)

QUERIES = {
    "hot_items_topn": clickstream.hot_items_topn, "hot_items_job": clickstream.hot_items_job,
    "unique_visitors": clickstream.unique_visitors, "sliding_view_count": clickstream.sliding_view_count,
    "temporal_join": enrichment.temporal_join, "city_daily_views": enrichment.city_daily_views,
    "cached_lookup_join": enrichment.cached_lookup_join, "window_join": enrichment.window_join,
    "cdc_flatten": orders_cdc.cdc_flatten, "cdc_order_latest_state": orders_cdc.cdc_order_latest_state,
    "station_order_final": stations.station_order_final, "order_line_enrich": warehouse.order_line_enrich,
    "retract_changelog": app_logs.retract_changelog, "doc_upsert_delete": app_logs.doc_upsert_delete,
    "allowed_lateness": event_time.allowed_lateness, "tokenize": text_jobs.tokenize,
    "kv_set_add": behavior_store.kv_set_add, "jdbc_poll_source": polls.jdbc_poll_source,
    "sql_stream_to_index_job": typed_sql.sql_stream_to_index_job,
}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


def formatted_plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_in_the_jvm(spark, small_root, name):
    plan = formatted_plan(QUERIES[name](spark, small_root))
    assert not any(node in plan for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_windows_are_partitioned(spark, small_root, name):
    plan = formatted_plan(QUERIES[name](spark, small_root))
    details = plan.split("\n\n")
    for block in details:
        if re.match(r"\(\d+\) Window\b", block.strip()):
            args = block.split("Arguments:", 1)[1]
            # The arguments list the window expressions, then the partition keys.
            partition = re.search(r"\], \[(.*?)\], \[", args)
            if partition is not None and partition.group(1) == "":
                # Only the one-row-per-super-bucket table of the lateness labels is ordered globally.
                assert "_super" in args and name == "allowed_lateness", (name, block)


def test_scans_read_only_needed_columns(spark, small_root):
    plan = formatted_plan(clickstream.unique_visitors(spark, small_root))
    assert "ReadSchema: struct<line:string>" in plan
    plan = formatted_plan(warehouse.filtered_group_sum(spark, small_root))
    assert "PushedFilters" in plan and "discount_type" in plan


@pytest.mark.parametrize("query", [
    app_logs.running_count, app_logs.retract_changelog, app_logs.doc_upsert_delete, app_logs.ad_daily_impressions,
    enrichment.sync_kv_lookup, enrichment.lookup_with_default, enrichment.city_daily_views, enrichment.temporal_join,
    event_time.allowed_lateness,
])
def test_whole_messages_are_not_shuffled(spark, small_root, query):
    blocks = [b.strip() for b in formatted_plan(query(spark, small_root)).split("\n\n")]
    shuffled = [b for b in blocks if re.match(r"\(\d+\) Exchange\b", b)]
    assert shuffled and not [b for b in shuffled if re.search(r"Input.*\b(payload|line|_obj)#", b)]


def blocks_around_windows(df):
    """The plan's steps before and after counts are copied into windows."""
    blocks = [b.strip() for b in formatted_plan(df).split("\n\n")]
    copied = next(i for i, b in enumerate(blocks) if re.match(r"\(\d+\) Generate\b", b) and "sequence(" in b)
    return blocks[:copied], blocks[copied:]


def test_view_counts_are_copied_into_windows_after_the_last_shuffle(spark, small_root):
    _, after = blocks_around_windows(clickstream.sliding_view_count(spark, small_root))
    assert not [b for b in after if re.match(r"\(\d+\) (Exchange|Sort|HashAggregate)\b", b)]


@pytest.mark.parametrize("query", [clickstream.hot_items_topn, clickstream.hot_items_job])
def test_hot_items_are_limited_before_they_are_copied_into_windows(spark, small_root, query):
    before, _ = blocks_around_windows(query(spark, small_root))
    assert [b for b in before if re.match(r"\(\d+\) WindowGroupLimit\b", b)]


def test_cluster_conf_sizes_partitions_from_the_input():
    from riverbed.session import cluster_conf

    conf = cluster_conf(100 * 2**40)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true" and conf["spark.ui.enabled"] == "false"
    assert int(cluster_conf(1)["spark.sql.shuffle.partitions"]) == 200
    assert "RocksDB" in cluster_conf(1, streaming_state=True)["spark.sql.streaming.stateStore.providerClass"]


def test_with_once_keeps_a_costly_expression_out_of_pushed_filters(spark):
    from pyspark.sql import functions as F

    from riverbed.functions.plan import with_once

    df = spark.createDataFrame([("1,2,3",), ("x",)], "line string")
    pinned = with_once(df, parts=F.split("line", ",", -1)).where((F.size("parts") > 1) & (F.get("parts", 0) == "1"))
    plan = formatted_plan(pinned)
    filters = [b for b in plan.split("\n\n") if re.match(r"\(\d+\) Filter\b", b.strip())]
    assert filters and all("split(" not in b for b in filters)
    assert [r.line for r in pinned.collect()] == ["1,2,3"]


def test_more_lines_take_more_tasks_to_count_their_words(spark, small_root, monkeypatch):
    monkeypatch.setattr(text_jobs, "LINES_PER_TASK", 1000)
    plan = formatted_plan(text_jobs.tumbling_word_count(spark, small_root))
    assert re.search(r"hashpartitioning\(w#\d+, word#\d+, 25\)", plan) and re.search(r"hashpartitioning\(log_offset#\d+L?, 25\)", plan)
