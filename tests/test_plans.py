"""Physical plans have the shape the queries rely on at scale."""

from __future__ import annotations

import pytest

from activity_analytics.operators import launches
from activity_analytics.plans import collector_queries, detail_metrics, table_jobs, topic_metrics
from activity_analytics.sources.seen_table import SeenTable
from pyspark.sql import functions as F
from tests.conftest import data_dir

PURE_QUERIES = [getattr(topic_metrics, n) for n in (
    "parse_startup_logs", "first_launch_per_day", "drop_seen_devices", "hourly_active_from_topic",
    "daily_active_by_os", "new_devices_per_day", "late_records", "misrouted_records", "duplicate_messages",
    "stream_batch_divergence", "daily_event_counts", "top_items_per_day", "device_day_summary",
    "approx_daily_active")] + [detail_metrics.hourly_active, detail_metrics.reconcile_seen_and_detail,
                               collector_queries.decode_form_logs, collector_queries.replay_archive,
                               table_jobs.dau_batch_from_topic]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("query", PURE_QUERIES, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_top_one_is_limited_before_the_shuffle(spark):
    text = plan_text(topic_metrics.first_launch_per_day(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_topic_filter_reaches_the_scan(spark):
    records = spark.read.parquet(f"{data_dir('sf0.001')}/topic_records.parquet")
    text = plan_text(launches.parse_event_logs(records))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app_event)]" in text


def test_json_is_parsed_once_per_record(spark):
    text = optimized_text(topic_metrics.top_items_per_day(spark, data_dir("sf0.001")))
    assert text.count("parseJson") == 1


def test_detail_scan_reads_only_needed_columns(spark):
    text = plan_text(detail_metrics.daily_active(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<mid:string,logdate:string>" in text


def test_join_with_the_seen_table_leaves_it_in_place(spark, tmp_path):
    path, threshold = str(tmp_path / "it's seen"), "spark.sql.autoBroadcastJoinThreshold"
    pairs = [("2024-03-04", "a"), ("2024-03-04", "a"), ("2024-03-05", "a"), (None, "b"), ("2024-03-05", None)]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = SeenTable(spark, "seen_in_place", path, buckets)
    dated = spark.createDataFrame(pairs, "log_date string, mid string")
    table.add(dated)
    table.add(dated)
    assert sorted(map(tuple, table.read().collect())) == [("2024-03-04", "a"), ("2024-03-05", "a")]
    again = SeenTable(spark, "seen_again", path, buckets)  # as another session would open it
    later = spark.createDataFrame([("2024-03-05", "a"), ("2024-03-05", "c")], "log_date string, mid string")
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        unseen = again.unseen(later)
        stored_side = plan_text(unseen).split("Scan ExistingRDD")[1]
        assert [tuple(r) for r in unseen.collect()] == [("2024-03-05", "c")]
    finally:
        spark.conf.set(threshold, before)
    assert "Bucketed: true" in stored_side and "Exchange" not in stored_side
