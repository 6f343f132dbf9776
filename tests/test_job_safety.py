"""Records and settings that must not stop a job, and jobs that share windows or folders between runs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException
from activity_analytics.operators.launches import parse_startup_logs, startup_log_rejects
from activity_analytics.plans import batch_jobs
from activity_analytics.schemas import TOPIC_RECORD_SCHEMA, UPLOAD_SCHEMA
from activity_analytics.sources.missing import raise_unless_missing

START = datetime(2024, 3, 5, 4, 0, 0)
MS = 1_709_611_200_000  # 2024-03-05 12:00 in UTC+8


def launch(mid: str, ts: int) -> str:
    """A made-up launch log."""
    return json.dumps({"type": "startup", "mid": mid, "ts": ts})


def records(spark, values, topic: str = "app_startup", first: int = 0):
    """``values``: (seconds after the start, text)."""
    rows = [(topic, 0, first + k, START + timedelta(seconds=s), v) for k, (s, v) in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_batch_rebuild_quarantines_launches_without_a_date(spark, tmp_path):
    found = records(spark, [(0, launch("a", MS)), (1, launch("a", MS - 1)), (2, launch("b", MS * 1000)), (3, "{")], "other_topic")
    detail, seen = batch_jobs.detail_store(spark, f"{tmp_path}/detail"), batch_jobs.seen_store(spark, f"{tmp_path}/seen")
    for _ in range(2):
        batch_jobs.run_dau_batch(found, detail, seen, f"{tmp_path}/bad", topic="other_topic")
        assert [(r.mid, r.ts) for r in detail.read().collect()] == [("a", MS - 1)]
        assert [r.mid for r in seen.read().collect()] == ["a"]
        assert {r.reason for r in spark.read.parquet(f"{tmp_path}/bad").collect()} == {"no_date", "bad_json"}


def test_collector_run_replaces_all_its_outputs(spark, tmp_path):
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        out = batch_jobs.CollectorOutputs(str(tmp_path))
        bodies = [(1, f"logString={launch('a', 1)}", MS, None), (2, 'logString={"type":"event"}', MS + 10**9, None)]
        for rows in (bodies, bodies[:1]):
            batch_jobs.run_collector(spark.createDataFrame(rows, UPLOAD_SCHEMA), out)
        assert [spark.read.parquet(out.collected).count(), spark.read.text(out.archive).count(),
                spark.read.text(out.topics).count()] == [1, 1, 1]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)


def test_unreadable_store_is_not_an_empty_one(spark, tmp_path):
    store = batch_jobs.detail_store(spark, f"{tmp_path}/none")
    assert store.read().isEmpty()
    with pytest.raises(AnalysisException) as other:
        spark.sql("select no_such_column")
    with pytest.raises(AnalysisException):
        raise_unless_missing(other.value)


def test_compaction_rewrites_days_of_many_files(spark, tmp_path):
    store = batch_jobs.detail_store(spark, f"{tmp_path}/detail")
    rows = [(f"m{k}", *[None] * 7, f"2024-03-0{1 + k % 3}", "00", k) for k in range(90)]
    store.write_days(spark.createDataFrame(rows, store.schema).repartition(6))
    before, closed = sorted(store.read().collect()), ["2024-03-01", "2024-03-02"]
    batch_jobs.compact_closed_days(store)
    assert sorted(store.read().collect()) == before
    latest = store.latest()
    assert [store.files()[(day, latest[day])] for day in closed] == [1, 1] and store.files()[("2024-03-03", latest["2024-03-03"])] > 1
