"""Collector queries against a plain-Python statement of the rules, over the stored uploads."""

from __future__ import annotations

import json
import urllib.parse

import pyarrow.parquet as pq
import pytest
from activity_analytics.plans import collector_queries as Q
from tests.collector_reference import classify
from tests.conftest import assert_same_rows, data_dir

FOLDERS = ["sf0.01", "odd"]


def expected(folder: str) -> list[dict]:
    t = pq.read_table(f"{data_dir(folder)}/uploads.parquet").to_pylist()
    return [dict(classify(r["upload_id"], r["body"], r["received_ms"]), body=r["body"],
                 received_ms=r["received_ms"]) for r in t]


def _parsed(value: str):
    return json.dumps(json.loads(value), sort_keys=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_form_logs(spark, folder):
    exp = [(e["upload_id"], e["received_ms"], e["log"]) for e in expected(folder)
           if e["reason"] in (None, "bad_json")]
    got = Q.decode_form_logs(spark, data_dir(folder)).collect()
    assert_same_rows([tuple(r) for r in got], exp, "decode_form_logs")


@pytest.mark.parametrize("folder", FOLDERS)
def test_stamp_and_route(spark, folder):
    exp = [e for e in expected(folder) if e["reason"] is None]
    stamped = Q.stamp_receive_time(spark, data_dir(folder)).collect()
    assert_same_rows([(r.upload_id, r.received_ms, _parsed(r.log)) for r in stamped],
                     [(e["upload_id"], e["received_ms"], json.dumps(e["stamped"], sort_keys=True)) for e in exp],
                     "stamp_receive_time")
    routed = Q.route_logs(spark, data_dir(folder)).collect()
    assert_same_rows([tuple(r) for r in routed], [(e["upload_id"], e["topic"]) for e in exp], "route_logs")
    by_type = Q.route_logs_by_type(spark, data_dir(folder)).collect()
    assert_same_rows([tuple(r) for r in by_type], [(e["upload_id"], e["topic_by_type"]) for e in exp],
                     "route_logs_by_type")


@pytest.mark.parametrize("folder", FOLDERS)
def test_upload_rejects(spark, folder):
    exp = [(e["upload_id"], e["body"], e["reason"]) for e in expected(folder) if e["reason"]]
    got = Q.upload_rejects(spark, data_dir(folder)).collect()
    assert_same_rows([tuple(r) for r in got], exp, "upload_rejects")


def _collected_rows(rows):
    return [(r.upload_id, r.topic, _parsed(r.value), r.log_date) for r in rows]


def test_archive_and_publish(spark):
    exp = [e for e in expected("sf0.01") if e["reason"] is None]
    archived = Q.archive_raw_logs(spark, data_dir("sf0.01")).collect()
    assert_same_rows([(r.log_date, _parsed(r.line)) for r in archived],
                     [(e["log_date"], json.dumps(e["stamped"], sort_keys=True)) for e in exp], "archive_raw_logs")
    published = Q.publish_by_topic(spark, data_dir("sf0.01")).collect()
    assert_same_rows([(r.topic, _parsed(r.value)) for r in published],
                     [(e["topic"], json.dumps(e["stamped"], sort_keys=True)) for e in exp], "publish_by_topic")
