"""Device operators against plain Python, on stored uploads and on small made-up rows."""

from __future__ import annotations

import re
from collections import defaultdict
from statistics import median

import duckdb
import pytest

from activity_analytics.operators import archive, devices, recommendations
from activity_analytics.plans import device_queries
from tests.collector_reference import first_log_param, form_decode, json_object
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clock_offsets_match_python(spark, folder):
    uploads = duckdb.sql(f"SELECT DISTINCT ON (upload_id) upload_id, body, received_ms, client_time "
                         f"FROM read_parquet('{data_dir(folder)}/uploads.parquet')").fetchall()
    offsets = defaultdict(list)
    for _, body, received, client_time in uploads:
        log = json_object(form_decode(first_log_param(body) or "") or "")
        mid = log.get("mid") if log else None
        if isinstance(mid, (str, int)) and not isinstance(mid, bool) and re.fullmatch("[0-9]{1,15}", client_time or ""):
            offsets[str(mid)].append(int(client_time) - received)
    expected = [(mid, len(x), float(median(x))) for mid, x in offsets.items()]
    got = device_queries.device_clock_offsets(spark, data_dir(folder)).collect()
    assert_same_rows([tuple(r) for r in got], expected, "offsets")


def test_clock_times_that_are_no_number_are_left_out(spark):
    # Made-up uploads: even and odd counts, repeated offsets, copies and unusable client times.
    times = ["10", "20", "20", "50", "60\n", "-5", "", None, "1234567890123456", "٣"]
    rows = [(k, 'logString={"mid":"a"}', 0, t) for k, t in enumerate(times)] + [(0, 'logString={"mid":"a"}', 0, "10")]
    rows += [(100, 'logString={"mid":7}', 5, "3"), (101, 'logString={"mid":null}', 5, "3"), (102, "x", 5, "3")]
    uploads = spark.createDataFrame(rows, "upload_id long, body string, received_ms long, client_time string")
    assert_same_rows(devices.device_clock_offsets(uploads).collect(), [("a", 4, 20.0), ("7", 1, -2.0)])
    assert devices.device_clock_offsets(uploads.limit(0)).count() == 0


def test_sessions_split_at_exactly_the_gap(spark):
    lowest, highest, gap = -2 ** 63, 2 ** 63 - 1, devices.SESSION_GAP_MS
    rows = [("a", t) for t in (-gap - 1, -1, 0, gap - 1, 2 * gap - 1)] + [("b", 5), ("b", 5), ("c", lowest), ("c", highest)]
    found = devices.session_lengths(spark.createDataFrame(rows, "mid string, ts long")).collect()
    assert_same_rows(found, [("a", -gap - 1, -gap - 1, 0, 1), ("a", -1, gap - 1, gap, 3), ("a", 2 * gap - 1, 2 * gap - 1, 0, 1),
                             ("b", 5, 5, 0, 2), ("c", lowest, lowest, 0, 1), ("c", highest, highest, 0, 1)])


def test_launch_is_found_hours_back(spark):
    hour = devices.HOUR_MS
    actions = spark.createDataFrame([("a", 5), ("a", 10), ("a", 9 * hour), ("a", 9 * hour + 7), ("b", 10)], "mid string, ts long")
    launches = spark.createDataFrame(
        [("a", 10, "x", None), ("a", 10, None, None), ("a", hour, None, "2"), ("a", 9 * hour + 7, "y", "3"), ("c", 1, "z", "1")],
        "mid string, ts long, ch string, vs string").selectExpr(
            "mid", "'u' uid", "'1' appid", "'r' area", "'o' os", "ch", "'startup' type", "vs", "ts")
    assert_same_rows(devices.actions_with_launch(actions, launches).collect(), [
        ("a", 5, None, None, None), ("a", 10, 10, "x", None), ("a", 9 * hour, hour, None, "2"),
        ("a", 9 * hour + 7, 9 * hour + 7, "y", "3"), ("b", 10, None, None, None)])


def test_growth_counts_add_up(spark):
    rows = [("2024-02-28", "a"), ("2024-02-29", "a"), ("2024-02-29", "a"), ("2024-02-29", "b"), ("2024-03-02", "a"), (None, "c")]
    found = devices.daily_growth(spark.createDataFrame(rows, "log_date string, mid string")).collect()
    assert_same_rows(found, [("2024-02-28", 1, 1, 0, 0, 0), ("2024-02-29", 2, 1, 1, 0, 0), ("2024-03-02", 1, 0, 0, 1, 0)])


def test_nothing_is_lost_after_a_resend(spark):
    # Made-up lines: a sent log, one sent to the other topic only, a lost one twice, and lines that are no logs.
    lines = spark.createDataFrame([(t,) for t in ('{"a":1}', '{"type":"startup"}', '{"b":2}', '{"b":2}', "", "{", "[1]", "null")],
                                  "line string")
    records = spark.createDataFrame([("app_event", '{"a":1}'), ("app_event", '{"type":"startup"}')], "topic string, value string")
    lost = archive.lost_logs(lines, records)
    assert_same_rows(lost.collect(), [("app_startup", '{"type":"startup"}'), ("app_event", '{"b":2}')])
    assert archive.lost_logs(lines, records.unionByName(lost)).count() == 0


def test_recommended_items_are_new_to_the_device(spark):
    # Made-up use: a and b share item 1; c used everything; d shares nothing with anyone but c.
    rows = [("a", 1), ("a", 1), ("a", None), ("b", 1), ("b", 2), ("c", 1), ("c", 2), ("c", 3), ("d", 3), (None, None)]
    actions = spark.createDataFrame(rows, "mid string, itemid int")
    found = recommendations.item_recommendations(actions)
    assert_same_rows(found.collect(), [("a", 1, 2, 666_666), ("a", 2, 3, 250_000), ("b", 1, 3, 583_333),
                                       ("d", 1, 2, 333_333), ("d", 2, 1, 250_000)])
    assert recommendations.item_recommendations(actions, k=1).count() == 3
    assert recommendations.item_recommendations(actions.limit(0)).count() == 0
