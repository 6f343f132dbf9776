"""Edge cases of each operator on small rows built here, including odd ones."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from activity_analytics.config import EVENT_TOPIC, STARTUP_TOPIC
from activity_analytics.functions.localtime import local_date, local_hour
from activity_analytics.operators import archive, dedup, launches, metrics


def _records(spark, values, topic=STARTUP_TOPIC):
    rows = [(topic, 0, i, datetime(2024, 3, 10, 0, 0, i % 60), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, topic_partition int, topic_offset bigint, "
                                       "append_time timestamp, value string")


def test_launch_binding_and_rejects(spark):
    values = ['{"mid":"a","uid":7,"ts":5}', '{"mid":"a"}', '{"ts":5}', '{"mid":"a","ts":"5"}', "null", "",
              '{"mid":"a","ts":5.0}', '{"mid":true,"ts":5}', '{"mid":"","ts":5,"os":false,"vs":{"x":1}}',
              '{"Mid":"a","ts":5}', '{"mid":12,"ts":99999999999999999999}', '{"mid":"a","ts":5', "[1,2]"]
    recs = _records(spark, values)
    valid = {r.topic_offset: r for r in launches.parse_startup_logs(recs).collect()}
    assert set(valid) == {0, 8}
    assert valid[0].uid == "7" and valid[0].ts == 5
    assert valid[8].mid == "" and valid[8].os is None and valid[8].vs is None
    reasons = {r.topic_offset: r.reason for r in launches.startup_log_rejects(recs).collect()}
    assert reasons == {1: "missing_ts", 2: "missing_mid", 3: "missing_ts", 4: "bad_json", 5: "bad_json",
                       6: "missing_ts", 7: "missing_mid", 9: "missing_mid", 10: "missing_ts", 11: "bad_json",
                       12: "bad_json"}


def test_event_binding_int_range(spark):
    values = ['{"mid":"a","ts":1,"pgid":2147483647,"npgid":2147483648,"itemid":"3","evid":4}']
    row = launches.parse_event_logs(_records(spark, values, EVENT_TOPIC)).first()
    assert (row.pgid, row.npgid, row.itemid, row.evid) == (2147483647, None, None, "4")


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(1710037800000,)], "ts bigint")
    for zone in ("America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        r = df.select(local_date(F.col("ts"), "UTC").alias("d"), local_hour(F.col("ts"), "UTC").alias("h"),
                      local_date(F.col("ts"), "Asia/Shanghai").alias("d8"),
                      local_hour(F.col("ts"), "Asia/Shanghai").alias("h8")).first()
        assert (r.d, r.h, r.d8, r.h8) == ("2024-03-10", "02", "2024-03-10", "10")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")


def test_first_launch_ties_and_midnight(spark):
    rows = [("a", "2", 5, "d1"), ("a", "1", 5, "d1"), ("b", None, 7, "d1"), ("b", "9", 7, "d1"),
            ("a", "3", 1, "d2"), ("u", "1", 1, "d1"), ("v", "1", 1, "d1")]
    df = spark.createDataFrame([(m, u, "x", "x", "x", "x", "startup", "x", ts, d, "00") for m, u, ts, d in rows],
                               "mid string, uid string, appid string, area string, os string, ch string, "
                               "type string, vs string, ts bigint, log_date string, log_hour string")
    kept = {(r.log_date, r.mid): r.uid for r in dedup.first_launch_per_day(df).collect()}
    assert kept == {("d1", "a"): "1", ("d1", "b"): "9", ("d2", "a"): "3", ("d1", "u"): "1", ("d1", "v"): "1"}


def test_drop_seen_with_empty_set_keeps_duplicates(spark):
    df = spark.createDataFrame([("d", "m", 1), ("d", "m", 1), ("d", "m ", 2)], "log_date string, mid string, ts bigint")
    seen = spark.createDataFrame([], "log_date string, mid string")
    assert dedup.drop_seen_devices(df, seen).count() == 3
    seen2 = spark.createDataFrame([("d", "m")], "log_date string, mid string")
    assert [r.mid for r in dedup.drop_seen_devices(df, seen2).collect()] == ["m "]


def test_hourly_split_sums_to_daily(spark):
    df = spark.createDataFrame([("m1", 1710037800000), ("m1", 1710037700000), ("m2", 1710040000000),
                                ("m3", 1710100000000)], "mid string, ts bigint")
    hours = metrics.hourly_active_from_launches(df, "UTC").orderBy("log_date", "log_hour").collect()
    assert [(r.log_date, r.log_hour, r.first_seen, r.dau_so_far) for r in hours] == [
        ("2024-03-10", "02", 1, 1), ("2024-03-10", "03", 1, 2), ("2024-03-10", "19", 1, 3)]


def test_archive_lines_blank_and_broken(spark):
    lines = [("h", "f", ""), ("h", "f", '{"mid":"a","ts":1,"type":"startup"}'), ("h", "f", '{"mid":"a","ts":'),
             ("h", "f", '{"mid":"b","ts":2,"pgid":3}')]
    df = spark.createDataFrame(lines, "host string, log_file string, line string")
    kinds = {r.mid: (r.kind, r.pgid) for r in archive.replay_archive(df).collect()}
    assert kinds == {"a": ("startup", None), "b": ("event", 3)}
    assert archive.archive_rejects(df).count() == 2


def test_duplicate_messages_counts_exact_texts(spark):
    rows = [("t", 0, i, datetime(2024, 3, 10), v) for i, v in enumerate(["a", "a", "b", "ab", "ab", "ab", "c"])]
    rows.append(("u", 0, 9, datetime(2024, 3, 10), "a"))
    from activity_analytics.operators.audit import duplicate_messages
    df = spark.createDataFrame(rows, "topic string, topic_partition int, topic_offset bigint, append_time timestamp, "
                                     "value string")
    assert sorted(tuple(r) for r in duplicate_messages(df).collect()) == [("t", "a", 2), ("t", "ab", 3)]
