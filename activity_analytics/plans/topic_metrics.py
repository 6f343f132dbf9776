"""Named queries over the startup and event topics, read as tables.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import COLLECTOR_TZ, BATCH_WINDOW_MS
from ..functions.localtime import window_start
from ..operators import actions, audit, dedup, launches, metrics
from ..session import new_work_dir
from ..sources.tables import SEEN_DEVICES, TOPIC_RECORDS, read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TOPIC_RECORDS)


def _dated(spark: SparkSession, data_dir: str, fields=("mid",), keep=()) -> DataFrame:
    """Valid dated launches with only the text fields a query needs (``mid`` and ``ts`` always)."""
    return launches.dated_launches(_records(spark, data_dir), COLLECTOR_TZ, keep=keep, fields=fields)


def _all_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    return launches.dated_launches(_records(spark, data_dir), COLLECTOR_TZ)


def parse_startup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return launches.parse_startup_logs(_records(spark, data_dir))


def startup_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return launches.startup_log_rejects(_records(spark, data_dir))


def with_log_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dated(spark, data_dir, keep=("topic_partition", "topic_offset")).select(
        "topic_partition", "topic_offset", "mid", "ts", "log_date", "log_hour")


def to_dau_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return launches.to_dau_detail(_all_dated(spark, data_dir))


def first_launch_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.first_launch_per_day(_all_dated(spark, data_dir))


def drop_seen_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    seen = read_table(spark, data_dir, SEEN_DEVICES)
    kept = dedup.drop_seen_devices(_all_dated(spark, data_dir), seen)
    return kept.select("topic_partition", "topic_offset", "mid", "uid", "appid", "area", "os", "ch", "type",
                       "vs", "ts", "log_date", "log_hour")


def daily_active_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_from_launches(_dated(spark, data_dir))


def hourly_active_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = launches.parse_startup_logs(_records(spark, data_dir), keep=(), fields=("mid",))
    return metrics.hourly_active_from_launches(valid, COLLECTOR_TZ)


def hourly_active_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = launches.parse_startup_logs(_records(spark, data_dir), keep=(), fields=("mid",))
    return metrics.hourly_active_from_launches(valid, "UTC")


def _first_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.first_launch_per_day(_all_dated(spark, data_dir))


def daily_active_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_by(_first_launches(spark, data_dir), "os")


def daily_active_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_by(_first_launches(spark, data_dir), "area")


def daily_active_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_by(_first_launches(spark, data_dir), "ch")


def daily_active_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_by(_first_launches(spark, data_dir), "vs")


def daily_active_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_active_uids(_dated(spark, data_dir, fields=("mid", "uid")))


def hourly_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hourly_launches(_dated(spark, data_dir))


def new_devices_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.new_devices_per_day(_dated(spark, data_dir), read_table(spark, data_dir, SEEN_DEVICES))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.late_records(_dated(spark, data_dir, keep=("append_time",)), COLLECTOR_TZ)


def approx_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_daily_active(_dated(spark, data_dir))


def approx_daily_active_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_daily_active_by_area(_dated(spark, data_dir, fields=("mid", "area")))


def misrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.misrouted_records(_records(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.duplicate_messages(_records(spark, data_dir))


def stream_batch_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = _dated(spark, data_dir, keep=("append_time",))
    with_batch = dated.withColumn("batch_start", window_start(F.unix_millis("append_time"), BATCH_WINDOW_MS))
    return audit.stream_batch_divergence(with_batch, COLLECTOR_TZ)


def parse_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed event table and its quarantine under a fresh folder and read the table back."""
    from .batch_jobs import run_event_parse
    root = new_work_dir(spark, "parse_event_logs")
    return run_event_parse(_records(spark, data_dir), f"{root}/events", f"{root}/quarantine")


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = launches.dated_events(_records(spark, data_dir), keep=(), fields=("evid",), int_fields=())
    return actions.daily_event_counts(events)


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    events = launches.parse_event_logs(_records(spark, data_dir), keep=(), fields=(), int_fields=("pgid", "npgid"))
    return actions.page_transition_counts(events)


def top_items_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    events = launches.dated_events(_records(spark, data_dir), keep=(), fields=(), int_fields=("itemid",))
    return actions.top_items_per_day(events)


def device_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = launches.parse_both_topics(_records(spark, data_dir), fields=())
    return actions.device_day_summary(launches.with_log_date_hour(logs))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.device_retention(_dated(spark, data_dir), read_table(spark, data_dir, SEEN_DEVICES))


def weekly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.weekly_active(_dated(spark, data_dir))
