"""Named queries over what single devices do, and the resend of lost logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import EVENT_TOPIC, LAUNCH_TEXT_FIELDS, STARTUP_TOPIC
from ..operators import archive, devices, launches, recommendations
from ..session import new_work_dir
from ..sources import files
from ..sources.tables import ARCHIVE_LINES, DAU_DETAIL, SEEN_DEVICES, TOPIC_RECORDS, UPLOADS, read_table
from .batch_jobs import write_whole


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-app actions of each device grouped into sessions split by 30-minute gaps."""
    records = read_table(spark, data_dir, TOPIC_RECORDS)
    return devices.session_lengths(launches.parse_event_logs(records, keep=(), fields=("mid",), int_fields=()))


def actions_with_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-app actions with the install channel and app version of their device's latest launch.

    Both topics are parsed in one pass into a typed table, which the rest reads.
    """
    path = f"{new_work_dir(spark, 'actions_with_launch')}/logs"
    write_whole(launches.parse_both_topics(read_table(spark, data_dir, TOPIC_RECORDS), (*LAUNCH_TEXT_FIELDS, "evid"),
                                           keep=("topic", *launches.RECORD_POSITION)), path)
    logs = spark.read.parquet(path)
    actions = logs.where(F.col("topic") == EVENT_TOPIC).select(*launches.RECORD_POSITION, "mid", "evid", "ts")
    return devices.actions_with_launch(actions, logs.where(F.col("topic") == STARTUP_TOPIC))


def device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates, streaks and latest fields of every device in the startup topic or the detail table."""
    valid = launches.parse_startup_logs(read_table(spark, data_dir, TOPIC_RECORDS), keep=())
    stored = read_table(spark, data_dir, DAU_DETAIL).select(valid.columns)
    return devices.device_profiles(launches.with_log_date_hour(valid.unionByName(stored)))


def daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returned and lost devices per date, from the startup topic and the seen set."""
    dated = launches.dated_launches(read_table(spark, data_dir, TOPIC_RECORDS), keep=(), fields=("mid",))
    seen = read_table(spark, data_dir, SEEN_DEVICES)
    return devices.daily_growth(dated.select("log_date", "mid").unionByName(seen.select("log_date", "mid")))


def view_to_cart_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that viewed a product and then put it into the cart, per local date and product."""
    events = launches.dated_events(read_table(spark, data_dir, TOPIC_RECORDS), keep=(), fields=("evid",),
                                   int_fields=("itemid",))
    return devices.view_to_cart_funnel(events)


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten further products for every device, from what devices with similar actions turned to."""
    records = read_table(spark, data_dir, TOPIC_RECORDS)
    return recommendations.item_recommendations(
        launches.parse_event_logs(records, keep=(), fields=("mid",), int_fields=("itemid",)))


def device_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each device's clock is ahead of the collectors', by the median over its uploads."""
    return devices.device_clock_offsets(read_table(spark, data_dir, UPLOADS))


def resend_lost_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish archived logs that never reached their topic, and read back what was published."""
    path = f"{new_work_dir(spark, 'resend_lost_logs')}/topics"
    files.publish_by_topic(archive.lost_logs(read_table(spark, data_dir, ARCHIVE_LINES),
                                             read_table(spark, data_dir, TOPIC_RECORDS)), path)
    return files.read_published(spark, path)
