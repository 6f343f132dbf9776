"""Named queries that keep device sets, sketches and counts in stored tables, and reports over raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit, rings
from ..operators.history import STATE_FIELDS
from ..operators.launches import dated_launches, parse_startup_logs
from ..session import new_work_dir
from ..sources.device_sets import ActiveDeviceSets, AreaSketches
from ..sources.history_store import DeviceHistory
from ..sources.seen_table import SeenTable
from ..sources.tables import DAU_DETAIL, SEEN_DEVICES, TOPIC_RECORDS, read_table
from . import hourly_corrections as hourly
from .batch_jobs import detail_store


def trailing_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact numbers of devices active in the last 1, 7 and 30 days up to each date, from stored bitmaps."""
    sets = ActiveDeviceSets(spark, new_work_dir(spark, "trailing_active_devices"))
    launches = dated_launches(read_table(spark, data_dir, TOPIC_RECORDS), keep=(), fields=("mid",))
    sets.add(launches.select("log_date", "mid").union(read_table(spark, data_dir, SEEN_DEVICES).select("log_date", "mid")))
    return sets.trailing()


def seen_set_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per date in the seen set, stored in buckets, and those that the topic's launches add to it."""
    path = new_work_dir(spark, "seen_set_growth")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = SeenTable(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, buckets)
    table.add(read_table(spark, data_dir, SEEN_DEVICES))
    return table.growth(dated_launches(read_table(spark, data_dir, TOPIC_RECORDS), keep=(), fields=("mid",)))


def area_return_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many of an area's devices are active there again 1 to 7 days later, from stored sketches."""
    sketches = AreaSketches(spark, new_work_dir(spark, "area_return_estimates"))
    sketches.add(dated_launches(read_table(spark, data_dir, TOPIC_RECORDS), keep=(), fields=("mid", "area")))
    return sketches.returns()


def hourly_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic's launches into the detail table and correct its stored hourly counts."""
    root = new_work_dir(spark, "hourly_count_corrections")
    detail, counts = detail_store(spark, f"{root}/detail"), hourly.hourly_store(spark, f"{root}/hourly")
    detail.write_days(read_table(spark, data_dir, DAU_DETAIL), version=0)
    hourly.load_hourly_counts(detail, counts)
    return hourly.merge_and_correct(dated_launches(read_table(spark, data_dir, TOPIC_RECORDS), keep=()), detail, counts)


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types of the logs per arrival date and topic, with those that are new."""
    return audit.log_schema_drift(read_table(spark, data_dir, TOPIC_RECORDS))


def linked_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of devices that share user accounts."""
    return rings.linked_devices(rings.device_accounts(read_table(spark, data_dir, TOPIC_RECORDS)))


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of equal user, region, system, channel and version per device: the detail table's, then the topic's launches added."""
    history = DeviceHistory(spark, new_work_dir(spark, "device_history"))
    history.add(read_table(spark, data_dir, DAU_DETAIL))
    history.add(parse_startup_logs(read_table(spark, data_dir, TOPIC_RECORDS), keep=(), fields=STATE_FIELDS))
    return history.read()
