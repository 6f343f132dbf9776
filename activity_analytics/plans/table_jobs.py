"""Named queries that maintain the detail table and the seen set and return them as stored afterwards.

Each run copies the given tables into fresh day-versioned stores under the
session's checkpoint folder, applies the job there and reads the result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import COLLECTOR_TZ, DETAIL_COLUMNS
from ..operators import dedup
from ..operators.launches import dated_launches, to_dau_detail
from ..session import new_work_dir
from ..sources.day_store import DayStore
from ..sources.tables import DAU_DETAIL, SEEN_DEVICES, TOPIC_RECORDS, read_table
from . import batch_jobs


def _detail_copy(spark: SparkSession, data_dir: str, name: str) -> DayStore:
    store = batch_jobs.detail_store(spark, f"{new_work_dir(spark, name)}/detail")
    store.write_days(read_table(spark, data_dir, DAU_DETAIL))
    return store


def _seen_copy(spark: SparkSession, data_dir: str, name: str) -> DayStore:
    store = batch_jobs.seen_store(spark, f"{new_work_dir(spark, name)}/seen")
    batch_jobs.load_seen(store, read_table(spark, data_dir, SEEN_DEVICES))
    return store


def upsert_dau_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _detail_copy(spark, data_dir, "upsert_dau_detail")
    new_rows = to_dau_detail(dedup.first_launch_per_day(dated_launches(read_table(spark, data_dir, TOPIC_RECORDS))))
    return batch_jobs.upsert_detail(store, new_rows).select(*DETAIL_COLUMNS)


def merge_seen_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _seen_copy(spark, data_dir, "merge_seen_devices")
    return batch_jobs.merge_seen(store, dated_launches(read_table(spark, data_dir, TOPIC_RECORDS)))


def rebuild_seen_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _seen_copy(spark, data_dir, "rebuild_seen_devices")
    return batch_jobs.rebuild_seen(spark, store, read_table(spark, data_dir, DAU_DETAIL))


def repair_detail_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _detail_copy(spark, data_dir, "repair_detail_duplicates")
    return batch_jobs.repair_detail(store).select(*DETAIL_COLUMNS)


def compact_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the detail table whose days lie in many small files, as frequent appends leave them."""
    store = batch_jobs.detail_store(spark, f"{new_work_dir(spark, 'compact_closed_days')}/detail")
    store.write_days(read_table(spark, data_dir, DAU_DETAIL, partitions=8))
    return batch_jobs.compact_closed_days(store).select(*DETAIL_COLUMNS)


def dau_batch_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch rebuild on copies of the stores and return the first launches it added."""
    quarantine = f"{new_work_dir(spark, 'dau_batch_from_topic')}/quarantine"
    return batch_jobs.run_dau_batch(read_table(spark, data_dir, TOPIC_RECORDS), _detail_copy(spark, data_dir, "dau_batch_from_topic"),
                                    _seen_copy(spark, data_dir, "dau_batch_from_topic"), quarantine, COLLECTOR_TZ)
