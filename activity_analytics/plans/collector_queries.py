"""Named queries over captured uploads and the collectors' archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import COLLECTOR_TZ
from ..operators import collector
from ..session import new_work_dir
from ..sources import files
from ..sources.tables import ARCHIVE_LINES, UPLOADS, read_table
from .batch_jobs import (CollectorOutputs, detail_store, run_archive_backfill, run_archive_replay, run_collector,
                         seen_store)


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPLOADS)


def decode_form_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return collector.decode_form_logs(_uploads(spark, data_dir))


def stamp_receive_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return collector.stamp_receive_time(_uploads(spark, data_dir))


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return collector.route_logs(_uploads(spark, data_dir), by="text")


def route_logs_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return collector.route_logs(_uploads(spark, data_dir), by="type")


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return collector.upload_rejects(_uploads(spark, data_dir))


def collect_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch collector into a fresh folder and read back what it collected."""
    out = CollectorOutputs(new_work_dir(spark, "collect_uploads"))
    run_collector(_uploads(spark, data_dir), out, COLLECTOR_TZ)
    return spark.read.parquet(out.collected).select("upload_id", "topic", "value", "log_date")


def archive_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every stamped upload by local receive date into a fresh folder and read the archive back."""
    path = f"{new_work_dir(spark, 'archive_raw_logs')}/archive"
    accepted = collector.collected(collector.classify_uploads(_uploads(spark, data_dir), COLLECTOR_TZ))
    files.archive_raw_logs(accepted, path)
    return files.read_archive(spark, path)


def publish_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stamped upload to its topic folder and read the messages back."""
    path = f"{new_work_dir(spark, 'publish_by_topic')}/topics"
    accepted = collector.collected(collector.classify_uploads(_uploads(spark, data_dir), COLLECTOR_TZ))
    files.publish_by_topic(accepted, path)
    return files.read_published(spark, path)


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into typed logs, quarantining blank and broken lines, and read the logs back."""
    root = new_work_dir(spark, "replay_archive")
    return run_archive_replay(read_table(spark, data_dir, ARCHIVE_LINES), f"{root}/logs", f"{root}/quarantine")


def dau_backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the archived dates of a fresh detail table and seen set, and return the rebuilt days."""
    root = new_work_dir(spark, "dau_backfill_from_archive")
    return run_archive_backfill(read_table(spark, data_dir, ARCHIVE_LINES), detail_store(spark, f"{root}/detail"),
                                seen_store(spark, f"{root}/seen"), f"{root}/quarantine")
