"""Read the collectors' JSON-lines archive back into typed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import COLLECTOR_TZ, DETAIL_COLUMNS, EVENT_INT_FIELDS, LAUNCH_TEXT_FIELDS
from ..functions.barrier import where_computed
from ..functions.json_fields import json_object
from ..functions.localtime import local_date
from .binding import REASON, bind_json_logs, rejected, usable
from .collector import route_by_text
from .dedup import launch_order, earliest_per_key
from .launches import with_log_date_hour

ARCHIVE_TEXT_FIELDS = (*LAUNCH_TEXT_FIELDS, "evid")
REPLAY_COLUMNS = ("host", "log_file", "kind", *ARCHIVE_TEXT_FIELDS, *EVENT_INT_FIELDS, "ts", "log_date")


def bind_archive_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every archive line with ``kind``, typed fields of both log kinds and a reject ``reason``.

    ``kind`` repeats the collector's routing: ``startup`` when the line contains
    that word, else ``event``.
    """
    kinded = lines.withColumn("kind", F.when(F.col(line_col).contains("startup"), F.lit("startup"))
                              .otherwise(F.lit("event")))
    keep = [c for c in kinded.columns if c != line_col] + [line_col]
    return bind_json_logs(kinded, line_col, ARCHIVE_TEXT_FIELDS, EVENT_INT_FIELDS, keep=keep)


def replay_bound(bound: DataFrame, tz: str = COLLECTOR_TZ) -> DataFrame:
    """Usable lines of a bound archive as typed logs with their local date."""
    return usable(bound).withColumn("log_date", local_date(F.col("ts"), tz)).select(*REPLAY_COLUMNS)


def rejects_bound(bound: DataFrame) -> DataFrame:
    """Unusable lines of a bound archive with the first failing check."""
    return rejected(bound).select("host", "log_file", "line", REASON)


def replay_archive(lines: DataFrame, tz: str = COLLECTOR_TZ) -> DataFrame:
    """Usable archive lines as typed logs of both kinds with their local date."""
    return replay_bound(bind_archive_lines(lines), tz)


def archive_rejects(lines: DataFrame) -> DataFrame:
    """Blank and unusable archive lines with the first failing check."""
    return rejects_bound(bind_archive_lines(lines))


def first_launches_from_archive(lines: DataFrame, tz: str = COLLECTOR_TZ) -> DataFrame:
    """Detail rows rebuilt from the archive: each device's earliest launch per local date, over all hosts."""
    launches = usable(bind_archive_lines(lines.where(F.col("line").contains("startup"))))
    dated = with_log_date_hour(launches, tz)
    first = earliest_per_key(dated, ("log_date", "mid"), launch_order())
    return (first.withColumnRenamed("log_date", "logdate").withColumnRenamed("log_hour", "loghour")
            .select(*DETAIL_COLUMNS))


def lost_logs(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Archived logs that never reached their topic: ``topic, value``, each text once.

    The collector archives a log and sends the same text to one topic, but does not
    wait for the send. Texts are matched by their SHA-256 digests, so the topic's texts
    are not shuffled; equal lines are reduced to one before the shuffle.
    """
    digest = F.sha2(F.col("value").cast("binary"), 256).alias("digest")
    archived = (lines.where(F.col("line").rlike(r"\A[ \t\r\n]*\{")).select(F.col("line").alias("value"))
                .select(route_by_text(F.col("value")).alias("topic"), digest, "value")
                .groupBy("topic", "digest").agg(F.first("value").alias("value")))
    unsent = archived.join(records.select("topic", digest), ["topic", "digest"], "left_anti")
    parsed = unsent.select("topic", "value", json_object(F.col("value")).isNotNull().alias("is_log"))
    return where_computed(parsed, F.col("is_log")).select("topic", "value")
