"""Typed launch and event tables from the two topics.

``records`` everywhere is a table or stream of topic records with columns
``topic, topic_partition, topic_offset, append_time, value``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import (COLLECTOR_TZ, DETAIL_COLUMNS, EVENT_INT_FIELDS, EVENT_TEXT_FIELDS, EVENT_TOPIC,
                      LAUNCH_TEXT_FIELDS, STARTUP_TOPIC)
from ..functions.barrier import where_computed
from ..functions.localtime import local_date, local_hour
from .binding import REASON, bind_json_logs, rejected, usable

RECORD_POSITION = ("topic_partition", "topic_offset")


def _with_mid(fields: Sequence[str]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(["mid", *fields]))


def bind_launches(records: DataFrame, keep: Sequence[str] = RECORD_POSITION,
                  fields: Sequence[str] = LAUNCH_TEXT_FIELDS, topic: str = STARTUP_TOPIC) -> DataFrame:
    """Every record of ``topic`` with typed launch fields and a reject ``reason``.

    ``fields`` limits the text fields bound (``mid`` and ``ts`` always are):
    queries that need few fields skip extracting the others.
    """
    startup = records.where(F.col("topic") == topic)
    return bind_json_logs(startup, "value", _with_mid(fields), keep=keep)


def parse_startup_logs(records: DataFrame, keep: Sequence[str] = RECORD_POSITION,
                       fields: Sequence[str] = LAUNCH_TEXT_FIELDS) -> DataFrame:
    """Valid launches: position columns, ``mid .. vs`` as text and ``ts`` as bigint.

    The ``type`` field is not checked, so event logs routed to the startup topic
    appear as launches, as the collector's routing made them.
    """
    return usable(bind_launches(records, keep, fields))


def startup_log_rejects(records: DataFrame) -> DataFrame:
    """Startup-topic records that are not valid launches, with the first failing check."""
    bound = bind_launches(records, keep=(*RECORD_POSITION, "value"))
    return rejected(bound).select(*RECORD_POSITION, "value", REASON)


def with_log_date_hour(df: DataFrame, tz: str = COLLECTOR_TZ, ts_col: str = "ts") -> DataFrame:
    """Add ``log_date`` (yyyy-MM-dd) and ``log_hour`` (00-23) of ``ts`` in ``tz``."""
    ts = F.col(ts_col)
    return df.withColumn("log_date", local_date(ts, tz)).withColumn("log_hour", local_hour(ts, tz))


def dated_only(dated: DataFrame) -> DataFrame:
    """Launches whose ``ts`` has a calendar date; jobs that store launches by date write only these."""
    return where_computed(dated, F.col("log_date").isNotNull())


def undated_only(dated: DataFrame) -> DataFrame:
    """Launches whose ``ts`` lies outside the calendar, for example in microseconds, with ``no_date`` as reason."""
    return where_computed(dated, F.col("log_date").isNull()).withColumn(REASON, F.lit("no_date"))


def dated_launches(records: DataFrame, tz: str = COLLECTOR_TZ, keep: Sequence[str] = RECORD_POSITION,
                   fields: Sequence[str] = LAUNCH_TEXT_FIELDS) -> DataFrame:
    """Valid launches with their local date and hour."""
    return with_log_date_hour(parse_startup_logs(records, keep, fields), tz)


def to_dau_detail(dated: DataFrame) -> DataFrame:
    """Project dated launches to the detail table's eleven columns, in order."""
    renamed = dated.withColumnRenamed("log_date", "logdate").withColumnRenamed("log_hour", "loghour")
    return renamed.select(*DETAIL_COLUMNS)


def bind_events(records: DataFrame, keep: Sequence[str] = RECORD_POSITION,
                fields: Sequence[str] = EVENT_TEXT_FIELDS, int_fields: Sequence[str] = EVENT_INT_FIELDS,
                topic: str = EVENT_TOPIC) -> DataFrame:
    """Every record of ``topic`` with typed event fields and a reject ``reason``."""
    events = records.where(F.col("topic") == topic)
    return bind_json_logs(events, "value", _with_mid(fields), int_fields, keep=keep)


def parse_event_logs(records: DataFrame, keep: Sequence[str] = RECORD_POSITION,
                     fields: Sequence[str] = EVENT_TEXT_FIELDS,
                     int_fields: Sequence[str] = EVENT_INT_FIELDS) -> DataFrame:
    """Valid in-app actions of the event topic; ``pgid``, ``npgid``, ``itemid`` as ints."""
    return usable(bind_events(records, keep, fields, int_fields))


def event_log_rejects(records: DataFrame) -> DataFrame:
    """Event-topic records that are not valid events, with the first failing check."""
    bound = bind_events(records, keep=(*RECORD_POSITION, "value"))
    return rejected(bound).select(*RECORD_POSITION, "value", REASON)


def dated_events(records: DataFrame, tz: str = COLLECTOR_TZ, keep: Sequence[str] = RECORD_POSITION,
                 fields: Sequence[str] = EVENT_TEXT_FIELDS, int_fields: Sequence[str] = EVENT_INT_FIELDS) -> DataFrame:
    """Valid in-app actions with their local date and hour."""
    return with_log_date_hour(parse_event_logs(records, keep, fields, int_fields), tz)


def parse_both_topics(records: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("topic",)) -> DataFrame:
    """Usable launches and in-app actions in one pass: ``keep``, the text ``fields`` (``mid`` always is one) and ``ts``."""
    both = records.where(F.col("topic").isin(STARTUP_TOPIC, EVENT_TOPIC))
    return usable(bind_json_logs(both, "value", _with_mid(fields), keep=keep))
