"""Schemas of the stored tables and of the package's own outputs."""

from __future__ import annotations

TOPIC_RECORD_SCHEMA = ("topic string, topic_partition int, topic_offset bigint, "
                       "append_time timestamp, value string")
UPLOAD_SCHEMA = "upload_id bigint, body string, received_ms bigint, client_time string"
ARCHIVE_LINE_SCHEMA = "host string, log_file string, line string"
DETAIL_SCHEMA = ("mid string, uid string, appid string, area string, os string, ch string, type string, "
                 "vs string, logdate string, loghour string, ts bigint")
SEEN_SCHEMA = "log_date string, mid string"
EMITTED_SCHEMA = ("mid string, uid string, appid string, area string, os string, ch string, type string, "
                  "vs string, ts bigint, log_date string, log_hour string, batch_start timestamp")
COUPON_EVENT_SCHEMA = "mid string, uid string, ts bigint, log_date string"
COUPON_ALERT_SCHEMA = "log_date string, mid string, alert_ts bigint, accounts bigint"
REJECT_SCHEMA = "topic_partition int, topic_offset bigint, value string, reason string"
EVENT_TABLE_SCHEMA = ("topic_partition int, topic_offset bigint, mid string, uid string, appid string, "
                      "area string, os string, type string, evid string, pgid int, npgid int, itemid int, "
                      "ts bigint, log_hour string, log_date string")
COLLECTED_SCHEMA = "upload_id bigint, topic string, value string, log_date string"
UPLOAD_REJECT_SCHEMA = "upload_id bigint, body string, reason string"


def column_names(ddl: str) -> tuple[str, ...]:
    """Column names of a flat ``name type, ...`` schema string."""
    return tuple(part.strip().split(" ", 1)[0] for part in ddl.split(","))
