"""Reference SQL (DuckDB dialect) for the topic queries, used to test them.

Each constant reads the stored tables registered as views under their own names
and states what the matching query in ``topic_metrics`` returns. JSON binding uses
DuckDB's own parser and type tags; local dates use the fixed UTC+8 offset of the
collectors' zone.
"""

from __future__ import annotations


def json_text_sql(member: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{member}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN json_extract_string(j, '$.{member}') END AS {member}")


def json_int32_sql(member: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{member}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '$.{member}') AS INTEGER) END AS {member}")


JSON_TS_SQL = ("CASE WHEN json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') "
       "THEN TRY_CAST(json_extract_string(j, '$.ts') AS BIGINT) END AS ts")

JSON_OBJECT_SQL = ("CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' "
           "THEN value::JSON END END AS j")

_LOCAL = "make_timestamp((ts + 28800000) * 1000)"

BOUND_LAUNCHES_SQL = f"""
bound_launches AS (
  SELECT topic_partition, topic_offset, append_time, value,
         {', '.join(json_text_sql(m) for m in ('mid', 'uid', 'appid', 'area', 'os', 'ch', 'type', 'vs'))},
         {JSON_TS_SQL}, j IS NULL AS bad_json
  FROM (SELECT *, {JSON_OBJECT_SQL} FROM topic_records WHERE topic = 'app_startup')
),
launches AS (
  SELECT * EXCLUDE (bad_json), strftime({_LOCAL}, '%Y-%m-%d') AS log_date, strftime({_LOCAL}, '%H') AS log_hour
  FROM bound_launches WHERE NOT bad_json AND mid IS NOT NULL AND ts IS NOT NULL
)"""

BOUND_EVENTS_SQL = f"""
bound_events AS (
  SELECT topic_partition, topic_offset, value,
         {', '.join(json_text_sql(m) for m in ('mid', 'uid', 'appid', 'area', 'os', 'type', 'evid'))},
         {', '.join(json_int32_sql(m) for m in ('pgid', 'npgid', 'itemid'))},
         {JSON_TS_SQL}, j IS NULL AS bad_json
  FROM (SELECT *, {JSON_OBJECT_SQL} FROM topic_records WHERE topic = 'app_event')
),
events AS (
  SELECT * EXCLUDE (bad_json), strftime({_LOCAL}, '%Y-%m-%d') AS log_date, strftime({_LOCAL}, '%H') AS log_hour
  FROM bound_events WHERE NOT bad_json AND mid IS NOT NULL AND ts IS NOT NULL
)"""

_FIRST = """
first AS (
  SELECT * FROM launches
  QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, uid NULLS LAST, appid NULLS LAST,
      area NULLS LAST, os NULLS LAST, ch NULLS LAST, type NULLS LAST, vs NULLS LAST) = 1
)"""

PARSE_STARTUP_LOGS_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT topic_partition, topic_offset, mid, uid, appid, area, os, ch, type, vs, ts FROM launches"""

STARTUP_LOG_REJECTS_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT topic_partition, topic_offset, value,
       CASE WHEN bad_json THEN 'bad_json' WHEN mid IS NULL THEN 'missing_mid' ELSE 'missing_ts' END AS reason
FROM bound_launches WHERE bad_json OR mid IS NULL OR ts IS NULL"""

WITH_LOG_DATE_HOUR_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT topic_partition, topic_offset, mid, ts, log_date, log_hour FROM launches"""

TO_DAU_DETAIL_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT mid, uid, appid, area, os, ch, type, vs, log_date AS logdate, log_hour AS loghour, ts FROM launches"""

FIRST_LAUNCH_PER_DAY_SQL = f"""WITH {BOUND_LAUNCHES_SQL}, {_FIRST}
SELECT mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour FROM first"""

DROP_SEEN_DEVICES_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT topic_partition, topic_offset, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour
FROM launches l
WHERE NOT EXISTS (SELECT 1 FROM seen_devices s WHERE s.log_date = l.log_date AND s.mid = l.mid)"""

DAILY_ACTIVE_FROM_TOPIC_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT log_date, count(DISTINCT mid) AS dau FROM launches GROUP BY log_date"""


def _hourly(date_expr: str, hour_expr: str) -> str:
    return f"""WITH {BOUND_LAUNCHES_SQL},
firsts AS (
  SELECT {date_expr} AS log_date, mid, min(ts) AS ts FROM launches GROUP BY ALL
),
hours AS (
  SELECT log_date, {hour_expr} AS log_hour, count(*) AS first_seen FROM firsts GROUP BY ALL
)
SELECT log_date, log_hour, first_seen,
       sum(first_seen) OVER (PARTITION BY log_date ORDER BY log_hour)::BIGINT AS dau_so_far
FROM hours"""


HOURLY_ACTIVE_FROM_TOPIC_SQL = _hourly(
    "strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d')",
    "strftime(make_timestamp((ts + 28800000) * 1000), '%H')")

HOURLY_ACTIVE_UTC_SQL = _hourly(
    "strftime(make_timestamp(ts * 1000), '%Y-%m-%d')",
    "strftime(make_timestamp(ts * 1000), '%H')")


def _by(dimension: str) -> str:
    return f"""WITH {BOUND_LAUNCHES_SQL}, {_FIRST}
SELECT log_date, {dimension}, count(*) AS devices FROM first GROUP BY ALL"""


DAILY_ACTIVE_BY_OS_SQL = _by("os")
DAILY_ACTIVE_BY_AREA_SQL = _by("area")
DAILY_ACTIVE_BY_CHANNEL_SQL = _by("ch")
DAILY_ACTIVE_BY_VERSION_SQL = _by("vs")

DAILY_ACTIVE_UIDS_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT log_date, count(DISTINCT uid) AS users, count(DISTINCT mid) AS devices FROM launches GROUP BY log_date"""

HOURLY_LAUNCHES_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT log_date, log_hour, count(*) AS launches, count(DISTINCT mid) AS devices FROM launches GROUP BY ALL"""

NEW_DEVICES_PER_DAY_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
first_dates AS (SELECT mid, min(log_date) AS first_date FROM launches GROUP BY mid),
fresh AS (
  SELECT first_date AS log_date, count(*) AS n FROM first_dates f
  WHERE NOT EXISTS (SELECT 1 FROM seen_devices s WHERE s.mid = f.mid AND s.log_date < f.first_date)
  GROUP BY first_date
)
SELECT d.log_date, coalesce(fresh.n, 0)::BIGINT AS new_devices
FROM (SELECT DISTINCT log_date FROM launches) d LEFT JOIN fresh USING (log_date)"""

LATE_RECORDS_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT log_date, count(*) AS launches,
       count(*) FILTER (WHERE strftime(make_timestamp(epoch_us(append_time) + 28800000000), '%Y-%m-%d') > log_date)
         AS late,
       max(epoch_us(append_time) // 1000 - ts) AS max_delay_ms
FROM launches GROUP BY log_date"""

MISROUTED_RECORDS_SQL = f"""WITH parsed AS (SELECT *, {JSON_OBJECT_SQL} FROM topic_records),
typed AS (
  SELECT topic, topic_partition, topic_offset, json_type(j, '$.type') AS kind,
         CASE WHEN json_type(j, '$.type') IS NULL OR json_type(j, '$.type') = 'NULL' THEN NULL
              ELSE json_extract_string(j, '$.type') END AS type
  FROM parsed WHERE j IS NOT NULL
)
SELECT topic, topic_partition, topic_offset, type FROM typed
WHERE (topic = 'app_startup' AND NOT coalesce(kind = 'VARCHAR' AND type = 'startup', false))
   OR (topic = 'app_event' AND coalesce(kind = 'VARCHAR' AND lower(type) = 'startup', false))"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, value, count(*) AS copies FROM topic_records GROUP BY topic, value HAVING count(*) > 1"""

STREAM_BATCH_DIVERGENCE_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
batched AS (SELECT *, (epoch_us(append_time) // 1000) // 5000 AS batch FROM launches),
per_pair AS (
  SELECT log_date, mid, min(ts) AS batch_ts, arg_min(ts, (batch, ts)) AS stream_ts FROM batched GROUP BY ALL
)
SELECT log_date, mid, stream_ts, batch_ts,
       strftime(make_timestamp((stream_ts + 28800000) * 1000), '%H') AS stream_hour,
       strftime(make_timestamp((batch_ts + 28800000) * 1000), '%H') AS batch_hour
FROM per_pair WHERE stream_ts <> batch_ts"""

PARSE_EVENT_LOGS_SQL = f"""WITH {BOUND_EVENTS_SQL}
SELECT topic_partition, topic_offset, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts FROM events"""

DAILY_EVENT_COUNTS_SQL = f"""WITH {BOUND_EVENTS_SQL}
SELECT log_date, evid, count(*) AS events, count(DISTINCT mid) AS devices FROM events GROUP BY ALL"""

PAGE_TRANSITION_COUNTS_SQL = f"""WITH {BOUND_EVENTS_SQL}
SELECT pgid, npgid, count(*) AS transitions, count(DISTINCT mid) AS devices FROM events
WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY ALL"""

TOP_ITEMS_PER_DAY_SQL = f"""WITH {BOUND_EVENTS_SQL},
counts AS (SELECT log_date, itemid, count(*) AS events FROM events WHERE itemid IS NOT NULL GROUP BY ALL)
SELECT log_date, item_rank::INTEGER AS item_rank, itemid, events FROM (
  SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY events DESC, itemid) AS item_rank FROM counts)
WHERE item_rank <= 10"""

DEVICE_DAY_SUMMARY_SQL = f"""WITH {BOUND_LAUNCHES_SQL}, {BOUND_EVENTS_SQL},
both_kinds AS (
  SELECT log_date, mid, 1 AS l, 0 AS e FROM launches UNION ALL SELECT log_date, mid, 0, 1 FROM events
)
SELECT log_date, mid, sum(l)::BIGINT AS launches, sum(e)::BIGINT AS events FROM both_kinds GROUP BY ALL"""

# Exact distinct counts that the approximate queries must stay close to.
EXACT_DAILY_ACTIVE_SQL = DAILY_ACTIVE_FROM_TOPIC_SQL

EXACT_DAILY_ACTIVE_BY_AREA_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT log_date, area, count(DISTINCT mid) AS devices FROM launches GROUP BY ALL"""

DEVICE_RETENTION_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
first_dates AS (SELECT mid, min(log_date) AS cohort_date FROM launches GROUP BY mid),
cohort AS (
  SELECT * FROM first_dates f
  WHERE NOT EXISTS (SELECT 1 FROM seen_devices s WHERE s.mid = f.mid AND s.log_date < f.cohort_date)
),
active AS (SELECT DISTINCT log_date, mid FROM launches),
gaps AS (
  SELECT c.cohort_date, c.mid, date_diff('day', c.cohort_date::DATE, a.log_date::DATE) AS gap
  FROM cohort c JOIN active a USING (mid)
)
SELECT cohort_date AS log_date,
       count(DISTINCT mid) FILTER (WHERE gap = 0) AS cohort_devices,
       count(DISTINCT mid) FILTER (WHERE gap = 1) AS returned_day_1,
       count(DISTINCT mid) FILTER (WHERE gap = 7) AS returned_day_7
FROM gaps GROUP BY cohort_date"""

WEEKLY_ACTIVE_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT strftime(date_trunc('week', log_date::DATE), '%Y-%m-%d') AS week_start, count(DISTINCT mid) AS devices
FROM launches GROUP BY ALL"""
