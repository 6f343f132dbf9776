"""Reference SQL (DuckDB dialect) for the archive queries, used to test them.

The upload queries are tested against a plain-Python decoder instead: form
decoding rules are easier to state in Python than in SQL.
"""

from __future__ import annotations

from .topic_metrics_sql import JSON_OBJECT_SQL, JSON_TS_SQL, json_int32_sql, json_text_sql

_LOCAL = "make_timestamp((ts + 28800000) * 1000)"

_ARCHIVE = f"""
bound AS (
  SELECT host, log_file, CASE WHEN contains(line, 'startup') THEN 'startup' ELSE 'event' END AS kind,
         {', '.join(json_text_sql(m) for m in ('mid', 'uid', 'appid', 'area', 'os', 'ch', 'type', 'vs', 'evid'))},
         {', '.join(json_int32_sql(m) for m in ('pgid', 'npgid', 'itemid'))}, {JSON_TS_SQL}, j IS NULL AS bad_json
  FROM (SELECT *, {JSON_OBJECT_SQL.replace('value', 'line')} FROM archive_lines)
),
logs AS (
  SELECT * EXCLUDE (bad_json), strftime({_LOCAL}, '%Y-%m-%d') AS log_date, strftime({_LOCAL}, '%H') AS log_hour
  FROM bound WHERE NOT bad_json AND mid IS NOT NULL AND ts IS NOT NULL
)"""

REPLAY_ARCHIVE_SQL = f"""WITH {_ARCHIVE}
SELECT host, log_file, kind, mid, uid, appid, area, os, ch, type, vs, evid, pgid, npgid, itemid, ts, log_date
FROM logs"""

DAU_BACKFILL_FROM_ARCHIVE_SQL = f"""WITH {_ARCHIVE}
SELECT mid, uid, appid, area, os, ch, type, vs, log_date AS logdate, log_hour AS loghour, ts FROM logs
WHERE kind = 'startup'
QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, uid NULLS LAST, appid NULLS LAST,
    area NULLS LAST, os NULLS LAST, ch NULLS LAST, type NULLS LAST, vs NULLS LAST) = 1"""
