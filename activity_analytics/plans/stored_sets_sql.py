"""Reference SQL (DuckDB dialect) for the queries over stored sets and raw logs, used to test them."""

from __future__ import annotations

from .topic_metrics_sql import BOUND_LAUNCHES_SQL, JSON_OBJECT_SQL

TRAILING_ACTIVE_DEVICES_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
active AS (SELECT log_date::DATE AS day, mid FROM launches UNION SELECT log_date::DATE, mid FROM seen_devices)
SELECT strftime(d.day, '%Y-%m-%d') AS log_date, count(DISTINCT a.mid) FILTER (WHERE a.day = d.day) AS active_1,
       count(DISTINCT a.mid) FILTER (WHERE a.day > d.day - 7) AS active_7, count(DISTINCT a.mid) AS active_30
FROM (SELECT DISTINCT day FROM active) d JOIN active a ON a.day <= d.day AND a.day > d.day - 30
GROUP BY d.day"""

SEEN_SET_GROWTH_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
stored AS (SELECT DISTINCT log_date, mid FROM seen_devices WHERE log_date IS NOT NULL AND mid IS NOT NULL),
added AS (SELECT log_date, mid FROM launches EXCEPT SELECT log_date, mid FROM stored)
SELECT log_date, sum(s)::BIGINT AS stored, sum(a)::BIGINT AS added
FROM (SELECT log_date, 1 AS s, 0 AS a FROM stored UNION ALL SELECT log_date, 0, 1 FROM added) GROUP BY log_date"""

# The exact counts that the estimates must be close to, and the devices active on either date.
EXACT_AREA_RETURNS_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
active AS (SELECT DISTINCT log_date::DATE AS day, area, mid FROM launches),
sizes AS (SELECT day, area, count(*) AS devices FROM active GROUP BY ALL),
shared AS (
  SELECT a.day, a.area, (b.day - a.day)::INTEGER AS days_later, count(*) AS returned
  FROM active a JOIN active b ON a.mid = b.mid AND a.area IS NOT DISTINCT FROM b.area AND b.day > a.day AND b.day <= a.day + 7
  GROUP BY ALL
)
SELECT strftime(a.day, '%Y-%m-%d') AS log_date, a.area, (b.day - a.day)::INTEGER AS days_later, a.devices,
       coalesce(s.returned, 0) AS returned, a.devices + b.devices - coalesce(s.returned, 0) AS either
FROM sizes a JOIN sizes b ON a.area IS NOT DISTINCT FROM b.area AND b.day > a.day AND b.day <= a.day + 7
LEFT JOIN shared s ON s.day = a.day AND s.area IS NOT DISTINCT FROM a.area AND s.days_later = b.day - a.day"""

HOURLY_COUNT_CORRECTIONS_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
before AS (SELECT logdate, mid, loghour FROM dau_detail QUALIFY row_number() OVER (PARTITION BY logdate, mid ORDER BY ts, loghour) = 1),
after AS (
  SELECT logdate, mid, loghour FROM (
    SELECT logdate, mid, loghour, ts FROM dau_detail UNION ALL SELECT log_date, mid, log_hour, ts FROM launches)
  QUALIFY row_number() OVER (PARTITION BY logdate, mid ORDER BY ts, loghour) = 1
),
hours AS (
  SELECT logdate, mid, loghour, true AS was, false AS is_now FROM before
  UNION ALL SELECT logdate, mid, loghour, false, true FROM after
),
devices AS (SELECT logdate, loghour, mid, bool_or(was) AS was, bool_or(is_now) AS is_now FROM hours GROUP BY ALL)
SELECT logdate, loghour, count(*) FILTER (WHERE was) AS devices_before, count(*) FILTER (WHERE is_now AND NOT was) AS entered,
       count(*) FILTER (WHERE was AND NOT is_now) AS departed, count(*) FILTER (WHERE is_now) AS devices_after
FROM devices GROUP BY ALL HAVING entered > 0 OR departed > 0"""

LOG_SCHEMA_DRIFT_SQL = f"""WITH logs AS (
  SELECT strftime(make_timestamp(epoch_us(append_time) + 28800000000), '%Y-%m-%d') AS log_date, topic, {JSON_OBJECT_SQL} FROM topic_records
),
members AS (SELECT log_date, topic, j, unnest(json_keys(j)) AS field FROM logs WHERE j IS NOT NULL),
typed AS (
  SELECT log_date, topic, field, CASE json_type(j, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type FROM members
)
SELECT log_date, topic, field, json_type, count(*) AS records,
       log_date = min(log_date) OVER (PARTITION BY topic, field, json_type) AS is_new
FROM typed GROUP BY log_date, topic, field, json_type"""

LINKED_DEVICES_SQL = f"""WITH RECURSIVE logs AS (SELECT {JSON_OBJECT_SQL} FROM topic_records),
pairs AS (
  SELECT DISTINCT json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid FROM logs
  WHERE json_type(j, '$.mid') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(j, '$.uid') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_extract_string(j, '$.mid') <> '' AND json_extract_string(j, '$.uid') <> ''
),
ring(mid, ring_id) USING KEY (mid) AS (
  SELECT mid, mid FROM pairs
  UNION
  SELECT b.mid, min(r.ring_id) FROM ring r JOIN pairs a ON r.mid = a.mid JOIN pairs b ON a.uid = b.uid JOIN recurring.ring o ON o.mid = b.mid
  WHERE r.ring_id < o.ring_id GROUP BY b.mid
),
sizes AS (SELECT ring_id, count(DISTINCT mid) AS devices, count(DISTINCT uid) AS accounts FROM ring JOIN pairs USING (mid) GROUP BY ring_id)
SELECT mid, ring_id, devices, accounts FROM ring JOIN sizes USING (ring_id)"""

DEVICE_HISTORY_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
single AS (
  SELECT * FROM (SELECT mid, ts, uid, area, os, ch, vs FROM launches UNION ALL SELECT mid, ts, uid, area, os, ch, vs FROM dau_detail)
  QUALIFY row_number() OVER (PARTITION BY mid, ts ORDER BY uid NULLS LAST, area NULLS LAST, os NULLS LAST, ch NULLS LAST, vs NULLS LAST) = 1
),
starts AS (
  SELECT * FROM single
  QUALIFY lag((uid, area, os, ch, vs)) OVER (PARTITION BY mid ORDER BY ts) IS DISTINCT FROM (uid, area, os, ch, vs)
    OR row_number() OVER (PARTITION BY mid ORDER BY ts) = 1
)
SELECT mid, ts AS valid_from, lead(ts) OVER (PARTITION BY mid ORDER BY ts) AS valid_to, uid, area, os, ch, vs FROM starts"""
