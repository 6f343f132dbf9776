"""Reference SQL (DuckDB dialect) for the table-maintenance queries, used to test them."""

from __future__ import annotations

from .topic_metrics_sql import BOUND_LAUNCHES_SQL

_NEW_ROWS = """
new_rows AS (
  SELECT mid, uid, appid, area, os, ch, type, vs, log_date AS logdate, log_hour AS loghour, ts FROM candidates
  QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, uid NULLS LAST, appid NULLS LAST,
      area NULLS LAST, os NULLS LAST, ch NULLS LAST, type NULLS LAST, vs NULLS LAST) = 1
)"""

MERGE_SEEN_DEVICES_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT log_date, mid FROM seen_devices UNION SELECT log_date, mid FROM launches"""

UPSERT_DAU_DETAIL_SQL = f"""WITH {BOUND_LAUNCHES_SQL}, candidates AS (SELECT * FROM launches), {_NEW_ROWS}
SELECT mid, uid, appid, area, os, ch, type, vs, logdate, loghour, ts FROM dau_detail d
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.logdate = d.logdate AND n.mid = d.mid)
UNION ALL
SELECT * FROM new_rows"""

DAU_BATCH_FROM_TOPIC_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
candidates AS (
  SELECT * FROM launches l
  WHERE NOT EXISTS (SELECT 1 FROM seen_devices s WHERE s.log_date = l.log_date AND s.mid = l.mid)
), {_NEW_ROWS}
SELECT * FROM new_rows"""

REBUILD_SEEN_DEVICES_SQL = "SELECT DISTINCT logdate AS log_date, mid FROM dau_detail"

REPAIR_DETAIL_DUPLICATES_SQL = """
SELECT mid, uid, appid, area, os, ch, type, vs, logdate, loghour, ts FROM dau_detail
QUALIFY row_number() OVER (PARTITION BY logdate, mid ORDER BY ts, uid NULLS LAST, appid NULLS LAST,
    area NULLS LAST, os NULLS LAST, ch NULLS LAST, type NULLS LAST, vs NULLS LAST, loghour NULLS LAST) = 1"""

COMPACT_CLOSED_DAYS_SQL = "SELECT mid, uid, appid, area, os, ch, type, vs, logdate, loghour, ts FROM dau_detail"
