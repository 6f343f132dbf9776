"""Reference SQL (DuckDB dialect) for the detail-table queries, used to test them."""

from __future__ import annotations

DAILY_ACTIVE_SQL = "SELECT logdate, count(DISTINCT mid) AS dau FROM dau_detail GROUP BY logdate"

HOURLY_ACTIVE_SQL = """
WITH firsts AS (
  SELECT logdate, mid, arg_min(loghour, (ts, loghour)) AS loghour FROM dau_detail GROUP BY ALL
),
hours AS (SELECT logdate, loghour, count(*) AS first_seen FROM firsts GROUP BY ALL)
SELECT logdate, loghour, first_seen,
       sum(first_seen) OVER (PARTITION BY logdate ORDER BY loghour)::BIGINT AS dau_so_far
FROM hours"""

DETAIL_DUPLICATE_KEYS_SQL = """
SELECT logdate, mid, count(*) AS rows_count, min(ts) AS min_ts, max(ts) AS max_ts
FROM dau_detail GROUP BY logdate, mid HAVING count(*) > 1"""

RECONCILE_SEEN_AND_DETAIL_SQL = """
WITH s AS (SELECT DISTINCT log_date, mid FROM seen_devices),
     d AS (SELECT DISTINCT logdate AS log_date, mid FROM dau_detail)
SELECT log_date, mid, 'seen_only' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM d)
UNION ALL
SELECT log_date, mid, 'detail_only' AS side FROM (SELECT * FROM d EXCEPT SELECT * FROM s)"""

ASSIGN_WEIGHTED_SQL = """
WITH options AS (SELECT DISTINCT field, position, value, weight FROM option_weights),
cumulative AS (
  SELECT field, position, value, weight,
         sum(weight) OVER (PARTITION BY field ORDER BY position) AS upto,
         sum(weight) OVER (PARTITION BY field) AS total
  FROM options
),
draws AS (
  SELECT m.mid, f.field, f.total,
         ('0x' || substr(md5(f.field || ':' || m.mid), 1, 8))::BIGINT % f.total AS point
  FROM (SELECT DISTINCT mid FROM dau_detail) m, (SELECT DISTINCT field, total FROM cumulative) f
)
SELECT d.mid, d.field,
       (SELECT c.value FROM cumulative c WHERE c.field = d.field AND c.weight > 0 AND c.upto > d.point
        ORDER BY c.position LIMIT 1) AS value
FROM draws d"""

MONTHLY_ACTIVE_SQL = "SELECT substr(logdate, 1, 7) AS month, count(DISTINCT mid) AS devices FROM dau_detail GROUP BY ALL"
