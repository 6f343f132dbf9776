"""Reference SQL (DuckDB dialect) for the streaming queries, stated over the whole topic table.

A pair's micro-batch is the 5-second arrival window of ``append_time``; the first
window holding the pair wins and, within it, the earliest launch.
"""

from __future__ import annotations

from .topic_metrics_sql import BOUND_EVENTS_SQL, BOUND_LAUNCHES_SQL

_WINDOWED = """
windowed AS (
  SELECT *, to_timestamp(((epoch_us(append_time) // 1000) // 5000 * 5000) / 1000) AS batch_start FROM launches
)"""

_ORDER = ("batch_start, ts, uid NULLS LAST, appid NULLS LAST, area NULLS LAST, os NULLS LAST, ch NULLS LAST, "
          "type NULLS LAST, vs NULLS LAST")

_KEPT = f"""
kept AS (
  SELECT * FROM windowed QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY {_ORDER}) = 1
)"""

DEDUP_DAILY_STREAM_SQL = f"""WITH {BOUND_LAUNCHES_SQL}, {_WINDOWED}, {_KEPT}
SELECT mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour, batch_start FROM kept"""

DAU_STREAM_SQL = f"""WITH {BOUND_LAUNCHES_SQL}, {_WINDOWED},
unseen AS (
  SELECT * FROM windowed w
  WHERE NOT EXISTS (SELECT 1 FROM seen_devices s WHERE s.log_date = w.log_date AND s.mid = w.mid)
),
kept AS (SELECT * FROM unseen QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY {_ORDER}) = 1)
SELECT mid, uid, appid, area, os, ch, type, vs, log_date AS logdate, log_hour AS loghour, ts FROM kept"""

DAU_STREAM_AS_WIRED_SQL = f"""WITH {BOUND_LAUNCHES_SQL}, {_WINDOWED},
unseen AS (
  SELECT * FROM windowed w
  WHERE NOT EXISTS (SELECT 1 FROM seen_devices s WHERE s.log_date = w.log_date AND s.mid = w.mid)
),
kept AS (SELECT * FROM unseen QUALIFY rank() OVER (PARTITION BY log_date, mid ORDER BY batch_start) = 1)
SELECT mid, uid, appid, area, os, ch, type, vs, log_date AS logdate, log_hour AS loghour, ts, batch_start
FROM kept"""

COUNT_PER_BATCH_SQL = f"""WITH {BOUND_LAUNCHES_SQL}, {_WINDOWED}, {_KEPT},
windows AS (
  SELECT DISTINCT to_timestamp(((epoch_us(append_time) // 1000) // 5000 * 5000) / 1000) AS batch_start
  FROM topic_records WHERE topic = 'app_startup'
),
per_window AS (SELECT batch_start, count(*) AS emitted FROM kept GROUP BY batch_start)
SELECT w.batch_start, coalesce(p.emitted, 0)::BIGINT AS emitted
FROM windows w LEFT JOIN per_window p USING (batch_start)"""

HOURLY_ACTIVE_STREAM_SQL = f"""WITH {BOUND_LAUNCHES_SQL}, {_WINDOWED}, {_KEPT},
hours AS (SELECT log_date, log_hour, count(*) AS first_seen FROM kept GROUP BY ALL)
SELECT log_date, log_hour, first_seen,
       sum(first_seen) OVER (PARTITION BY log_date ORDER BY log_hour)::BIGINT AS dau_so_far FROM hours"""

DAILY_ACTIVE_STREAM_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT log_date, count(DISTINCT mid) AS dau FROM launches GROUP BY log_date"""

READ_LOG_STREAM_SQL = """
SELECT topic_partition, topic_offset, value FROM topic_records WHERE topic = 'app_startup'"""

# The any-row dedup keeps an unspecified launch per pair; these are the pairs it must cover.
DEDUP_DAILY_STREAM_ANY_ROW_PAIRS_SQL = f"""WITH {BOUND_LAUNCHES_SQL}
SELECT DISTINCT log_date, mid FROM launches"""

EVENT_LOG_STREAM_SQL = f"""WITH {BOUND_EVENTS_SQL}
SELECT topic_partition, topic_offset, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts, log_date, log_hour
FROM events"""

SALE_DETAIL_SQL = """
SELECT l_orderkey AS order_id, l_linenumber::INTEGER AS line_number, l_partkey AS item_id, o_custkey AS customer_id,
       c_mktsegment AS segment, strftime(o_orderdate, '%Y-%m-%d') AS order_date, l_quantity::DOUBLE AS quantity,
       (l_extendedprice * (1 - l_discount))::DOUBLE AS amount
FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey"""

COUPON_ABUSE_ALERTS_SQL = f"""WITH {BOUND_EVENTS_SQL},
coupons AS (SELECT DISTINCT log_date, mid, uid, ts FROM events WHERE evid = 'coupon' AND uid IS NOT NULL),
windows AS (
  SELECT a.log_date, a.mid, a.ts, count(DISTINCT b.uid) AS accounts
  FROM (SELECT DISTINCT log_date, mid, ts FROM coupons) a
  JOIN coupons b ON a.mid = b.mid AND b.ts > a.ts - 3600000 AND b.ts <= a.ts
  GROUP BY ALL
)
SELECT log_date, mid, min(ts) AS alert_ts, max(accounts) AS accounts FROM windows WHERE accounts >= 3 GROUP BY ALL"""

ORDER_TOTALS_STREAM_SQL = """WITH firsts AS (
  SELECT o_custkey, min(o_orderdate::DATE) AS first FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL
)
SELECT strftime(o_orderdate::DATE, '%Y-%m-%d') AS order_date, count(*) AS orders, sum(o_totalprice::DECIMAL(38, 6))::DOUBLE AS amount,
       count(DISTINCT o_custkey) AS customers, count(DISTINCT o_custkey) FILTER (WHERE f.first = o_orderdate::DATE) AS new_customers
FROM orders LEFT JOIN firsts f USING (o_custkey) WHERE o_orderdate IS NOT NULL GROUP BY o_orderdate::DATE"""
