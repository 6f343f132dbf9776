"""Reference SQL (DuckDB dialect) for the device queries, used to test them."""

from __future__ import annotations

from .topic_metrics_sql import BOUND_EVENTS_SQL, BOUND_LAUNCHES_SQL, JSON_OBJECT_SQL

_TIES = ", ".join(f"{c} NULLS LAST" for c in ("uid", "appid", "area", "os", "ch", "type", "vs"))

SESSION_LENGTHS_SQL = f"""WITH {BOUND_EVENTS_SQL},
flagged AS (
  SELECT mid, ts, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) >= 1800000, true)::INTEGER AS starts FROM events
),
numbered AS (
  SELECT mid, ts, sum(starts) OVER (PARTITION BY mid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM flagged
)
SELECT mid, min(ts) AS session_start, max(ts) AS session_end, max(ts) - min(ts) AS length_ms, count(*) AS actions
FROM numbered GROUP BY mid, session"""

ACTIONS_WITH_LAUNCH_SQL = f"""WITH {BOUND_LAUNCHES_SQL}, {BOUND_EVENTS_SQL},
best AS (SELECT * FROM launches QUALIFY row_number() OVER (PARTITION BY mid, ts ORDER BY {_TIES}) = 1)
SELECT e.topic_partition, e.topic_offset, e.mid, e.evid, e.ts, l.ts AS launch_ts, l.ch, l.vs
FROM events e ASOF LEFT JOIN best l ON e.mid = l.mid AND e.ts >= l.ts"""

DEVICE_PROFILES_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
everything AS (
  SELECT mid, uid, appid, area, os, ch, type, vs, ts FROM launches
  UNION ALL SELECT mid, uid, appid, area, os, ch, type, vs, ts FROM dau_detail
),
latest AS (SELECT * FROM everything QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts DESC, {_TIES}) = 1),
days AS (SELECT DISTINCT mid, make_timestamp((ts + 28800000) * 1000)::DATE AS day FROM everything),
runs AS (SELECT mid, day, day - (row_number() OVER (PARTITION BY mid ORDER BY day))::INTEGER AS run FROM days),
streaks AS (SELECT mid, count(*) AS n FROM runs GROUP BY mid, run)
SELECT mid, (SELECT strftime(min(day), '%Y-%m-%d') FROM days d WHERE d.mid = l.mid) AS first_date,
       (SELECT strftime(max(day), '%Y-%m-%d') FROM days d WHERE d.mid = l.mid) AS last_date,
       (SELECT count(*) FROM days d WHERE d.mid = l.mid) AS active_days,
       (SELECT max(n) FROM streaks s WHERE s.mid = l.mid) AS longest_streak, uid, area, os, ch, vs
FROM latest l"""

DAILY_GROWTH_SQL = f"""WITH {BOUND_LAUNCHES_SQL},
active AS (SELECT log_date::DATE AS day, mid FROM launches UNION SELECT log_date::DATE, mid FROM seen_devices),
marked AS (
  SELECT a.day, (SELECT min(day) FROM active f WHERE f.mid = a.mid) = a.day AS is_new,
         EXISTS (SELECT 1 FROM active y WHERE y.mid = a.mid AND y.day = a.day - 1) AS was_here
  FROM active a
),
losses AS (
  SELECT y.day + 1 AS day, count(*) AS n FROM active y
  WHERE NOT EXISTS (SELECT 1 FROM active t WHERE t.mid = y.mid AND t.day = y.day + 1) GROUP BY ALL
)
SELECT strftime(m.day, '%Y-%m-%d') AS log_date, count(*) AS active, count(*) FILTER (WHERE is_new) AS new_devices,
       count(*) FILTER (WHERE was_here) AS retained, count(*) FILTER (WHERE NOT is_new AND NOT was_here) AS returned,
       coalesce(any_value(l.n), 0) AS lost
FROM marked m LEFT JOIN losses l ON l.day = m.day GROUP BY m.day"""

VIEW_TO_CART_FUNNEL_SQL = f"""WITH {BOUND_EVENTS_SQL},
views AS (SELECT log_date, itemid, mid, min(ts) AS ts FROM events WHERE evid = 'view_item' AND itemid IS NOT NULL GROUP BY ALL)
SELECT log_date, itemid, count(*) AS viewers, count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM events c WHERE c.evid = 'add_cart' AND c.log_date = v.log_date AND c.itemid = v.itemid
           AND c.mid = v.mid AND c.ts >= v.ts)) AS carted
FROM views v GROUP BY ALL"""

ITEM_RECOMMENDATIONS_SQL = f"""WITH {BOUND_EVENTS_SQL},
used AS (SELECT DISTINCT mid, itemid FROM events WHERE itemid IS NOT NULL),
items AS (SELECT itemid, count(*) AS users FROM used GROUP BY itemid),
together AS (SELECT a.itemid, b.itemid AS other, count(*) AS n FROM used a JOIN used b USING (mid) GROUP BY ALL),
likeness AS (
  SELECT t.itemid, t.other, 1000000 * t.n // (i.users + o.users - t.n) AS likeness
  FROM together t JOIN items i ON i.itemid = t.itemid JOIN items o ON o.itemid = t.other
),
scores AS (
  SELECT u.mid, l.other AS itemid, sum(l.likeness)::BIGINT AS score FROM used u JOIN likeness l USING (itemid)
  WHERE NOT EXISTS (SELECT 1 FROM used x WHERE x.mid = u.mid AND x.itemid = l.other) GROUP BY ALL
)
SELECT mid, (row_number() OVER (PARTITION BY mid ORDER BY score DESC, itemid))::INTEGER AS item_rank, itemid, score
FROM scores WHERE score > 0 QUALIFY item_rank <= 10"""

RESEND_LOST_LOGS_SQL = f"""WITH archived AS (
  SELECT DISTINCT CASE WHEN contains(line, 'startup') THEN 'app_startup' ELSE 'app_event' END AS topic, line AS value
  FROM archive_lines
)
SELECT topic, value FROM (SELECT *, {JSON_OBJECT_SQL} FROM archived) a
WHERE j IS NOT NULL AND NOT EXISTS (SELECT 1 FROM topic_records r WHERE r.topic = a.topic AND r.value = a.value)"""
