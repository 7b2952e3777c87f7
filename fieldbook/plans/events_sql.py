"""Expected-answer SQL (DuckDB dialect) of the event queries, over a view ``events``."""

SESSIONS = """
WITH gaps AS (
  SELECT user_id, ts, lag(ts) OVER w AS before FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT user_id, ts, count(CASE WHEN before IS NULL OR ts - before >= INTERVAL 30 MINUTE THEN 1 END)
    OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session
  FROM gaps
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM numbered GROUP BY user_id, session
"""

FUNNEL = """
WITH signups AS (SELECT user_id, min(ts) AS signup_at FROM events WHERE event_type = 'signup' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
views AS (
  SELECT s.user_id, signup_at, min(ts) AS view_at FROM signups s
  LEFT JOIN events e ON e.user_id = s.user_id AND event_type = 'view' AND ts > signup_at GROUP BY ALL
)
SELECT v.user_id, signup_at, view_at, min(ts) AS purchase_at FROM views v
LEFT JOIN events e ON e.user_id = v.user_id AND event_type = 'purchase' AND ts > view_at GROUP BY ALL
"""

BEFORE_ERROR = """
WITH clicks AS (SELECT user_id, ts, max(event_id) AS event_id FROM events WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2)
SELECT e.event_id, e.user_id, e.ts, c.event_id AS click_id, c.ts AS click_at
FROM (SELECT * FROM events WHERE event_type = 'error') e ASOF LEFT JOIN clicks c ON e.user_id = c.user_id AND e.ts > c.ts
"""
