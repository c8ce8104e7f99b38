WITH event AS (
  SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), paused AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts FROM event
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM paused
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS event_count,
  count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered GROUP BY user_id, visit
