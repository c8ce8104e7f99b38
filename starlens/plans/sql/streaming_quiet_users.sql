WITH event AS (
  SELECT DISTINCT user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), followed AS (
  SELECT *, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS next FROM event
)
SELECT user_id, ts AS quiet_since, next AS returned_at
FROM followed WHERE coalesce(next, (SELECT max(ts) FROM event)) - ts > INTERVAL 48 HOUR
