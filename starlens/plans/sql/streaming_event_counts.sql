SELECT date_trunc('hour', ts) AS hour_start, event_type, count(*) AS event_count
FROM (SELECT DISTINCT event_id, ts, event_type FROM events WHERE ts IS NOT NULL) GROUP BY 1, 2
