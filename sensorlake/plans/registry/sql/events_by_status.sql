WITH states AS (
    SELECT device_id, status, coalesce(updated_at, TIMESTAMP '0001-01-01') AS since
    FROM device_states
)
SELECT e.device_id, status,
       count(*) AS event_count, count(*) FILTER (alert_flag) AS alert_count,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM repaired e ASOF LEFT JOIN states s ON e.device_id = s.device_id AND e.event_ts >= s.since
WHERE e.device_id IS NOT NULL
GROUP BY ALL
