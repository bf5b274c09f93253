WITH moments AS (
    SELECT device_id, event_ts, count(*) FILTER (alert_type = 'offline') AS offline
    FROM repaired
    WHERE device_id IS NOT NULL
    GROUP BY ALL
)
SELECT down.device_id, min(down.event_ts) AS offline_at,
       sum(down.offline)::BIGINT AS offline_alerts, up.event_ts AS recovered_at,
       date_diff('second', offline_at, recovered_at) AS outage_seconds
FROM (FROM moments WHERE offline > 0) down
ASOF LEFT JOIN (FROM moments WHERE offline = 0) up
    ON up.device_id = down.device_id AND down.event_ts < up.event_ts
GROUP BY down.device_id, up.event_ts
