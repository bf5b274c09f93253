WITH pauses AS (
    SELECT device_id, alert_type, event_ts,
           epoch(event_ts - lag(event_ts) OVER (PARTITION BY device_id, alert_type ORDER BY event_ts))
               AS pause
    FROM repaired
    WHERE device_id IS NOT NULL AND alert_type IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800)
                  OVER (PARTITION BY device_id, alert_type ORDER BY event_ts) AS episode
    FROM pauses
)
SELECT device_id, alert_type, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       count(*) AS alert_count, date_diff('second', started_at, ended_at) AS duration_seconds
FROM numbered
GROUP BY device_id, alert_type, episode
