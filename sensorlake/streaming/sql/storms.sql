WITH pauses AS (
    SELECT site_id, device_id, event_ts,
           epoch(event_ts - lag(event_ts) OVER (PARTITION BY site_id ORDER BY event_ts)) AS pause
    FROM repaired
    WHERE site_id IS NOT NULL AND critical
), numbered AS (
    SELECT *, count(*) FILTER (pause > 900) OVER (PARTITION BY site_id ORDER BY event_ts) AS storm
    FROM pauses
)
SELECT site_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
       count(*) AS alert_count, count(DISTINCT device_id) AS device_count
FROM numbered
GROUP BY site_id, storm
