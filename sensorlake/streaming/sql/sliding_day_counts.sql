WITH windowed AS (
    SELECT *, date_trunc('hour', event_ts) - to_hours(unnest(range(24))) AS window_start
    FROM repaired
    WHERE site_id IS NOT NULL AND arrived_at <= event_ts + INTERVAL 3 HOURS
)
SELECT site_id, window_start, window_start + INTERVAL 24 HOURS AS window_end,
       count(*) AS event_count,
       count(*) FILTER (alert_flag) AS alert_count,
       count(*) FILTER (critical) AS critical_alerts
FROM windowed
GROUP BY ALL
