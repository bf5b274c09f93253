WITH levels AS (
    SELECT device_id, event_ts, min(battery_pct) AS level,
           level - lag(level) OVER (PARTITION BY device_id ORDER BY event_ts) AS rise
    FROM repaired
    WHERE device_id IS NOT NULL AND battery_pct BETWEEN 0 AND 100
    GROUP BY device_id, event_ts
), cycles AS (
    SELECT device_id,
           count(*) FILTER (rise > 20) AS battery_changes,
           max(event_ts) FILTER (rise IS NULL OR rise > 20) AS cycle_start,
           arg_max(level, event_ts) FILTER (rise IS NULL OR rise > 20) AS start_level,
           max(event_ts) AS last_ts,
           arg_max(level, event_ts) AS last_level
    FROM levels
    GROUP BY device_id
)
SELECT * EXCLUDE (start_level),
       (start_level - last_level) / nullif(epoch(last_ts - cycle_start) / 86400, 0)
           AS drain_per_day,
       if(drain_per_day > 0, last_level / drain_per_day, NULL) AS days_left
FROM cycles
