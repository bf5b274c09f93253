WITH readings AS (
    UNPIVOT (SELECT device_id, event_ts, avg(temperature_c) AS temperature_c,
                    avg(battery_pct) FILTER (battery_pct BETWEEN 0 AND 100) AS battery_pct,
                    avg(signal_strength) AS signal_strength
             FROM repaired WHERE device_id IS NOT NULL GROUP BY device_id, event_ts)
    ON temperature_c, battery_pct, signal_strength INTO NAME measure VALUE level
),
hours AS (
    SELECT DISTINCT device_id, measure, date_trunc('hour', event_ts) + to_hours(later) AS hour
    FROM readings, range(26) AS offsets(later)
),
points AS (
    SELECT hours.*, date_diff('second', before.event_ts, after.event_ts) AS gap,
           before.level + if(gap = 0, 0, (after.level - before.level)
                                         * date_diff('second', before.event_ts, hour) / gap) AS exact,
           round(exact + sign(exact) * 1e-9, 2) AS rounded
    FROM hours
    ASOF JOIN readings AS before ON before.device_id = hours.device_id
         AND before.measure = hours.measure AND hour >= before.event_ts
    ASOF JOIN readings AS after ON after.device_id = hours.device_id
         AND after.measure = hours.measure AND hour <= after.event_ts
)
SELECT device_id, hour,
       max(rounded) FILTER (measure = 'temperature_c') AS temperature_c,
       max(rounded) FILTER (measure = 'battery_pct') AS battery_pct,
       max(rounded) FILTER (measure = 'signal_strength') AS signal_strength
FROM points
WHERE gap <= 86400
GROUP BY device_id, hour
