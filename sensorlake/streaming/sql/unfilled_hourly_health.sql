WITH means AS (
    SELECT date_trunc('hour', event_ts) AS hour, site_id,
           count(*) AS event_count, count(*) FILTER (alert_flag) AS alert_count,
           avg(temperature_c) AS avg_temperature_c,
           avg(battery_pct) AS avg_battery_pct,
           avg(signal_strength) AS avg_signal_strength_dbm
    FROM repaired
    GROUP BY ALL
)
SELECT hour, site_id, event_count, alert_count,
       round(COLUMNS('^avg_') + sign(COLUMNS('^avg_')) * 1e-9, 2)
FROM means
