SELECT device_id,
       max(event_ts) AS last_event_ts,
       any_value(site_id ORDER BY event_ts DESC, site_id) AS site_id,
       any_value(temperature_c ORDER BY event_ts DESC, temperature_c) AS temperature_c,
       any_value(battery_pct ORDER BY event_ts DESC, battery_pct) AS battery_pct,
       any_value(signal_strength ORDER BY event_ts DESC, signal_strength) AS signal_strength,
       max(event_ts) FILTER (alert_flag) AS last_alert_ts
FROM repaired
WHERE device_id IS NOT NULL
GROUP BY device_id
