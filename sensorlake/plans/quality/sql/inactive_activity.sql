SELECT device_id, clean_devices.site_id, status,
       count(*) AS event_count, count(*) FILTER (alert_flag) AS alert_count,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM repaired JOIN clean_devices USING (device_id)
WHERE device_is_inactive
GROUP BY ALL
