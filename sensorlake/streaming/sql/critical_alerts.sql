SELECT event_id, event_ts, device_id, site_id, alert_type, site_name, device_type
FROM repaired
LEFT JOIN clean_sites USING (site_id)
LEFT JOIN (SELECT device_id, device_type FROM clean_devices) USING (device_id)
WHERE critical
