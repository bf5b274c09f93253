SELECT event_date AS date, site_id,
       count(*) AS total_events,
       count(DISTINCT device_id) AS unique_devices_reporting,
       count(*) FILTER (alert_flag) AS total_alerts,
       count(*) FILTER (critical) AS critical_alerts,
       count(DISTINCT arrived_at::DATE) AS delivery_count,
       max(arrived_at::DATE) AS last_changed
FROM repaired
GROUP BY ALL
