SELECT device_type, firmware_version,
       count(DISTINCT device_id) AS device_count,
       count(event_ts) AS event_count,
       count(*) FILTER (critical) AS critical_alerts,
       critical_alerts / nullif(event_count, 0) AS critical_rate,
       critical_rate * sum(event_count) OVER same_type
           / nullif(sum(critical_alerts) OVER same_type, 0) AS rate_vs_type
FROM clean_devices LEFT JOIN repaired USING (device_id)
WHERE device_id IS NOT NULL
GROUP BY device_type, firmware_version
WINDOW same_type AS (PARTITION BY device_type)
