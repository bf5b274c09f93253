WITH fleet AS (
    SELECT device_id, site_id, status = 'active' AS active,
           (SELECT max(event_date) FROM repaired e WHERE e.device_id = d.device_id) AS last_date,
           (SELECT max(event_date) FROM repaired) AS latest_date
    FROM clean_devices d
    WHERE device_id IS NOT NULL
)
SELECT site_id, site_name,
       count(device_id) AS registered_devices,
       count(*) FILTER (active) AS active_devices,
       count(*) FILTER (last_date = latest_date) AS reporting_devices,
       count(*) FILTER (active AND (last_date = latest_date) IS NOT TRUE) AS silent_active_devices,
       count(device_id) - count(last_date) AS never_reported
FROM clean_sites FULL JOIN fleet USING (site_id)
WHERE site_id IS NOT NULL
GROUP BY ALL
