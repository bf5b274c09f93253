WITH spellings(table_name, column_name, value, allowed) AS (
    SELECT 'site_master', 'site_category', lower(site_category), ['warehouse', 'office', 'retail']
    FROM trimmed_sites
    UNION ALL
    SELECT 'devices', 'device_type', lower(device_type),
           ['camera', 'temperature_sensor', 'motion_sensor', 'gateway']
    FROM trimmed_device_rows WHERE line_no IS NOT NULL
    UNION ALL
    SELECT 'devices', 'status', lower(status), ['active', 'inactive', 'maintenance']
    FROM trimmed_device_rows WHERE line_no IS NOT NULL
    UNION ALL
    SELECT 'sensor_events', 'alert_type', spelled,
           ['battery_low', 'temp_high', 'offline', 'motion_detected']
    FROM parsed_rows WHERE spelled IS NOT NULL
)
SELECT table_name, column_name, value, count(*) AS row_count
FROM spellings
WHERE value IS NULL OR value NOT IN allowed
GROUP BY ALL
