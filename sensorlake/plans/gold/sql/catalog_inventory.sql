SELECT 'silver_sites' AS object_name, 'table' AS object_type, count(*) AS row_count,
       NULL::BIGINT AS event_total
FROM clean_sites
UNION ALL SELECT 'silver_devices', 'table', count(*), NULL FROM clean_devices
UNION ALL SELECT 'silver_sensor_events', 'table', count(*), NULL FROM repaired
UNION ALL
SELECT 'vw_site_hourly_health', 'view', count(*), coalesce(sum(event_count), 0)::BIGINT
FROM hourly_view
UNION ALL
SELECT 'vw_device_alert_summary', 'view', count(*), coalesce(sum(total_events), 0)::BIGINT
FROM device_view
UNION ALL
SELECT 'vw_site_daily_kpis', 'view', count(*), coalesce(sum(total_events), 0)::BIGINT
FROM daily_view
UNION ALL
SELECT 'vw_abnormal_activity_24h', 'view', count(*), coalesce(sum(total_events), 0)::BIGINT
FROM daily_view
WHERE date = (SELECT max(event_date) FROM repaired)
