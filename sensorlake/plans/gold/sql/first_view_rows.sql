WITH all_rows AS (
    SELECT 'vw_site_hourly_health' AS view_name, hour AS period, NULL::VARCHAR AS device_id,
           site_id, event_count, alert_count, event_count AS ranked_by
    FROM hourly_view
    UNION ALL
    SELECT 'vw_site_daily_kpis', date, NULL, site_id, total_events, total_alerts, total_events
    FROM daily_view
    UNION ALL
    SELECT 'vw_device_alert_summary', NULL, device_id, site_id, total_events, total_alerts,
           total_alerts
    FROM device_view
)
SELECT view_name,
       row_number() OVER (
           PARTITION BY view_name ORDER BY period DESC, ranked_by DESC, device_id, site_id
       )::INTEGER AS position,
       period, device_id, site_id, event_count, alert_count
FROM all_rows
QUALIFY position <= 10
