WITH all_series(chart, series_no, series, labels, data) AS (
    SELECT 'kpi', 1, NULL, ['total_events', 'total_alerts', 'alert_rate', 'unique_devices'],
           [total_events, total_alerts, alert_rate, unique_devices]
    FROM kpi_cards
    UNION ALL
    SELECT 'trend', position, site_name, list(event_date::VARCHAR ORDER BY event_date),
           list(event_count ORDER BY event_date)
    FROM top_sites_trend
    GROUP BY ALL
    UNION ALL
    SELECT 'top_devices', 1, NULL, list(label ORDER BY position),
           list(alert_count ORDER BY position)
    FROM top_devices
    UNION ALL
    SELECT 'alert_breakdown', 1, NULL, list(alert_type ORDER BY position),
           list(count ORDER BY position)
    FROM alert_breakdown
    UNION ALL
    SELECT 'battery_by_type', 1, NULL, list(device_type ORDER BY position),
           list(avg_battery_pct ORDER BY position)
    FROM battery_by_type
    UNION ALL
    SELECT 'battery_by_site', 1, NULL, list(site_name ORDER BY position),
           list(avg_battery_pct ORDER BY position)
    FROM battery_by_site
)
SELECT chart, series_no, series, coalesce(labels, []) AS labels, coalesce(data, []) AS data
FROM all_series
