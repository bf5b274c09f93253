SELECT 'total_events' AS visual, NULL::VARCHAR AS label, NULL::DATE AS date,
       coalesce(sum(total_events), 0)::DOUBLE AS value
FROM daily_view
UNION ALL SELECT 'total_alerts', NULL, NULL, coalesce(sum(total_alerts), 0) FROM daily_view
UNION ALL SELECT 'daily_events', site_name, date, sum(total_events) FROM daily_view GROUP BY ALL
UNION ALL
SELECT 'battery_by_type', device_type, NULL, avg(avg_battery_pct) FROM device_view GROUP BY ALL
UNION ALL (
    SELECT 'top_devices', device_id, NULL, sum(total_alerts) AS alerts
    FROM device_view
    WHERE device_id IS NOT NULL
    GROUP BY ALL
    ORDER BY alerts DESC, device_id
    LIMIT 5
)
