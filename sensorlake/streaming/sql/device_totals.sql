WITH totals AS (
    SELECT device_id, sum(COLUMNS('_events$|_alerts$'))::BIGINT
    FROM device_view
    WHERE device_id IS NOT NULL
    GROUP BY device_id
)
SELECT totals.*, position AS top_position FROM totals LEFT JOIN top_devices USING (device_id)
