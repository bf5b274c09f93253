WITH watched AS (
    SELECT device_id, clean_devices.site_id, max(event_ts) AS last_event_ts,
           date_diff('second', max(event_ts), (SELECT max(event_ts) FROM repaired))
               AS silent_seconds
    FROM clean_devices LEFT JOIN repaired USING (device_id)
    WHERE device_id IS NOT NULL AND status = 'active'
    GROUP BY device_id, clean_devices.site_id
)
SELECT * FROM watched WHERE last_event_ts IS NULL OR silent_seconds > 86400
