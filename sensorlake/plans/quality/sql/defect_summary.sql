SELECT count(*) AS raw_rows,
       count(*) FILTER (status <> 'active') AS non_active_device_rows,
       count(*) - count(battery_pct) AS missing_battery_rows,
       count(*) FILTER (signal_strength IN (999, -999, 0)) AS sentinel_signal_rows,
       count(*) - (SELECT count(*) FROM distinct_rows) AS duplicate_rows,
       count(*) FILTER (alert_flag) AS alert_rows
FROM raw_rows LEFT JOIN clean_devices USING (device_id)
