SELECT nullif(COLUMNS('^(event_id|event_ts|device_id|site_id)$'), ''),
       temperature_c, battery_pct, signal_strength, alert_flag,
       nullif(alert_type, '') AS alert_type
FROM raw_rows
