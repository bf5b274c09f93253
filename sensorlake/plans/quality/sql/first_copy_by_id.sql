SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
FROM raw_rows
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at, event_ts NULLS FIRST, device_id NULLS FIRST, site_id NULLS FIRST,
             temperature_c NULLS FIRST, battery_pct NULLS FIRST, signal_strength NULLS FIRST,
             alert_flag NULLS FIRST, alert_type NULLS FIRST
) = 1
