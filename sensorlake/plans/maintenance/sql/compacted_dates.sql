SELECT event_date, count(DISTINCT batch_no) AS files_before,
       least(files_before, ceil(count(*) / 8000000)::BIGINT) AS files_after, count(*) AS row_count,
       count(DISTINCT (event_id, event_ts, device_id, site_id, temperature_c, battery_pct,
                       signal_strength, alert_flag, alert_type, battery_pct_is_null,
                       signal_strength_is_invalid, event_hour, device_is_inactive)) AS distinct_rows,
       count(*) FILTER (alert_flag) AS alert_count
FROM stored_events
GROUP BY event_date
