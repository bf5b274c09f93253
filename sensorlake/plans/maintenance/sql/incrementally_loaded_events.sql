WITH loaded AS (SELECT *, arrived_at::DATE AS load_date FROM repaired)
SELECT event_id, event_ts, device_id, site_id, temperature_c,
       coalesce(
           battery_pct,
           median(if(site_id IS NULL, NULL, battery_pct))
               OVER (PARTITION BY site_id ORDER BY load_date)
       ) AS battery_pct,
       signal_strength, alert_flag, alert_type, battery_pct_is_null, load_date
FROM loaded
