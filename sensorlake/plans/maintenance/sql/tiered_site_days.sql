SELECT * EXCLUDE (signal, temperature, battery),
       round(signal + sign(signal) * 1e-9, 2) AS avg_signal_strength_dbm,
       round(temperature + sign(temperature) * 1e-9, 2) AS avg_temperature_c,
       round(battery + sign(battery) * 1e-9, 2) AS avg_battery_pct
FROM (
    SELECT event_date, site_id, tier,
           if(tier = 'detail', count(*), count(DISTINCT [device_id])) AS rows_held,
           count(*) AS total_events, count(DISTINCT device_id) AS unique_devices_reporting,
           count(*) FILTER (alert_flag) AS total_alerts,
           count(*) FILTER (alert_type IN ('temp_high', 'offline')) AS critical_alerts,
           -- Only 'nan' and 'inf' are spelled with an n.
           avg(signal_strength) FILTER (signal_strength::VARCHAR NOT LIKE '%n%') AS signal,
           avg(temperature_c) FILTER (temperature_c::VARCHAR NOT LIKE '%n%') AS temperature,
           avg(battery_pct) FILTER (battery_pct::VARCHAR NOT LIKE '%n%') AS battery
    FROM (SELECT *, if(event_date > max(event_date) OVER () - 7, 'detail', 'archive') AS tier
          FROM stored_events)
    GROUP BY event_date, site_id, tier
)
