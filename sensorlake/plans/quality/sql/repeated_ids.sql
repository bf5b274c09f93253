-- Wrapping a value in a list makes null count as a value of its own.
SELECT event_id,
       count(*) AS copies,
       count(DISTINCT (event_ts, device_id, site_id, temperature_c, battery_pct, signal_strength,
                       alert_flag, alert_type)) AS versions,
       flatten([
           if(count(DISTINCT [event_ts]) > 1, ['event_ts'], []),
           if(count(DISTINCT [device_id]) > 1, ['device_id'], []),
           if(count(DISTINCT [site_id]) > 1, ['site_id'], []),
           if(count(DISTINCT [temperature_c]) > 1, ['temperature_c'], []),
           if(count(DISTINCT [battery_pct]) > 1, ['battery_pct'], []),
           if(count(DISTINCT [signal_strength]) > 1, ['signal_strength'], []),
           if(count(DISTINCT [alert_flag]) > 1, ['alert_flag'], []),
           if(count(DISTINCT [alert_type]) > 1, ['alert_type'], [])
       ]) AS differing_columns,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM raw_rows
GROUP BY event_id
HAVING copies > 1
