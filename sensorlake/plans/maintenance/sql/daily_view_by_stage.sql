WITH stages(stage, last_day) AS (
    VALUES ('build', -7), ('incremental', -3), ('stream', 0), ('backfill', NULL)
),
site_days AS (
    SELECT stage, event_date AS date, site_id, count(*) AS total_events,
           count(DISTINCT device_id) AS unique_devices_reporting,
           count(*) FILTER (alert_flag) AS total_alerts,
           count(*) FILTER (critical) AS critical_alerts,
           avg(signal_strength) AS signal, avg(temperature_c) AS temperature
    FROM stages, repaired
    WHERE (arrived_at::DATE <= (SELECT max(event_date) FROM repaired) + last_day) IS NOT FALSE
    GROUP BY stage, event_date, site_id
)
SELECT stage, date, site_id, site_name, total_events, unique_devices_reporting, total_alerts,
       critical_alerts,
       round(signal + sign(signal) * 1e-9, 2) AS avg_signal_strength_dbm,
       round(temperature + sign(temperature) * 1e-9, 2) AS avg_temperature_c
FROM site_days LEFT JOIN clean_sites USING (site_id)
