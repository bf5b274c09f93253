-- Shared steps: the three large gold views, from one table of totals at each of their grains.
grain_means AS (
    SELECT grouping(hour, event_date, device_id) AS grain, hour, event_date, device_id, site_id,
           count(*) AS n,
           count(DISTINCT device_id) AS reporting,
           count(*) FILTER (alert_flag) AS flagged,
           count(*) FILTER (critical) AS critical_alerts,
           count(*) FILTER (alert_type = 'battery_low') AS battery_low_alerts,
           count(*) FILTER (alert_type = 'temp_high') AS temp_high_alerts,
           count(*) FILTER (alert_type = 'offline') AS offline_alerts,
           count(*) FILTER (alert_type = 'motion_detected') AS motion_detected_alerts,
           [avg(temperature_c), avg(battery_pct), avg(signal_strength)] AS exact_means
    FROM (SELECT *, date_trunc('hour', event_ts) AS hour FROM filled)
    GROUP BY site_id, GROUPING SETS (hour, event_date, device_id)
),
grain_totals AS (
    SELECT *, [round(mean + sign(mean) * 1e-9, 2) FOR mean IN exact_means] AS means,
           means[1] AS avg_temperature_c,
           means[2] AS avg_battery_pct,
           means[3] AS avg_signal_strength_dbm
    FROM grain_means
),
hourly_view AS (
    SELECT hour, site_id, site_name, city, region, site_category,
           n AS event_count, flagged AS alert_count,
           avg_temperature_c, avg_battery_pct, avg_signal_strength_dbm
    FROM grain_totals LEFT JOIN clean_sites USING (site_id)
    WHERE grain = 3
),
daily_view AS (
    SELECT event_date AS date, site_id, site_name, region, site_category,
           n AS total_events, reporting AS unique_devices_reporting, flagged AS total_alerts,
           critical_alerts, avg_signal_strength_dbm, avg_temperature_c, avg_battery_pct
    FROM grain_totals LEFT JOIN clean_sites USING (site_id)
    WHERE grain = 5
),
device_view AS (
    SELECT device_id, grain_totals.site_id, device_type, firmware_version, status AS device_status,
           n AS total_events, flagged AS total_alerts,
           battery_low_alerts, temp_high_alerts, offline_alerts, motion_detected_alerts,
           avg_temperature_c, avg_battery_pct
    FROM grain_totals LEFT JOIN clean_devices USING (device_id)
    WHERE grain = 6
)
