WITH checks AS (
    SELECT parsed_ts IS NULL AS bad_timestamp,
           device_id IS NULL AS missing_device,
           site_id IS NULL AS missing_site,
           battery_pct IS NULL AS missing_battery,
           battery_pct NOT BETWEEN 0 AND 100 AS battery_range,
           (signal_strength BETWEEN -120 AND -20) IS NOT TRUE AS invalid_signal,
           temperature_c NOT BETWEEN -50 AND 100 AS temperature_range,
           spelled NOT IN ('battery_low', 'temp_high', 'offline', 'motion_detected')
               AS unlisted_alert_type,
           (alert_flag IS TRUE) <> (unlisted_alert_type IS FALSE) AS flag_type_mismatch
    FROM parsed_rows
), totals AS (
    SELECT count(nullif(COLUMNS(*), false))
    FROM (SELECT *, greatest(*COLUMNS(*)) AS "any" FROM checks)
)
SELECT rule, failed_rows, (SELECT count(*) FROM checks) AS checked_rows
FROM totals UNPIVOT (failed_rows FOR rule IN (*))
