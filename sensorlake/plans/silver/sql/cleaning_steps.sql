-- Shared steps: sites, devices, updates and events, cleaned one rule at a time.
trimmed_sites AS (
    SELECT line_no, site_id,
           regexp_replace(COLUMNS('site_name|city|region|site_category'),
                          '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM input_sites
),
clean_sites AS (
    SELECT site_id, site_name,
           array_to_string([upper(run[1]) || lower(run[2:])
                            FOR run IN regexp_extract_all(city, '\pL+|\PL+|^$')], '') AS city,
           array_to_string([upper(run[1]) || lower(run[2:])
                            FOR run IN regexp_extract_all(region, '\pL+|\PL+|^$')], '') AS region,
           if(lower(site_category) IN ('warehouse', 'office', 'retail'),
              lower(site_category), 'unknown') AS site_category
    FROM trimmed_sites
    QUALIFY line_no = min(line_no) OVER (PARTITION BY site_id)
),
trimmed_device_rows AS (
    SELECT line_no, update_no, updated_at, device_id, site_id, install_date,
           regexp_replace(COLUMNS('device_type|firmware_version|status'),
                          '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM (FROM input_devices UNION ALL BY NAME FROM device_updates)
),
clean_device_rows AS (
    SELECT line_no, update_no, updated_at, device_id, site_id,
           if(lower(device_type) IN ('camera', 'temperature_sensor', 'motion_sensor', 'gateway'),
              lower(device_type), 'unknown') AS device_type,
           if(try_cast(install_date AS DATE)::VARCHAR = install_date AND len(install_date) = 10,
              try_cast(install_date AS DATE), NULL) AS install_date,
           firmware_version,
           if(lower(status) IN ('active', 'inactive', 'maintenance'),
              lower(status), 'unknown') AS status
    FROM trimmed_device_rows
),
clean_devices AS (
    SELECT * EXCLUDE (line_no, update_no, updated_at)
    FROM clean_device_rows
    QUALIFY line_no = max(line_no) OVER (PARTITION BY device_id)
),
device_states AS (
    SELECT *
    FROM (FROM clean_devices UNION ALL BY NAME FROM clean_device_rows WHERE update_no IS NOT NULL)
    WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, updated_at ORDER BY update_no DESC) = 1
),
-- NaN is found by its text: DuckDB skips isnan where a file's statistics, which omit NaN, allow.
raw_rows AS (
    SELECT event_id, event_ts, device_id, site_id,
           if(temperature_c::VARCHAR LIKE '%nan', NULL, temperature_c) AS temperature_c,
           if(battery_pct::VARCHAR LIKE '%nan', NULL, battery_pct) AS battery_pct,
           if(signal_strength::VARCHAR LIKE '%nan', NULL, signal_strength) AS signal_strength,
           alert_flag, alert_type, received_at
    FROM input_events
),
parsed_rows AS (
    SELECT *,
           if(try_cast(event_ts AS TIMESTAMP)::VARCHAR = event_ts AND len(event_ts) = 19,
              try_cast(event_ts AS TIMESTAMP), NULL) AS parsed_ts,
           lower(regexp_replace(alert_type, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS spelled
    FROM raw_rows
),
distinct_rows AS (
    SELECT * EXCLUDE (received_at), min(received_at) AS arrived_at FROM parsed_rows GROUP BY ALL
),
repaired AS (
    SELECT event_id, parsed_ts AS event_ts, device_id, site_id,
           if(temperature_c < -50, -50, if(temperature_c > 100, 100, temperature_c))
               AS temperature_c,
           battery_pct,
           if(signal_strength BETWEEN -120 AND -20, signal_strength, NULL) AS signal_strength,
           alert_flag,
           if(spelled IN ('battery_low', 'temp_high', 'offline', 'motion_detected'), spelled, NULL)
               AS alert_type,
           battery_pct IS NULL AS battery_pct_is_null,
           (signal_strength BETWEEN -120 AND -20) IS NOT TRUE AS signal_strength_is_invalid,
           parsed_ts::DATE AS event_date,
           hour(parsed_ts)::INTEGER AS event_hour,
           (device_id IN (SELECT device_id FROM clean_devices WHERE status <> 'active')) IS TRUE
               AS device_is_inactive,
           (spelled IN ('temp_high', 'offline')) IS TRUE AS critical,
           (temperature_c NOT BETWEEN -50 AND 100) IS TRUE AS clipped,
           arrived_at
    FROM distinct_rows
    WHERE parsed_ts IS NOT NULL
),
site_medians AS (
    SELECT site_id, median(battery_pct) AS site_median FROM repaired GROUP BY site_id
),
site_filled AS (
    SELECT repaired.* REPLACE (coalesce(battery_pct, site_median) AS battery_pct)
    FROM repaired LEFT JOIN site_medians USING (site_id)
),
filled AS (
    SELECT * REPLACE (
        coalesce(battery_pct, (SELECT median(battery_pct) FROM site_filled)) AS battery_pct
    )
    FROM site_filled
)
