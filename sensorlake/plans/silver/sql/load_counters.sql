WITH counters AS (
    SELECT 'site_master' AS entity, count(*) AS rows_in,
           (SELECT count(*) FROM clean_sites) AS rows_out,
           count(*) - (SELECT count(*) FROM clean_sites) AS duplicates_removed
    FROM input_sites
    UNION ALL BY NAME
    SELECT 'devices' AS entity, count(*) AS rows_in,
           (SELECT count(*) FROM clean_devices) AS rows_out,
           count(*) - (SELECT count(*) FROM clean_devices) AS duplicates_removed
    FROM input_devices
    UNION ALL BY NAME
    SELECT 'sensor_events' AS entity, count(*) AS rows_in,
           count(*) - (SELECT count(*) FROM distinct_rows) AS duplicates_removed,
           (SELECT count(*) FROM distinct_rows WHERE parsed_ts IS NULL) AS bad_timestamps_dropped,
           (SELECT count(*) FROM repaired) AS rows_out,
           (SELECT count(*) FROM repaired WHERE battery_pct_is_null) AS battery_imputed,
           (SELECT count(*) FROM repaired WHERE signal_strength_is_invalid) AS signals_nulled
    FROM input_events
)
UNPIVOT counters ON COLUMNS(* EXCLUDE (entity)) INTO NAME metric VALUE value
