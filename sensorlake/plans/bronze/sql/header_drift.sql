WITH declared(entity, expected) AS (
    VALUES ('site_master', ['site_id', 'site_name', 'city', 'region', 'site_category']),
           ('devices', ['device_id', 'site_id', 'device_type', 'install_date', 'firmware_version',
                        'status']),
           ('sensor_events', ['event_id', 'event_ts', 'device_id', 'site_id', 'temperature_c',
                              'battery_pct', 'signal_strength', 'alert_flag', 'alert_type'])
), files AS (
    SELECT *, [list_position(names, name) FOR name IN expected IF name IN names] AS places
    FROM csv_headers JOIN declared USING (entity)
)
SELECT entity, file_name,
       [name FOR name IN expected IF name NOT IN names] AS missing_columns,
       [name FOR name, place IN names IF place NOT IN places] AS extra_columns,
       places <> list_sort(places) AS reordered,
       (SELECT count(*) FROM csv_records r
        WHERE r.entity = files.entity AND r.file_name = files.file_name) AS data_lines
FROM files
