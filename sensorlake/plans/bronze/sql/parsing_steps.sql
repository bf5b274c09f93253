-- Shared steps: the delivered lines split into fields and read by each file's own header.
csv_split AS (
    SELECT *,
           line_id = min(line_id) OVER (PARTITION BY entity, file_name) AS is_header,
           CASE WHEN line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                      FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM csv_lines
    WHERE entity IN ('site_master', 'devices', 'sensor_events')
),
csv_headers AS (
    SELECT entity, file_name, coalesce(fields, []) AS names FROM csv_split WHERE is_header
),
csv_records AS (
    SELECT line_id, entity, file_name, line, names,
           [if(field IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, field)
            FOR field IN fields] AS cells
    FROM csv_split JOIN csv_headers USING (entity, file_name)
    WHERE NOT is_header AND line <> ''
),
csv_judged AS (
    SELECT *,
           CASE WHEN cells IS NULL THEN 'bad_quoting'
                WHEN len(cells) <> len(names) THEN 'field_count'
                WHEN entity <> 'sensor_events' THEN NULL
                WHEN lower(cells[list_position(names, 'alert_flag')]) NOT IN ('true', 'false')
                  OR NOT list_bool_and(
                         [regexp_full_match(cells[list_position(names, reading)],
                                            '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                          FOR reading IN ['temperature_c', 'battery_pct', 'signal_strength']])
                THEN 'bad_value'
           END AS reason
    FROM csv_records
),
delivered_sites AS (
    SELECT line_id,
           cells[list_position(names, 'site_id')] AS site_id,
           cells[list_position(names, 'site_name')] AS site_name,
           cells[list_position(names, 'city')] AS city,
           cells[list_position(names, 'region')] AS region,
           cells[list_position(names, 'site_category')] AS site_category
    FROM csv_judged
    WHERE entity = 'site_master' AND reason IS NULL
),
delivered_devices AS (
    SELECT line_id,
           cells[list_position(names, 'device_id')] AS device_id,
           cells[list_position(names, 'site_id')] AS site_id,
           cells[list_position(names, 'device_type')] AS device_type,
           cells[list_position(names, 'install_date')] AS install_date,
           cells[list_position(names, 'firmware_version')] AS firmware_version,
           cells[list_position(names, 'status')] AS status
    FROM csv_judged
    WHERE entity = 'devices' AND reason IS NULL
),
delivered_events AS (
    SELECT line_id,
           cells[list_position(names, 'event_id')] AS event_id,
           cells[list_position(names, 'event_ts')] AS event_ts,
           cells[list_position(names, 'device_id')] AS device_id,
           cells[list_position(names, 'site_id')] AS site_id,
           try_cast(cells[list_position(names, 'temperature_c')] AS DOUBLE) AS temperature_c,
           try_cast(cells[list_position(names, 'battery_pct')] AS DOUBLE) AS battery_pct,
           try_cast(cells[list_position(names, 'signal_strength')] AS DOUBLE) AS signal_strength,
           lower(cells[list_position(names, 'alert_flag')]) = 'true' AS alert_flag,
           cells[list_position(names, 'alert_type')] AS alert_type
    FROM csv_judged
    WHERE entity = 'sensor_events' AND reason IS NULL
)
