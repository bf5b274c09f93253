WITH texts AS (
    SELECT 'site_master' AS table_name, column_name, cell
    FROM site_master UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (line_no)))
    UNION ALL
    SELECT 'devices', column_name, cell
    FROM devices UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (line_no)))
    UNION ALL
    SELECT 'sensor_events', column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_rows)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (received_at)))
), declared AS (
    SELECT 'site_master' AS table_name, column_name, column_type FROM (DESCRIBE site_master)
    UNION ALL SELECT 'devices', column_name, column_type FROM (DESCRIBE devices)
    UNION ALL SELECT 'sensor_events', column_name, column_type FROM (DESCRIBE sensor_events)
)
SELECT table_name, column_name,
       count(texts.column_name) AS row_count,
       row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       min(try_cast(cell AS DOUBLE)) FILTER (column_type = 'DOUBLE') AS min_number,
       max(try_cast(cell AS DOUBLE)) FILTER (column_type = 'DOUBLE') AS max_number,
       max(len(cell)::INTEGER) FILTER (column_type = 'VARCHAR') AS max_length
FROM declared LEFT JOIN texts USING (table_name, column_name)
WHERE column_name NOT IN ('line_no', 'received_at')
GROUP BY table_name, column_name
