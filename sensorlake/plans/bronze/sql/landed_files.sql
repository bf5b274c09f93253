SELECT entity, file_name,
       count(*) AS line_count,
       sum(strlen(line) + 1)::BIGINT AS byte_count,
       first(line ORDER BY line_id) AS first_line,
       last(line ORDER BY line_id) AS last_line
FROM csv_split
GROUP BY ALL
