SELECT entity, file_name,
       count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS byte_count,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM csv_split
GROUP BY ALL
