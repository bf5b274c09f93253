SELECT line_id, entity, file_name, reason, line FROM csv_judged WHERE reason IS NOT NULL
