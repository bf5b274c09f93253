-- Shared steps: the CSV delivery as the input of cleaning.
input_sites AS (SELECT * RENAME (line_id AS line_no) FROM delivered_sites),
input_devices AS (SELECT * RENAME (line_id AS line_no) FROM delivered_devices),
input_events AS (SELECT * EXCLUDE (line_id), NULL::TIMESTAMP AS received_at FROM delivered_events)
